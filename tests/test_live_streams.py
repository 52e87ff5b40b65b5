"""Test the power telemetry streams: state expiry, incremental writes and updates from multiple sources."""

import time
from datetime import timedelta

import pyarrow.compute as pc

from suntally.plans import loads, marts
from suntally.streaming import hourly_totals, telemetry
from tests import builders as make
from tests.builders import DAY, hourly_timestamps, utc
from tests.comparing import (
    assert_same_rows,
    list_data_files,
    find_rewritten_partitions,
    values,
)

NOON = hourly_timestamps(DAY)[12]
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
PLANT = {
    "sites": [make.site(1, "Alder", w_code="W1")],
    "devices": [make.device(1, "Meter 1 out"), make.device(2, "Inverter 01")],
}


def test_micro_batch_writes_only_changed_partitions_regardless_of_lateness(
    spark, tmp_path
):
    data_dir = make.write_tables(
        tmp_path / "data",
        telemetry=[make.sample(1, ts, 10.0) for ts in hourly_timestamps(DAY)],
    )
    telemetry.stream_device_hourly(spark, data_dir, tmp_path)
    files_before = list_data_files(table_dir := tmp_path / "tables/device_hours")

    make.append_input_file(
        data_dir,
        "telemetry",
        [make.sample(1, NOON, 30.0), make.sample(1, utc("2001-01-01 10:00"), None)],
    )
    hourly_rows = values(
        telemetry.stream_device_hourly(spark, data_dir, tmp_path),
        "n_samples",
        "mean_kw",
    )
    assert hourly_rows == [(0, None), *[(1, 10)] * 23, (2, 20)]
    assert find_rewritten_partitions(table_dir, files_before) == [
        f"bucket=0/local_date={day}/hour_no=13" for day in ("2001-01-01", DAY)
    ]


def test_late_sample_updates_hourly_aggregate_after_state_expires(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(hourly_totals, "PERIOD_SECONDS", 1)
    data_dir = make.write_tables(
        tmp_path / "data", telemetry=[make.sample(1, NOON, 10.0)]
    )
    telemetry.stream_device_hourly(spark, data_dir, tmp_path)
    time.sleep(hourly_totals.RETAINED_PERIODS)
    for _ in range(2):
        make.append_input_file(data_dir, "telemetry", [make.sample(2, NOON, 1.0)])
    telemetry.stream_device_hourly(spark, data_dir, tmp_path, files_per_batch=1)
    state_df = spark.read.format("statestore").load(f"{tmp_path}/streams/device_hourly")
    assert set(values(state_df, "key.device_id")) == {2}

    make.append_input_file(data_dir, "telemetry", [make.sample(1, NOON, 30.0)])
    hourly_df = telemetry.stream_device_hourly(spark, data_dir, tmp_path)
    assert values(hourly_df, "device_id", "n_samples", "mean_kw") == [
        (1, 2, 20),
        (2, 2, 1),
    ]


def test_each_source_updates_rows_written_by_other_sources(spark, tmp_path):
    first_poll = make.telemetry_file(
        1, 1, {NOON: 10.0, NOON + MINUTE: 30.0, NOON + 24 * HOUR: 5.0}
    )
    data_dir = make.write_tables(tmp_path / "data", **PLANT, landed_files=[first_poll])

    def append_and_run_stream(table_name: str, rows: list[dict]) -> list[tuple]:
        make.append_input_file(data_dir, table_name, rows)
        mart_df = telemetry.stream_live_operations(spark, data_dir, tmp_path)
        return [
            row[1:]
            for row in values(
                mart_df, "ts_utc", "kind", "yield_kwh", "forecast_kwh", "n_landed"
            )
        ]

    next_day_rows = [("power_meter", 0, 8, 0), ("power_meter", 5, 0, 1)]
    assert append_and_run_stream(
        "forecasts", make.forecast(1, DAY + 24 * HOUR, [8])
    ) == [("power_meter", 20, 0, 2), *next_day_rows]

    files_before = list_data_files(table_dir := tmp_path / "tables/live_operations")
    assert append_and_run_stream("telemetry", [make.sample(1, NOON, 50.0)]) == [
        ("power_meter", 40, 0, 1),
        *next_day_rows,
    ]
    assert find_rewritten_partitions(table_dir, files_before) == [
        f"bucket=0/local_date={DAY}/hour_no=13"
    ]

    polls = [
        make.telemetry_file(2, 1, {NOON: 99.0, NOON + MINUTE: 70.0}),
        make.telemetry_file(3, 1, {}),
        make.telemetry_file(0, 1, {NOON + HOUR: 1}),
    ]
    assert append_and_run_stream("landed_files", polls) == [("power_meter", 60, 0, 1)]
    assert append_and_run_stream(
        "forecasts", make.forecast(1, DAY, [55] * 13)[12:]
    ) == [("power_meter", 60, 55, 1)]


def test_streaming_mart_matches_batch_mart_after_another_job_loads_polls(
    spark, tmp_path
):
    tables = {
        "telemetry": [make.sample(1, NOON, 60.0)],
        "forecasts": make.forecast(1, DAY, [1] * 24),
    }
    data_dir = make.write_tables(
        tmp_path / "data",
        **PLANT,
        **tables,
        landed_files=[make.telemetry_file(1, 1, {NOON + MINUTE: 140.0})],
    )
    assert (
        max(
            values(
                telemetry.stream_mart_refresh(spark, data_dir, tmp_path), "yield_kwh"
            )
        )
        == 60
    )

    loads.load_telemetry(spark, data_dir, tmp_path)
    streamed_df = telemetry.stream_mart_refresh(spark, data_dir, tmp_path)
    assert max(values(streamed_df, "yield_kwh")) == 100
    batch_table = marts.mart_power_meter(spark, data_dir, tmp_path).toArrow()
    assert_same_rows(
        streamed_df, batch_table.filter(pc.field("ts_utc").isin(hourly_timestamps(DAY)))
    )
