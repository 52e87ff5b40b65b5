"""Test that streaming results match batch results regardless of arrival order, micro-batching and restarts."""

import time
from concurrent.futures import ThreadPoolExecutor
from datetime import date, timedelta

import pytest
from pyspark.errors import StreamingQueryException

from suntally.operators.meters import PLACEHOLDER_ID_OFFSET
from suntally.streaming import forecasts, inbox, runner, telemetry
from suntally.warehouse import Warehouse
from tests import builders as make
from tests.builders import DAY, hourly_timestamps
from tests.comparing import (
    assert_same_rows,
    run_reference_sql,
    values,
    mask_placeholder_ids,
)

STREAMS = {
    "stream_revisions": (inbox.stream_revisions, "landed_files"),
    "steps/meter_facts": (inbox.stream_meter_files, "landed_files"),
    "stream_device_hourly": (telemetry.stream_device_hourly, "telemetry"),
    "stream_mart_refresh": (telemetry.stream_mart_refresh, "telemetry"),
    "stream_forecast_updates": (forecasts.stream_forecast_updates, "forecast_updates"),
    "stream_forecast_coverage": (forecasts.stream_forecast_coverage, "forecasts"),
    "stream_live_operations": (
        telemetry.stream_live_operations,
        "telemetry landed_files forecasts",
    ),
    "drain_inbox": (inbox.drain_inbox, "landed_files"),
}


@pytest.fixture(scope="module")
def interrupted_streams(spark, messy_tables, tmp_path_factory):
    """Run each stream on three out-of-order micro-batches, failing and restarting it before the second commits."""
    interrupted_jobs = set()

    def follow_with_failure(run, job, stream, step, every):
        def process_batch_and_fail_once(batch_run, batch_df, batch_id):
            step(batch_run, batch_df, batch_id)
            if batch_id == 1 and job not in interrupted_jobs:
                interrupted_jobs.add(job)
                raise InterruptedError("stopped by the test")

        runner.follow(run, job, stream, process_batch_and_fail_once, every)

    def run_with_restart(stream_job, source_tables: str, work_dir):
        def append_batch(batch_index: int) -> None:
            for table in source_tables.split():
                make.append_input_file(
                    data_dir, table, messy_tables[table][batch_index::3]
                )

        first_batches = {
            table: messy_tables[table][::3] for table in source_tables.split()
        }
        data_dir = make.write_tables(work_dir / "data", **messy_tables | first_batches)
        append_batch(1)
        with pytest.raises(StreamingQueryException, match="stopped by the test"):
            stream_job(spark, data_dir, work_dir, files_per_batch=1)
        append_batch(2)
        return mask_placeholder_ids(
            stream_job(spark, data_dir, work_dir, files_per_batch=1), data_dir
        )

    with pytest.MonkeyPatch.context() as patch, ThreadPoolExecutor(
        len(STREAMS)
    ) as pool:
        for module in (forecasts, inbox, telemetry):
            patch.setattr(module, "follow", follow_with_failure)
        return {
            name: pool.submit(
                run_with_restart, *case, tmp_path_factory.mktemp("stream")
            )
            for name, case in STREAMS.items()
        }


@pytest.mark.parametrize("statement", STREAMS)
def test_stream_matches_reference_after_out_of_order_batches_and_restart(
    interrupted_streams, messy_fleet, statement
):
    assert_same_rows(
        interrupted_streams[statement].result(),
        run_reference_sql(statement, messy_fleet),
    )


def test_late_reporting_meter_removes_hours_from_mart(spark, tmp_path):
    noon = hourly_timestamps(DAY)[12]
    data_dir = make.write_tables(
        tmp_path / "data",
        sites=[make.site(1, "Alder", w_code="W1")],
        devices=[make.device(1, "Meter 1 out"), make.device(2, "Meter 2 out")],
        telemetry=[make.sample(1, noon, 10.0)],
    )
    assert values(
        telemetry.stream_mart_refresh(spark, data_dir, tmp_path), "yield_kwh"
    ) == [10]
    make.append_input_file(
        data_dir, "telemetry", [make.sample(2, noon + timedelta(hours=1), 5.0)]
    )
    assert (
        values(telemetry.stream_mart_refresh(spark, data_dir, tmp_path), "yield_kwh")
        == []
    )


def test_running_stream_processes_new_files_until_stopped(spark, tmp_path):
    noon = hourly_timestamps(DAY)[12]
    data_dir = make.write_tables(
        tmp_path / "data", telemetry=[make.sample(1, noon, 10.0)]
    )

    def wait_for_batch(batch_id: int) -> None:
        deadline = time.monotonic() + 120
        while not (tmp_path / f"streams/device_hourly/commits/{batch_id}").exists():
            assert time.monotonic() < deadline and not stream_future.done()
            time.sleep(0.2)

    with ThreadPoolExecutor(1) as pool:
        stream_future = pool.submit(
            telemetry.stream_device_hourly, spark, data_dir, tmp_path, every="1 second"
        )
        try:
            wait_for_batch(0)
            make.append_input_file(data_dir, "telemetry", [make.sample(1, noon, 20.0)])
            wait_for_batch(1)
        finally:
            for query in spark.streams.active:
                query.stop()
    assert values(stream_future.result(), "n_samples", "mean_kw") == [(2, 15)]


def test_late_arriving_file_backdates_existing_placeholder(spark, tmp_path):
    data_dir = make.write_tables(
        tmp_path / "data", landed_files=[make.meter_file(2, DAY, [("123456781", 5)])]
    )
    inbox.stream_meter_files(spark, data_dir, tmp_path)
    make.append_input_file(
        data_dir,
        "landed_files",
        [make.meter_file(1, date(2024, 3, 1), [("123456781", 4)])],
    )
    facts_df = inbox.stream_meter_files(spark, data_dir, tmp_path)
    placeholder_id = PLACEHOLDER_ID_OFFSET + 1
    assert values(facts_df, "date_id", "metering_point_id") == [
        (20240301, placeholder_id),
        (20240315, placeholder_id),
    ]
    points_df = Warehouse(spark, data_dir, tmp_path).table("meter_points")
    assert values(points_df, "point_id", "valid_from") == [
        (placeholder_id, date(2024, 3, 1))
    ]


def test_price_only_update_restates_month_and_drops_unpriced_days(spark, tmp_path):
    first_day, second_day = make.days(date(2024, 4, 1), 2)
    data_dir = make.write_tables(
        tmp_path / "data",
        sites=[make.site(1, "Alder")],
        price_months=[
            make.price_month(hourly_timestamps(second_day), [10] * 24, [10] * 24)
        ],
        metering_months=[
            make.metered(1, hourly_timestamps(first_day, second_day), v1=[1] * 48)
        ],
        forecasts=make.forecast(1, first_day, [1]) + make.forecast(1, second_day, [1]),
        landed_files=[
            make.market_file(1, first_day, [["20"] * 24]),
            make.imbalance_file(2, first_day, {first_day: ["20"] * 24}),
        ],
    )
    assert set(
        values(inbox.stream_revisions(spark, data_dir, tmp_path), "local_date")
    ) == {first_day}
