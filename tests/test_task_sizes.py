"""Tests for the data volume held by each task and the driver when writing hourly tables."""

from pathlib import Path

from pyspark.sql import functions as F

from suntally import session
from suntally.operators.forecasts import upsert_forecast
from suntally.operators.joins import align_series
from suntally.plans import marts
from suntally.plans.run import Run
from tests import builders as make
from tests.builders import DAY, RAW, hourly_timestamps
from tests.comparing import assert_same_rows, run_reference_sql, values


def total_file_bytes(data_dir: Path, *tables: str) -> int:
    return sum(
        file.stat().st_size
        for table in tables
        for file in (data_dir / f"{table}.parquet").iterdir()
    )


def test_upsert_does_not_broadcast_input_forecasts(spark, tmp_path):
    data_dir = make.write_tables(
        tmp_path, forecasts=make.forecast(1, DAY, [5, 6], RAW, units="kW")
    )
    input_df = spark.read.parquet(f"{data_dir}/forecasts.parquet")
    upserted_df = upsert_forecast(
        input_df,
        input_df.withColumnRenamed("value_kwh", "forecast_kwh"),
        RAW,
        make.utc("2024-04-01"),
    )
    assert values(upserted_df, "value_kwh", "units") == [(5, "kW"), (6, "kW")]
    assert (
        "Broadcast" not in upserted_df._jdf.queryExecution().executedPlan().toString()
    )


def test_small_tasks_caps_task_size_and_restores_setting(spark):
    isolated_spark = spark.newSession()
    for original_size, expected_size in [
        ("64m", session.SMALL_TASK_BYTES),
        ("1k", 1024),
    ]:
        isolated_spark.conf.set(session.TASK_SIZE_SETTING, original_size)
        with session.small_tasks(isolated_spark):
            assert isolated_spark.conf.get(session.TASK_SIZE_SETTING) == str(
                expected_size
            )
        assert isolated_spark.conf.get(session.TASK_SIZE_SETTING) == original_size


def test_align_series_keeps_task_size_bounded_as_fleet_grows(
    spark, tmp_path, monkeypatch
):
    isolated_spark = spark.newSession()
    all_site_ids = range(160)
    isolated_spark.conf.set(session.PARTITIONS_SETTING, 1)
    data_dir = make.write_tables(
        tmp_path / "data",
        sites=[make.site(site_id, f"Plant {site_id}") for site_id in all_site_ids],
    )

    def append_site_data(site_ids: range) -> None:
        make.append_input_file(
            data_dir,
            "forecasts",
            [
                row
                for site_id in site_ids
                for row in make.forecast(site_id, DAY, [5, 6])
            ],
        )
        make.append_input_file(
            data_dir,
            "metering_months",
            [
                make.metered(site_id, hourly_timestamps(DAY)[1:3], v1=[7, 8])
                for site_id in site_ids
            ],
        )

    def get_max_rows_per_task() -> int:
        run = Run(isolated_spark, data_dir, tmp_path)
        partition_ids_df = align_series(run.metered(), run.forecast("real")).select(
            F.spark_partition_id().alias("task")
        )
        return max(values(partition_ids_df.groupBy("task").count(), "count"))

    append_site_data(all_site_ids[::8])
    baseline_max_rows = get_max_rows_per_task()
    baseline_bytes = total_file_bytes(tmp_path / "data", "forecasts", "metering_months")
    monkeypatch.setattr(
        session, "FILE_BYTES_PER_PARTITION", baseline_bytes // 2, raising=False
    )
    for offset in range(1, 8):
        append_site_data(all_site_ids[offset::8])
    assert get_max_rows_per_task() < 2 * baseline_max_rows
    assert_same_rows(
        marts.mart_metered(isolated_spark, data_dir, tmp_path),
        run_reference_sql("mart_metered", data_dir),
    )


def test_partition_count_grows_only_for_file_sources_up_to_shuffle_bypass_threshold(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(session, "FILE_BYTES_PER_PARTITION", 1)
    isolated_spark = spark.newSession()
    forecasts_df = Run(
        isolated_spark,
        make.write_tables(tmp_path, forecasts=make.forecast(1, DAY, [5])),
    ).forecast("real")
    for configured, df, expected in [
        (3, isolated_spark.range(10**9), 3),
        (3, forecasts_df, 200),
        (500, forecasts_df, 500),
    ]:
        isolated_spark.conf.set(session.PARTITIONS_SETTING, configured)
        assert session.estimate_partition_count(df) == expected
