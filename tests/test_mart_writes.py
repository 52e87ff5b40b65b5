from datetime import date

import pytest

from suntally import session
from suntally.catalog import JOBS
from suntally.operators.telemetry import POWER_METER
from suntally.plans.run import Run
from suntally.sinks.tables import StoredTable
from tests import builders as make
from tests.builders import DAY, hourly_timestamps
from tests.comparing import (
    assert_same_rows,
    run_reference_sql,
    capture_query_plans,
    values,
)


@pytest.mark.parametrize("job", ["mart_inverter", "mart_metered", "mart_power_meter"])
def test_mart_is_written_in_small_tasks_and_exported_without_sort(
    spark, tmp_path, monkeypatch, job
):
    forecasts = make.forecast(1, DAY, [5, 6]) + make.forecast(1, date(2024, 4, 1), [7])
    data_dir = make.write_tables(
        tmp_path / "data", sites=[make.site(1, "Alder")], forecasts=forecasts
    )
    advisory_sizes = []
    original_write = StoredTable._write

    def record_advisory_size(*args):
        advisory_sizes.append(
            spark.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes")
        )
        original_write(*args)

    monkeypatch.setattr(StoredTable, "_write", record_advisory_size)
    _, *export_plans = (
        plan
        for plan in capture_query_plans(
            spark, lambda: JOBS[job](spark, data_dir, tmp_path)
        )
        if "Write" in plan
    )
    assert export_plans and not any("Sort" in plan for plan in export_plans)
    assert advisory_sizes == [str(session.SMALL_TASK_BYTES)]

    export_df = spark.read.csv(
        Run(spark, data_dir, tmp_path).latest_export("mart"), header=True
    ).where("forecast_kwh != '0'")
    months_df = export_df.selectExpr("month(month_start) AS month", "forecast_kwh")
    assert values(months_df, "month", "forecast_kwh") == [(3, "5"), (3, "6"), (4, "7")]


def test_power_meter_aggregation_scales_beyond_session_shuffle_partitions(
    spark, tmp_path, monkeypatch
):
    isolated_spark = spark.newSession()
    site_ids = range(40)
    isolated_spark.conf.set(session.PARTITIONS_SETTING, 1)
    monkeypatch.setattr(session, "FILE_BYTES_PER_PARTITION", 1024)
    monkeypatch.setattr(session, "SMALL_TASK_BYTES", 1024)
    monkeypatch.setattr(session, "SHUFFLE_PARTITIONS_PER_BUCKET", 1)
    isolated_spark.conf.set("spark.sql.adaptive.coalescePartitions.minPartitionSize", 1)
    data_dir = make.write_tables(
        tmp_path / "data",
        sites=[
            make.site(site_id, f"Plant {site_id}", w_code=f"W{site_id}")
            for site_id in site_ids
        ],
        forecasts=[
            row for site_id in site_ids for row in make.forecast(site_id, DAY, [5])
        ],
        devices=[
            make.device(site_id, "Meter out", f"W{site_id}") for site_id in site_ids
        ],
        telemetry=[
            make.sample(site_id, ts, 7.0)
            for site_id in site_ids
            for ts in hourly_timestamps(DAY)[:10]
        ],
    )
    rows_per_partition = []
    original_write = StoredTable._write

    def record_partition_row_counts(*args):
        partition_ids_df = (
            Run(isolated_spark, data_dir, tmp_path)
            .device_hours(POWER_METER)
            .selectExpr("spark_partition_id() AS task")
        )
        rows_per_partition.extend(
            values(partition_ids_df.groupBy("task").count(), "count")
        )
        original_write(*args)

    monkeypatch.setattr(StoredTable, "_write", record_partition_row_counts)
    assert_same_rows(
        JOBS["mart_power_meter"](isolated_spark, data_dir, tmp_path),
        run_reference_sql("mart_power_meter", data_dir),
    )
    assert sum(rows_per_partition) == 400 and max(rows_per_partition) <= 150
    assert (
        isolated_spark.conf.get(
            "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
        )
        is None
    )
    assert Run(isolated_spark, data_dir, tmp_path).n_buckets == 1


def test_rerun_compares_stored_rows_without_map_side_aggregation(spark, tmp_path):
    data_dir = make.write_tables(
        tmp_path / "data",
        sites=[make.site(1, "Alder")],
        forecasts=make.forecast(1, DAY, [5, 6]),
    )
    JOBS["mart_power_meter"](spark, data_dir, tmp_path)
    make.append_input_file(
        data_dir,
        "metering_months",
        [make.metered(1, hourly_timestamps(DAY)[:1], v1=[7])],
    )
    plans = capture_query_plans(
        spark, lambda: JOBS["mart_power_meter"](spark, data_dir, tmp_path)
    )
    comparison_plan = next(plan for plan in plans if "Union" in plan)
    after_shuffle, _, before_shuffle = comparison_plan.partition("Union")[0].rpartition(
        "Exchange"
    )
    assert "Aggregate" in after_shuffle and "Aggregate" not in before_shuffle
    expected = run_reference_sql("mart_power_meter", data_dir)
    assert_same_rows(
        Run(spark, data_dir, tmp_path)
        .store("mart")
        .read()
        .select(*expected.column_names),
        expected,
    )
