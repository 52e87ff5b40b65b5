"""Test that runs scoped by date or site return the matching subset and leave out-of-scope stored data unchanged."""

from datetime import date

import pyarrow.compute as pc
import pytest

from suntally.plans import marts, reports, series, studies
from suntally.session import BUCKETS_SETTING
from tests import builders as make
from tests.builders import hourly_timestamps
from tests.comparing import (
    assert_same_rows,
    list_data_files,
    run_reference_sql,
    find_rewritten_partitions,
    values,
)

NOVEMBER = (pc.field("local_date") >= date(2023, 11, 1)) & (
    pc.field("local_date") <= date(2023, 11, 30)
)


def test_rerun_overwrites_only_rows_in_scope(
    spark, messy_tables, messy_fleet, tmp_path
):
    def read_stored_rows() -> list:
        results_df = spark.read.parquet(f"{tmp_path}/results/report_forecast_totals")
        return values(results_df, "site", "scenario", "month_start")

    reports.report_forecast_totals(spark, messy_fleet, tmp_path)
    rows_before = read_stored_rows()
    real_forecasts = [
        row for row in messy_tables["forecasts"] if row["data_type"] == make.REAL
    ]
    updated_dir = make.write_tables(
        tmp_path / "data", **messy_tables | {"forecasts": real_forecasts}
    )

    reports.report_forecast_totals(spark, updated_dir, tmp_path, sites=["Oak"])
    assert (
        read_stored_rows()
        == [row for row in rows_before if row[:2] != ("Oak", "raw")]
        != rows_before
    )
    reports.report_forecast_totals(spark, updated_dir, tmp_path, year=2023)
    assert read_stored_rows() == [
        row
        for row in rows_before
        if row[1] == "real" or (row[0] != "Oak" and row[2].year > 2023)
    ]


def test_run_can_be_scoped_by_portfolio(spark, fleet, tmp_path):
    membership = run_reference_sql("resolve_portfolios", fleet)
    smallest_portfolio = min(
        membership["portfolio"].to_pylist(),
        key=membership["portfolio"].to_pylist().count,
    )
    sites_df = studies.resolve_portfolios(spark, fleet, portfolio=smallest_portfolio)
    full_result = run_reference_sql("report_generation_consumption", fleet)

    reports.report_generation_consumption(spark, fleet, tmp_path)
    scoped_df = reports.report_generation_consumption(
        spark, fleet, tmp_path, sites=sites_df
    )
    assert_same_rows(
        scoped_df,
        full_result.filter(pc.field("site_id").isin(values(sites_df, "site_id"))),
    )
    assert (
        spark.read.parquet(f"{tmp_path}/results/report_generation_consumption").count()
        == full_result.num_rows
    )


def test_date_range_supports_partial_months(spark, messy_fleet):
    first_date = date(2023, 10, 29)
    last_date = date(2023, 11, 1)
    in_range = pc.field("ts_utc").isin(hourly_timestamps(*make.days(first_date, 4)))
    scoped_df = reports.report_metered_ratios(
        spark, messy_fleet, first_date=first_date, last_date=last_date
    )
    assert_same_rows(
        scoped_df,
        run_reference_sql("report_metered_ratios", messy_fleet).filter(in_range),
    )


def test_mart_can_be_built_incrementally(spark, messy_fleet, tmp_path):
    marts.mart_power_meter(spark, messy_fleet, tmp_path, year=2023)
    assert_same_rows(
        marts.mart_power_meter(spark, messy_fleet, tmp_path, year=2024),
        run_reference_sql("mart_power_meter", messy_fleet),
    )


def test_intraday_refresh_is_idempotent_and_preserves_earlier_partitions(
    spark, messy_fleet, tmp_path
):
    def list_earlier_files() -> set:
        return {
            file
            for file in list_data_files(tmp_path / "tables/mart")
            if file.parent.name < "local_date=2024-04-04"
        }

    marts.mart_metered(spark, messy_fleet, tmp_path)
    files_before = list_earlier_files()
    for _ in range(2):
        assert_same_rows(
            marts.mart_today(spark, messy_fleet, tmp_path),
            run_reference_sql("mart_today", messy_fleet),
        )
    assert list_earlier_files() == files_before and any(
        "2024-04-03" in str(file) for file in files_before
    )


def test_single_site_refresh_rewrites_only_its_bucket_for_changed_dates(
    spark, tmp_path
):
    session, (first_day, second_day) = spark.newSession(), make.days(make.DAY, 2)
    sites = [make.site(site_id, f"Plant {site_id}") for site_id in range(12)]
    forecasts = [
        row
        for site_id in range(12)
        for day in (first_day, second_day)
        for row in make.forecast(site_id, day, [5])
    ]
    data_dir = make.write_tables(tmp_path / "data", sites=sites, forecasts=forecasts)
    table_dir = tmp_path / "tables/mart"
    session.conf.set(BUCKETS_SETTING, 4)
    marts.mart_metered(session, data_dir, tmp_path)
    files_before = list_data_files(table_dir)

    make.append_input_file(
        data_dir,
        "metering_months",
        [make.metered(3, hourly_timestamps(second_day)[:1], v1=[7])],
    )
    mart_df = marts.mart_metered(spark, data_dir, tmp_path, sites=["Plant 3"])
    assert_same_rows(mart_df, run_reference_sql("mart_metered", data_dir))
    (partition,) = find_rewritten_partitions(table_dir, files_before)
    assert partition.endswith(f"/local_date={second_day}") and len(files_before) == 8
    (export_dir,) = tmp_path.glob("exports/mart/*/1_plants_*/v*")
    assert (
        values(spark.read.csv(str(export_dir), header=True), "site") == ["Plant 3"] * 2
    )


def test_unknown_site_name_raises(spark, messy_fleet):
    with pytest.raises(ValueError, match="Unknown sites: OAK"):
        series.metered_yield(spark, messy_fleet, sites=["Oak", "OAK"])
