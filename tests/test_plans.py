"""Test the physical plan properties that determine whether a job scales to a very large fleet."""

import re

import pytest

from suntally.catalog import JOBS
from suntally.operators.scenarios import scenarios_by_name
from suntally.operators.telemetry import POWER_METER
from suntally.plans import coverage, loads, marts, series
from suntally.plans.run import Run
from suntally.scope import period_bounds
from suntally.session import broadcast_if_small, checkpoint
from suntally.sources.curtailment import ingest_curtailment, ingest_curtailment_days
from suntally.sources.meter_files import ingest_meter_files
from suntally.sources.metering_csv import ingest_metering_csv
from suntally.sources.metering_hub import ingest_metering_wide
from suntally.sources.price_sheets import ingest_imbalance_prices, ingest_market_prices
from suntally.sources.tariff_sheets import ingest_tariffs
from suntally.sources.telemetry_json import ingest_telemetry
from suntally.sources.vendor_hourly import ingest_vendor_hourly
from suntally.sources.vendor_quarter_hour import ingest_vendor_quarter_hour
from tests.builders import DAY

LAZY_JOBS = """
    imbalance_costs accuracy_daily forecast_scenarios extend_forecast site_live_yield asof_vintage replay_forecast
    netting_benefit revision_impact best_scaling_factor correction_benefit error_quantiles dedupe_meter_readings
    pack_metering_months audit_duplicates idle_consumption vendor_accuracy_by_lead inverter_outages validity_timeline
    ingest_csv_cells""".split()


def plan_of(rows) -> str:
    return rows._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def session(spark):
    verbose_session = spark.newSession()
    verbose_session.conf.set("spark.sql.maxMetadataStringLength", 2000)
    return verbose_session


@pytest.mark.parametrize("job", LAZY_JOBS)
def test_job_broadcasts_only_prices_or_devices_and_avoids_cross_join_single_partition_and_udfs(
    session, fleet, job
):
    hints_only_session = session.newSession()
    hints_only_session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    plan = plan_of(JOBS[job](hints_only_session, fleet))
    assert set(re.findall(r"BroadcastHashJoin \[(\w+)", plan)) <= {
        "ts_utc",
        "station_id",
    }
    assert not re.findall(
        r"NestedLoop|CartesianProduct|SinglePartition|Python|Arrow", plan
    )


def test_broadcast_hint_depends_on_size(session, fleet):
    prices_df = Run(session, fleet).prices()
    assert broadcast_if_small(prices_df) is not prices_df
    assert broadcast_if_small(prices_df, limit=1000) is prices_df
    unknown_size_df = session.range(5)
    assert broadcast_if_small(unknown_size_df) is unknown_size_df


def test_scans_use_predicate_pushdown_and_column_pruning(session, fleet):
    site_name = Run(session, fleet).sites().where("site_id = 3").first().site
    plan = plan_of(
        series.forecast_scenarios(session, fleet, year=2024, month=3, sites=[site_name])
    )
    assert "GreaterThanOrEqual(local_date,2024-03-01)" in plan
    assert "LessThanOrEqual(month_start,2024-03-31)" in plan
    assert "In(data_type" in plan
    assert plan.count("EqualTo(site_id,3)") == 2
    assert "generation_v3" not in plan and "units" not in plan

    assert "LessThan(time_metric" in plan_of(
        series.site_live_yield(session, fleet, first_date=DAY, last_date=DAY)
    )
    assert "body" not in plan_of(JOBS["asof_vintage"](session, fleet))


def test_single_month_mart_reads_spans_from_stored_runs_and_pushes_down_date_filter(
    session, fleet, monkeypatch
):
    checkpointed_plans = []
    monkeypatch.setattr(
        coverage,
        "checkpoint",
        lambda rows: checkpointed_plans.append(plan_of(rows)) or checkpoint(rows),
    )
    plan = plan_of(
        marts.build_live_mart_rows(
            Run(session, fleet, dates=period_bounds(2024, 3)), POWER_METER
        )
    )
    (hourly_scan,) = (line for line in plan.splitlines() if "forecasts.parquet" in line)
    assert "GreaterThanOrEqual(local_date,2024-03-01)" in hourly_scan
    (spans_plan,) = checkpointed_plans
    assert "forecast_runs" in spans_plan and "forecasts.parquet" not in spans_plan


def test_samples_are_filtered_by_device_before_aggregation(session, fleet):
    site_name = Run(session, fleet).sites().where("site_id = 3").first().site
    plan = plan_of(series.site_live_yield(session, fleet, sites=[site_name]))
    pre_aggregation_parts = plan.partition("partial_count(active_power_kw")[
        2
    ].partition("telemetry.parquet")
    assert "LeftSemi" in pre_aggregation_parts[0]
    assert re.search(
        r"PushedFilters: \[[^\n]*(?:In|EqualTo)\(station_id", pre_aggregation_parts[2]
    )


def test_scope_filter_is_pushed_down_to_input_and_loaded_forecasts(
    session, small_fleet, tmp_path
):
    loads.load_forecast(session, small_fleet, tmp_path)
    plan = plan_of(
        Run(session, small_fleet, tmp_path, period_bounds(2024, 3)).forecast("real")
    )
    assert (
        plan.count("GreaterThanOrEqual(local_date,2024-03-01)")
        == plan.count("FileScan")
        > 1
    )
    assert re.search(
        r"PartitionFilters: \[[^\]]*month_start[^\]]*forecast_applied_corrected", plan
    )


def test_hub_workbook_sites_are_not_shuffled_to_one_partition(session, fleet):
    plan = plan_of(ingest_metering_wide(Run(session, fleet).inbox()).rows)
    shuffle_keys = [
        re.findall(r"(\w+)#", keys)
        for keys in re.findall(r"Exchange hashpartitioning\(([^)]*)", plan)
    ]
    assert sorted(shuffle_keys) == [
        ["file_id"],
        ["file_id", "share"],
        ["file_id", "share"],
    ]
    header_plan = re.split(r"Exchange hashpartitioning\(file_id#\w+, \d", plan)[1]
    assert re.search(r"row_no#\w+ \+ 1\) = 1", header_plan)


@pytest.mark.parametrize(
    "reader",
    [
        ingest_meter_files,
        ingest_metering_csv,
        ingest_metering_wide,
        ingest_telemetry,
        ingest_vendor_hourly,
    ],
)
def test_rows_and_findings_come_from_one_scan(session, small_fleet, reader):
    checkpointed_plans = []
    files_df = Run(session, small_fleet).input(
        "vintages" if reader is ingest_vendor_hourly else "landed_files"
    )
    parsed = reader(
        files_df,
        keep=lambda df: checkpointed_plans.append(plan_of(df)) or checkpoint(df),
    )
    assert [
        plan.count("FileScan") for plan in (*checkpointed_plans, *map(plan_of, parsed))
    ] == [1, 0, 0]


@pytest.mark.parametrize(
    ("reader", "tables"),
    [
        (ingest_market_prices, ["landed_files"]),
        (ingest_imbalance_prices, ["landed_files"]),
        (ingest_curtailment, ["landed_files", "sites"]),
        (ingest_curtailment_days, ["landed_files", "sites"]),
        (ingest_tariffs, ["landed_files", "sites"]),
        (ingest_vendor_quarter_hour, ["landed_files", "sites"]),
    ],
)
def test_reader_scans_file_content_once_even_when_rescanning_names(
    session, small_fleet, reader, tables
):
    checkpointed_plans = []
    input_dfs = map(Run(session, small_fleet).input, tables)
    parsed = reader(
        *input_dfs,
        keep=lambda df: checkpointed_plans.append(plan_of(df)) or checkpoint(df)
    )
    content_scan_pattern = re.compile(r"ReadSchema: .*\b(?:body|sheets):")
    assert [
        len(content_scan_pattern.findall(plan))
        for plan in (*checkpointed_plans, *map(plan_of, parsed))
    ] == [1, 0, 0]
