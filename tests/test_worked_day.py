"""Test job outputs against hand-calculated values for one morning of data from two sites.

The first three hours have prices. Imbalance costs in those hours are 1.05, 0.10 and 0.10 UAH per kWh for a surplus,
and 0.10, 1.15 and 0.10 for a shortage. Alder's settled yield is 120, 80 and 105 kWh, against a real forecast of
100 kWh per hour and a raw forecast of 200, 40 and -5 kWh.
"""

from concurrent.futures import ThreadPoolExecutor
from datetime import date
from decimal import Decimal

import pytest
from pytest import approx

from suntally.catalog import JOBS
from suntally.session import checkpoint
from tests import builders as make
from tests.builders import DAY, RAW, decimals, hourly_timestamps, utc
from tests.comparing import values

HOURS = hourly_timestamps(DAY)
NEXT_DAY = date(2024, 3, 16)
YEAR = (date(2024, 1, 1), date(2024, 12, 31))
BASE_LOADS = [
    (date(2024, 2, 1), -1),
    (date(2024, 3, 1), -2),
    (date(2024, 3, 1), -3),
    (date(2024, 3, 10), -9),
]
ALDER = "site_id = 1"

TABLES = {
    "sites": [
        make.site(
            1,
            "Alder",
            legal_entity=7,
            w_code="W1",
            base_loads=[
                {"update_date": day, "loads_kwh": decimals([0, 0, kwh])}
                for day, kwh in BASE_LOADS
            ],
        ),
        make.site(2, "Birch"),
    ],
    "tariffs": [make.tariff(1, 1, *YEAR, 400)],
    "price_months": [
        make.price_month(HOURS[:3], [2000] * 3, [1000, 3000, 2000]),
        make.price_month(hourly_timestamps(date(2024, 4, 1))[:3], [1, 2, 3], [2, 4, 7]),
    ],
    "metering_months": [
        make.metered(
            1, HOURS[:4], v1=[100, 100, 100, 40], v2=[120, 80, 105, 40], v3=[130]
        ),
        make.metered(2, HOURS[1:3], v1=[6, 1]),
    ],
    "forecasts": [
        *make.forecast(1, DAY, [100, 100.9, 100, None, 9]),
        *make.forecast(1, DAY, [200, 40, -5], RAW),
        *make.forecast(2, DAY, [None, None, 11]),
        *make.forecast(2, DAY, [None, None, 2], RAW),
    ],
    "forecast_updates": [
        make.update(1, NEXT_DAY, version, hourly_timestamps(NEXT_DAY)[:4], mwh)
        for version, mwh in [
            (0, [9] * 4),
            (1, [0.0015, 0.02, -0.0019]),
            (2, [None, 0.001]),
            (2, [None, 0.0039]),
        ]
    ],
    "vintages": [
        make.vintage(
            1,
            utc("2024-03-12 05:00"),
            make.supplier_file(dict.fromkeys(HOURS[:3], 777)),
        ),
        make.vintage(
            2,
            utc("2024-03-12 05:00"),
            make.supplier_file(dict(zip(HOURS, [120.5, 81.5, 0]))),
        ),
        make.vintage(
            3,
            utc("2024-03-15 21:00"),
            make.supplier_file(dict(zip(HOURS, [120, 80, 105]))),
            1,
            YEAR[0],
        ),
    ],
    "devices": [
        make.device(1, "Meter out"),
        make.device(2, "Inverter 1"),
        *(
            make.device(device_id, "Inverter", None, station_id=2)
            for device_id in (3, 4, 5, 6)
        ),
    ],
    "telemetry": [
        *(
            make.sample(device, HOURS[hour], kw)
            for device, hour, kw in [(1, 0, 999), (1, 4, 7), (2, 4, 8), (2, 5, 3)]
        ),
        *(
            make.sample(3, HOURS[hour], kw, station_id=2)
            for hour, kw in [(8, 10), (9, 20), (14, 30), (15, 40)]
        ),
        *(
            make.sample(4, HOURS[hour], kw, station_id=2)
            for hour, kw in [(8, 11), (9, 0), (15, 41)]
        ),
        *(
            make.sample(5, HOURS[hour], kw, station_id=2)
            for hour, kw in [(8, 90), (9, 25), (14, 31), (15, 1e-7)]
        ),
    ],
    "meter_points": [
        make.meter_point(1, "11111111", 2, *YEAR)
        | {"is_border": True, "weight_factor": 2.5},
        make.meter_point(2, "11111111", 1, *YEAR)
        | {"is_border": True, "weight_factor": float("nan")},
        make.meter_point(3, "11111111", 3, *YEAR) | {"is_border": True},
        make.meter_point(4, "22222222", 2, *YEAR),
    ],
    "correction_requests": [
        make.request(1, "Alder", "2024-03-15 00:30", "2024-03-15 02:30", factor=0.5025),
        make.request(
            2,
            "Alder",
            "2024-03-15 01:00",
            "2024-03-15 02:00",
            correction_type="cut",
            level_kw=50,
        ),
        make.request(3, "Alder", "2024-03-15 02:00", "2024-03-15 03:00", factor=0.5),
        make.request(
            4,
            "Alder",
            "2024-03-15 00:00",
            "2024-03-15 09:00",
            factor=9.0,
            is_valid=False,
        ),
        make.request(
            5, "Alder", "2024-03-15 00:00", "2024-03-15 09:00", factor=float("nan")
        ),
    ],
    "landed_files": [
        make.landed_file(
            1,
            "curtailment",
            "a.xlsx",
            {"2024_03": [["Date", "Time", "Alder"], ["2024-03-15", "1", "150"]]},
        ),
        make.landed_file(
            2,
            "curtailment_days",
            "b.xlsx",
            {"Days": [["Alder", "Birch"], *[["2024-03-14", str(DAY)]] * 2]},
        ),
        make.landed_file(
            3,
            "portfolios",
            "c.csv",
            "portfolio;member\nall;Alder\nall;south\nsouth;Alder\nall;Birch\n",
        ),
        make.meter_file(
            4,
            DAY,
            [("111111112", 5), ("111111111", 1), ("111111113", 8), ("222222222", 8)],
        ),
        make.meter_file(5, make.SHORT_DAY, [("111111112", 1)]),
    ],
}

TODAYS_JOBS = ["mart_today", "report_intraday_accuracy"]
OTHER_JOBS = """
    produce_forecast settle_curtailed_replay update_schedule_value meter_hourly_energy settle_curtailed settle_hourly
    replay_forecast base_load_lookup overlay_updates extend_forecast mart_metered mart_inverter mart_power_meter
    export_flagged_yield best_scaling_factor revision_impact correction_benefit portfolio_costs price_correlation
    vendor_accuracy_by_lead inverter_outages""".split()


@pytest.fixture(scope="module")
def out_dir(tmp_path_factory):
    return tmp_path_factory.mktemp("worked_out")


@pytest.fixture(scope="module")
def result(spark, tmp_path_factory, out_dir):
    """Yield a function that returns a job's result by name.

    Jobs run concurrently because a single small job leaves most cores idle.
    """
    data_dir = make.write_tables(tmp_path_factory.mktemp("worked"), **TABLES)

    def run_job(job: str):
        return checkpoint(
            JOBS[job](
                spark,
                data_dir,
                out_dir / job,
                **({"as_of": DAY} if job in TODAYS_JOBS else {}),
            )
        )

    with ThreadPoolExecutor(6) as pool:
        futures = {job: pool.submit(run_job, job) for job in OTHER_JOBS + TODAYS_JOBS}
        yield lambda job: futures[job].result()


def collect_sorted(df, *columns: str, by: str = "ts_utc") -> list:
    return [
        row[1] if len(columns) == 1 else row[1:] for row in values(df, by, *columns)
    ]


def test_base_load_uses_latest_entry_as_of_month_start(result):
    assert values(result("base_load_lookup"), "site_id", "base_load_kwh") == [
        (1, -3),
        (2, 0),
    ]
    assert collect_sorted(
        result("replay_forecast").where("schedule = 'restored'"), "forecast_kwh"
    ) == [120.5, 81.5, -3]


def test_only_schedule_using_late_vintage_has_savings(result):
    savings = dict(values(result("update_schedule_value"), "schedule", "saving_uah"))
    assert savings == dict.fromkeys(["2dah", "1dah", "basic", "pro", "restored"], 0) | {
        "last": Decimal("10.8")
    }


def test_overlay_selects_highest_version_then_largest_value(result):
    rows = collect_sorted(result("overlay_updates"), "update_version", "forecast_kwh")
    assert rows == [(1, 1), (2, 3), (1, -1), *[(None, 0)] * 21]


def test_forecast_extends_three_days_and_preserves_gaps(result):
    rows = collect_sorted(
        result("extend_forecast").where(ALDER), "origin", "forecast_kwh"
    )
    assert rows == [("real", kwh) for kwh in (100, 100, 100, 9)] + [
        ("update", kwh) for kwh in (1, 3, -1, *[0] * 69)
    ]


METERED_HOURS = [(120, 100, 20), (80, 100, -20), (105, 100, 5), (40, 0, 0)]


@pytest.mark.parametrize(
    ("job", "morning", "n_later"),
    [
        ("mart_metered", [*METERED_HOURS, (0, 9, 0)], 0),
        ("mart_inverter", [*METERED_HOURS, (8, 9, -1), (3, 0, 0)], 72),
        ("mart_power_meter", [*METERED_HOURS, (7, 9, -2)], 72),
        (
            "mart_today",
            [(999, 100, 899), (0, 100, 0), (0, 100, 0), (40, 0, 0), (7, 9, -2)],
            0,
        ),
    ],
)
def test_mart_error_is_zero_when_yield_or_forecast_is_missing(
    result, job, morning, n_later
):
    rows = collect_sorted(
        result(job).where("site = 'Alder'"),
        "yield_kwh",
        "forecast_kwh",
        "error_kwh",
        "error_type",
    )
    assert rows[: len(morning)] == [
        (*row, "negative" if row[2] < 0 else "positive") for row in morning
    ]
    assert len(rows) == len(morning) + n_later
    assert values(result(job).where("site = 'Birch'"), "datetime_tz", "utc_hour")[
        0
    ] == ("2024-03-15T02:30+0200", 1)


def test_intraday_percentages_round_half_even_and_are_zero_for_missing_inputs(result):
    accuracy_df = result("report_intraday_accuracy").where("site = 'Alder'")
    assert collect_sorted(
        accuracy_df, "yield_kwh", "factor", "real_accuracy", "raw_accuracy"
    ) == [
        (999, 0.5, 999, 500),
        (0, 2.5, 0, 0),
        (0, -20, 0, 0),
        (7, 0, 78, 0),
    ]


def test_flagged_yield_uses_latest_revision_and_utc_date(result):
    assert values(
        result("export_flagged_yield"),
        "site",
        "ts_utc",
        "yield_kwh",
        "yield_version",
        "is_curtailed",
    ) == [
        ("Alder", "2024-03-14 22:30", 130, "v3", 1),
        ("Birch", "2024-03-14 23:30", 6, "v1", 0),
        ("Birch", "2024-03-15 00:30", 1, "v1", 1),
    ]


def test_best_scaling_factor_breaks_cost_ties_by_distance_from_one(result):
    rows = collect_sorted(
        result("best_scaling_factor"),
        "best_factor",
        "best_cost_uah",
        "saving_uah",
        by="site_id",
    )
    assert [list(row) for row in rows] == [
        decimals([0.6, 16.6, 6.4]),
        decimals([0.7, 0, 0.1]),
    ]


def test_each_revision_is_settled_on_its_own_hours(result):
    columns = (
        "revision",
        "n_hours",
        "yield_kwh",
        "cost_net_uah",
        "yield_change_kwh",
        "cost_change_uah",
    )
    assert values(result("revision_impact").where(ALDER), *columns) == [
        (1, 3, 300, 0, None, None),
        (2, 3, 305, 44, 5, 44),
        (3, 1, 130, 31.5, -175, -12.5),
    ]


def test_correction_interval_includes_start_and_excludes_end(result):
    columns = "request_id", "n_hours", "real_cost_uah", "raw_cost_uah", "saving_uah"
    expected = [
        (1, 2, 44, 12, -32),
        (2, 1, 23, 4, -19),
        (3, 1, 0, 11, 11),
        (5, 3, 44, 23, -21),
    ]
    assert values(result("correction_benefit"), *columns) == expected


def test_portfolio_deduplicates_sites_and_site_without_tariff_adds_no_revenue(result):
    columns = (
        "portfolio",
        "n_sites",
        "n_hours",
        "yield_kwh",
        "revenue_uah",
        "cost_net_uah",
        "star_uah",
    )
    expected = [("all", 2, 4, 306, 1220, 45, 40), ("south", 1, 3, 305, 1220, 44, 40)]
    assert values(result("portfolio_costs"), *columns) == expected


def test_price_correlation_is_computed_unless_day_ahead_price_is_constant(result):
    march, april, _ = collect_sorted(
        result("price_correlation"), "correlation", "slope", "intercept", by="period"
    )
    assert march == (None, None, None)
    assert april == approx((5 / (2 * 38 / 3) ** 0.5, 2.5, -2 / 3))


def test_proposed_forecast_applies_latest_valid_correction_per_hour(
    spark, result, out_dir
):
    rows = collect_sorted(
        result("produce_forecast"),
        "site_id",
        "raw_kwh",
        "correction_id",
        "forecast_kwh",
        "change_kwh",
    )
    assert rows == [
        (1, 120, 1, 60, -40),
        (1, 81, 2, 50, -50),
        (1, -9, 3, -4, -104),
        (2, 2, None, 2, -9),
    ]
    stored_df = spark.read.parquet(f"{out_dir}/produce_forecast/tables/forecasts")
    assert set(values(stored_df, "data_type")) == {RAW, "forecast_proposed"}
    assert values(stored_df.where("data_type = 'forecast_proposed'"), "value_kwh") == [
        -4,
        2,
        50,
        60,
    ]
    (export_file,) = out_dir.glob(
        "produce_forecast/exports/proposed_schedule/**/part-*"
    )
    assert export_file.read_text().split() == [
        "((//30817:0315:7:++",
        "(W1_1):4:0:0:4:",
        "(W1_2):110:60:50:0:",
        "==))",
    ]


def test_border_meter_readings_are_weighted_and_reconciled_with_metering(result):
    columns = (
        "n_channels",
        "generation_kwh",
        "consumption_kwh",
        "net_kwh",
        "metered_kwh",
        "gap_kwh",
    )
    rows = collect_sorted(result("meter_hourly_energy"), *columns)
    assert rows[0] == (2, 25, 2, 23, 120, -97) and rows[23] == (
        2,
        25,
        2,
        23,
        None,
        None,
    )
    assert rows[24:] == [(1, 5, 0, 5, None, None)] * 23


def test_vendor_accuracy_deduplicates_vintages_and_excludes_those_issued_after_target_hour(
    result,
):
    rows = values(
        result("vendor_accuracy_by_lead"),
        "lead_hours",
        "n_pairs",
        "forecast_kwh",
        "bias",
        "rmse",
    )
    assert rows == [
        (65, 1, 120.5, -0.5, 0.5),
        (66, 1, 81.5, -1.5, 1.5),
        (67, 1, 0, 105, 105),
    ]


def test_outage_spans_hours_when_entire_station_is_idle(result):
    columns = (
        "device_id",
        "first_ts_utc",
        "last_ts_utc",
        "n_hours",
        "missing_kwh",
        "is_ongoing",
    )
    assert values(result("inverter_outages"), *columns) == [
        (4, "2024-03-15 07:30", "2024-03-15 12:30", 2, 22.5 + 30.5, False),
        (5, "2024-03-15 13:30", "2024-03-15 13:30", 1, 40.5, True),
        (6, "2024-03-15 06:30", "2024-03-15 13:30", 4, 11 + 22.5 + 30.5 + 40.5, True),
    ]
