import statistics
from datetime import date, timedelta

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from suntally.operators import metering, settlement
from suntally.operators.scenarios import scale_positive
from suntally.plans import studies
from tests import builders as make
from tests.builders import DAY, hourly_timestamps
from tests.comparing import values

# Hand-calculated example: eight hours of (yield, forecast, imbalance price) at a day-ahead price of 2000.
WORKED_HOURS = [
    (120, 100, 1000),
    (80, 100, 3000),
    (105, 100, 1000),
    (-4, -5, 1000),
    (0, 0, 1000),
    (130, 100, 3000),
    (60, 100, 1000),
    (10, 0, 1000),
]


@pytest.fixture(scope="module")
def worked_day(spark, tmp_path_factory) -> str:
    yields, forecasts, imbalance_prices = map(list, zip(*WORKED_HOURS))
    hours = hourly_timestamps(DAY)[:8]
    return make.write_tables(
        tmp_path_factory.mktemp("worked"),
        sites=[make.site(1, "Alder", legal_entity=7)],
        tariffs=[make.tariff(1, 1, date(2024, 1, 1), date(2024, 3, 31), 400)],
        price_months=[make.price_month(hours, [2000] * 8, imbalance_prices)],
        metering_months=[make.metered(1, hours, v1=yields)],
        forecasts=make.forecast(1, DAY, forecasts),
    )


def compute_accuracy_metrics(
    spark, groups: list[list[tuple[int, int]]], **options
) -> list:
    rows = [
        (group_id, make.LONG_DAY, ts, actual, forecast)
        for group_id, pairs in enumerate(groups)
        for ts, (actual, forecast) in zip(hourly_timestamps(make.LONG_DAY), pairs)
    ]
    pairs = spark.createDataFrame(
        rows,
        "id int, local_date date, ts_utc timestamp, yield_kwh long, forecast_kwh long",
    )
    return sorted(
        settlement.accuracy_metrics(
            settlement.forecast_error(pairs, **options), ["id", "local_date"]
        ).collect()
    )


def test_r2_handles_undefined_and_ill_conditioned_cases(spark):
    large_kwh = 10**12
    groups = [
        [(5, 4)],
        [(5, 5), (5, 5)],
        [(5, 5), (5, 6)],
        [(large_kwh, large_kwh + 1), (large_kwh + 2, large_kwh + 2)],
    ]
    assert [metrics.r2 for metrics in compute_accuracy_metrics(spark, groups)] == [
        None,
        1,
        0,
        0.5,
    ]


def test_tolerance_is_configurable(spark):
    assert (
        compute_accuracy_metrics(spark, [[(110, 100), (111, 100)]], tolerance_pct=10)[
            0
        ].in_band_hours
        == 1
    )


energies = st.integers(-50, 5000)


@settings(max_examples=4, deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.tuples(energies, energies), min_size=1, max_size=25),
        min_size=10,
        max_size=30,
    )
)
def test_daily_metrics_match_python_reference(spark, groups):
    groups = [*groups, [(hour, 0) for hour in range(25)]]
    for pairs, metrics in zip(
        groups, compute_accuracy_metrics(spark, groups), strict=True
    ):
        errors = [actual - forecast for actual, forecast in pairs]
        assert metrics.median_ae == statistics.median(map(abs, errors))
        assert metrics.abs_error_kwh == sum(map(abs, errors))
        assert metrics.excess_kwh + metrics.shortage_kwh == sum(errors)


def test_scale_positive_rounds_half_even_and_leaves_consumption_unchanged(spark):
    raw_df = spark.createDataFrame([(5,), (15,), (-10,)], "raw long")
    assert values(
        raw_df.withColumn("half", scale_positive(F.col("raw"), 5)), "half"
    ) == [-10, 2, 8]


def test_revision_is_selected_per_site_month(spark):
    hours = hourly_timestamps(DAY)[:2]
    months_df = make.table(
        spark,
        "metering_months",
        [
            make.metered(1, hours, v1=[1, 1], v2=[None, 2], v3=[3, 3]),
            make.metered(2, hours, v1=[1, 1], v2=[None, None]),
            make.metered(3, hours, v3=[3, 3]),
        ],
    )
    assert values(metering.scan_metered(months_df), "site_id", "yield_kwh") == [
        (1, 2),
        (2, 1),
        (2, 1),
    ]
    assert values(metering.scan_metered(months_df, [3, 2, 1]), "revision") == [
        1,
        1,
        3,
        3,
        3,
        3,
    ]


def test_naive_forecast_lags_by_rows_across_partial_and_missing_months(spark):
    hours_by_month = [
        hourly_timestamps(*make.days(date(2023, 10, 1), 2)),
        hourly_timestamps(date(2023, 11, 5))[:3],
        hourly_timestamps(DAY, DAY + timedelta(days=1)),
    ]
    counter = iter(range(1000))
    months = [
        make.metered(1, hours, v1=[next(counter) for _ in hours])
        for hours in hours_by_month
    ]
    naive_df = metering.scenario_naive(make.table(spark, "metering_months", months))
    assert values(naive_df, "yield_kwh", "naive_kwh") == [
        (n, n - 48 if n >= 48 else None) for n in range(99)
    ]


def test_opposite_errors_net_out_within_legal_entity(spark, tmp_path):
    hours = hourly_timestamps(DAY)[:1]
    data_dir = make.write_tables(
        tmp_path,
        sites=[
            make.site(1, "Alder", legal_entity=7),
            make.site(2, "Birch", legal_entity=7),
        ],
        price_months=[make.price_month(hours, [2000], [1000])],
        metering_months=[
            make.metered(1, hours, v1=[120]),
            make.metered(2, hours, v1=[80]),
        ],
        forecasts=make.forecast(1, DAY, [100]) + make.forecast(2, DAY, [100]),
    )
    benefit_df = studies.netting_benefit(spark, data_dir)
    assert values(
        benefit_df, "n_sites", "separate_cost_uah", "netted_cost_uah", "saving_uah"
    ) == [(2, 23, 0, 23)]
