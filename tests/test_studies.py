"""Tests for results with no exact reference SQL: approximate quantiles, model predictions and dynamic pivots."""

import math
import statistics
from collections import defaultdict
from datetime import date
from decimal import Decimal

import pytest

from suntally.plans import reports, studies
from suntally.plans.run import Run
from suntally.sinks.matrices import read_matrices
from tests import builders as make
from tests.builders import DAY, LONG_DAY, RAW, hourly_timestamps
from tests.comparing import run_reference_sql, values


def test_quantile_rank_error_is_within_half_percent(spark, fleet):
    region_by_site = dict(
        values(spark.read.parquet(f"{fleet}/sites.parquet"), "site_id", "region")
    )
    pairs = run_reference_sql("forecast_scenarios", fleet).join(
        run_reference_sql("steps/yields", fleet),
        ["site_id", "ts_utc"],
        join_type="inner",
    )
    errors_by_group = defaultdict(list)
    for pair in pairs.to_pylist():
        group_key = (
            region_by_site[pair["site_id"]] or "unknown",
            pair["month_start"],
            pair["scenario"],
        )
        errors_by_group[group_key].append(abs(pair["yield_kwh"] - pair["forecast_kwh"]))

    quantile_rows = studies.error_quantiles(spark, fleet).collect()
    assert sorted(row[:3] for row in quantile_rows) == sorted(errors_by_group)
    for row in quantile_rows:
        sorted_errors = sorted(errors_by_group[row[:3]])
        n = len(sorted_errors)
        assert (row.n_hours, row.max_error_kwh) == (n, sorted_errors[-1])
        for q, value in [(0.5, row.p50_kwh), (0.9, row.p90_kwh), (0.99, row.p99_kwh)]:
            min_rank = max(math.floor((q - 0.005) * n), 1)
            max_rank = min(math.ceil((q + 0.005) * n) + 1, n)
            assert sorted_errors[min_rank - 1] <= value <= sorted_errors[max_rank - 1]


def test_correction_model_outperforms_raw_forecast_on_holdout(spark, fleet, tmp_path):
    predictions_df = studies.learn_forecast_correction(spark, fleet, tmp_path)
    errors_by_site = defaultdict(lambda: [0, 0])
    for site_id, raw, actual, predicted in values(
        predictions_df, "site_id", "raw_kwh", "yield_kwh", "predicted_kwh"
    ):
        errors_by_site[site_id][0] += abs(actual - predicted)
        errors_by_site[site_id][1] += abs(actual - raw)
    error_ratios = {
        site_id: model / raw for site_id, (model, raw) in errors_by_site.items()
    }
    assert len(error_ratios) >= 10 and statistics.median(error_ratios.values()) <= 0.9
    scores_df = spark.read.parquet(
        f"{tmp_path}/results/learn_forecast_correction/scores"
    )
    assert dict(values(scores_df, "site_id", "error_ratio")) == pytest.approx(
        error_ratios
    )


def test_model_ignores_outages_and_holdout_yield_and_handles_unseen_sites(
    spark, tmp_path
):
    last_training_day = date(2024, 3, 24)
    holdout_day = date(2024, 3, 25)

    def train_and_predict(holdout_yield: int) -> list:
        hours = (
            hourly_timestamps(last_training_day) + hourly_timestamps(holdout_day)[:1]
        )
        data_dir = make.write_tables(
            tmp_path / str(holdout_yield),
            metering_months=[
                make.metered(1, hours, v1=[*[0] * 6, *[80] * 18, holdout_yield]),
                make.metered(2, hours[-1:], v1=[holdout_yield]),
            ],
            forecasts=[
                *make.forecast(1, last_training_day, [100] * 24, RAW),
                *(
                    row
                    for site_id in (1, 2)
                    for row in make.forecast(site_id, holdout_day, [100], RAW)
                ),
            ],
        )
        return values(
            studies.learn_forecast_correction(spark, data_dir), "predicted_kwh"
        )

    assert (
        train_and_predict(holdout_yield=5)
        == train_and_predict(holdout_yield=5000)
        == pytest.approx([84, 100])
    )


def test_model_fits_site_yielding_ten_times_its_forecast(spark, tmp_path):
    days = make.days(date(2024, 3, 18), 8)
    data_dir = make.write_tables(
        tmp_path,
        metering_months=[make.metered(1, hourly_timestamps(*days), v1=[1000] * 192)],
        forecasts=[
            row for day in days for row in make.forecast(1, day, [100] * 24, RAW)
        ],
    )
    (predicted,) = set(
        values(studies.learn_forecast_correction(spark, data_dir), "predicted_kwh")
    )
    assert predicted == pytest.approx(100 + 900 * 168 / (168 + 6))


def collect_matrix_cells(matrices_df, value_columns: list[str]) -> dict:
    return {
        (row["measure"], site, row["ts_utc"]): row[column]
        for row in matrices_df.toArrow().to_pylist()
        for site, column in zip(row["plants"], value_columns)
        if row[column] is not None
    }


SELECTED_PLANTS = [' Elm, "old"', "Fir.1", "Явір"]


@pytest.fixture(scope="module")
def four_plants(spark, tmp_path_factory) -> str:
    """Write one hour for four sites, each forecast at 100 raw and 80 real. Site 0 is metered; site 1 has a power meter."""
    hour = hourly_timestamps(DAY)[0]
    return make.write_tables(
        tmp_path_factory.mktemp("plants"),
        sites=[
            make.site(n, name, w_code=f"W{n}")
            for n, name in enumerate([*SELECTED_PLANTS, "Oak"])
        ],
        forecasts=[
            row
            for n in range(4)
            for row in make.forecast(n, DAY, [80]) + make.forecast(n, DAY, [100], RAW)
        ],
        metering_months=[make.metered(0, [hour], v1=[50])],
        devices=[make.device(1, "Meter out", "W1"), make.device(2, "Meter out", "W0")],
        telemetry=[make.sample(1, hour, 30.0), make.sample(2, hour, 999.0)],
    )


def test_pivot_uses_selected_sites_as_column_names(spark, four_plants, tmp_path):
    matrices_df = reports.pivot_time_by_site(
        spark, four_plants, tmp_path, sites=SELECTED_PLANTS
    )
    assert matrices_df.columns == [
        "measure",
        "page_no",
        "ts_utc",
        "local_label",
        *SELECTED_PLANTS,
        "plants",
    ]
    ratios_by_measure = {
        "factor": ["0.8", "0.8", "0.8"],
        "real_ratio": ["0.62", "0.38"],
        "raw_ratio": ["0.5", "0.3"],
    }
    expected = [
        (measure, site, Decimal(ratio))
        for measure, ratios in ratios_by_measure.items()
        for site, ratio in zip(SELECTED_PLANTS, ratios)
    ]
    assert collect_matrix_cells(matrices_df, SELECTED_PLANTS) == {
        (measure, site, hourly_timestamps(DAY)[0]): ratio
        for measure, site, ratio in expected
    }
    exported_df = read_matrices(
        spark,
        Run(spark, four_plants, tmp_path, sites=SELECTED_PLANTS).latest_export(
            "time_by_site"
        ),
    )
    assert values(exported_df, "matrix", "site", "cell_value") == sorted(expected)


def test_pivot_names_column_for_site_selected_by_string_or_dataframe(
    spark, four_plants
):
    for site_filter in ("Oak", spark.range(3, 4).toDF("site_id")):
        assert reports.pivot_time_by_site(
            spark, four_plants, sites=site_filter
        ).columns[4:-1] == ["Oak"]


def write_wide_fleet(data_dir, n_sites: int) -> str:
    """Write input tables where site n has a real-to-raw forecast factor of n / 10."""
    forecasts = [
        row
        for n in range(n_sites)
        for row in make.forecast(n, DAY, [n]) + make.forecast(n, DAY, [10], RAW)
    ]
    return make.write_tables(
        data_dir,
        sites=[make.site(n, f"plant {n}") for n in range(n_sites)],
        forecasts=forecasts,
    )


def test_paginated_pivot_includes_all_sites(spark, tmp_path):
    matrices_df = reports.pivot_time_by_site(spark, write_wide_fleet(tmp_path, 60))
    assert values(matrices_df, "page_no") == [1, 2, 3]
    expected = {
        ("factor", f"plant {n}", hourly_timestamps(DAY)[0]): Decimal(n) / 10
        for n in range(60)
    }
    assert collect_matrix_cells(matrices_df, matrices_df.columns[4:-1]) == expected


def test_matrix_export_spans_multiple_files_and_rerun_removes_stale_cells(
    spark, tmp_path
):
    for n_sites, n_files in [(230, 3), (2, 1), (0, 1)]:
        data_dir = write_wide_fleet(tmp_path / str(n_sites), n_sites)
        cells_df = reports.export_operator_matrices(
            spark, data_dir, tmp_path, as_of=DAY
        )
        expected = [(n + 1, f"plant {n}", Decimal(n) / 10) for n in range(n_sites)]
        assert values(cells_df, "col_no", "site", "cell_value") == expected
        assert (
            len(
                list(
                    tmp_path.glob("exports/operator_matrices/*/*/matrix=factor/part-*")
                )
            )
            == n_files
        )


def test_matrix_export_writes_repeated_dst_hour_twice_and_null_as_blank(
    spark, tmp_path
):
    forecasts = make.forecast(1, LONG_DAY, [*[None] * 3, 0, 5]) + make.forecast(
        1, LONG_DAY, [*[None] * 3, 4], RAW
    )
    data_dir = make.write_tables(
        tmp_path / "data", sites=[make.site(1, "Alder")], forecasts=forecasts
    )
    reports.export_operator_matrices(
        spark, data_dir, tmp_path, as_of=LONG_DAY, look_back_days=0
    )
    (file,) = tmp_path.glob(
        "exports/operator_matrices/2023-10-29/all_plants/matrix=factor/part-*"
    )
    assert (
        file.read_text()
        == 'page,row,local time,"Alder"\n1,1,2023-10-29 03:30,0.00\n1,2,2023-10-29 03:30,\n'
    )
