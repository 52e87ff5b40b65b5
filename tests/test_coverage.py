"""Tests for the stored intervals of consecutive forecast hours and the spans the marts derive from them."""

import os
from datetime import date
from pathlib import Path

import pyarrow.compute as pc
import pyarrow.parquet as pq

from suntally.plans import loads, marts
from suntally.plans.coverage import get_real_forecast_spans
from suntally.plans.run import Run
from suntally.scope import period_bounds
from suntally.streaming.forecasts import stream_forecast_coverage
from tests import builders as make
from tests.builders import DAY, LONG_DAY, hourly_timestamps, utc
from tests.comparing import assert_same_rows, run_reference_sql, values

JANUARY_DAY = date(2024, 1, 10)


def corrupt_row_data(path: Path) -> None:
    """Corrupt a Parquet file so that any row scan fails, preserving its footer, size and timestamps."""
    file_stat = path.stat()
    content = path.read_bytes()
    footer_offset = len(content) - 8 - pq.read_metadata(path).serialized_size
    path.write_bytes(
        content[:4] + b"\xff" * (footer_offset - 4) + content[footer_offset:]
    )
    os.utime(path, ns=(file_stat.st_atime_ns, file_stat.st_mtime_ns))


def collect_march_spans(spark, data_dir: str, out_dir) -> list[tuple]:
    return values(
        get_real_forecast_spans(Run(spark, data_dir, out_dir, period_bounds(2024, 3))),
        "site_id",
        "first_ts_utc",
        "last_ts_utc",
    )


def test_late_hour_merges_intervals_across_dst_change_without_rescanning_old_rows(
    spark, tmp_path
):
    hourly_rows = make.forecast(1, LONG_DAY, [0] * 25) + make.forecast(
        1, date(2023, 10, 30), [1, None, 1]
    )
    other_type_rows = [
        make.forecast(1, DAY, [1], data_type)[0] for data_type in ("", "x", "X", "x ")
    ]
    data_dir = make.write_tables(
        tmp_path / "data", forecasts=hourly_rows[:3] + hourly_rows[4:] + other_type_rows
    )

    def collect_intervals() -> list[tuple]:
        coverage_df = stream_forecast_coverage(spark, data_dir, tmp_path)
        return [
            (row[0], *row[2:])
            for row in values(
                coverage_df, "data_type", "first_ts_utc", "n_hours", "gap_hours"
            )
        ]

    assert collect_intervals()[2:5] == [
        (make.REAL, 3, 1),
        (make.REAL, 22, 1),
        (make.REAL, 1, None),
    ]
    corrupt_row_data(Path(data_dir, "forecasts.parquet/part-1.parquet"))
    make.append_input_file(data_dir, "forecasts", hourly_rows[3:4])
    single_hour = {
        data_type: (data_type, 1, None) for data_type in ("", "X", make.REAL, "x", "x ")
    }
    assert collect_intervals() == [
        single_hour[""],
        single_hour["X"],
        (make.REAL, 26, 1),
        single_hour[make.REAL],
        single_hour["x"],
        single_hour["x "],
    ]
    assert collect_march_spans(spark, data_dir, tmp_path) == [
        (1, "2023-10-28 21:30", "2023-10-30 00:30")
    ]


def test_second_month_refresh_skips_old_files_and_includes_late_data(spark, tmp_path):
    tables = {
        "sites": [make.site(1, "Alder"), make.site(2, "Birch")],
        "metering_months": [
            make.metered(site_id, hourly_timestamps(DAY)[:2], v1=[3, 4])
            for site_id in (1, 2)
        ],
    }
    old_rows = make.forecast(1, JANUARY_DAY, [1])
    late_rows = make.forecast(2, JANUARY_DAY, [1]) + make.forecast(1, DAY, [9])
    data_dir = make.write_tables(tmp_path / "data", **tables, forecasts=old_rows)
    assert (
        values(
            marts.mart_metered(spark, data_dir, tmp_path, year=2024, month=3), "site"
        )
        == ["Alder"] * 2
    )

    corrupt_row_data(Path(data_dir, "forecasts.parquet/part-1.parquet"))
    make.append_input_file(data_dir, "forecasts", late_rows)
    expected = run_reference_sql(
        "mart_metered",
        make.write_tables(tmp_path / "whole", **tables, forecasts=old_rows + late_rows),
    )
    mart_df = marts.mart_metered(spark, data_dir, tmp_path, year=2024, month=3)
    assert_same_rows(mart_df, expected.filter(pc.field("utc_date") > date(2024, 2, 1)))


def test_coverage_is_rebuilt_when_input_file_is_replaced(spark, tmp_path):
    data_dir = make.write_tables(
        tmp_path / "data", forecasts=make.forecast(1, JANUARY_DAY, [1])
    )
    assert collect_march_spans(spark, data_dir, tmp_path) == [
        (1, "2024-01-09 22:30", "2024-01-09 22:30")
    ]
    replacement = make.arrow_table("forecasts", make.forecast(2, DAY, [1, 1]))
    pq.write_table(replacement, f"{data_dir}/forecasts.parquet/part-1.parquet")
    assert collect_march_spans(spark, data_dir, tmp_path) == [
        (2, "2024-03-14 22:30", "2024-03-14 23:30")
    ]


def test_forecast_loads_extend_and_shrink_spans(spark, tmp_path):
    input_rows = (
        make.forecast(1, JANUARY_DAY, [1, 1])
        + make.forecast(2, JANUARY_DAY, [1, 1])
        + make.forecast(3, DAY, [1])
    )
    data_dir = make.write_tables(tmp_path / "data", forecasts=input_rows)
    changes = [
        (1, hourly_timestamps(DAY)[0], 5),
        (2, hourly_timestamps(JANUARY_DAY)[0], None),
        (3, hourly_timestamps(DAY)[0], None),
    ]
    changes.append((4, hourly_timestamps(JANUARY_DAY)[0], 5))
    changes_df = spark.createDataFrame(
        changes, "site_id long, ts_utc timestamp, forecast_kwh long"
    )
    loads.load_forecast(spark, data_dir, tmp_path, hours=changes_df)
    make.append_input_file(
        data_dir,
        "forecasts",
        make.forecast(4, JANUARY_DAY, [None], updated_utc=utc("2025-01-01")),
    )
    assert collect_march_spans(spark, data_dir, tmp_path) == [
        (1, "2024-01-09 22:30", "2024-03-14 22:30"),
        (2, "2024-01-09 23:30", "2024-01-09 23:30"),
    ]
