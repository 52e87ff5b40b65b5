import csv
from datetime import date
from pathlib import Path

import pytest

from suntally.plans import exports, marts, series
from suntally.plans.run import Run
from tests import builders as make
from tests.builders import DAY, hourly_timestamps
from tests.comparing import run_reference_sql, values

FIRST_FULL_EXPORT_PATH = "start_to_end/all_plants/v000001"
OWNER_DAY_PARTITION = "legal_entity=7/local_date=2024-03-15"


def get_single_file(folder: Path) -> Path:
    (file,) = folder.glob("part-*")
    return file


def test_site_filtered_export_does_not_overwrite_full_schedule(spark, tmp_path):
    data_dir = make.write_tables(
        tmp_path / "data",
        sites=[
            make.site(n, f"plant {n}", legal_entity=7, w_code=code)
            for n, code in [(10, "A"), (9, "B"), (8, None)]
        ],
        forecasts=[
            row
            for n in (8, 9, 10)
            for row in make.forecast(n, DAY, [-3.7, None, 12.9, n])
        ],
    )
    exports.export_schedule(spark, data_dir, tmp_path)
    assert (
        exports.export_schedule(spark, data_dir, tmp_path, sites=["plant 9"]).count()
        == 4
    )
    filtered_export_dir = Run(
        spark, data_dir, tmp_path, sites=["plant 9"]
    ).latest_export("schedule")
    assert (
        b"(A_1)"
        not in get_single_file(
            Path(filtered_export_dir) / OWNER_DAY_PARTITION
        ).read_bytes()
    )
    assert get_single_file(
        tmp_path / f"exports/schedule/{FIRST_FULL_EXPORT_PATH}/{OWNER_DAY_PARTITION}"
    ).read_bytes() == (
        b"((//30817:0315:7:++\r\n"
        b"(B_1):3:3:0:0:\r\n(B_2):21:0:12:9:\r\n"
        b"(A_1):3:3:0:0:\r\n(A_2):22:0:12:10:\r\n"
        b"==))\r\n"
    )


def test_writes_one_file_per_site_in_time_order(spark, fleet, tmp_path):
    exports.export_vendor_actuals(spark, fleet, tmp_path)
    expected = (
        run_reference_sql("export_vendor_actuals", fleet)
        .sort_by("date_time")
        .to_pylist()
    )
    site_names = dict(
        values(spark.read.parquet(f"{fleet}/sites.parquet"), "site_id", "site")
    )
    partition_dirs = list(
        (tmp_path / f"exports/vendor_actuals/{FIRST_FULL_EXPORT_PATH}").glob(
            "site_id=*"
        )
    )
    assert len(partition_dirs) == len({row["site"] for row in expected})
    for partition_dir in partition_dirs:
        site_name = site_names[int(partition_dir.name.partition("=")[2])]
        expected_lines = [
            f"{row['date_time']},{row['power_watt']}"
            for row in expected
            if row["site"] == site_name
        ]
        assert get_single_file(partition_dir).read_text().splitlines() == [
            "DateTime,PowerWatt",
            *expected_lines,
        ]


@pytest.mark.parametrize("export", ["site_forecasts", "vendor_actuals"])
def test_next_export_omits_site_whose_data_was_removed(spark, tmp_path, export):
    for site_ids in ([1, 2], [1]):
        data_dir = make.write_tables(
            tmp_path / f"data{len(site_ids)}",
            sites=[make.site(1, "Alder"), make.site(2, "Birch")],
            forecasts=[row for n in site_ids for row in make.forecast(n, DAY, [5])],
            metering_months=[
                make.metered(n, hourly_timestamps(DAY)[:1], v1=[5]) for n in site_ids
            ],
        )
        exported_df = getattr(exports, f"export_{export}")(spark, data_dir, tmp_path)
    assert values(exported_df, "site") == ["Alder"]
    latest_dir = Path(Run(spark, data_dir, tmp_path).latest_export(export))
    assert latest_dir.name == "v000002" and [
        folder.name for folder in latest_dir.glob("site_id=*")
    ] == ["site_id=1"]


def test_export_preserves_files_from_other_date_ranges(spark, small_fleet, tmp_path):
    for day in (DAY, date(2024, 3, 16)):
        exported_df = exports.export_site_forecasts(
            spark, small_fleet, tmp_path, first_date=day, last_date=day
        )
        assert set(values(exported_df, "ts_utc")) == {
            f"{ts:%Y-%m-%d %H:%M}" for ts in hourly_timestamps(day)
        }
    assert len(list((tmp_path / "exports/site_forecasts").iterdir())) == 2


def test_price_history_converts_to_euros_and_writes_in_time_order(spark, tmp_path):
    price_month = make.price_month(
        hourly_timestamps(DAY), [2000] * 24, [1000] * 24, uah_per_eur=40
    )
    data_dir = make.write_tables(tmp_path / "data", price_months=[price_month])
    eur_prices_df = series.price_history(spark, data_dir, tmp_path, in_euros=True)
    assert set(values(eur_prices_df, "dam", "positive_price")) == {(50, 23.75)}
    march_partition = (
        tmp_path
        / f"exports/price_history_eur/{FIRST_FULL_EXPORT_PATH}/month_start=2024-03-01"
    )
    lines = get_single_file(march_partition).read_text().splitlines()
    assert [row["ts_utc"] for row in csv.DictReader(lines)] == [
        str(ts) for ts in hourly_timestamps(DAY)
    ]


def test_mart_csv_export_contains_all_rows(spark, small_fleet, tmp_path):
    mart_df = marts.mart_metered(spark, small_fleet, tmp_path)
    csv_df = spark.read.csv(
        f"{tmp_path}/exports/mart/start_to_end/all_plants/v000001", header=True
    )
    assert csv_df.columns == [*mart_df.columns, "month_start"]
    assert values(csv_df, "site", "datetime_tz") == values(
        mart_df, "site", "datetime_tz"
    )
