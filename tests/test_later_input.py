"""Test that late-arriving input rows are visible to the next job after a load has written to the same table."""

from datetime import date

from suntally.plans import audits, loads, replays, series, studies
from suntally.warehouse import Warehouse
from tests import builders as make
from tests.builders import DAY, RAW, hourly_timestamps, utc
from tests.comparing import assert_same_rows, run_reference_sql, values

NEXT_DAY = date(2024, 3, 16)
MARCH = date(2024, 3, 1)
APRIL = date(2024, 4, 1)
ALDER = make.site(1, "Alder", zv_code="Z1")


def test_forecasts_include_late_hours_and_latest_write_per_hour(spark, tmp_path):
    vintage = make.vintage(
        1,
        utc("2024-03-12"),
        make.supplier_file(dict.fromkeys(hourly_timestamps(DAY)[:3], 50)),
    )
    data_dir = make.write_tables(
        tmp_path / "data", vintages=[vintage], forecasts=make.forecast(1, DAY, [1], RAW)
    )
    replays.backfill_raw_forecast(spark, data_dir, tmp_path)
    make.append_input_file(
        data_dir,
        "forecasts",
        make.forecast(1, NEXT_DAY, [7]) + make.forecast(1, DAY, [0, 0, 3], RAW)[2:],
    )
    stored_df = series.forecast_scenarios(spark, data_dir, tmp_path).where(
        "scenario <> 'zero'"
    )
    actual = [
        row[1:] for row in values(stored_df, "ts_utc", "scenario", "forecast_kwh")
    ]
    assert actual == [("raw", 50), ("raw", 50), ("raw", 3), ("real", 7)]
    assert spark.read.parquet(f"{tmp_path}/tables/forecasts").count() == 3


def test_late_registered_meter_point_supersedes_placeholder(spark, tmp_path):
    data_dir = make.write_tables(
        tmp_path / "data", landed_files=[make.meter_file(1, DAY, [("123456781", 5)])]
    )
    (placeholder_id,) = values(
        loads.load_meter_facts(spark, data_dir, tmp_path), "metering_point_id"
    )
    make.append_input_file(
        data_dir,
        "meter_points",
        [make.meter_point(1, "12345678", 1, MARCH, APRIL, site_id=3)],
    )
    make.append_input_file(
        data_dir, "landed_files", [make.meter_file(2, NEXT_DAY, [("123456781", 6)])]
    )
    facts = values(
        loads.load_meter_facts(spark, data_dir, tmp_path),
        "date_id",
        "site_id",
        "metering_point_id",
    )
    assert (
        facts == [(20240315, 100000, placeholder_id), (20240316, 3, 1)]
        and placeholder_id != 1
    )


def test_late_tariff_keeps_its_id_and_overrides_loaded_tariff(spark, tmp_path):
    quarter = date(2024, 1, 1), date(2024, 3, 31)
    workbook = make.landed_file(
        1,
        "tariffs",
        "green_tariff_1_2024.xlsx",
        {"Sheet1": [["Plant"], ["Alder", "200"]]},
    )
    data_dir = make.write_tables(
        tmp_path / "data",
        sites=[ALDER],
        tariffs=[make.tariff(1, 1, *quarter, 100)],
        metering_months=[make.metered(1, hourly_timestamps(DAY)[:1], v1=[1])],
        landed_files=[workbook],
    )
    loads.load_tariffs(spark, data_dir, tmp_path)
    assert values(
        series.tariff_lookup(spark, data_dir, tmp_path), "tariff_id", "tariff_uah"
    ) == [(2, 2)]
    make.append_input_file(data_dir, "tariffs", [make.tariff(2, 1, *quarter, 300)])
    assert values(
        series.tariff_lookup(spark, data_dir, tmp_path), "tariff_id", "tariff_uah"
    ) == [(2, 3)]
    tariffs_df = loads.load_tariffs(spark, data_dir, tmp_path)
    assert values(tariffs_df, "tariff_id", "tariff_kop") == [
        (1, 100),
        (2, 300),
        (3, 200),
    ]


def test_metering_merges_late_months_and_revisions_with_loaded_revision(
    spark, tmp_path
):
    hub_file = make.hub_file(1, 2, [DAY], [["Z1 IN", "50"], ["Z1 OUT"]])
    data_dir = make.write_tables(
        tmp_path / "data", sites=[ALDER], landed_files=[hub_file]
    )
    loads.load_metering_hub(spark, data_dir, tmp_path)
    make.append_input_file(
        data_dir,
        "metering_months",
        [
            make.metered(n, hourly_timestamps(DAY)[:1], v1=[10 * n], v2=[11 * n])
            for n in (1, 2)
        ],
    )
    hourly_df = loads.load_metering_hub(spark, data_dir, tmp_path).where(
        "total_kwh <> 0"
    )
    assert values(hourly_df, "site_id", "revision", "total_kwh") == [
        (1, 1, 10),
        (1, 2, 50),
        (2, 1, 20),
        (2, 2, 22),
    ]


def test_price_history_merges_late_months_with_loaded_month(spark, tmp_path):
    files = [
        make.market_file(1, APRIL, [["20"] * 24]),
        make.imbalance_file(2, APRIL, {APRIL: ["20"] * 24}),
    ]
    data_dir = make.write_tables(tmp_path / "data", landed_files=files)
    loads.load_market_prices(spark, data_dir, tmp_path)
    make.append_input_file(
        data_dir,
        "price_months",
        [make.price_month(hourly_timestamps(DAY)[:1], [10], [10])],
    )
    assert values(series.price_history(spark, data_dir, tmp_path), "dam") == [
        10,
        *[20] * 24,
    ]


def test_stale_input_row_does_not_overwrite_loaded_row(spark, tmp_path):
    data_dir = make.write_tables(tmp_path / "data")
    hourly_df = spark.createDataFrame(
        [(1, ts, 50) for ts in hourly_timestamps(DAY)[:2]],
        ["site_id", "ts_utc", "forecast_kwh"],
    )
    loads.load_forecast(spark, data_dir, tmp_path, hours=hourly_df)
    stale, fresh = (
        make.forecast(1, DAY, [None, 2], updated_utc=utc(day))
        for day in ("2020-01-01", "2025-01-01")
    )
    make.append_input_file(data_dir, "forecasts", [stale[0], fresh[1]])
    assert values(
        Warehouse(spark, data_dir, tmp_path).table("forecasts"), "hour_no", "value_kwh"
    ) == [(1, 50), (2, 2)]


def test_loaded_price_month_is_replaced_only_by_completed_month(spark, tmp_path):
    files = [
        file
        for file_id, month in ((1, MARCH), (3, APRIL))
        for file in (
            make.market_file(file_id, month, [["20"] * 24]),
            make.imbalance_file(file_id + 1, month, {month: ["20"] * 24}),
        )
    ]
    data_dir = make.write_tables(tmp_path / "data", landed_files=files)
    loads.load_market_prices(spark, data_dir, tmp_path)
    late_rows = [
        make.price_month(
            hourly_timestamps(month)[:1], [10], [10], completed=month == MARCH
        )
        for month in (MARCH, APRIL)
    ]
    make.append_input_file(data_dir, "price_months", late_rows)
    prices_df = loads.load_market_prices(spark, data_dir, tmp_path)
    assert values(prices_df, "month_start", "dam") == [(MARCH, 10), *[(APRIL, 20)] * 24]
    assert_same_rows(prices_df, run_reference_sql("load_market_prices", data_dir))


def test_list_corrections_reflects_late_requests_and_withdrawals(spark, tmp_path):
    def build_requests(*valid_flags: bool) -> list[dict]:
        time_range = "2024-04-05 08:00", "2024-04-05 12:00"
        return [
            make.request(n, "Alder", *time_range, factor=float(n), is_valid=flag)
            for n, flag in enumerate(valid_flags, 1)
        ]

    before_dir = make.write_tables(
        tmp_path / "before",
        sites=[ALDER],
        correction_requests=build_requests(True, True),
    )
    loads.record_corrections(spark, before_dir, tmp_path)
    after_dir = make.write_tables(
        tmp_path / "after",
        sites=[ALDER],
        correction_requests=build_requests(False, True, True),
    )
    assert values(
        studies.list_corrections(spark, after_dir, tmp_path), "correction_id", "factor"
    ) == [(2, 2), (3, 3)]


def test_border_energy_includes_meter_point_registered_after_its_readings(
    spark, tmp_path
):
    readings = make.meter_file(1, DAY, [("123456782", 5)])
    data_dir = make.write_tables(
        tmp_path / "data", sites=[ALDER], landed_files=[readings]
    )
    assert audits.meter_hourly_energy(spark, data_dir, tmp_path).isEmpty()
    make.append_input_file(
        data_dir,
        "meter_points",
        [make.meter_point(1, "12345678", 2, MARCH, APRIL) | {"is_border": True}],
    )
    hourly_df = audits.meter_hourly_energy(spark, data_dir, tmp_path, sites=["Alder"])
    assert values(hourly_df, "site_id", "net_kwh") == [(1, 10)] * 24
