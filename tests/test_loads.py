"""Test that loads produce the same tables when interrupted, rerun, or run incrementally."""

import json
from contextlib import contextmanager
from datetime import date

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from suntally.operators.prices import pack_price_deliveries
from suntally.plans import loads, replays, series
from suntally.session import concurrently
from suntally.sources.price_sheets import ingest_prices
from suntally.warehouse import Warehouse
from tests import builders as make
from tests.builders import DAY, hourly_timestamps, utc
from tests.comparing import (
    assert_same_rows,
    run_reference_sql,
    values,
    mask_placeholder_ids,
)

STATEMENTS = {
    loads.load_market_prices: "load_market_prices",
    loads.load_metering_csv: "load_metering_csv",
    loads.load_metering_hub: "load_metering_hub",
    loads.load_meter_facts: "steps/meter_facts",
}


@contextmanager
def stopping_before_files_are_archived():
    def interrupt(*_):
        raise InterruptedError

    with pytest.MonkeyPatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Warehouse, "archive", interrupt)
        yield


def test_interrupted_out_of_order_incremental_loads_match_full_load(
    spark, messy_tables, messy_fleet, tmp_path
):
    files = messy_tables["landed_files"]
    data_dir = make.write_tables(
        tmp_path / "data", **messy_tables | {"landed_files": files[::2]}
    )

    def load_all() -> list[DataFrame]:
        return concurrently(
            spark,
            *(
                lambda load=load: load(spark, data_dir, tmp_path / load.__name__)
                for load in STATEMENTS
            ),
        )

    with stopping_before_files_are_archived():
        load_all()
    load_all()
    make.append_input_file(data_dir, "landed_files", files[1::2])
    for stored_df, query_name in zip(load_all(), STATEMENTS.values()):
        assert_same_rows(
            mask_placeholder_ids(stored_df, data_dir),
            run_reference_sql(query_name, messy_fleet),
        )


def test_month_end_close_resumes_without_loading_files_twice(
    spark, small_fleet, tmp_path
):
    with stopping_before_files_are_archived():
        loads.month_end_close(spark, small_fleet, tmp_path)
    assert_same_rows(
        loads.month_end_close(spark, small_fleet, tmp_path),
        run_reference_sql("month_end_close", small_fleet),
    )

    stored_files = set(tmp_path.glob("tables/**/*.parquet"))
    assert_same_rows(
        loads.load_tariffs(spark, small_fleet, tmp_path),
        run_reference_sql("load_tariffs", small_fleet),
    )
    assert set(tmp_path.glob("tables/**/*.parquet")) == stored_files

    warehouse = Warehouse(spark, small_fleet, tmp_path)
    hub_files_df = warehouse.input("landed_files").where(
        F.col("folder").startswith("metering_hub")
    )
    assert values(warehouse.archived("metering_hub"), "file_id") == values(
        hub_files_df, "file_id"
    )


def test_rejects_prices_for_completed_month(spark, tmp_path):
    april = date(2024, 4, 1)
    last_day = date(2024, 4, 30)
    files = [
        make.market_file(1, april, [["10"] * 24] * 30),
        make.imbalance_file(2, april, {april: ["1"] * 24}),
        make.imbalance_file(3, april, {last_day: ["2"] * 24}),
        make.imbalance_file(4, april, {last_day: ["3"] * 24}),
    ]
    data_dir = make.write_tables(tmp_path / "data", landed_files=files)
    assert (
        values(loads.load_market_prices(spark, data_dir, tmp_path), "imsp", "completed")
        == [(2, True)] * 24
    )
    findings_df = Warehouse(spark, data_dir, tmp_path).findings("load_market_prices")
    assert values(findings_df, "subject_id", "problem") == [
        (4, "refused: the month is completed")
    ]


def test_duplicate_price_timestamp_fails_load(spark):
    prices_df = ingest_prices(
        make.table(
            spark, "landed_files", [make.market_file(1, date(2024, 4, 1), [["10"]])]
        )
    ).rows
    with pytest.raises(Exception, match="A stamp repeats in price file 1"):
        pack_price_deliveries(prices_df.unionByName(prices_df)).collect()


def test_placeholder_registration_assigns_new_unique_ids_and_is_idempotent(
    spark, messy_tables, messy_fleet, tmp_path
):
    added_df = loads.register_meter_points(spark, messy_fleet, tmp_path)
    assert_same_rows(
        added_df.drop("point_id"),
        run_reference_sql("steps/placeholder_points", messy_fleet),
    )
    old_ids = sorted(point["point_id"] for point in messy_tables["meter_points"])
    new_ids = values(added_df, "point_id")
    assert len(set(new_ids)) == len(new_ids) and new_ids[0] > old_ids[-1]

    assert loads.register_meter_points(spark, messy_fleet, tmp_path).count() == 0
    assert (
        values(
            Warehouse(spark, messy_fleet, tmp_path).table("meter_points"), "point_id"
        )
        == old_ids + new_ids
    )


def test_meter_facts_match_reference_sql_on_realistic_fleet(spark, fleet):
    assert_same_rows(
        mask_placeholder_ids(loads.load_meter_facts(spark, fleet), fleet),
        run_reference_sql("steps/meter_facts", fleet),
    )


def test_corrections_are_appended_once_and_can_be_withdrawn(spark, tmp_path):
    first = make.request(5, "Alder", "2024-01-01 10:00", "2024-01-03 12:00")
    second = make.request(2, "Alder", "2024-03-31 03:30", "2024-03-31 05:00")
    unknown_site_request = make.request(9, "Ash", None, None)
    for step, requests in enumerate(
        [[first], [first | {"is_valid": False}, second, unknown_site_request]]
    ):
        data_dir = make.write_tables(
            tmp_path / f"data{step}",
            sites=[make.site(1, "Alder")],
            correction_requests=requests,
        )
        stored_df = loads.record_corrections(spark, data_dir, tmp_path)
    assert values(stored_df, "correction_id", "from_utc", "to_utc", "is_valid") == [
        (1, "2024-01-01 08:00", "2024-01-01 16:00", False),
        (2, "2024-01-02 04:00", "2024-01-02 16:00", False),
        (3, "2024-01-03 04:00", "2024-01-03 10:00", False),
        (4, "2024-03-31 01:30", "2024-03-31 02:00", True),
    ]
    assert values(
        Warehouse(spark, data_dir, tmp_path).findings("record_corrections"),
        "subject_id",
    ) == [9]


def test_month_end_close_is_independent_of_csv_and_hub_file_arrival_order(
    spark, tmp_path
):
    csv_file = make.metering_csv(1, "Alder", [(DAY, "10;f;f;0;f;f")] * 24)
    hub_file = make.hub_file(2, 2, [DAY], [["Z1 IN", *["50"] * 24], ["Z1 OUT"]])

    def run_close(name: str, *batches: list[dict]) -> list:
        data_dir = make.write_tables(
            tmp_path / name / "data",
            sites=[make.site(1, "Alder", zv_code="Z1")],
            price_months=[make.price_month(hourly_timestamps(DAY)[:1], [2000], [2000])],
            forecasts=make.forecast(1, DAY, [100]),
        )
        for files in batches:
            make.append_input_file(data_dir, "landed_files", files)
            statement_df = loads.month_end_close(spark, data_dir, tmp_path / name)
        return values(statement_df, "yield_version", "yield_kwh", "cost_net_uah")

    results = concurrently(
        spark,
        lambda: run_close("a", [csv_file], [hub_file]),
        lambda: run_close("b", [hub_file], [csv_file]),
    )
    assert results == [[("v2", 50, 5)]] * 2


def test_forecast_upsert_accepts_any_type_and_preserves_units(spark, tmp_path):
    existing_rows = make.forecast(
        1, DAY, [1.5, 2], "trial/b", units="MWh"
    ) + make.forecast(1, DAY, [7])
    data_dir, (_, second_hour, third_hour) = (
        make.write_tables(tmp_path / "data", forecasts=existing_rows),
        hourly_timestamps(DAY)[:3],
    )
    batch = [
        (1, second_hour, 20.25),
        (1, third_hour, 30.0),
        (1, third_hour, 29.0),
        (1, utc("2024-03-15 10:00"), 9.0),
    ]
    hourly_df = spark.createDataFrame(
        batch, "site_id int, ts_utc timestamp, forecast_kwh double"
    )
    options = {
        "hours": hourly_df,
        "data_type": "trial/b",
        "updated_utc": utc("2024-05-01"),
    }
    for _ in range(2):
        stored_df = loads.load_forecast(spark, data_dir, tmp_path, **options)
        assert values(
            stored_df, "data_type", "hour_no", "value_kwh", "units", "updated_utc"
        ) == [
            (make.REAL, 1, 7, None, None),
            ("trial/b", 1, 1.5, "MWh", None),
            ("trial/b", 2, 20.25, "MWh", "2024-05-01 00:00"),
            ("trial/b", 3, 30, "kWh", "2024-05-01 00:00"),
        ]
    findings_df = Warehouse(spark, data_dir, tmp_path).findings("load_forecast")
    assert set(values(findings_df, "problem")) == {"no plant or no stamp"}


def test_live_yield_uses_only_latest_non_empty_poll_regardless_of_arrival_order(
    spark, tmp_path
):
    def build_poll(file_id: int, kw_by_minute: dict[str, float]) -> dict:
        samples = [
            {"time_metric": f"2024-03-15T10:{minute}:00", "Active power, kW": kw}
            for minute, kw in kw_by_minute.items()
        ]
        return make.landed_file(
            file_id, "telemetry", "1_1_20240315.json", json.dumps(samples)
        )

    data_dir = make.write_tables(
        tmp_path / "data",
        sites=[make.site(1, "Alder", w_code="W1")],
        devices=[make.device(1, "Meter out")],
        telemetry=[make.sample(1, utc("2024-03-15 10:00"), 10.0)],
        landed_files=[build_poll(2, {"00": 999, "05": 20, "10": 60})],
    )
    with stopping_before_files_are_archived():
        loads.load_telemetry(spark, data_dir, tmp_path)
    make.append_input_file(
        data_dir, "landed_files", [build_poll(1, {"15": 500}), build_poll(3, {})]
    )
    assert values(
        loads.load_telemetry(spark, data_dir, tmp_path), "yield_kwh", "n_landed"
    ) == [(30, 2)]

    make.append_input_file(
        data_dir, "telemetry", [make.sample(1, utc("2024-03-15 10:10"), 30.0)]
    )
    assert values(series.site_live_yield(spark, data_dir, tmp_path), "yield_kwh") == [
        20
    ]


def test_vendor_archive_is_loaded_from_vintage_manifest_and_used_by_replays(
    spark, tmp_path
):
    first_hour, second_hour = hourly_timestamps(DAY)[:2]
    (tmp_path / "archive/sunny").mkdir(parents=True)
    (tmp_path / "archive/sunny/3.csv").write_text(
        make.supplier_file({first_hour: 1.5, second_hour: "NaN"})
    )
    (tmp_path / "archive/sunny/2.csv").write_text("")
    manifest = [make.vintage(n, utc("2024-03-12"), None) for n in (1, 2, 3)]
    data_dir = make.write_tables(
        tmp_path / "data", vintages=manifest, forecasts=make.forecast(1, DAY, [0])
    )
    for _ in range(2):
        summary_df = loads.load_vendor_archive(
            spark, data_dir, tmp_path, archive_dir=tmp_path / "archive"
        )
        assert values(
            summary_df, "vintage_id", "status", "n_stamps", "n_values", "total_kwh"
        ) == [
            (1, "missing", 0, 0, None),
            (2, "rejected", 0, 0, None),
            (3, "loaded", 2, 1, 1.5),
        ]
    assert set(
        values(
            Warehouse(spark, data_dir, tmp_path).findings("load_vendor_archive"),
            "subject_id",
        )
    ) == {1, 2}
    assert values(
        replays.replay_two_day_ahead(spark, data_dir, tmp_path),
        "vintage_id",
        "forecast_kwh",
    ) == [(3, 1.5)]
