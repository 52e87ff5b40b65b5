"""Tests for streaming ingestion from an inbox folder on disk."""

import time
from concurrent.futures import ThreadPoolExecutor
from datetime import date

from suntally.plans import series
from suntally.streaming import inbox, runner
from suntally.warehouse import Warehouse
from tests import builders as make
from tests.builders import DAY, hourly_timestamps
from tests.comparing import assert_same_rows, run_reference_sql, values

MARCH = date(2024, 3, 1)
AUDIT_COLUMNS = ["source", "file_name", "status", "n_rows", "n_kept"]


def test_inbox_file_is_loaded_exactly_once_across_restart(spark, tmp_path):
    data_dir = make.write_tables(tmp_path / "data")
    inbox_dir = tmp_path / "in box"
    for file_id, day in enumerate(make.days(DAY, 2), 1):
        make.write_inbox_file(
            inbox_dir, make.meter_file(file_id, day, [("123456781", file_id)])
        )
        facts_df = inbox.stream_meter_files(
            spark, data_dir, tmp_path, inbox_dir=inbox_dir
        )
    assert values(facts_df, "date_id", "daily_total") == [(20240315, 1), (20240316, 2)]
    assert values(Warehouse(spark, data_dir, tmp_path).archived("meter"), "n_rows") == [
        1,
        1,
    ]


def test_draining_inbox_folder_matches_draining_inbox_table(spark, tmp_path):
    first_batch = [
        make.meter_file(1, DAY, [("123456781", 5), ("123456782", 6)]),
        make.telemetry_file(2, 1, dict.fromkeys(hourly_timestamps(DAY)[:3], 1.0)),
        make.metering_csv(3, "Alder", [(DAY, "1;f;f;2;f;f")] * 24),
        make.market_file(4, MARCH, [["20"] * 24] * 2),
        make.landed_file(
            5,
            "tariffs",
            "green_tariff_1_2024.xlsx",
            {"Sheet1": [["Plant"], ["Alder", "200"], ["Elm", "1"]]},
        ),
        make.landed_file(6, "portfolios", "groups.csv", "portfolio;member"),
        make.landed_file(7, "meter", "meter010324050000.txt", ""),
    ]
    second_batch = [
        make.meter_file(8, DAY, [("123456781", 7)]),
        make.hub_file(
            9, 1, [DAY], [["Z1 IN", "50"], ["Z1 OUT"], ["Z9 IN"], ["Z9 OUT"]]
        ),
        make.imbalance_file(10, MARCH, {MARCH: ["20"] * 24}),
    ]
    base_tables = {
        "sites": [make.site(1, "Alder", zv_code="Z1")],
        "telemetry": [make.sample(1, hourly_timestamps(DAY)[0], 9.0)],
    }
    data_dir = make.write_tables(tmp_path / "data", **base_tables)
    inbox_dir = tmp_path / "inbox"
    for batch in (first_batch, second_batch):
        for file in batch:
            make.write_inbox_file(inbox_dir, file)
        audit_df = inbox.drain_inbox(spark, data_dir, tmp_path, inbox_dir=inbox_dir)

    assert values(audit_df, "source", "status", "n_rows", "n_kept") == [
        ("imbalance_prices", "loaded", 24, 24),
        ("market_prices", "loaded", 96, 48),
        ("meter", "loaded", 1, 1),
        ("meter", "loaded", 2, 1),
        ("meter", "rejected", 0, 0),
        ("metering_csv", "unused", 24, 0),
        ("metering_hub", "loaded", 48, 24),
        ("portfolios", "ignored", 0, 0),
        ("tariffs", "loaded", 1, 1),
        ("telemetry", "loaded", 3, 2),
    ]
    reference_dir = make.write_tables(
        tmp_path / "table", **base_tables, landed_files=first_batch + second_batch
    )
    assert_same_rows(
        audit_df.select(*AUDIT_COLUMNS),
        run_reference_sql("drain_inbox", reference_dir).select(AUDIT_COLUMNS),
    )
    assert values(
        Warehouse(spark, data_dir, tmp_path).store("meter_facts").read(), "daily_total"
    ) == [6, 7]
    assert (
        max(values(series.metered_yield(spark, data_dir, tmp_path), "yield_kwh")) == 50
    )
    assert values(series.tariff_lookup(spark, data_dir, tmp_path), "tariff_uah") == [2]


def test_running_stream_detects_overwritten_file(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(runner, "CHORE_INTERVAL_SECONDS", 1)
    data_dir = make.write_tables(tmp_path / "data")
    inbox_dir = tmp_path / "inbox"
    inbox_dir.mkdir()
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            inbox.stream_meter_files,
            spark,
            data_dir,
            tmp_path,
            inbox_dir=inbox_dir,
            every="1 second",
        )
        try:
            for version in (1, 2):
                make.write_inbox_file(
                    inbox_dir, make.meter_file(version, DAY, [("123456781", version)])
                )
                deadline = time.monotonic() + 120
                while (
                    len(list(tmp_path.glob("archived_files/meter/*.parquet"))) < version
                ):
                    assert time.monotonic() < deadline and not future.done()
                    time.sleep(0.2)
        finally:
            for query in spark.streams.active:
                query.stop()
    assert values(future.result(), "daily_total") == [2]
