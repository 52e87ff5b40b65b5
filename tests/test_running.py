"""End-to-end tests for file ingestion, the CLI and output directory resolution."""

import os
from datetime import date
from decimal import Decimal
from types import SimpleNamespace

import pytest

from suntally.__main__ import build_parser, main
from suntally.catalog import JOBS
from suntally.plans import ingest
from suntally.session import CHECKPOINT_SETTING, new_temp_path, get_shared_dir
from suntally.sources.folder import read_vintages
from suntally.warehouse import Warehouse
from tests import builders as make
from tests.comparing import values


def write_file(path, content: bytes) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(content)


def test_files_are_landed_once_per_delivery_and_ingested(spark, tmp_path):
    inbox = tmp_path / "in box"
    data_dir = tmp_path / "data"
    meter_file = inbox / "meter" / "meter150324050000.txt"
    write_file(
        meter_file,
        make.meter_file(0, make.DAY, [("123456781", 5)])["body"].encode("utf-8-sig"),
    )
    rows = [
        ["Date"],
        [],
        [],
        [date(2024, 3, 15), "x", 1000],
        *[[None, "x", 0.1 + 0.2]] * 23,
    ]
    write_file(
        inbox / "imbalance_prices" / "imbalance 03.2024.xlsx",
        make.workbook({"Sheet1": rows}),
    )
    write_file(
        inbox / "tariffs" / "broken.xlsx", b"made up for the test: not a workbook"
    )

    assert ingest.land_files(spark, data_dir, inbox_dir=inbox).count() == 3
    assert ingest.land_files(spark, data_dir, inbox_dir=inbox).count() == 0
    os.utime(meter_file, (1, 1))
    assert values(ingest.land_files(spark, data_dir, inbox_dir=inbox), "folder") == [
        "meter"
    ]

    assert "imbalance 03.2024.xlsx" in values(
        Warehouse(spark, data_dir).input("landed_files"), "file_name"
    )
    assert values(ingest.ingest_meter_files(spark, data_dir), "daily_total") == [5, 5]
    assert values(ingest.ingest_imbalance_prices(spark, data_dir), "imsp") == [
        *[Decimal("0.3")] * 23,
        1000,
    ]


def test_landed_numbers_are_limited_to_reader_decimal_scale(spark, tmp_path):
    inbox = tmp_path / "inbox"
    data_dir = make.write_tables(tmp_path / "data", sites=[make.site(1, "Alder")])
    hub = make.hub_file(
        0,
        1,
        [make.DAY],
        [["Z1 IN", 812.3456, 7.9999, 0.1 * 3 * 10 - 1e-15], ["Z1 OUT"]],
    )
    write_file(
        inbox / "metering_hub/v1/hub.xlsx",
        make.workbook({"Sheet1": hub["sheets"][0]["grid"]}),
    )
    write_file(
        inbox / "tariffs/green_tariff_1_2024.xlsx",
        make.workbook({"Sheet1": [["Plant"], ["Alder", 412.349]]}),
    )
    ingest.land_files(spark, data_dir, inbox_dir=inbox)
    assert values(ingest.ingest_metering_wide(spark, data_dir), "generation_kwh")[
        -4:
    ] == [0, 3, 7, 812]
    assert values(ingest.ingest_tariffs(spark, data_dir), "tariff_kop") == [
        Decimal("412.35")
    ]


def test_read_vintages_joins_log_to_archived_files(spark, tmp_path):
    archive = tmp_path / "old + new 100%"
    write_file(archive / "sunny" / "1.csv", b"text")
    write_file(archive / "sunny" / "3.csv", b"")
    log_df = make.table(
        spark,
        "vintages",
        [make.vintage(n, make.utc("2024-03-15"), None) for n in (1, 2, 3)],
    )
    vintages_df = read_vintages(log_df.drop("body"), str(archive))
    assert values(vintages_df, "vintage_id", "body") == [
        (1, "text"),
        (2, None),
        (3, ""),
    ]


def test_read_vintages_skips_files_outside_logged_range(spark, tmp_path):
    for vintage_id, content in enumerate(
        [b"too long to open", b"text", b"more", b"too long to open"]
    ):
        write_file(file := tmp_path / f"sunny/{vintage_id}.csv", content)
        os.utime(file, (vintage_id, vintage_id))

    def read_bodies(*vintage_ids: int) -> list:
        log_df = make.table(
            spark,
            "vintages",
            [make.vintage(n, make.utc("2024-03-15"), None) for n in vintage_ids],
        )
        return values(
            read_vintages(log_df.drop("body"), str(tmp_path)), "vintage_id", "body"
        )

    spark.conf.set("spark.sql.sources.binaryFile.maxLength", 4)
    try:
        assert read_bodies(1, 2) == [(1, "text"), (2, "more")]
        assert read_bodies(9) == [(9, None)]
    finally:
        spark.conf.unset("spark.sql.sources.binaryFile.maxLength")


def test_cli_runs_job(spark, messy_fleet, tmp_path, capsys):
    path_args = [
        "--data",
        messy_fleet,
        "--out",
        str(tmp_path),
        "--save",
        str(tmp_path / "saved"),
    ]
    main(
        [
            "metered_yield",
            *path_args,
            "--year",
            "2023",
            "--sites",
            "Oak",
            "Alder",
            "--revisions",
            "3",
            "--show",
            "1",
        ]
    )
    assert set(
        values(spark.read.parquet(str(tmp_path / "saved")), "yield_version")
    ) == {"v3"}
    assert "yield_kwh" in capsys.readouterr().out


def test_cli_help_describes_every_job():
    help_text = build_parser().format_help()
    assert all(name in help_text and job.__doc__ for name, job in JOBS.items())


def test_output_defaults_to_shared_dir(spark):
    assert new_temp_path(spark).startswith(spark.conf.get(CHECKPOINT_SETTING))


def test_shared_dir_falls_back_to_warehouse_in_local_mode():
    context = SimpleNamespace(
        master="local[2]",
        getCheckpointDir=lambda: None,
        setCheckpointDir=lambda _: None,
    )
    session = SimpleNamespace(
        sparkContext=context, conf={"spark.sql.warehouse.dir": "file:/lake"}
    )
    assert get_shared_dir(session) == "file:/lake/_suntally"


def test_missing_shared_dir_raises_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        get_shared_dir(SimpleNamespace(sparkContext=context, conf={}))
