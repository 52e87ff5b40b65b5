"""Compare files written by tasks directly to a mounted disk with Spark's writer output on other file systems."""

from datetime import date
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from suntally.sinks import files

KEYS = ["owner", "day"]
# Synthetic edge-case strings.
TEXTS = [
    "plain",
    None,
    "",
    " padded ",
    'a "quote"',
    "a,b",
    "two\nlines",
    "#hash",
    "back\\slash",
    "Сонце",
]


@pytest.fixture
def rows(spark, tmp_path):
    """Return rows spanning several Arrow batches per output file. ``viewfs://store/out`` maps to ``tmp_path``."""
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", 2)
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 4)
    session.conf.set("fs.viewfs.impl.disable.cache", "true")
    session.conf.set("fs.viewfs.mounttable.store.link./out", tmp_path.as_uri())
    records = [
        (owner, date(2024, 3, day), text, -index)
        for owner in (7, -8, None)
        for day in (1, 2)
        for index, text in enumerate(TEXTS)
    ]
    return session.createDataFrame(
        records, "owner BIGINT, day DATE, text STRING, place INT"
    )


def read_part_files(folder: Path) -> list[tuple[Path, bytes]]:
    assert (folder / "_SUCCESS").exists()
    return sorted(
        (file.parent.relative_to(folder), file.read_bytes())
        for file in folder.rglob("part-*")
    )


def test_direct_text_write_matches_spark_writer_with_one_file_per_key(rows, tmp_path):
    for folder in (f"file://{tmp_path}/a disk", "viewfs://store/out/store"):
        files.write_lines(rows, folder, KEYS, order_by="place", text="text")
    assert read_part_files(tmp_path / "a disk") == read_part_files(tmp_path / "store")
    assert [file.name for file in tmp_path.glob("a disk/*/*/*")] == [
        "part-00000.txt"
    ] * 6


def test_failed_export_has_no_success_marker_and_is_not_overwritten(rows, tmp_path):
    failing_df = rows.withColumn("text", F.raise_error("on purpose").cast("string"))
    with pytest.raises(Exception, match="on purpose"):
        files.write_lines(
            failing_df, f"{tmp_path}/disk", KEYS, order_by="place", text="text"
        )
    with pytest.raises(FileExistsError):
        files.write_lines(rows, f"{tmp_path}/disk", KEYS, order_by="place", text="text")
    assert not any((tmp_path / "disk").iterdir())


def test_direct_csv_write_matches_spark_writer_with_one_file_per_key(rows, tmp_path):
    sort_col = F.col("place")
    typed_columns = {
        "at": F.timestamp_seconds(sort_col),
        "kwh, net": (sort_col / 3).cast("decimal(9,3)"),
        "is_last": sort_col == 0,
    }
    rows = rows.withColumns(
        typed_columns | {"share": sort_col / 7e9, "again": F.col("text")}
    )
    for folder in (f"{tmp_path}/disk", "viewfs://store/out/store"):
        files.write_csv(rows, folder, KEYS, order_by=["place"])
    assert read_part_files(tmp_path / "disk") == read_part_files(tmp_path / "store")
    assert [file.name for file in tmp_path.glob("disk/*/*/*")] == ["part-00000.csv"] * 6
