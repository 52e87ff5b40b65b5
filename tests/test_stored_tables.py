import shutil
from datetime import date

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from suntally.sinks.tables import StoredTable
from tests.comparing import values

SCHEMA = "id int, value string, part int"


@pytest.fixture
def rows(spark):
    return lambda *records: spark.createDataFrame(list(records), SCHEMA)


@pytest.fixture
def table(spark, tmp_path, rows) -> StoredTable:
    stored_table = StoredTable(
        spark,
        str(tmp_path),
        StructType.fromDDL(SCHEMA),
        ["part"],
        lambda: rows((1, "a", 1), (2, "b", 1)),
    )
    stored_table.upsert(rows((3, "c", 2)), ["id"])
    return stored_table


def read_concatenated_values(table: StoredTable) -> str:
    return "".join(value for _, value in values(table.read(), "id", "value"))


def test_upsert_rewrites_only_affected_partitions(table, rows, tmp_path):
    unaffected_files = set((tmp_path / "part=2").iterdir())
    table.upsert(rows((2, "B", 1), (4, "d", 3)), ["id"])
    assert read_concatenated_values(table) == "aBcd"
    assert set((tmp_path / "part=2").iterdir()) == unaffected_files
    assert not any((tmp_path / "_staging").iterdir())


def test_read_filters_by_partition_values(table, tmp_path):
    unwritten_table = StoredTable(
        table.spark, str(tmp_path / "new"), table.schema, ["part"], table.opening
    )
    assert [
        values(table.read(part=partitions), "value") for partitions in ([2, 7], [7], [])
    ] == [["c"], [], []]
    assert [
        values(unwritten_table.read(part=partitions), "value")
        for partitions in ([1], [2])
    ] == [["a", "b"], []]


def test_single_partition_update_does_not_list_files_in_other_partitions(
    spark, tmp_path
):
    files_discovered = (
        spark._jvm.org.apache.spark.metrics.source.HiveCatalogMetrics.METRIC_FILES_DISCOVERED()
    )
    schema = "id int, value string, kind string, day date"
    days = [date(2024, 3, day) for day in range(1, 31)]
    table = StoredTable(
        spark, str(tmp_path), StructType.fromDDL(schema), ["kind", "day"]
    )
    table.upsert(
        spark.createDataFrame(
            [(day.day, "old", "a {b,c}/d", day) for day in days], schema
        ),
        ["id"],
    )

    count_before = files_discovered.getCount()
    upsert_df, replacement_df = (
        spark.createDataFrame([(day.day, "new", "a {b,c}/d", day)], schema)
        for day in days[:2]
    )
    table.upsert(upsert_df, ["id"])
    table.replace(replacement_df, replacement_df, ["id"])
    assert 0 < files_discovered.getCount() - count_before < len(days)
    assert [value for _, value in values(table.read(), "id", "value")] == [
        "new"
    ] * 2 + ["old"] * 28


def test_replace_with_no_rows_deletes_groups_even_if_partition_becomes_empty(
    table, rows
):
    table.replace(rows(), groups=rows((1, None, 1), (3, None, 2)), key=["id"])
    assert read_concatenated_values(table) == "b"
    assert values(table.spark.read.parquet(table.path), "value") == ["b"]


def test_overwrite_clears_matching_partitions_without_new_rows_and_preserves_others(
    table, rows
):
    table.overwrite(rows((5, "e", 3)), where=F.col("part") >= 2)
    assert read_concatenated_values(table) == "abe"
    assert values(table.spark.read.parquet(table.path), "value") == ["a", "b", "e"]


def test_partition_is_cleared_despite_interrupted_swap(table, rows, monkeypatch):
    def interrupt(*_):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(StoredTable, "_write_nothing", interrupt)
        table.replace(rows(), groups=rows((3, None, 2)), key=["id"])
    assert read_concatenated_values(table) == "ab"
    table.upsert(rows((4, "d", 3)), ["id"])
    assert values(table.spark.read.parquet(table.path), "value") == ["a", "b", "d"]


def test_recovers_from_interrupted_partition_swap(table, rows, tmp_path, monkeypatch):
    def delete_partition_and_interrupt(*_):
        shutil.rmtree(tmp_path / "part=1")
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(StoredTable, "_swap_in", delete_partition_and_interrupt)
        table.upsert(rows((2, "B", 1)), ["id"])
    assert read_concatenated_values(table) == "aBc"
    assert not (tmp_path / "part=1").exists(), "reading must not write"

    table.upsert(rows((2, "X", 1)), ["id"])
    assert read_concatenated_values(table) == "aXc"


def test_failed_merge_computation_leaves_table_unchanged(table, rows):
    with pytest.raises(Exception, match="on purpose"):
        table.merge(
            rows((2, "B", 1)),
            lambda existing_df, _: existing_df.withColumn(
                "value", F.raise_error("on purpose").cast("string")
            ),
        )
    assert read_concatenated_values(table) == "abc"
