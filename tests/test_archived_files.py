"""Tests for the archive that tracks processed files."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from suntally.warehouse import Warehouse
from tests.builders import DAY, utc
from tests.comparing import values


def make_poll_files(spark, names_by_id: dict[int, str]) -> DataFrame:
    rows = [
        (file_id, "telemetry", name, utc("2024-03-20"))
        for file_id, name in names_by_id.items()
    ]
    return spark.createDataFrame(
        rows, "file_id BIGINT, folder STRING, file_name STRING, modified_utc TIMESTAMP"
    )


def test_telemetry_batch_prunes_archive_partitions_by_day(spark, tmp_path):
    warehouse = Warehouse(spark, tmp_path, tmp_path)
    processed_df = make_poll_files(
        spark,
        {
            1: "1_1_20240314.json",
            2: "1_1_20240315.json",
            3: "1_2_20240315.json",
            4: "notes.txt",
        },
    )
    warehouse.archive(
        "telemetry",
        processed_df,
        processed_df.select(
            "file_id", F.lit(DAY).alias("day"), F.lit(1).alias("n_rows")
        ),
    )
    assert values(warehouse.archived("telemetry"), "file_id") == [1, 2, 3, 4]

    batch_df = make_poll_files(
        spark,
        {
            2: "1_1_20240315.json",
            4: "notes.txt",
            5: "1_1_20240315.json",
            6: "1_1_20240316.json",
        },
    )
    partitions = {
        file.split("/")[-2]
        for file in warehouse.archived("telemetry", beside=batch_df).inputFiles()
    }
    assert partitions == {"shelf=0", "shelf=20240315"}
    assert values(warehouse.pending("telemetry", batch_df), "file_id") == [5, 6]
    assert warehouse.archived("telemetry", beside=batch_df.limit(0)).inputFiles() == []
