"""Read and write hour-by-plant matrices as spreadsheet-friendly CSV files.

Each matrix is a ``matrix=<name>`` directory with one file per page of plants. A page has a header with its plant names
and one row for each hour in the whole matrix::

    page,row,local time,"Alder","Birch"
    1,1,2024-03-04 00:30,1.00,
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from suntally.functions import clock
from suntally.functions.constants import typed_literal
from suntally.operators.joins import stack
from suntally.operators.ranking import assign_ids
from suntally.session import checkpoint, concurrently, repartition_by_keys
from suntally.sinks import folders
from suntally.sinks.files import CSV_OPTIONS
from suntally.sinks.tables import partition_writer

PLANTS_PER_FILE = 100
LABEL_HEADERS = ["page", "row", "local time"]
PAGE_KEY = ["matrix", "page"]


def write_matrices(cells_df: DataFrame, matrix_names: Sequence[str], path: str) -> None:
    """Overwrite the named matrices from ``cells_df``: ``matrix``, ``site_id``, ``site``, ``ts_utc`` and ``value``.

    Every hour and plant with a cell, even a null one, gets a row or column. Plants are ordered by id. Only the lists
    of distinct hours, which are bounded by the date range, and one offset per matrix are collected to the driver.
    """
    spark = cells_df.sparkSession
    cells_df = checkpoint(cells_df)
    collected_hours = dict(
        cells_df.groupBy("matrix")
        .agg(F.sort_array(F.collect_set(F.unix_seconds("ts_utc"))))
        .collect()
    )
    hours_by_matrix = {name: collected_hours.get(name, []) for name in matrix_names}
    lines_df = checkpoint(_format_lines(cells_df, hours_by_matrix))

    def write_matrix(name: str) -> None:
        pages_df = repartition_by_keys(
            lines_df.where(F.col("matrix") == name), "page"
        ).sortWithinPartitions(*PAGE_KEY, "row")
        header_only_df = spark.range(1).select(
            F.lit(name).alias("matrix"), F.lit(",".join(LABEL_HEADERS)).alias("text")
        )
        writer = partition_writer(
            (pages_df if hours_by_matrix[name] else header_only_df).select(
                "matrix", "text"
            ),
            ["matrix"],
        )
        writer.option("maxRecordsPerFile", len(hours_by_matrix[name]) + 1).text(path)

    concurrently(spark, *(partial(write_matrix, name) for name in matrix_names))
    folders.touch(spark, f"{path}/_SUCCESS")


def read_matrices(spark: SparkSession, path: str) -> DataFrame:
    """Read and unpivot matrices into one row per non-null cell, with its position and its row and column labels."""
    cell_columns = [f"cell_{position}" for position in range(PLANTS_PER_FILE)]
    schema = ", ".join(
        f"{name} STRING"
        for name in ["page", "row", "local_label", *cell_columns, "matrix"]
    )
    lines_df = (
        spark.read.schema(schema)
        .options(**CSV_OPTIONS | {"header": False, "multiLine": True})
        .csv(path)
    )
    lines_df = lines_df.withColumns(
        {"cells": F.array(*cell_columns), "file": F.col("_metadata.file_path")}
    ).drop(*cell_columns)
    is_header = F.col("page") == LABEL_HEADERS[0]
    plant_names = F.first(F.when(is_header, F.col("cells")), ignorenulls=True).over(
        Window.partitionBy("file")
    )
    cells_df = (
        lines_df.withColumn("plants", plant_names)
        .where(~is_header)
        .select("*", F.posexplode("cells").alias("at", "value"))
    )
    return cells_df.where(F.isnotnull("value")).select(
        "matrix",
        F.col("row").cast("int").alias("row_no"),
        ((F.col("page").cast("int") - 1) * PLANTS_PER_FILE + F.col("at") + 1).alias(
            "col_no"
        ),
        "local_label",
        F.coalesce(F.get("plants", "at"), F.lit("")).alias("site"),
        F.col("value").cast("decimal(18,2)").alias("cell_value"),
    )


def _format_lines(
    cells_df: DataFrame, hours_by_matrix: dict[str, list[int]]
) -> DataFrame:
    """Format the CSV ``text`` for each page and ``row``, with the header as row 0."""
    plants_df = assign_ids(
        cells_df.select("matrix", "site_id", "site").distinct(),
        "number",
        ["matrix", "site_id"],
    )
    matrix_offsets = typed_literal(
        dict(plants_df.groupBy("matrix").agg(F.min("number")).collect()),
        "MAP<STRING, BIGINT>",
    )
    position = F.col("number") - matrix_offsets[F.col("matrix")]
    plants_df = plants_df.withColumns(
        {
            "page": F.floor(position / PLANTS_PER_FILE) + 1,
            "at": position % PLANTS_PER_FILE,
        }
    )

    quoted_name = F.concat(
        F.lit('"'), F.replace("site", F.lit('"'), F.lit('""')), F.lit('"')
    ).alias("quoted")
    pages_df = plants_df.groupBy(*PAGE_KEY).agg(
        F.sort_array(F.collect_list(F.struct("at", quoted_name)))["quoted"].alias(
            "plants"
        )
    )
    headers_df = pages_df.select(
        *PAGE_KEY,
        F.lit(0).alias("row"),
        F.concat_ws(",", F.lit(LABEL_HEADERS), "plants").alias("text"),
    )

    indexed_cells_df = (
        cells_df.where(F.isnotnull("value"))
        .drop("site")
        .join(plants_df, ["matrix", "site_id"])
    )
    row_values_df = indexed_cells_df.groupBy(*PAGE_KEY, "ts_utc").agg(
        F.map_from_entries(
            F.collect_list(F.struct("at", F.col("value").cast("string")))
        ).alias("values")
    )
    matrix_hours = typed_literal(hours_by_matrix, "MAP<STRING, ARRAY<BIGINT>>")[
        F.col("matrix")
    ]
    grid_df = pages_df.select(
        *PAGE_KEY,
        F.size("plants").alias("width"),
        F.posexplode(matrix_hours).alias("row", "ts_utc"),
    )
    grid_df = grid_df.withColumns(
        {"row": F.col("row") + 1, "ts_utc": F.timestamp_seconds("ts_utc")}
    )
    values = F.transform(
        F.sequence(F.lit(0), F.col("width") - 1),
        lambda i: F.col("values")[i.cast("long")],
    )
    text = F.concat_ws(
        ",", "page", "row", clock.local_label("ts_utc"), F.array_join(values, ",", "")
    )
    return stack(
        headers_df,
        grid_df.join(row_values_df, [*PAGE_KEY, "ts_utc"], "left").select(
            *PAGE_KEY, "row", text.alias("text")
        ),
    )
