"""Helpers for running reference SQL in DuckDB and comparing tables regardless of row order."""

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from suntally import statements
from suntally.sources.schemas import INPUT_SCHEMAS


def run_reference_sql(name: str, data_dir: str, **extra_tables: pa.Table) -> pa.Table:
    with duckdb.connect() as connection:
        for table in INPUT_SCHEMAS:
            path = Path(data_dir) / f"{table}.parquet"
            if path.exists():
                connection.execute(
                    f"CREATE VIEW {table} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
                )
        for table, rows in extra_tables.items():
            connection.register(table, rows)
        return connection.sql(statements.load_statement(name)).to_arrow_table()


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that rows match in any order: floating-point columns to a tolerance of 1e-9, all others exactly."""
    actual, expected = (
        table.toArrow() if isinstance(table, DataFrame) else table
        for table in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    actual, expected = _sort_table(actual), _sort_table(expected)
    for name in actual.column_names:
        actual_col, expected_col = (
            actual[name].combine_chunks(),
            expected[name].combine_chunks(),
        )
        if pa.types.is_floating(actual_col.type):
            assert actual_col.is_null().equals(
                expected_col.is_null()
            ), f"nulls differ in {name}"
            actual_col, expected_col = (
                np.asarray(col.fill_null(0), dtype=float)
                for col in (actual_col, expected_col)
            )
            np.testing.assert_allclose(
                actual_col,
                expected_col,
                rtol=1e-9,
                atol=1e-9,
                equal_nan=False,
                err_msg=name,
            )
        elif not actual_col.equals(expected_col):
            for i, (actual_value, expected_value) in enumerate(
                zip(actual_col.to_pylist(), expected_col.to_pylist())
            ):
                assert (
                    actual_value == expected_value
                ), f"{name} differs: {actual.slice(i, 1).to_pylist()}"


def values(df: DataFrame, *columns: str) -> list:
    """Collect columns as sorted tuples, or as scalars for a single column. Timestamps become UTC strings."""
    table = df.select(*columns).toArrow()
    for index, field in enumerate(table.schema):
        if pa.types.is_timestamp(field.type):
            formatted = [
                ts and f"{ts:%Y-%m-%d %H:%M}" for ts in table[index].to_pylist()
            ]
            table = table.set_column(
                index, field.name, pa.array(formatted, pa.string())
            )
    rows = list(zip(*(column.to_pylist() for column in table.columns)))
    rows.sort(key=lambda row: [(value is None, value) for value in row])
    return [row[0] for row in rows] if len(columns) == 1 else rows


def mask_placeholder_ids(df: DataFrame, data_dir: str) -> DataFrame:
    """Null out any ``metering_point_id`` generated by a load, since the channel-to-id assignment is unspecified."""
    if "metering_point_id" not in df.columns:
        return df
    max_registered_id = max(
        values(
            df.sparkSession.read.parquet(f"{data_dir}/meter_points.parquet"), "point_id"
        )
    )
    point_id = F.col("metering_point_id")
    assert df.where(point_id.isNull()).isEmpty()
    return df.withColumn(
        "metering_point_id", F.when(point_id <= max_registered_id, point_id)
    )


def list_data_files(table_dir: Path) -> set[Path]:
    return set(table_dir.rglob("*.parquet"))


def find_rewritten_partitions(table_dir: Path, files_before: set[Path]) -> list[str]:
    """Return the partitions of a stored table whose file listing differs from ``files_before``."""
    return sorted(
        {
            file.parent.relative_to(table_dir).as_posix()
            for file in list_data_files(table_dir) ^ files_before
        }
    )


def _sort_table(table: pa.Table) -> pa.Table:
    sort_keys = [
        field.name
        for field in table.schema
        if not pa.types.is_floating(field.type) and not pa.types.is_nested(field.type)
    ]
    return table.sort_by([(name, "ascending") for name in sort_keys])


def count_shuffled_rows(df) -> int:
    """Execute a query and return the number of shuffle records written. The plan must not use AQE."""

    def sum_shuffle_records(node) -> int:
        metric = node.metrics().get("shuffleRecordsWritten")
        children = node.children()
        n_records = metric.get().value() if metric.isDefined() else 0
        return n_records + sum(
            sum_shuffle_records(children.apply(i)) for i in range(children.size())
        )

    execution = df._jdf.queryExecution()
    execution.toRdd().count()
    return sum_shuffle_records(execution.executedPlan())


def capture_query_plans(spark, job) -> list[str]:
    """Call ``job`` and return the final physical plan tree of every query it runs."""
    store = spark._jsparkSession.sharedState().statusStore()

    def get_last_execution_id() -> int:
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        return (
            store.executionsList().last().executionId()
            if store.executionsCount()
            else -1
        )

    previous_id = get_last_execution_id()
    job()
    executions = (
        store.execution(execution_id)
        for execution_id in range(previous_id + 1, get_last_execution_id() + 1)
    )
    plans = (
        execution.get().physicalPlanDescription()
        for execution in executions
        if execution.isDefined()
    )
    return [
        plan.partition("\n\n")[0].partition("== Initial Plan ==")[0] for plan in plans
    ]
