"""Shared DataFrame helpers for keying documents, joining results back and truncating lineage."""

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from suntally.session import new_temp_path

DOC_KEY = ["doc_order", "text_hash"]
NULL_ID_ORDER = 2**63 - 1

# Split skewed keys across tasks in joins against materialized tables, and clean up a step's shuffle files as soon as
# its table is written.
MATERIALIZE_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
}


def text_or_empty() -> Column:
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def doc_key() -> dict[str, Column]:
    """Return two long columns that identify and order documents, even when ids are null or duplicated."""
    doc_order = F.coalesce(F.col("doc_id").cast("long"), F.lit(NULL_ID_ORDER))
    return dict(zip(DOC_KEY, (doc_order, F.xxhash64(text_or_empty()))))


def doc_id_of(doc_order: Column | str) -> Column:
    return F.nullif(doc_order, F.lit(NULL_ID_ORDER))


def select_keyed_texts(docs: DataFrame, **extra_cols: Column) -> DataFrame:
    """Select the ``DOC_KEY`` columns, a non-null ``text`` and any extra columns."""
    return docs.select(
        *(
            column.alias(name)
            for name, column in (
                doc_key() | {"text": text_or_empty()} | extra_cols
            ).items()
        )
    )


def join_doc_attributes(docs: DataFrame, attributes: DataFrame) -> DataFrame:
    """Left join ``attributes``, which must have at most one row per ``DOC_KEY``. Unmatched documents get nulls."""
    temp_names = _make_temp_names(attributes.columns)
    joined = _join_on_key(docs, attributes, temp_names, "left")
    attribute_cols = {
        name: F.col(temp_names[name])
        for name in attributes.columns
        if name not in DOC_KEY
    }
    return joined.withColumns(attribute_cols).drop(*temp_names.values())


def filter_by_doc_keys(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the documents whose ``DOC_KEY`` is in ``keys``, deduplicated by that key."""
    temp_names = _make_temp_names(DOC_KEY)
    matched = _join_on_key(docs, keys.select(*DOC_KEY), temp_names, "semi")
    return matched.dropDuplicates(list(temp_names.values())).drop(*temp_names.values())


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Flatten an expensive struct into columns. It is evaluated once per row, even when filtering on its fields."""
    temp_names = _make_temp_names(df.select(struct).schema[0].dataType.fieldNames())
    flattened = df.select(
        "*", F.inline_outer(F.array(struct)).alias(*temp_names.values())
    )
    return flattened.withColumns(
        {name: F.col(alias) for name, alias in temp_names.items()}
    ).drop(*temp_names.values())


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``body``. Inside a lambda, Spark would re-evaluate it per element."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def materialize(df: DataFrame) -> DataFrame:
    """Write the DataFrame to shared storage as Parquet and read it back, so the result survives executor loss."""
    spark = df.sparkSession
    path = new_temp_path(spark)
    with _override_conf(spark, MATERIALIZE_CONF):
        df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def _join_on_key(
    docs: DataFrame, attributes: DataFrame, temp_names: dict[str, str], how: str
) -> DataFrame:
    join_keys = {temp_names[name]: column for name, column in doc_key().items()}
    return docs.withColumns(join_keys).join(
        attributes.withColumnsRenamed(temp_names), list(join_keys), how
    )


def _make_temp_names(names: list[str]) -> dict[str, str]:
    suffix = uuid.uuid4().int % 10**12
    return {name: f"{name}_{suffix}" for name in names}


@contextmanager
def _override_conf(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    original_settings = {key: spark.conf.get(key) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_settings.items():
            spark.conf.set(key, value)
