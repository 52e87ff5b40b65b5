"""Data quality findings: rejected records and issues flagged for manual review, in a schema shared by all jobs."""

from collections.abc import Callable, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FINDINGS_SCHEMA = "subject STRING, subject_id BIGINT, problem STRING, detail STRING"

# Applied to a reader's parsed records before they are split into valid rows and findings. Jobs that use both pass
# ``checkpoint`` so that the files are read only once.
PersistFn = Callable[[DataFrame], DataFrame]


class ParseResult(NamedTuple):
    """A reader's valid rows and the findings for its rejected records."""

    rows: DataFrame
    findings: DataFrame


def lazily(records: DataFrame) -> DataFrame:
    return records


def build_rejection(problem: Column | str, *detail_cols: str) -> Column:
    """Build a struct of ``problem`` and the JSON-encoded ``detail_cols``, or null if ``problem`` is null."""
    rejection = F.struct(
        F.lit(problem).alias("problem"), _as_json(detail_cols).alias("detail")
    )
    return F.when(F.lit(problem).isNotNull(), rejection)


def split_valid_and_rejected(
    records: DataFrame,
    rejection: Column,
    columns: Sequence[Column | str],
    persist: PersistFn,
    subject: str = "file_id",
) -> ParseResult:
    """Return ``columns`` for records with a null ``rejection`` (see ``build_rejection``) and findings for the rest."""
    parsed = persist(records.select(*columns, rejection.alias("rejection")))
    rejected = parsed.where(F.col("rejection").isNotNull())
    findings = rejected.select(
        F.lit(subject).alias("subject"),
        F.col(subject).alias("subject_id"),
        "rejection.*",
    )
    return ParseResult(
        parsed.where(F.col("rejection").isNull()).drop("rejection"), findings
    )


def build_findings(
    df: DataFrame, problem: Column | str, *detail_cols: str, subject: str = "file_id"
) -> DataFrame:
    """Build one finding per row. ``subject`` names the id column; ``detail_cols`` are serialized as JSON."""
    return df.select(
        F.lit(subject).alias("subject"),
        F.col(subject).alias("subject_id"),
        F.lit(problem).alias("problem"),
        _as_json(detail_cols).alias("detail"),
    )


def union_findings(*findings: DataFrame) -> DataFrame:
    return reduce(DataFrame.unionByName, findings)


def _as_json(columns: Sequence[str]) -> Column:
    return F.to_json(F.struct(*columns), {"timeZone": "UTC"})
