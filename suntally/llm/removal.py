"""Remove byte ranges from documents."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from suntally.llm.frames import DOC_KEY, join_doc_attributes, let, text_or_empty
from suntally.session import broadcast_if_small

SPANS_TYPE = "ARRAY<STRUCT<start: INT, end: INT>>"


def merge_spans(spans: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent spans into one sorted ``removed_spans`` array per document.

    The input has the ``DOC_KEY`` columns, ``start`` and an exclusive ``end``.
    """
    doc_window = Window.partitionBy(*DOC_KEY).orderBy("start", "end")
    prev_max_end = F.max("end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.withColumn(
            "opens", F.coalesce(F.col("start") > prev_max_end, F.lit(True))
        )
        .withColumn("run", F.count_if("opens").over(doc_window))
        .groupBy(*DOC_KEY, "run")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .groupBy(*DOC_KEY)
        .agg(
            F.sort_array(F.collect_list(F.struct("start", "end"))).alias(
                "removed_spans"
            )
        )
    )


def remove_spans(docs: DataFrame, doc_attributes: DataFrame) -> DataFrame:
    """Join ``doc_attributes`` to the documents and remove its ``removed_spans`` (see ``merge_spans``) from ``text``.

    Adds ``n_bytes`` (before removal), ``n_removed`` and ``kept_bytes`` (the exact remaining bytes). If a span boundary
    splits a character, the whole character is dropped from ``text`` to keep it valid UTF-8. Null text stays null.

    ``doc_attributes`` must be materialized. It is broadcast if its files are small; otherwise the texts are shuffled.
    """
    spans = F.col("removed_spans")
    starts = F.array_prepend(spans["end"], 0)
    ends = F.array_append(spans["start"], F.octet_length(text_or_empty()))
    pieces = let(
        text_or_empty().cast("binary"),
        lambda data: F.zip_with(
            starts, ends, lambda start, end: F.substring(data, start + 1, end - start)
        ),
    ).cast("ARRAY<STRING>")
    joined = join_doc_attributes(docs, broadcast_if_small(doc_attributes))
    joined = joined.withColumn(
        "removed_spans", F.coalesce(spans, F.array().cast(SPANS_TYPE))
    )
    with_stats = joined.withColumns(
        {
            "n_bytes": F.octet_length(text_or_empty()).cast("long"),
            "n_removed": F.aggregate(
                spans,
                F.lit(0).cast("long"),
                lambda total, span: total + span.end - span.start,
            ),
            "kept_bytes": F.array_join(pieces, "").cast("binary"),
        }
    )
    # Replace the text in a separate projection: lambdas in the same projection would read the updated value.
    cleaned_text = F.array_join(F.transform(pieces, _trim_partial_utf8), "")
    return with_stats.withColumn(
        "text", F.when(F.size(spans) == 0, F.col("text")).otherwise(cleaned_text)
    )


def _trim_partial_utf8(piece: Column) -> Column:
    trimmed = F.btrim(F.make_valid_utf8(piece), F.lit("\N{REPLACEMENT CHARACTER}"))
    return F.when(F.is_valid_utf8(piece), piece).otherwise(trimmed)
