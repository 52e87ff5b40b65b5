"""Pipeline that filters, deduplicates and packs raw documents into training batches.

Every stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory containing ``documents.parquet`` and
``labels.parquet``. All stages except the last preserve the input columns. See each stage's operator for how nulls,
duplicate rows and empty tables are handled.
"""

import warnings

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from suntally.llm.frames import materialize
from suntally.llm.jaccard_join import drop_near_duplicates
from suntally.llm.language_id import fit_language_id
from suntally.llm.packing import bucket_batches
from suntally.llm.queries import load_tokenizer, read_table
from suntally.llm.suffix_dedup import remove_repeated_substrings
from suntally.llm.toxicity import fit_toxicity

MAX_TOXICITY = 0.5
MIN_LANGUAGE_SCORE = 0.5


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on ``labels``. Keep all if there are no toxic labels."""
    scored = fit_toxicity(docs, read_table(spark, sf_dir, "labels")).score(
        _wrap_original_row(docs)
    )
    return scored.where(F.col("toxicity") < MAX_TOXICITY).select("document.*")


def drop_unidentified(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain no letters or do not confidently match any language in the ``lang`` column.

    A document's own ``lang`` may be null or wrong. If there is no usable training data, warn and keep all documents.
    """
    model = fit_language_id(docs)
    if not model.languages:
        warnings.warn(
            "No document has both a language and a letter, so none is dropped for its language",
            stacklevel=2,
        )
        return docs
    predictions = model.predict(_wrap_original_row(docs))
    return predictions.where(F.col("lang_score") >= MIN_LANGUAGE_SCORE).select(
        "document.*"
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document in each near-duplicate group (Jaccard threshold of 0.8 on 5-word shingles)."""
    return drop_near_duplicates(docs, shingle_words=5, threshold=0.8)


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove later occurrences of 100-byte substrings, recompute ``n_chars`` and drop documents this empties."""
    deduplicated = remove_repeated_substrings(_wrap_original_row(docs), min_bytes=100)
    remaining = deduplicated.where(
        (F.col("n_removed") == 0) | (F.col("n_removed") < F.col("n_bytes"))
    )
    n_chars = F.length("text").cast(docs.schema["n_chars"].dataType)
    document = (
        F.col("document").withField("text", F.col("text")).withField("n_chars", n_chars)
    )
    return remaining.select(document.alias("document")).select("document.*")


def pack_batches(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and return each token id sequence with its position in a length-bucketed batch."""
    return bucket_batches(docs, load_tokenizer().encode_document("text"))


STAGES = [
    ("toxicity", drop_toxic),
    ("language_id", drop_unidentified),
    ("near_duplicates", drop_near_copies),
    ("repeated_substrings", cut_repeats),
    ("packing", pack_batches),
]


def run_pipeline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result to the shared directory for the next stage."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def _wrap_original_row(docs: DataFrame) -> DataFrame:
    """Select the id, text and original row, nested in a struct so that operators cannot overwrite its columns."""
    return docs.select("doc_id", "text", F.struct("*").alias("document"))
