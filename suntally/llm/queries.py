"""Queries that run each operator on a directory of tables with production parameters.

The directory contains ``documents``, ``labels`` and ``embeddings`` as ``<name>.parquet``. Queries that train a model
hold out one fold of the documents and flag it in the output, so the model can be evaluated from the result.
"""

import math
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from suntally.llm.context_mixing import fit_context_mixing
from suntally.llm.frames import with_struct_fields
from suntally.llm.jaccard_join import jaccard_components
from suntally.llm.language_id import fit_language_id
from suntally.llm.license_rules import PHRASE
from suntally.llm.licenses import scan_licenses
from suntally.llm.packing import bucket_batches
from suntally.llm.paragraph_dedup import remove_repeated_paragraphs
from suntally.llm.suffix_dedup import remove_repeated_substrings
from suntally.llm.top_k import quantize, top_k
from suntally.llm.toxicity import fit_toxicity
from suntally.llm.unigram_tokenizer import UnigramTokenizer
from suntally.llm.word_baseline import unigram_scores

PIECE_MODEL = "piece_bpe_32k.model"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def load_tokenizer(model_file: str | None = None) -> UnigramTokenizer:
    """Load the tokenizer from ``model_file``, defaulting to ``PIECE_MODEL`` in ``$TOKENIZER_DIR``."""
    return UnigramTokenizer.from_model_file(
        model_file or os.path.join(os.environ["TOKENIZER_DIR"], PIECE_MODEL)
    )


def in_fold(fold: int, n_folds: int) -> Column:
    """Check whether the CRC32 of ``doc_id`` as a string, modulo ``n_folds``, is ``fold``. Null ids are in no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def repeated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 100-byte substrings that occur earlier in the corpus and summarize the result for each document."""
    return remove_repeated_substrings(
        read_table(spark, data_dir, "documents"), min_bytes=100
    ).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        F.size("removed_spans").cast("long").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def length_batches(
    spark: SparkSession, data_dir: str, model_file: str | None = None
) -> DataFrame:
    """Assign each sequence of up to 2,048 token ids to a batch and slot, using 16 optimal length buckets."""
    return bucket_batches(
        read_table(spark, data_dir, "documents"),
        load_tokenizer(model_file).encode_document("text"),
    )


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents into connected components at a Jaccard similarity threshold of 0.9 on 3-word shingles."""
    components = jaccard_components(
        read_table(spark, data_dir, "documents"), shingle_words=3, threshold=0.9
    )
    return components.select("doc_id", "n_shingles", "component_id", "component_size")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's toxicity probability, holding out a fifth of the labels from training."""
    docs = read_table(spark, data_dir, "documents")
    held_out = in_fold(0, 5)
    model = fit_toxicity(docs, read_table(spark, data_dir, "labels").where(~held_out))
    return model.score(docs).select(
        "doc_id",
        held_out.alias("held_out"),
        F.col("toxicity").alias("score"),
        (F.col("toxicity") >= 0.5).cast("int").alias("predicted"),
        F.size("passages").alias("n_passages"),
    )


def text_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log10 probability under context-mixing and word unigram models, with a fifth held out."""
    docs = read_table(spark, data_dir, "documents")
    held_out = in_fold(1, 5)
    scored = fit_context_mixing(docs.where(~held_out)).score(docs)
    return unigram_scores(scored, ~held_out).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        (-math.log10(2) * F.col("bits")).alias("score"),
        "bits_per_byte",
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a third of the documents from training."""
    docs = read_table(spark, data_dir, "documents")
    held_out = in_fold(1, 3)
    predictions = fit_language_id(docs.where(~held_out)).predict(docs)
    return predictions.select(
        "doc_id",
        held_out.alias("held_out"),
        "lang_pred",
        F.col("lang_score").alias("score"),
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every 50th vector, find the top 5 other vectors by inner product, after quantizing to steps of 1/256."""
    vectors = quantize(
        read_table(spark, data_dir, "embeddings"), "vec_id", "embedding", scale=256
    )
    neighbours = top_k(
        vectors.where(F.col("id") % 50 == 0), vectors, 5, exclude_self=True
    )
    return neighbours.withColumnRenamed("id", "vec_id")


def sentence_pieces(
    spark: SparkSession, data_dir: str, model_file: str | None = None
) -> DataFrame:
    """Encode each document as SentencePiece ids and check that they decode to the original text."""
    tokenizer = load_tokenizer(model_file)
    encoded = with_struct_fields(
        read_table(spark, data_dir, "documents"), tokenizer.encode_and_verify("text")
    )
    return encoded.select(
        "doc_id", F.array_size("ids").alias("n_tokens"), "ids", "round_trip"
    )


def repeated_paragraphs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove paragraphs with a Jaccard similarity of at least 0.8 to a paragraph in an earlier document."""
    n_spans = F.size("removed_spans").cast("long").alias("n_spans")
    return remove_repeated_paragraphs(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_repeated",
        "n_removed",
        n_spans,
        "text",
        "removed_spans",
        "n_banded",
        "spared_spans",
    )


def license_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's license labels and, as a baseline, its standard phrase matches, suppressed or not."""
    scanned = scan_licenses(read_table(spark, data_dir, "documents"))
    phrase_matches = F.filter(
        "license_matches", lambda match: match["kind"] == PHRASE.name
    )
    return scanned.select(
        "doc_id",
        "n_words",
        F.size(phrase_matches).cast("long").alias("n_base"),
        F.array_min(phrase_matches["first_word"]).alias("first_word"),
        F.array_max(phrase_matches["first_word"]).alias("last_word"),
        F.array_join(
            F.sort_array(F.array_distinct(phrase_matches["label"])), ","
        ).alias("base_labels"),
        F.array_join(
            F.sort_array(F.array_union(phrase_matches["label"], "licenses")), ","
        ).alias("labels"),
        F.col("license_score").alias("score"),
        "license_terms",
    )
