"""A smoothed word-level unigram model, used as a baseline for other language models."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from suntally.llm.arrays import lengths_to_row_indices
from suntally.llm.corpus_totals import KeyOccurrences, map_with_totals
from suntally.llm.frames import (
    DOC_KEY,
    join_doc_attributes,
    select_keyed_texts,
    materialize,
)
from suntally.llm.texts import Texts, Words

END_OF_TEXT = np.uint64(0)
SMOOTHING = 0.5
SUMS_SCHEMA = (
    "doc_order BIGINT, text_hash BIGINT, n_tokens BIGINT, n_known BIGINT, log_counts DOUBLE, "
    "trained_tokens BIGINT, trained_types DOUBLE"
)


def unigram_scores(docs: DataFrame, is_training: Column) -> DataFrame:
    """Fit on the training rows and add ``n_tokens``, ``n_known``, ``train_tokens`` and ``base_score`` to every row.

    Tokens are the words, with ASCII letters lowercased, plus an end-of-text token. A null or empty text has only that
    token. The score is the sum of ``log10((c + 0.5) / (N + 0.5 * (V + 1)))``, where c is the token's count among the N
    training tokens and V is the vocabulary size. A null ``is_training`` is treated as false, and duplicate rows are
    each counted. The vocabulary stays distributed, so it can be arbitrarily large.
    """
    texts = select_keyed_texts(docs, is_training=F.coalesce(is_training, F.lit(False)))
    stats = materialize(
        map_with_totals(
            texts, _extract_token_occurrences, _aggregate_document_stats, SUMS_SCHEMA
        )
    )
    n_tokens, vocab_size = (
        total or 0
        for total in stats.agg(F.sum("trained_tokens"), F.sum("trained_types")).first()
    )
    log_denominator = F.log10(F.lit(n_tokens + SMOOTHING * (round(vocab_size) + 1)))
    score = F.col("log_counts") - F.col("n_tokens") * log_denominator
    train_tokens = F.lit(n_tokens).cast("long").alias("train_tokens")
    return join_doc_attributes(
        docs,
        stats.select(
            *DOC_KEY, "n_tokens", "n_known", train_tokens, score.alias("base_score")
        ),
    )


def _extract_token_occurrences(shard: pa.Table) -> KeyOccurrences:
    words = Words.of(Texts.of(shard["text"]))
    row_indices = lengths_to_row_indices(words.counts + 1)
    weights = (shard["is_training"].to_numpy() * shard["copies"].to_numpy())[
        row_indices
    ]
    return KeyOccurrences(
        np.insert(words.hashes, words.offsets[1:], END_OF_TEXT),
        weights,
        (shard, row_indices, weights),
    )


def _aggregate_document_stats(context: tuple, counts: np.ndarray) -> pa.Table:
    """Aggregate token statistics per document.

    Each of a training token's c occurrences adds 1 / c to ``trained_types``, so the column sums to the vocabulary size.
    """
    shard, row_indices, weights = context
    text_stats = {
        "n_tokens": np.bincount(row_indices),
        "n_known": np.bincount(row_indices[counts > 0], minlength=len(shard)),
        "log_counts": np.bincount(row_indices, np.log10(counts + SMOOTHING)),
    }
    training_stats = {
        "trained_tokens": np.bincount(row_indices, weights).astype(np.int64),
        "trained_types": np.bincount(row_indices, weights / np.maximum(counts, 1)),
    }
    row_stats = pa.table(
        {name: shard[name] for name in DOC_KEY} | text_stats | training_stats
    )
    doc_stats = row_stats.group_by(DOC_KEY, use_threads=False).aggregate(
        [(name, "max") for name in text_stats]
        + [(name, "sum") for name in training_stats]
    )
    return doc_stats.rename_columns(row_stats.column_names)
