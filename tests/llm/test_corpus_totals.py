"""Tests for corpus totals on skewed data, where most rows are duplicates of one row. All text is synthetic."""

import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from suntally.llm.corpus_totals import SHARD_BYTES, KeyOccurrences, map_with_totals
from suntally.llm.frames import select_keyed_texts
from suntally.llm.suffix_dedup import remove_repeated_substrings
from suntally.llm.word_baseline import unigram_scores
from tests.comparing import values

HOT_TEXT = " ".join(f"ka{i}" for i in range(100))
N_COPIES = 2 * SHARD_BYTES // len(HOT_TEXT)
ROWS = [
    (None, HOT_TEXT, N_COPIES),
    (1, f"{HOT_TEXT} lo", 1),
    (2, "lo mi", 2),
    (3, "ka7 vex", 1),
]


@pytest.fixture(scope="module")
def docs(spark):
    counts_df = spark.createDataFrame(ROWS, "doc_id BIGINT, text STRING, n INT")
    return counts_df.select(
        "doc_id", F.explode(F.array_repeat("text", "n")).alias("text")
    )


def test_shards_receive_duplicates_as_one_row_with_count(docs):
    def extract_keys(shard: pa.Table) -> KeyOccurrences:
        return KeyOccurrences(
            np.zeros(len(shard), np.uint64), shard["copies"].to_numpy(), shard
        )

    def attach_totals(shard: pa.Table, totals: np.ndarray) -> pa.Table:
        return pa.table({"copies": shard["copies"], "total": totals.astype(np.int64)})

    totals_df = map_with_totals(
        select_keyed_texts(docs),
        extract_keys,
        attach_totals,
        "copies BIGINT, total BIGINT",
    )
    assert values(totals_df, "copies", "total") == [
        (copies, N_COPIES + 4) for copies in (1, 1, 2, N_COPIES)
    ]


def test_unigram_baseline_counts_every_duplicate(docs):
    counts = Counter()
    for _, text, copies in ROWS[:3]:
        counts.update(dict.fromkeys([*text.split(), None], copies))
    denominator = counts.total() + 0.5 * (len(counts) + 1)
    scored_row = (
        unigram_scores(docs, ~F.col("doc_id").eqNullSafe(3)).where("doc_id = 3").first()
    )
    assert (scored_row.n_tokens, scored_row.n_known, scored_row.train_tokens) == (
        3,
        2,
        counts.total(),
    )
    expected = sum(
        math.log10((counts[token] + 0.5) / denominator)
        for token in ("ka7", "vex", None)
    )
    assert scored_row.base_score == pytest.approx(expected, rel=1e-12)


def test_substring_deduplication_returns_result_for_every_duplicate_row(docs):
    counts_df = remove_repeated_substrings(docs).groupBy("doc_id", "n_removed").count()
    assert values(counts_df, *counts_df.columns) == [
        (1, 0, 1),
        (2, 0, 2),
        (3, 0, 1),
        (None, len(HOT_TEXT), N_COPIES),
    ]
