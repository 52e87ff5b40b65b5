import random
from collections import defaultdict
from itertools import combinations, groupby

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from suntally.llm import queries
from suntally.llm.packing import (
    RUN_ROWS,
    bucket_batches,
    optimal_boundaries,
    padded_batches,
    estimate_token_count,
)
from tests.comparing import values
from tests.llm.corpora import decode_documents, make_documents


@settings(deadline=None, max_examples=300)
@given(
    st.dictionaries(st.integers(1, 40), st.integers(1, 9), min_size=1, max_size=10),
    st.integers(1, 5),
)
def test_optimal_boundaries_minimize_padding(histogram, n_buckets):
    def count_padded_tokens(boundaries) -> int:
        return sum(
            count * min(bound for bound in boundaries if bound >= length)
            for length, count in histogram.items()
        )

    *shorter, longest = lengths = sorted(histogram)
    optimal = optimal_boundaries(
        np.array(lengths),
        np.array([histogram[length] for length in lengths]),
        n_buckets,
    )
    candidates = combinations(shorter, min(n_buckets - 1, len(shorter)))
    assert len(optimal) <= n_buckets
    assert count_padded_tokens(optimal) == min(
        count_padded_tokens([*candidate, longest]) for candidate in candidates
    )


def test_tokens_are_assigned_once_and_batches_fill_token_budget(spark):
    rng = random.Random(7)
    lengths = [
        (doc_id, rng.choice([9, rng.randint(1, 70), rng.randint(1, 200)]))
        for doc_id in range(600)
    ]
    lengths += [(None, 5), (3, 64), (3, 64), (700, None), (701, 0), (702, 10_000)]
    docs = make_documents(
        spark, [(doc_id, "", length) for doc_id, length in lengths], ", n_tokens long"
    )
    options = {"max_length": 64, "n_buckets": 4, "token_budget": 300}
    rows = bucket_batches(docs, "n_tokens", **options).collect()

    expected = [
        (n, start, min(64, length - start))
        for n, length in lengths
        for start in range(0, length or 0, 64)
    ]
    assert sorted(
        map(str, ((row.doc_id, row.token_start, row.n_tokens) for row in rows))
    ) == sorted(map(str, expected))
    boundaries = sorted({row.padded_length for row in rows})
    assert len(boundaries) == 4
    assert all(
        row.padded_length == min(bound for bound in boundaries if bound >= row.n_tokens)
        for row in rows
    )

    batches = defaultdict(list)
    for row in rows:
        batches[row.batch_id].append(row)
    assert sorted(batches) == list(range(len(batches)))
    for batch_id, batch_rows in batches.items():
        (length,) = {row.padded_length for row in batch_rows}
        is_last_in_bucket = (
            batch_id + 1 == len(batches)
            or batches[batch_id + 1][0].padded_length != length
        )
        assert sorted(row.slot for row in batch_rows) == list(range(len(batch_rows)))
        assert len(batch_rows) == 300 // length or (
            is_last_in_bucket and len(batch_rows) < 300 // length
        )
    assert set(
        bucket_batches(docs.repartition(5), "n_tokens", **options).collect()
    ) == set(rows)


@pytest.mark.parametrize("hot_id", [None, -1])
def test_skewed_id_is_spread_across_its_bucket(spark, hot_id):
    doc_id = F.when(F.col("id") % 3 > 0, F.col("id")).otherwise(hot_id)
    packed = bucket_batches(
        spark.range(60_000).select(doc_id.alias("doc_id")),
        F.lit(8),
        max_length=8,
        token_budget=80,
    )
    rows = values(packed, "batch_id", "slot", "doc_id")
    assert [(batch_id, slot) for batch_id, slot, _ in rows] == [
        divmod(i, 10) for i in range(60_000)
    ]
    run_lengths = [
        len(list(run)) for key, run in groupby(row[2] for row in rows) if key == hot_id
    ]
    assert sum(run_lengths) == 20_000 and max(run_lengths) <= 2 * RUN_ROWS


def test_empty_text_counts_only_the_eos_token(spark):
    docs = make_documents(spark, enumerate([None, "", " a\tb\n"]))
    assert values(
        bucket_batches(docs, estimate_token_count()), "doc_id", "n_tokens"
    ) == [(0, 1), (1, 1), (2, 3)]


def test_empty_input_and_invalid_token_budget(spark):
    assert (
        bucket_batches(make_documents(spark, []), estimate_token_count()).count() == 0
    )
    with pytest.raises(ValueError, match="token_budget"):
        bucket_batches(
            make_documents(spark, []),
            estimate_token_count(),
            max_length=10,
            token_budget=9,
        )


def test_sequences_preserve_token_ids_and_pad_to_uniform_length(spark):
    rows = [
        (1, list(range(1, 11))),
        (2, []),
        (3, None),
        (None, [7]),
        (None, [8]),
        (4, [5, 6]),
        (4, [5, 6]),
    ]
    docs = make_documents(
        spark, [(doc_id, "", ids) for doc_id, ids in rows], ", digest array<int>"
    )
    packed = bucket_batches(
        docs, "digest", max_length=4, n_buckets=2, token_budget=8
    ).checkpoint()
    assert values(packed, "doc_id", "token_start", "ids") == [
        *[(1, 0, [1, 2, 3, 4]), (1, 4, [5, 6, 7, 8]), (1, 8, [9, 10])],
        *[(4, 0, [5, 6]), (4, 0, [5, 6]), (None, 0, [7]), (None, 0, [8])],
    ]
    batches = [
        batch
        for _, batch in values(
            padded_batches(packed, pad_id=0), "batch_id", "input_ids"
        )
    ]
    assert [np.shape(batch) for batch in batches] == [(4, 2), (1, 2), (2, 4)]
    expected_sequences = [ids for *_, ids in values(packed, "batch_id", "slot", "ids")]
    assert [
        list(filter(None, sequence)) for batch in batches for sequence in batch
    ] == expected_sequences


def test_query_batches_decode_to_original_documents(spark, small_corpus):
    docs = queries.read_table(spark, small_corpus, "documents")
    assert decode_documents(queries.length_batches(spark, small_corpus)) == dict(
        values(docs, "doc_id", "text")
    )
