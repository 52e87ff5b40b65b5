import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from suntally.llm import periodic_runs
from suntally.llm.arrays import lengths_to_offsets
from suntally.llm.periodic_runs import find_periodic_runs, maximal_runs
from suntally.llm.recompression import Grammar
from tests.llm.brute_force import collapse_runs, find_runs, split_words
from tests.llm.corpora import assert_other_columns_kept, make_documents, random_text

LOOPS = st.lists(
    st.tuples(st.lists(st.integers(0, 2), max_size=7), st.integers(1, 6)), max_size=5
)
SEQUENCE = LOOPS.map(
    lambda repeats: [symbol for pattern, count in repeats for symbol in pattern * count]
)
SEQUENCES = st.lists(SEQUENCE, min_size=1, max_size=4)


def ragged(sequences: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    return np.array(
        [x for seq in sequences for x in seq], np.int32
    ), lengths_to_offsets([len(seq) for seq in sequences])


def fibonacci_word(length: int) -> list[int]:
    previous, current = [0], [0, 1]
    while len(current) < length:
        previous, current = current, current + previous
    return current[:length]


def common_prefix_length(left: list, right: list) -> int:
    return next(
        (i for i, (a, b) in enumerate(zip(left, right)) if a != b),
        min(len(left), len(right)),
    )


@given(SEQUENCES)
@settings(deadline=None, max_examples=60)
def test_common_prefix_and_suffix_match_brute_force_for_all_position_pairs(sequences):
    grammar = Grammar.of(*ragged(sequences))
    for row, seq in enumerate(sequences):
        if seq:
            pairs = [(i, j) for i in range(len(seq) + 1) for j in range(len(seq) + 1)]
            query = np.full(len(pairs), row), *np.array(pairs).T
            assert grammar.common_prefix(*query).tolist() == [
                common_prefix_length(seq[i:], seq[j:]) for i, j in pairs
            ]
            suffix_lengths = [
                common_prefix_length(seq[:i][::-1], seq[:j][::-1]) for i, j in pairs
            ]
            assert grammar.common_suffix(*query).tolist() == suffix_lengths


def test_grammar_size_is_logarithmic_for_repetitive_text():
    grammar = Grammar.of(
        *ragged([fibonacci_word(200_000), [0, 1, 2] * 50_000, [1] * 100_000])
    )
    assert (grammar.length > 1).sum() < 200 and grammar.height < 60
    assert grammar.length[grammar.roots].tolist() == [200_000, 150_000, 100_000]


@given(SEQUENCES, st.sampled_from([2, 3, 7, 12]))
@settings(deadline=None, max_examples=300)
def test_finds_all_runs_without_crossing_document_boundaries(sequences, min_length):
    symbols, offsets = ragged(sequences)
    assert maximal_runs(symbols, offsets, min_length).T.tolist() == [
        [offset + start, offset + start + length, period]
        for offset, seq in zip(offsets, sequences)
        for start, length, period in find_runs(seq, min_length)
    ]


def test_finds_nested_runs_with_small_batch_sizes(monkeypatch):
    monkeypatch.setattr(periodic_runs, "CANDIDATES_AT_ONCE", 100)
    monkeypatch.setattr(periodic_runs, "QUERIES_AT_ONCE", 70)
    word = fibonacci_word(1500)
    actual = [
        (start, end - start, period)
        for start, end, period in maximal_runs(*ragged([word]), 12).T.tolist()
    ]
    assert actual == find_runs(word, 12) and len(actual) == 299


def test_edge_case_rows_match_brute_force(spark):
    rng = random.Random(1)
    periodic_text = (
        f"{random_text(rng, 9)} {(random_text(rng, 7) + ' ') * 3}{random_text(rng, 5)}"
    )
    texts = [
        None,
        "",
        " \t\n",
        "a " * 11,
        "a " * 12,
        "a A " * 6,
        "x y " * 12,
        periodic_text,
        periodic_text,
        "a b " * 7 + "b " * 12,
    ]
    rows = [*enumerate(texts), (None, periodic_text), (7, periodic_text)]
    result_df = find_periodic_runs(
        make_documents(spark, rows).withColumn("runs", F.lit(1)), separator=" "
    )
    actual = result_df.collect()
    assert [(row.doc_id, row.text) for row in actual] == rows
    for row in actual:
        words = split_words(row.text)
        kept_words = collapse_runs(words, find_runs(words, 12))
        assert [tuple(run) for run in row.runs] == find_runs(words, 12)
        assert (row.n_words, row.n_dropped, row.collapsed) == (
            len(words),
            len(words) - len(kept_words),
            " ".join(kept_words),
        )
    assert_other_columns_kept(result_df)


def test_collapsing_runs_preserves_whitespace_in_remaining_text(spark):
    rows = [
        (1, "  Menu:\n" + "home\tabout\n" * 8 + "\nText é. "),
        (2, " left\n\nalone "),
        (3, None),
    ]
    collapsed = [
        row.collapsed
        for row in find_periodic_runs(make_documents(spark, rows)).collect()
    ]
    assert collapsed == ["  Menu:\nhome\tabout\n\nText é. ", " left\n\nalone ", ""]


def test_processes_long_texts_without_truncation(spark):
    pattern = " ".join(map(str, range(200_000)))
    rows = [(1, f"start {pattern} {pattern} end"), (2, "la " * 300_000)]
    actual = find_periodic_runs(make_documents(spark, rows)).collect()
    assert [[tuple(run) for run in row.runs] for row in actual] == [
        [(1, 400_000, 200_000)],
        [(0, 300_000, 1)],
    ]
    assert [row.collapsed for row in actual] == [f"start {pattern} end", "la "]


def test_accepts_empty_input_and_rejects_invalid_min_words(spark):
    assert find_periodic_runs(make_documents(spark, [])).collect() == []
    with pytest.raises(ValueError, match="at least two"):
        find_periodic_runs(make_documents(spark, []), min_words=1)
