import random
from collections import Counter

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from suntally.llm.arrays import (
    GOLDEN_GAMMA,
    find_syncmers,
    mix64,
    lengths_to_row_indices,
)
from suntally.llm.components import connected_components, find_component_roots
from suntally.llm.corpus_totals import KeyOccurrences, map_with_totals
from suntally.llm.frames import MATERIALIZE_CONF, select_keyed_texts, materialize
from suntally.llm.texts import Texts, Words, span_hashes
from tests.comparing import values
from tests.llm.corpora import (
    make_documents,
    find_connected_components,
    random_text,
    shingle_set,
    split_lowercase_words,
)


@settings(deadline=None)
@given(
    st.lists(
        st.none() | st.text("aAb é\t\n\x00\xa0", max_size=40), min_size=1, max_size=6
    ),
    st.integers(1, 5),
)
def test_shingle_hashes_are_equal_iff_shingles_are_equal(texts, width):
    row_indices, hashes = Words.of(Texts.of(pa.array(texts, pa.string()))).shingles(
        width
    )
    hashed = [set(hashes[row_indices == i].tolist()) for i in range(len(texts))]
    shingles = [shingle_set(text, width) for text in texts]
    assert [[len(a & b) for b in hashed] for a in hashed] == [
        [len(a & b) for b in shingles] for a in shingles
    ]


@settings(deadline=None)
@given(
    st.lists(st.lists(st.sampled_from("abc"), max_size=50), min_size=1, max_size=4),
    st.integers(1, 40),
)
def test_ngram_hashes_match_polynomial_hash_at_any_width(texts, width):
    words = Words.of(Texts.of(pa.array([" ".join(text) for text in texts])))
    remaining = np.repeat(words.offsets[1:], words.counts) - np.arange(
        len(words.hashes)
    )
    ngrams = (
        words.hashes[i : i + min(width, n_remaining)].tolist()
        for i, n_remaining in enumerate(remaining)
    )
    sums = [
        sum(word * int(GOLDEN_GAMMA) ** (width - 1 - i) for i, word in enumerate(ngram))
        % 2**64
        for ngram in ngrams
    ]
    expected = mix64(np.array(sums, np.uint64))
    full_ngram_starts = np.flatnonzero(remaining >= width)
    assert words.ngrams(width).tolist() == expected.tolist()
    assert (
        words.ngrams_at(full_ngram_starts, width).tolist()
        == expected[full_ngram_starts].tolist()
    )


@settings(deadline=None)
@given(st.lists(st.text("a\x00", min_size=1, max_size=30), max_size=12))
def test_span_hashes_depend_only_on_span_bytes(spans):
    texts = Texts.of(pa.array(spans + spans[::-1], pa.string()))
    hashes = span_hashes(texts.data, texts.offsets[:-1], texts.offsets[1:]).tolist()
    assert (
        len(set(zip(spans + spans[::-1], hashes)))
        == len(set(spans))
        == len(set(hashes))
    )


@settings(deadline=None)
@given(st.lists(st.integers(0, 20), max_size=80), st.integers(1, 12))
def test_syncmers_match_definition_and_respect_max_gap(hashes, gap):
    windows = [hashes[i : i + gap + 1] for i in range(len(hashes) - gap)]
    positions = find_syncmers(np.array(hashes), gap).tolist()
    assert positions == [
        i for i, window in enumerate(windows) if min(window) in (window[0], window[-1])
    ]
    assert np.diff([-1, *positions, len(windows)]).max() <= gap


@settings(deadline=None)
@given(st.lists(st.tuples(st.integers(0, 29), st.integers(0, 29)), max_size=40))
def test_in_memory_components_match_reference(edges):
    roots = find_component_roots(30, *np.array(edges, np.int64).reshape(-1, 2).T)
    assert dict(enumerate(roots.tolist())) == find_connected_components(
        range(30), edges
    )


def test_connected_components_of_chain_and_star_spanning_multiple_tasks(spark):
    edges = (
        [(n, n + 1) for n in range(150)]
        + [(1000, n) for n in range(1001, 1150)]
        + [(-5, -6)]
    )
    degenerate_edges = [(7, 7), (None, 3), (-6, -5)]
    result = connected_components(
        spark.createDataFrame(edges + degenerate_edges, "a long, b long"),
        edges_per_task=80,
    )
    components = dict(values(result, "vertex", "component"))
    assert find_connected_components(
        components, components.items()
    ) == find_connected_components(components, edges)
    assert len(set(components.values())) == 3


def test_map_with_totals_gives_each_occurrence_its_saturating_total(spark):
    rng = random.Random(1)
    texts = [random_text(rng, 30) + " hot" * 10 for _ in range(40)] + [None, ""]

    def extract_occurrences(shard):
        words = Words.of(Texts.of(shard["text"]))
        return KeyOccurrences(
            words.hashes,
            1,
            shard["doc_order"].take(lengths_to_row_indices(words.counts)),
        )

    totals = map_with_totals(
        select_keyed_texts(make_documents(spark, enumerate(texts))),
        extract_occurrences,
        lambda doc_keys, sums: pa.table(
            {"doc": doc_keys, "total": sums.astype(np.int64)}
        ),
        "doc long, total long",
        total_type=np.uint8,
    )
    counts = Counter(word for text in texts for word in split_lowercase_words(text))
    expected = [
        (doc_id, min(counts[word], 255))
        for doc_id, text in enumerate(texts)
        for word in split_lowercase_words(text)
    ]
    assert values(totals, "doc", "total") == sorted(expected)


def test_materialize_writes_to_checkpoint_dir_and_restores_conf(spark):
    original_conf = {key: spark.conf.get(key) for key in MATERIALIZE_CONF}
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in file for file in files
    )
    assert {key: spark.conf.get(key) for key in MATERIALIZE_CONF} == original_conf
