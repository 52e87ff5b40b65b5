import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from suntally.llm import queries, set_join, statements
from suntally.llm.arrays import mix64, lengths_to_row_indices, sorted_unique_pairs
from suntally.llm.components import find_component_roots
from suntally.llm.jaccard_join import (
    drop_near_duplicates,
    jaccard_components,
    jaccard_links,
    prefix_signatures,
)
from tests.comparing import assert_same_rows, values
from tests.llm.corpora import (
    assert_other_columns_kept,
    make_documents,
    replace_random_words,
    run_reference_sql,
    find_connected_components,
    random_text,
    shingle_set,
)


def compute_signature_sets(
    sets: list[range | set], frequencies: np.ndarray, threshold: Fraction
) -> list[set]:
    members = np.array([member for token_set in sets for member in token_set])
    set_ids, tokens = sorted_unique_pairs(
        lengths_to_row_indices([len(token_set) for token_set in sets]), mix64(members)
    )
    signature_set_ids, signatures = prefix_signatures(
        set_ids, tokens, frequencies[tokens % len(frequencies)], threshold, (4, 20)
    )
    return [
        set(signatures[signature_set_ids == set_id].tolist())
        for set_id in range(len(sets))
    ]


@settings(deadline=None, max_examples=500)
@given(
    st.integers(1, 300),
    st.sampled_from(
        [Fraction(3, 10), Fraction(1, 2), Fraction(4, 5), Fraction(9, 10), Fraction(1)]
    ),
    st.floats(0, 1),
    st.lists(st.sampled_from([2, 3, 10, 50, 65535]), min_size=1, max_size=9),
    st.integers(0, 10**6),
)
def test_sets_at_threshold_share_a_signature(
    n_common, threshold, split_ratio, frequencies, start
):
    n_exclusive = int(n_common / threshold) - n_common
    overlap_start = start + int(n_exclusive * split_ratio)
    sets = [
        range(start, overlap_start + n_common),
        range(overlap_start, start + n_exclusive + n_common),
    ]
    left, right = compute_signature_sets(
        sets, np.array(frequencies, np.uint16), threshold
    )
    assert left & right


def test_frequent_tokens_are_indexed_as_linear_number_of_combinations():
    (signatures,) = compute_signature_sets(
        [range(50_000)], np.array([1000], np.uint16), Fraction(9, 10)
    )
    assert 5_000 < len(signatures) < 50_000
    assert not signatures & set(mix64(np.arange(50_000)).tolist())


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    """Return a corpus with a chain of edits; a third is near-duplicates of one text, above and below the threshold."""
    rng = random.Random(3)
    hot_text = random_text(rng, 60)
    long_text = random_text(rng, 20_000)
    chain = [random_text(rng, 80)]
    for _ in range(25):
        chain.append(replace_random_words(rng, chain[-1], 2))
    threshold_cases = ["q r s t u v w", "q r s t u v", "Q R\tS\n\nT U"]
    samples = [
        None,
        "",
        " \n",
        "one",
        "One",
        "one two",
        "two one",
        long_text,
        replace_random_words(rng, long_text, 50),
        *threshold_cases,
    ]
    samples += [
        replace_random_words(rng, hot_text, rng.randrange(5)) for _ in range(60)
    ] + chain
    samples += [" ".join(rng.choices("ab", k=rng.randrange(3, 9))) for _ in range(40)]
    samples += [random_text(rng, 30) for _ in range(40)]
    rng.shuffle(samples)
    return samples


def brute_force_links(texts: list[str | None]) -> list[tuple[int, int]]:
    sets = [shingle_set(text, 3) for text in texts]
    pairs = combinations(enumerate(sets), 2)
    return [
        (a, b)
        for (a, left), (b, right) in pairs
        if left and 5 * len(left & right) >= 4 * len(left | right)
    ]


def test_components_match_brute_force_when_cells_are_split_into_blocks(spark, texts):
    docs = make_documents(spark, enumerate(texts))
    result = jaccard_components(
        docs, shingle_words=3, class_limits=(2, 8), block_weight=2000
    )
    components = find_connected_components(range(len(texts)), brute_force_links(texts))
    assert values(result, "doc_id", "n_shingles", "component_id", "component_size") == [
        (
            doc_id,
            len(shingle_set(text, 3)),
            components[doc_id],
            list(components.values()).count(components[doc_id]),
        )
        for doc_id, text in enumerate(texts)
    ]
    assert_other_columns_kept(result)


def test_near_duplicates_of_varying_length_are_linked_across_blocks(spark):
    rng = random.Random(5)
    words = random_text(rng, 90).split(" ")
    excerpts = (
        " ".join(words[rng.randrange(12) : rng.randrange(66, 91)]) for _ in range(300)
    )
    texts = [
        replace_random_words(rng, excerpt, rng.choice([1, 2, 2, 3, 3, 3, 4, 4, 5]))
        for excerpt in excerpts
    ]
    result = jaccard_components(
        make_documents(spark, enumerate(texts)), shingle_words=3, block_weight=1500
    )
    components = find_connected_components(range(len(texts)), brute_force_links(texts))
    assert 10 < len(set(components.values())) < 290
    assert values(result, "doc_id", "component_id") == sorted(components.items())


@pytest.fixture
def compared(spark, monkeypatch):
    """Return an accumulator that counts the candidate set pairs compared within blocks."""
    n_pairs = spark.sparkContext.accumulator(0)
    original_links = set_join._links

    def links_spy(block, threshold):
        n_hosts = int(block["is_host"].to_numpy().sum())
        n_pairs.add(n_hosts * (len(block) - n_hosts))
        return original_links(block, threshold)

    monkeypatch.setattr(set_join, "_links", links_spy)
    return n_pairs


def test_template_variants_avoid_all_pairs_comparison(spark, compared):
    rng = random.Random(7)
    n_texts = 3000
    sets_per_block = 100
    template = list(enumerate(random_text(rng, 60).split(" ")))
    edit_positions = [rng.sample(range(3, 57, 3), 3) for _ in range(n_texts)]
    texts = [
        " ".join(f"v{n}" if i in edited else word for i, word in template)
        for n, edited in enumerate(edit_positions)
    ]
    docs = make_documents(spark, enumerate(texts))
    block_weight = sets_per_block * (58 + set_join.SET_OVERHEAD)
    result = jaccard_components(
        docs, shingle_words=3, threshold=0.65, block_weight=block_weight
    )

    sets = [frozenset(map(hash, shingle_set(text, 3))) for text in texts]
    overlaps = (
        (a, b, len(sets[a] & sets[b])) for a, b in combinations(range(n_texts), 2)
    )
    links = [
        (a, b)
        for a, b, n in overlaps
        if 100 * n >= 65 * (len(sets[a]) + len(sets[b]) - n)
    ]
    assert len(links) < n_texts**2 / 20
    roots = find_component_roots(n_texts, *np.array(links).T)
    assert values(result, "doc_id", "component_id") == list(enumerate(roots.tolist()))
    assert compared.value < n_texts**2 / 4


def test_edited_copies_matching_only_the_original_are_not_compared_pairwise(
    spark, compared
):
    def make_edited_copy(words: list[str], doc_id: int) -> str:
        edit_positions = rng.sample(range(3, 97, 3), 1 + doc_id % 2)
        return " ".join(
            f"edit{doc_id}" if i in edit_positions else word
            for i, word in enumerate(words)
        )

    rng = random.Random(6)
    original = random_text(rng, 100)
    texts = [original] + [
        make_edited_copy(original.split(" "), doc_id) for doc_id in range(1, 2000)
    ]
    result = jaccard_components(
        make_documents(spark, enumerate(texts)), shingle_words=3, threshold=0.9
    )
    assert values(result, "doc_id", "component_id") == [
        (doc_id, doc_id % 2 * doc_id) for doc_id in range(2000)
    ]
    assert compared.value < len(texts)


def test_small_groups_are_packed_into_few_blocks_without_losing_links(
    spark, monkeypatch
):
    n_blocks = spark.sparkContext.accumulator(0)
    original_links = set_join._links

    def links_spy(block, threshold):
        n_blocks.add(1)
        return original_links(block, threshold)

    monkeypatch.setattr(set_join, "_links", links_spy)
    rng = random.Random(8)
    originals = [random_text(rng, 40) for _ in range(200)]
    texts = [
        f"{replace_random_words(rng, text, n_edits)} end{n_edits}"
        for text in originals
        for n_edits in range(3)
    ]
    result = jaccard_links(make_documents(spark, enumerate(texts)), shingle_words=3)
    assert values(result, "first_id", "second_id") == brute_force_links(texts) != []
    assert n_blocks.value < len(originals) / 5


def test_finds_all_links_between_distinct_sets(spark, texts):
    sets = [shingle_set(text, 3) for text in texts]
    canonical_ids = [sets.index(shingles) for shingles in sets]
    expected = [
        (a, b, sets[a] == sets[b])
        for a, b in brute_force_links(texts)
        if canonical_ids[a] == a and canonical_ids[b] in (a, b)
    ]
    links = jaccard_links(make_documents(spark, enumerate(texts)), shingle_words=3)
    assert values(links, "first_id", "second_id", "same_set") == expected


def test_dedup_keeps_one_row_per_component_with_null_or_duplicate_ids(spark):
    rng = random.Random(4)
    text_a, text_b, text_c = (random_text(rng, 200) for _ in range(3))
    rows = [
        (None, text_a),
        (7, text_a + " more"),
        (7, text_a + " more"),
        (9, text_a),
        (3, text_b),
        (3, text_b + " more"),
    ]
    deduplicated = drop_near_duplicates(
        make_documents(spark, [*rows, (None, text_c), (1, None), (2, None)])
    )
    assert values(deduplicated, "doc_id") == [1, 2, 3, 7, None]
    assert_other_columns_kept(deduplicated)


def test_empty_input(spark):
    assert jaccard_components(make_documents(spark, [])).count() == 0


def test_query_matches_reference_sql(spark, corpus):
    assert_same_rows(
        queries.similar_documents(spark, corpus),
        run_reference_sql(statements.SIMILAR_DOCUMENTS, corpus),
    )
