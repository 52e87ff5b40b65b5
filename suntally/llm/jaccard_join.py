"""An exact Jaccard self-join on word shingles, with token-combination prefix filtering (Wang et al., SIGMOD 2016).

At most ``slack`` of a set's shingles can be missing from a similar set, so with shingles ordered from rare to frequent
the two share one of its first ``slack + 1``. That filter is selective only when those shingles are rare. Here, frequent
shingles are hashed into groups, and a group of class k is indexed by its k-combinations, which far fewer sets share. A
group has no matching combination only if at most k - 1 of its shingles match, so the prefix is extended until
eliminating every signature would take more than ``slack`` mismatches. Similar sets therefore always share a signature,
and every candidate pair is verified.
"""

from collections.abc import Sequence
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from suntally.llm.arrays import (
    stable_argsort,
    list_array,
    lengths_to_offsets,
    lengths_to_row_indices,
    concat_ranges,
    runs,
    sorted_unique_pairs,
)
from suntally.llm.components import relabel
from suntally.llm.corpus_totals import (
    KeyOccurrences,
    distinct_documents,
    map_with_totals,
)
from suntally.llm.frames import (
    DOC_KEY,
    join_doc_attributes,
    doc_id_of,
    filter_by_doc_keys,
    select_keyed_texts,
    materialize,
)
from suntally.llm.set_join import (
    BLOCK_WEIGHT,
    threshold_to_fraction,
    similar_pairs,
    similarity_classes,
)
from suntally.llm.texts import Texts, Words

SETS_SCHEMA = (
    "doc_order BIGINT, text_hash BIGINT, n_shingles BIGINT, "
    "n_shared BIGINT, tokens ARRAY<BIGINT>, signatures ARRAY<BIGINT>"
)
# Shingles in up to 32 documents are indexed individually, those in up to 1,024 in pairs, and the rest in triples.
CLASS_LIMITS = (32, 1024)


def jaccard_components(
    docs: DataFrame,
    *,
    shingle_words: int = 5,
    threshold: float = 0.8,
    class_limits: Sequence[int] = CLASS_LIMITS,
    block_weight: int = BLOCK_WEIGHT,
) -> DataFrame:
    """Add ``n_shingles``, ``component_id`` (the lowest id in the connected component) and ``component_size``.

    Words are split on ASCII whitespace, with A-Z lowercased. A document's set is its distinct shingles, or its whole
    text if it is shorter than one shingle. Two documents are linked if the Jaccard similarity of their sets is at least
    the threshold. Null or blank text has an empty set and no links; a component with only null ids has a null id.
    ``class_limits`` and ``block_weight`` affect performance only, not the result.
    """
    components = _compute_components(
        docs,
        shingle_words,
        threshold_to_fraction(threshold),
        class_limits,
        block_weight,
    )
    return join_doc_attributes(docs, components.drop("is_first"))


def drop_near_duplicates(
    docs: DataFrame, *, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep the first document of each component from ``jaccard_components``, also dropping duplicates of its row."""
    components = _compute_components(
        docs,
        shingle_words,
        threshold_to_fraction(threshold),
        CLASS_LIMITS,
        BLOCK_WEIGHT,
    )
    return filter_by_doc_keys(docs, components.where("is_first"))


def jaccard_links(
    docs: DataFrame,
    *,
    shingle_words: int = 5,
    threshold: float = 0.8,
    class_limits: Sequence[int] = CLASS_LIMITS,
) -> DataFrame:
    """Return the edges of the ``jaccard_components`` graph as ``first_id``, ``second_id`` and ``same_set``.

    Each distinct set is represented by its first document. Other documents with that set are linked only to the
    representative, and edges between different sets connect their representatives.
    """
    share = threshold_to_fraction(threshold)
    doc_set_ids, pairs = similar_pairs(
        _build_sets_with_signatures(docs, shingle_words, share, class_limits), share
    )
    doc_set_ids = materialize(doc_set_ids)
    representatives = materialize(
        doc_set_ids.groupBy(F.col("set_id").alias("vertex")).agg(
            F.min("doc_order").alias("component")
        )
    )
    same_set_edges = relabel(doc_set_ids, "set_id", representatives).select(
        F.col("set_id").alias("a"), F.col("doc_order").alias("b")
    )
    edges = relabel(
        relabel(pairs, "a", representatives), "b", representatives
    ).withColumn("same_set", F.lit(False))
    return edges.unionByName(
        same_set_edges.where(F.col("a") != F.col("b")).withColumn(
            "same_set", F.lit(True)
        )
    ).select(
        doc_id_of(F.least("a", "b")).alias("first_id"),
        doc_id_of(F.greatest("a", "b")).alias("second_id"),
        "same_set",
    )


def _compute_components(
    docs: DataFrame,
    width: int,
    share: Fraction,
    limits: Sequence[int],
    block_weight: int,
) -> DataFrame:
    sets = _build_sets_with_signatures(docs, width, share, limits)
    assignments = materialize(similarity_classes(sets, share, block_weight))
    key = F.struct(*DOC_KEY)
    component_stats = materialize(
        assignments.groupBy("class_id").agg(
            F.min(key).alias("first"), F.count("*").alias("size")
        )
    )
    singletons = sets.where(F.size("signatures") == 0).withColumns(
        {"first": key, "size": F.lit(1)}
    )
    return (
        assignments.join(component_stats, "class_id")
        .unionByName(singletons, allowMissingColumns=True)
        .select(
            *DOC_KEY,
            "n_shingles",
            doc_id_of("first.doc_order").alias("component_id"),
            F.col("size").alias("component_size"),
            (key == F.col("first")).alias("is_first"),
        )
    )


def _build_sets_with_signatures(
    docs: DataFrame, width: int, share: Fraction, limits: Sequence[int]
) -> DataFrame:
    extract_keys = partial(_find_shingles, width)
    finalize = partial(_compute_set_signatures, share, tuple(limits))
    return materialize(
        map_with_totals(
            select_keyed_texts(docs),
            extract_keys,
            finalize,
            SETS_SCHEMA,
            key_type=np.uint32,
            total_type=np.uint16,
        )
    )


def _find_shingles(width: int, shard: pa.Table) -> KeyOccurrences:
    shard = distinct_documents(shard)
    doc_indices, tokens = sorted_unique_pairs(
        *Words.of(Texts.of(shard["text"])).shingles(width)
    )
    return KeyOccurrences(tokens, 1, (shard, doc_indices, tokens))


def _compute_set_signatures(
    share: Fraction, limits: tuple[int, ...], context: tuple, frequencies: np.ndarray
) -> pa.Table:
    """Return one row per document. If no prefix token occurs elsewhere, it cannot match and its tokens are omitted."""
    shard, doc_indices, tokens = context
    sizes = np.bincount(doc_indices, minlength=len(shard))
    n_shared = np.bincount(doc_indices[frequencies > 1], minlength=len(shard))
    is_candidate = (n_shared >= _min_overlap(sizes, share))[doc_indices]
    doc_indices = doc_indices[is_candidate]
    tokens = tokens[is_candidate]
    frequencies = frequencies[is_candidate]
    signature_doc_indices, signatures = prefix_signatures(
        doc_indices, tokens, frequencies, share, limits
    )
    columns = {
        "n_shingles": sizes,
        "n_shared": n_shared,
        "tokens": list_array(tokens, doc_indices, len(shard)),
        "signatures": list_array(signatures, signature_doc_indices, len(shard)),
    }
    return pa.table({name: shard[name] for name in DOC_KEY} | columns)


def prefix_signatures(
    doc_indices: np.ndarray,
    tokens: np.ndarray,
    frequencies: np.ndarray,
    share: Fraction,
    limits: tuple[int, ...],
) -> tuple[np.ndarray, np.ndarray]:
    """Return the document index and hash of each token combination in the extended prefixes of sorted sets.

    The number of groups per class grows with set size, which keeps the number of combinations linear in that size.
    Similar sets must use the same group count, so it is fixed per power-of-two size level, and each set also emits
    signatures at the levels of the smaller sets it could match.
    """
    frequency_order = stable_argsort(doc_indices << 16 | frequencies)
    starts, sizes = runs(doc_indices)
    min_level, max_level = (
        np.frexp(size)[1] - 1 for size in (_min_overlap(sizes, share), sizes)
    )
    set_indices = lengths_to_row_indices(max_level - min_level + 1)
    level_sizes = 1 << concat_ranges(min_level, max_level - min_level + 1)
    starts, sizes = starts[set_indices], sizes[set_indices]
    # Each group needs k - 1 extra prefix tokens. Cap the group count so every set at the level has enough tokens.
    group_overhead = max(1, sum(range(len(limits) + 1)))
    n_groups = np.minimum(
        level_sizes - _min_overlap(level_sizes, share),
        (_min_overlap(level_sizes, share) - 1) // group_overhead,
    )

    token_indices = frequency_order[concat_ranges(starts, sizes)]
    set_level_ids = lengths_to_row_indices(sizes)
    tokens = tokens[token_indices]
    frequencies = frequencies[token_indices]
    n_groups = n_groups[set_level_ids]
    n_extra_tokens = np.searchsorted(limits, frequencies) * (n_groups > 0)
    buckets = (
        (tokens >> 1).view(np.int64) % np.maximum(n_groups, 1) * (n_extra_tokens > 0)
    )
    group_ids = (lengths_to_offsets(sizes)[set_level_ids] + buckets) * (
        len(limits) + 1
    ) + n_extra_tokens
    group_order = stable_argsort(group_ids)
    rank_in_group = np.empty(len(token_indices), np.int64)
    rank_in_group[group_order] = concat_ranges(0, runs(group_ids[group_order])[1])

    cum_mismatches = lengths_to_offsets(rank_in_group >= n_extra_tokens)
    slack = sizes - _min_overlap(sizes, share)
    in_prefix = (
        cum_mismatches[:-1] - cum_mismatches[lengths_to_offsets(sizes)[set_level_ids]]
        <= slack[set_level_ids]
    )
    prefix = group_order[in_prefix[group_order]]
    ends, signatures = _hash_combinations(
        tokens[prefix], rank_in_group[prefix], n_extra_tokens[prefix]
    )
    is_shared = frequencies[prefix[ends]] > 1
    return sorted_unique_pairs(
        doc_indices[token_indices[prefix[ends[is_shared]]]], signatures[is_shared]
    )


def _hash_combinations(
    tokens: np.ndarray, rank_in_group: np.ndarray, n_extra_tokens: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sum each token with every combination of ``n_extra_tokens`` tokens that precede it in its group."""
    ends = last_selected = np.arange(len(tokens))
    sums = tokens
    for n_selected in range(n_extra_tokens.max(initial=0)):
        is_incomplete = n_extra_tokens[ends] > n_selected
        n_choices = np.where(is_incomplete, rank_in_group[last_selected], 1)
        last_selected = concat_ranges(
            last_selected - rank_in_group[last_selected] * is_incomplete, n_choices
        )
        ends = np.repeat(ends, n_choices)
        sums = np.repeat(sums, n_choices) + tokens[last_selected] * np.repeat(
            is_incomplete, n_choices
        )
    return ends, sums


def _min_overlap(sizes: np.ndarray, share: Fraction) -> np.ndarray:
    return -(-sizes * share.numerator // share.denominator)
