"""Exact and near-duplicate paragraph removal across documents, using MinHash LSH.

A paragraph is a single line or a block of wrapped lines. Copied text is often embedded in a longer paragraph, where
comparing whole paragraphs would miss it, so repeated passages are also extracted as paragraphs of their own. Probes
(n-grams sampled at syncmer positions) filter out text that cannot be repeated. Every remaining window is then counted,
which gives each passage its exact boundaries. Paragraphs get banded MinHash signatures and are joined on band
collisions, verified by exact Jaccard similarity and clustered into connected components. The first document in a
component keeps its paragraphs; they are removed from the others.
"""

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from suntally.llm.arrays import (
    GOLDEN_GAMMA,
    find_syncmers,
    list_array,
    mix64,
    lengths_to_offsets,
    lengths_to_row_indices,
    concat_ranges,
    runs,
    sorted_unique_pairs,
)
from suntally.llm.corpus_totals import (
    KeyOccurrences,
    distinct_documents,
    map_with_totals,
)
from suntally.llm.frames import DOC_KEY, select_keyed_texts, materialize
from suntally.llm.removal import SPANS_TYPE, remove_spans, merge_spans
from suntally.llm.set_join import threshold_to_fraction, similarity_classes
from suntally.llm.texts import Texts, Words, span_hashes

PARAGRAPH_SCHEMA = (
    "doc_order BIGINT, text_hash BIGINT, start INT, end INT, first_word INT, end_word INT, doc_words INT, "
    "is_line BOOLEAN, tokens ARRAY<BIGINT>, signatures ARRAY<BIGINT>"
)


@dataclass(frozen=True)
class Banding:
    bands: int
    rows: int

    @classmethod
    def tuned(cls, threshold: float, recall: float, max_hashes: int) -> "Banding":
        """Choose the most rows per band that still reach ``recall`` at ``threshold``, to minimize false positives."""
        for rows in range(max_hashes, 0, -1):
            for bands in range(1, max_hashes // rows + 1):
                if cls(bands, rows).collision_chance(threshold) >= recall:
                    return cls(bands, rows)
        raise ValueError(
            f"{max_hashes} hashes cannot reach a recall of {recall} at a similarity of {threshold}"
        )

    def collision_chance(self, similarity: float) -> float:
        return 1 - math.pow(1 - similarity**self.rows, self.bands)

    def keys(
        self, shingles: np.ndarray, starts: np.ndarray, counts: np.ndarray
    ) -> np.ndarray:
        """Compute one row of band keys for each non-empty range of shingles."""
        values = shingles[concat_ranges(starts, counts)].astype(np.uint32)
        offsets = lengths_to_offsets(counts)[:-1]
        seeds = mix64(np.arange(1, self.bands * self.rows + 1)).reshape(
            self.bands, self.rows
        )
        keys = np.repeat(seeds[:, :1], len(starts), axis=1)
        for band, multipliers in zip(keys, seeds.astype(np.uint32) | 1):
            for multiplier in multipliers:
                band *= GOLDEN_GAMMA
                band += np.minimum.reduceat(values * multiplier, offsets)
        return mix64(keys.T)


@dataclass(frozen=True)
class _DedupConfig:
    shingle_words: int
    min_words: int
    passage_words: int
    wrap_bytes: int
    banding: Banding

    @property
    def gap(self) -> int:
        """The maximum syncmer spacing at which every window of ``min_words`` contains a complete probe."""
        return (self.min_words - self.shingle_words + 1) // 2

    @property
    def probe_words(self) -> int:
        """The probe length. It covers all words that determine a syncmer, so equal windows contain equal probes."""
        return self.gap + self.shingle_words


def remove_repeated_paragraphs(
    docs: DataFrame,
    *,
    shingle_words: int = 5,
    threshold: float = 0.8,
    min_words: int = 32,
    passage_words: int = 50,
    wrap_bytes: int = 200,
    boilerplate_words: int = 20,
    boilerplate_docs: int = 3,
    recall: float = 0.999,
    max_hashes: int = 64,
) -> DataFrame:
    """Remove paragraphs whose connected component of similar paragraphs includes an earlier document.

    The result has the deduplicated ``text``, the columns from ``remove_spans``, and ``n_repeated``: the number of
    lines, plus passages separate from those lines, that are similar to one in another document, including first
    occurrences. ``n_banded`` counts the removed bytes in lines and blocks, which MinHash alone finds; the rest are
    found only as repeated passages. ``spared_spans`` lists boilerplate that was kept although an earlier document also
    contains it.

    Consecutive lines of up to ``wrap_bytes`` each, with no blank line between them, may be one wrapped paragraph. Such
    a block is also compared as a whole if it has at least ``min_words`` words, so line break positions do not matter.

    Lines of any length are compared. A line shorter than ``shingle_words`` is a single shingle and counts as
    boilerplate, as does one shorter than ``boilerplate_words`` whose component spans at least ``boilerplate_docs``
    documents. Boilerplate is removed and counted only if it is adjacent to another duplicate or makes up the whole
    document. Set ``boilerplate_words=0`` to disable this exemption.

    Null and empty texts are unchanged, as are duplicates confined to one document. A pair exactly at the threshold is
    found with probability ``recall``, more similar pairs with higher probability, and pairs below it are never linked.
    A verbatim passage of at least ``min_words`` is removed in full regardless of its position. A repeated passage of at
    least ``passage_words`` is also linked to its near-duplicate paragraphs.
    """
    if not shingle_words < min_words <= passage_words:
        raise ValueError("Expected shingle_words < min_words <= passage_words")
    rules = _DedupConfig(
        shingle_words,
        min_words,
        passage_words,
        wrap_bytes,
        Banding.tuned(threshold, recall, max_hashes),
    )
    clustered = _assign_similarity_classes(
        _find_candidate_paragraphs(docs, rules), threshold
    )

    key = F.struct(*DOC_KEY)
    class_docs = clustered.select("class_id", key.alias("key")).distinct()
    class_stats = class_docs.groupBy("class_id").agg(
        F.min("key").alias("first"), F.count("*").alias("n_docs")
    )
    repeated = clustered.join(
        materialize(class_stats.where(F.col("n_docs") > 1)), "class_id"
    )
    n_words = F.col("end_word") - F.col("first_word")
    is_short_or_frequent = (n_words < shingle_words) | (
        F.col("n_docs") >= boilerplate_docs
    )
    boilerplate = (
        F.col("is_line") & (n_words < boilerplate_words) & is_short_or_frequent
    )
    spans = _build_removal_spans(
        repeated.withColumns(
            {"is_copy": key != F.col("first"), "boilerplate": boilerplate}
        )
    )
    defaults = {
        "n_repeated": F.lit(0),
        "n_banded": F.lit(0),
        "spared_spans": F.array().cast(SPANS_TYPE),
    }
    deduplicated = remove_spans(docs, materialize(spans))
    return deduplicated.withColumns(
        {name: F.coalesce(name, default) for name, default in defaults.items()}
    )


def _find_candidate_paragraphs(docs: DataFrame, rules: _DedupConfig) -> DataFrame:
    """Find candidate duplicate lines, blocks and passages. The second pass reads only excerpts from the first."""
    extract_keys = partial(_find_keys, rules)
    finalize = partial(_select_lines_and_excerpts, rules)
    schema = f"{PARAGRAPH_SCHEMA}, text BINARY"
    candidates = map_with_totals(
        select_keyed_texts(docs),
        extract_keys,
        finalize,
        schema,
        key_type=np.uint32,
        total_type=np.uint8,
    )
    candidates = materialize(candidates)
    excerpts = candidates.where(F.isnotnull("text")).select(
        *DOC_KEY, "start", "first_word", "doc_words", "text"
    )
    extract_keys = partial(_find_windows, rules)
    finalize = partial(_find_repeated_passages, rules)
    schema = f"{PARAGRAPH_SCHEMA}, first_window BIGINT"
    passages = materialize(
        map_with_totals(excerpts, extract_keys, finalize, schema, total_type=np.uint32)
    )
    banded = (
        candidates.where(F.isnotnull("signatures"))
        .drop("text")
        .withColumn("is_banded", F.lit(True))
    )
    return banded.unionByName(
        passages.withColumn("is_banded", F.lit(False)), allowMissingColumns=True
    )


def _assign_similarity_classes(paragraphs: DataFrame, threshold: float) -> DataFrame:
    """Add a ``class_id`` to each paragraph. Short passages, the majority, are matched exactly and skip the join.

    Their class id is the hash of their first window, made negative to avoid colliding with the join's non-negative ids.
    """
    joined = materialize(
        similarity_classes(
            paragraphs.drop("first_window"), threshold_to_fraction(threshold)
        )
    )
    short = paragraphs.where(F.isnotnull("first_window"))
    return joined.union(
        short.withColumn(
            "class_id", F.col("first_window").bitwiseOR(-(2**63))
        ).select(joined.columns)
    )


def _build_removal_spans(repeated: DataFrame) -> DataFrame:
    """Compute per-document metrics and removal spans. Boilerplate-only runs are kept if the document has other text."""
    doc_window = Window.partitionBy(*DOC_KEY, "is_copy").orderBy(
        "first_word", "end_word"
    )
    preceding = doc_window.rowsBetween(Window.unboundedPreceding, -1)
    prev_end_word = F.max("end_word").over(preceding)
    prev_banded_end = F.max(F.when(F.col("is_banded"), F.col("end"))).over(preceding)
    run_window = Window.partitionBy(*DOC_KEY, "is_copy", "run")
    covers_document = F.max("end_word").over(run_window) - F.min("first_word").over(
        run_window
    ) == F.col("doc_words")
    flagged = materialize(
        repeated.withColumn(
            "opens", F.coalesce(F.col("first_word") > prev_end_word, F.lit(True))
        )
        .withColumn(
            "n_new",
            F.greatest(F.col("end") - F.greatest("start", prev_banded_end), F.lit(0)),
        )
        .withColumn("run", F.count_if("opens").over(doc_window))
        .withColumn(
            "spared", F.bool_and("boilerplate").over(run_window) & ~covers_document
        )
        .select(
            *DOC_KEY,
            "is_copy",
            "run",
            "is_line",
            "is_banded",
            "spared",
            "start",
            "end",
            "n_new",
        )
    )
    is_removed, is_retained = (
        F.col("is_copy") & condition
        for condition in (~F.col("spared"), F.col("spared"))
    )
    run_stats = flagged.groupBy(*DOC_KEY, "is_copy", "run", "spared").agg(
        F.count_if("is_line").alias("n_lines"),
        F.sum(F.when(is_removed & F.col("is_banded"), F.col("n_new"))).alias(
            "n_banded"
        ),
        F.struct(F.min("start").alias("start"), F.max("end").alias("end")).alias(
            "span"
        ),
    )
    doc_stats = run_stats.groupBy(*DOC_KEY).agg(
        F.sum(F.when(~F.col("spared"), F.greatest("n_lines", F.lit(1)))).alias(
            "n_repeated"
        ),
        F.sum("n_banded").alias("n_banded"),
        F.sort_array(F.collect_list(F.when(is_retained, F.col("span")))).alias(
            "spared_spans"
        ),
    )
    return doc_stats.join(merge_spans(flagged.where(is_removed)), DOC_KEY, "left")


def _find_keys(rules: _DedupConfig, shard: pa.Table) -> KeyOccurrences:
    """Return the band keys of lines and blocks, followed by the probe hashes. Probes count once per document."""
    shard = distinct_documents(shard)
    texts = Texts.of(shard["text"])
    words = Words.of(texts)
    shingles = words.ngrams(rules.shingle_words)

    probes = find_syncmers(shingles, rules.gap)
    doc_indices = np.searchsorted(words.offsets, probes, "right") - 1
    in_bounds = probes + rules.probe_words <= words.offsets[doc_indices + 1]
    probes = probes[in_bounds]
    doc_indices = doc_indices[in_bounds]
    hashes = words.ngrams_at(probes, rules.probe_words)
    weights = np.zeros(len(probes), np.uint64)
    weights[np.unique(hashes + mix64(doc_indices), return_index=True)[1]] = 1

    breaks = np.union1d(
        np.searchsorted(words.starts, np.flatnonzero(texts.data == ord("\n"))),
        words.offsets,
    )
    lines = np.column_stack([breaks[:-1], breaks[1:]])
    starts, ends = lines[np.diff(breaks) < rules.shingle_words].T
    line_shingles = shingles.copy()
    line_shingles[starts] = _phrase_hashes(words, starts, ends)
    blocks = _find_wrapped_blocks(rules, texts, words, lines)
    bands = np.concatenate(
        [_band_keys(rules, line_shingles, lines), _band_keys(rules, shingles, blocks)]
    )

    keys = np.concatenate([bands.ravel(), hashes])
    weights = np.concatenate([np.ones(bands.size, np.uint64), weights])
    return KeyOccurrences(
        keys,
        weights,
        (shard, texts, words, shingles, line_shingles, lines, blocks, bands, probes),
    )


def _find_wrapped_blocks(
    rules: _DedupConfig, texts: Texts, words: Words, lines: np.ndarray
) -> np.ndarray:
    """Return the word ranges of blocks of two or more consecutive short lines."""
    starts = words.starts[lines[:, 0]]
    ends = words.ends[lines[:, 1] - 1]
    n_blank_before = np.searchsorted(
        np.flatnonzero(texts.data == ord("\n")), starts
    ) - np.arange(len(lines))
    is_short = ends - starts <= rules.wrap_bytes
    first_lines, line_counts = runs(texts.owners(starts), n_blank_before, is_short)
    blocks = np.column_stack(
        [lines[first_lines, 0], lines[first_lines + line_counts - 1, 1]]
    )
    return blocks[
        is_short[first_lines]
        & (line_counts > 1)
        & (blocks[:, 1] - blocks[:, 0] >= rules.min_words)
    ]


def _select_lines_and_excerpts(
    rules: _DedupConfig, context: tuple, totals: np.ndarray
) -> pa.Table:
    """Select lines and blocks with a band collision, and the ``text`` of window runs whose probes are all shared."""
    shard, texts, words, shingles, line_shingles, lines, blocks, bands, probes = context
    band_totals, probe_totals = np.split(totals, [bands.size])
    has_collision = (band_totals.reshape(bands.shape) > 1).any(axis=1)
    lines, blocks = (
        lines[has_collision[: len(lines)]],
        blocks[has_collision[len(lines) :]],
    )

    n_unshared = lengths_to_offsets(
        np.bincount(probes[probe_totals == 1], minlength=len(shingles))
    )
    windows = _window_starts(rules, words)
    windows = windows[
        n_unshared[windows + rules.min_words - rules.probe_words + 1]
        == n_unshared[windows]
    ]
    run_starts, run_lengths = runs(windows - np.arange(len(windows)))
    excerpts = _covered_word_ranges(rules, windows[run_starts], run_lengths)
    excerpt_texts = texts.spans(
        words.starts[excerpts[:, 0]], words.ends[excerpts[:, 1] - 1]
    )

    zeros = np.zeros(len(shard), np.int32)
    origins = {
        "start": zeros,
        "first_word": zeros,
        "doc_words": words.counts.astype(np.int32),
    }
    locate = partial(
        _locate_paragraphs,
        pa.table({name: shard[name] for name in DOC_KEY} | origins),
        texts,
        words,
    )
    tables = [
        pa.table(
            locate(lines, is_line=True)
            | _compute_signatures(rules, line_shingles, lines)
        ),
        pa.table(
            locate(blocks, is_line=False) | _compute_signatures(rules, shingles, blocks)
        ),
        pa.table(locate(excerpts, is_line=False) | {"text": excerpt_texts.to_arrow()}),
    ]
    return pa.concat_tables(tables, promote_options="default")


def _find_windows(rules: _DedupConfig, excerpts: pa.Table) -> KeyOccurrences:
    """Return the hash of every window of ``min_words``, followed by the hash of every pair of adjacent windows."""
    texts = Texts.of(excerpts["text"])
    words = Words.of(texts)
    windows = _window_starts(rules, words)
    hashes = words.ngrams_at(windows, rules.min_words)
    pair_starts = np.flatnonzero(np.diff(windows) == 1)
    keys = np.concatenate(
        [hashes, mix64(hashes[pair_starts] * GOLDEN_GAMMA + hashes[pair_starts + 1])]
    )
    return KeyOccurrences(
        keys, 1, (excerpts, texts, words, windows, hashes, pair_starts)
    )


def _find_repeated_passages(
    rules: _DedupConfig, context: tuple, totals: np.ndarray
) -> pa.Table:
    """Find runs of repeated windows that always occur together, so every occurrence has the same boundaries.

    A run shorter than ``passage_words`` mostly overlaps its neighbours. Similarity matching would link it to them, and
    transitively to text that no earlier document contains, so it gets no signature. It is matched only to exact
    duplicates, by ``first_window``.
    """
    excerpts, texts, words, windows, hashes, pair_starts = context
    counts, pair_counts = np.split(totals, [len(windows)])
    is_run_start = np.ones(len(windows), bool)
    is_run_start[pair_starts + 1] = (pair_counts != counts[pair_starts]) | (
        pair_counts != counts[pair_starts + 1]
    )
    run_starts, run_lengths = runs(np.cumsum(is_run_start))
    # Periodic text repeats the same run consecutively; merge the repeats into one passage.
    first_runs, n_repeats = runs(hashes[run_starts], windows[run_starts] - run_starts)
    run_starts = run_starts[first_runs]
    run_lengths = run_lengths[first_runs]
    passages = _covered_word_ranges(rules, windows[run_starts], run_lengths * n_repeats)

    is_repeated = counts[run_starts] > 1
    is_long = run_lengths + rules.min_words > rules.passage_words
    long_passages = passages[is_repeated & is_long]
    short_passages = passages[is_repeated & ~is_long]
    locate = partial(_locate_paragraphs, excerpts, texts, words, is_line=False)
    tables = [
        pa.table(
            locate(long_passages)
            | _compute_signatures(
                rules, words.ngrams(rules.shingle_words), long_passages
            )
        ),
        pa.table(
            locate(short_passages)
            | {
                "first_window": hashes[run_starts[is_repeated & ~is_long]].view(
                    np.int64
                )
            }
        ),
    ]
    return pa.concat_tables(tables, promote_options="default")


def _window_starts(rules: _DedupConfig, words: Words) -> np.ndarray:
    return concat_ranges(
        words.offsets[:-1], np.maximum(words.counts - rules.min_words + 1, 0)
    )


def _covered_word_ranges(
    rules: _DedupConfig, starts: np.ndarray, n_windows: np.ndarray
) -> np.ndarray:
    return np.column_stack([starts, starts + n_windows + rules.min_words - 1])


def _locate_paragraphs(
    origins: pa.Table, texts: Texts, words: Words, paragraphs: np.ndarray, is_line: bool
) -> dict:
    """Convert word ranges to document-relative offsets. ``origins`` holds each text's start within its document."""
    starts, ends = paragraphs.T
    text_indices = np.searchsorted(words.offsets, starts, "right") - 1
    byte_shift = origins["start"].to_numpy()[text_indices] - texts.offsets[text_indices]
    word_shift = (
        origins["first_word"].to_numpy()[text_indices] - words.offsets[text_indices]
    )
    return {name: origins[name].take(text_indices) for name in DOC_KEY} | {
        "start": (words.starts[starts] + byte_shift).astype(np.int32),
        "end": (words.ends[ends - 1] + byte_shift).astype(np.int32),
        "first_word": (starts + word_shift).astype(np.int32),
        "end_word": (ends + word_shift).astype(np.int32),
        "doc_words": origins["doc_words"].take(text_indices),
        "is_line": np.full(len(paragraphs), is_line),
    }


def _compute_signatures(
    rules: _DedupConfig, shingles: np.ndarray, paragraphs: np.ndarray
) -> dict:
    starts, ends = paragraphs.T
    counts = np.maximum(ends - starts - rules.shingle_words + 1, 1)
    token_row_ids, tokens = sorted_unique_pairs(
        lengths_to_row_indices(counts), shingles[concat_ranges(starts, counts)]
    )
    band_row_ids = np.repeat(np.arange(len(paragraphs)), rules.banding.bands)
    return {
        "tokens": list_array(tokens, token_row_ids, len(paragraphs)),
        "signatures": list_array(
            _band_keys(rules, shingles, paragraphs).ravel(),
            band_row_ids,
            len(paragraphs),
        ),
    }


def _band_keys(
    rules: _DedupConfig, shingles: np.ndarray, paragraphs: np.ndarray
) -> np.ndarray:
    starts, ends = paragraphs.T
    return rules.banding.keys(
        shingles, starts, np.maximum(ends - starts - rules.shingle_words + 1, 1)
    )


def _phrase_hashes(words: Words, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    return span_hashes(words.hashes.view(np.uint8), 8 * starts, 8 * ends)
