"""Exact substring deduplication using suffix arrays built by prefix-free parsing.

A window is the substring of length ``min_bytes`` at a given position. Identical windows are adjacent in suffix order,
so the corpus is suffix-sorted partition by partition:

1. Texts are split into phrases at triggers, so that every window contains at least one, and the phrases are counted.
2. A window containing a unique phrase cannot be a duplicate. All other windows are partitioned by their rarest phrase,
   which is the same for identical windows. Adjacent windows usually share it too, and are shuffled as one excerpt.
3. Each task sorts the suffixes of its excerpts using the suffix arrays of their dictionary and parse, compares adjacent
   windows byte by byte, and marks all but the earliest occurrence as duplicates.

Hashes are only used for partitioning, so collisions cannot change the result.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from suntally.llm.arrays import (
    bounded_slices,
    run_start_mask,
    stable_argsort,
    lengths_to_offsets,
    range_minima,
    concat_ranges,
    runs,
)
from suntally.llm.corpus_totals import (
    KeyOccurrences,
    distinct_documents,
    map_with_totals,
)
from suntally.llm.frames import DOC_KEY, select_keyed_texts, materialize
from suntally.llm.prefix_free import Triggers, sort_suffixes
from suntally.llm.removal import remove_spans, merge_spans
from suntally.llm.texts import Texts, sliding_view, span_hashes

# Bit i of `windows` is set if the window at `start + i` belongs to the excerpt. Null `content` marks a known duplicate
# of an earlier excerpt. `is_common` marks a hot phrase, which is too frequent for a single partition key (`route`).
EXCERPT_SCHEMA = """
    doc_order BIGINT, text_hash BIGINT, route INT, start INT, windows BIGINT, content BINARY, is_common BOOLEAN"""
SPAN_SCHEMA = "doc_order BIGINT, text_hash BIGINT, start INT, end INT"
WINDOWS_PER_EXCERPT = 64
EXCERPTS_PER_SORT = 2048


def remove_repeated_substrings(
    docs: DataFrame, *, min_bytes: int = 100, route_size: int = 8192
) -> DataFrame:
    """Remove every byte covered by a substring of length ``min_bytes`` that also occurs earlier in the corpus.

    An earlier occurrence is in an earlier document or at an earlier position in the same one, and may overlap the later
    one. Texts are compared as UTF-8 bytes, matches never cross document boundaries, and all matches are computed on the
    original input. The result has the deduplicated ``text`` and the columns added by ``remove_spans``.

    Null, empty and short texts are unchanged. Copies of the same input row are not matched against each other. A phrase
    with more than ``route_size`` occurrences is salted by window content to reduce skew, without changing the result.
    """
    triggers = Triggers.for_matches_of(min_bytes)
    excerpts = map_with_totals(
        select_keyed_texts(docs),
        partial(_find_phrases, triggers),
        partial(_route_windows, min_bytes, route_size),
        EXCERPT_SCHEMA,
        key_type=np.uint32,
        total_type=np.uint32,
    )
    # Overlapping excerpts compress well in text order, and materializing them frees the shuffled texts before the sort.
    partitioned = (
        _settle_common_excerpts(materialize(excerpts))
        .repartition("route")
        .sortWithinPartitions("route")
    )
    duplicate_spans = partitioned.mapInArrow(
        partial(_find_repeats, triggers, min_bytes), SPAN_SCHEMA
    )
    return remove_spans(docs, materialize(merge_spans(duplicate_spans)))


def _settle_common_excerpts(excerpts: DataFrame) -> DataFrame:
    """Resolve duplicates among hot excerpts before the shuffle to avoid skew.

    Identical excerpts share a route regardless of salting, so a frequent passage would send that route one copy per
    shard. The earliest copy is found with map-side partial aggregation. The others have their content set to null and
    are partitioned by document instead.
    """
    location = F.struct(*DOC_KEY, "start")
    hot_excerpts = excerpts.where("is_common")
    earliest = materialize(
        hot_excerpts.groupBy("content").agg(F.min(location).alias("earliest"))
    )
    is_first = location == F.col("earliest")
    route = F.when(is_first, F.col("route")).otherwise(F.hash(*DOC_KEY))
    content = F.when(is_first, F.col("content"))
    resolved = hot_excerpts.join(earliest, "content").withColumns(
        {"route": route, "content": content}
    )
    return (
        excerpts.where(~F.col("is_common"))
        .unionByName(resolved.drop("earliest"))
        .drop("is_common")
    )


def _find_phrases(triggers: Triggers, shard: pa.Table) -> KeyOccurrences:
    shard = distinct_documents(shard)
    texts = Texts.of(shard["text"])
    boundaries, doc_indices = triggers.find(texts)
    phrase_indices = np.flatnonzero(doc_indices[:-1] == doc_indices[1:])
    starts = boundaries[phrase_indices]
    ends = boundaries[phrase_indices + 1] + triggers.width
    hashes = span_hashes(texts.data, starts, ends)
    return KeyOccurrences(
        hashes, 1, (shard, texts, doc_indices[phrase_indices], starts, ends, hashes)
    )


def _route_windows(
    length: int, route_size: int, context: tuple, counts: np.ndarray
) -> pa.Table:
    shard, texts, doc_indices, starts, ends, hashes = context
    # Group windows by the first complete phrase they contain.
    min_starts = np.maximum(np.append(0, starts + 1)[:-1], texts.offsets[doc_indices])
    max_starts = np.minimum(starts, texts.offsets[doc_indices + 1] - length)
    n_windows = np.maximum(max_starts - min_starts + 1, 0) * (counts > 1)
    windows = concat_ranges(min_starts, n_windows)
    first_phrases = np.repeat(np.arange(len(starts)), n_windows)
    frequency_keys = counts.astype(np.uint64) << 32 | hashes & 0xFFFFFFFF
    rarest = range_minima(
        frequency_keys, first_phrases, np.searchsorted(ends, windows + length, "right")
    )
    may_repeat = rarest >> 32 > 1
    windows = windows[may_repeat]
    rarest = rarest[may_repeat]

    salts = np.zeros(len(windows), np.uint64)
    hot = np.flatnonzero(rarest >> 32 > route_size)
    salts[hot] = span_hashes(texts.data, windows[hot], windows[hot] + length) % (
        (rarest[hot] >> 32) // route_size + 1
    )
    _, run_lengths = runs(rarest, windows - np.arange(len(windows)))
    chunk_ids = np.cumsum(concat_ranges(0, run_lengths) % WINDOWS_PER_EXCERPT == 0)
    excerpt_ids = chunk_ids * (int(salts.max(initial=0)) + 1) + salts.view(np.int64)
    order = stable_argsort(excerpt_ids)
    rows = _build_excerpt_rows(
        shard,
        texts,
        length,
        excerpt_ids[order],
        windows[order],
        (rarest + salts)[order],
    )
    is_frequent = rarest[order[run_start_mask(excerpt_ids[order])]] >> 32 > route_size
    return rows.append_column(
        "is_common", pa.array(is_frequent & rows["content"].is_valid().to_numpy())
    )


def _build_excerpt_rows(
    shard: pa.Table,
    texts: Texts,
    length: int,
    excerpts: np.ndarray,
    windows: np.ndarray,
    routes: np.ndarray,
) -> pa.Table:
    """Build one row per excerpt. Among identical excerpts in the shard, only the earliest has non-null ``content``."""
    run_starts, run_lengths = runs(excerpts)
    starts = windows[run_starts]
    ends = windows[run_starts + run_lengths - 1] + length
    window_masks = np.bitwise_or.reduceat(
        1 << windows - np.repeat(starts, run_lengths), run_starts
    )
    contents = texts.spans(starts, ends).to_arrow().dictionary_encode()
    content_ids = contents.indices.to_numpy()
    earliest = np.full(len(contents.dictionary), len(texts.data))
    np.minimum.at(earliest, content_ids, starts)
    is_duplicate = starts > earliest[content_ids]
    doc_indices = np.searchsorted(texts.offsets, starts, "right") - 1
    keys = shard.select(DOC_KEY).take(doc_indices)
    columns = {
        "route": np.where(
            is_duplicate,
            keys["doc_order"].to_numpy(),
            routes[run_starts].view(np.int64),
        ).astype(np.int32),
        "start": (starts - texts.offsets[doc_indices]).astype(np.int32),
        "windows": window_masks,
        "content": contents.dictionary.take(pa.array(content_ids, mask=is_duplicate)),
    }
    return pa.table({name: keys[name] for name in DOC_KEY} | columns)


def _find_repeats(
    triggers: Triggers, length: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for excerpts in _rebatch_by_route(batches):
        excerpts = excerpts.sort_by([(name, "ascending") for name in DOC_KEY])
        bits = np.unpackbits(
            excerpts["windows"].to_numpy().view(np.uint8), bitorder="little"
        )
        rows, window_offsets = np.divmod(
            np.flatnonzero(bits.view(bool)), WINDOWS_PER_EXCERPT
        )
        doc_ranks = np.cumsum(
            run_start_mask(*(excerpts[name].to_numpy() for name in DOC_KEY))
        )
        starts = excerpts["start"].to_numpy()[rows] + window_offsets
        locations = doc_ranks[rows] << 32 | starts

        texts = Texts.of(excerpts["content"])
        candidates = np.flatnonzero(texts.lengths[rows])
        positions = texts.offsets[rows[candidates]] + window_offsets[candidates]
        order = sort_suffixes(texts, positions, triggers)
        run_starts, run_lengths = runs(
            sliding_view(texts.data, f"S{length}")[positions[order]]
        )
        candidates = candidates[order]
        is_duplicate = np.ones(len(rows), bool)
        is_duplicate[candidates] = locations[candidates] > np.repeat(
            np.minimum.reduceat(locations[candidates], run_starts), run_lengths
        )

        rows = rows[is_duplicate]
        starts = starts[is_duplicate].astype(np.int32)
        run_starts, run_lengths = runs(rows, starts - np.arange(len(starts)))
        spans = (
            excerpts.select(DOC_KEY)
            .take(rows[run_starts])
            .append_column("start", pa.array(starts[run_starts]))
        )
        yield from spans.append_column(
            "end", pa.array(starts[run_starts + run_lengths - 1] + length)
        ).to_batches()


def _rebatch_by_route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Rebatch rows sorted by route into small tables, never splitting a route across tables."""
    pending = []
    for batch in batches:
        rows = pa.Table.from_batches([*pending, batch])
        run_starts, run_lengths = runs(rows["route"].to_numpy())
        offsets = lengths_to_offsets(run_lengths)
        for chunk in bounded_slices(run_lengths[:-1], EXCERPTS_PER_SORT):
            yield rows[offsets[chunk.start] : offsets[chunk.stop]]
        pending = rows[run_starts[-1] :].to_batches()
    if pending:
        yield pa.Table.from_batches(pending)
