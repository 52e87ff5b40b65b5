"""Detection of periodic runs (tandem repeats) in text, as found in scraped menus and degenerate model output.

In a run of period q, at least q consecutive words equal the word q positions later. It is therefore enough to test
every q-th position for each period, a harmonic grid of about n log n candidates. Where the two words match,
longest-common-extension queries on the text's run-length grammar give the exact extent of the match in both directions.

Each text is processed in the task that reads it, so no shuffle is needed.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from suntally.llm.arrays import (
    bounded_slices,
    run_start_mask,
    lengths_to_offsets,
    lengths_to_row_indices,
    concat_ranges,
)
from suntally.llm.frames import with_struct_fields
from suntally.llm.recompression import Grammar
from suntally.llm.texts import Texts, Words, non_whitespace_mask, text_chunks

RESULT_TYPE = """STRUCT<
    n_words: BIGINT, runs: ARRAY<STRUCT<start: BIGINT, length: BIGINT, period: BIGINT>>,
    n_dropped: BIGINT, collapsed: BINARY>"""
CANDIDATES_AT_ONCE = 2**17
QUERIES_AT_ONCE = 2**15


def find_periodic_runs(
    docs: DataFrame, *, min_words: int = 12, separator: str | None = None
) -> DataFrame:
    """Add ``n_words``, all periodic ``runs``, the ``collapsed`` text without repeats, and the ``n_dropped`` word count.

    Words are split on ASCII whitespace, compared exactly and indexed from 0. A run has a ``start``, a ``length`` and a
    minimal ``period``. It spans at least two periods and at least ``min_words`` words, and cannot be extended in either
    direction. Runs may overlap or be nested; they are sorted by start, then period.

    Collapsing drops every word after the first period of any run, along with its preceding whitespace. If ``separator``
    is given, the remaining words are joined with it instead of the original whitespace.

    A null or blank text has no words and no runs, and a null text collapses to an empty string. Only the text is read,
    so null ids and duplicate rows are treated like any other row.
    """
    if min_words < 2:
        raise ValueError("A run has at least two words")

    @F.arrow_udf(RESULT_TYPE)
    def periodic_runs(column: pa.Array) -> pa.Array:
        chunks = (Texts.of(column[chunk_slice]) for chunk_slice in text_chunks(column))
        return pa.concat_arrays(
            [_analyse_runs(texts, min_words, separator) for texts in chunks]
        )

    with_runs = with_struct_fields(docs, periodic_runs(F.col("text").cast("string")))
    return with_runs.withColumn("collapsed", F.col("collapsed").cast("string"))


def maximal_runs(
    symbols: np.ndarray, offsets: np.ndarray, min_length: int
) -> np.ndarray:
    """Return all runs in a ragged array as rows ``start``, ``end`` and ``period``, indexed into the flat array."""
    grammar = Grammar.of(symbols, offsets)
    run_batches = [np.empty((3, 0), np.int64)]
    for rows, positions, periods in _rebatch(
        _find_run_candidates(symbols, offsets, min_length), QUERIES_AT_ONCE
    ):
        left = positions - offsets[rows]
        right = positions + periods - offsets[rows]
        # Most matches are single-word coincidences, so skip the query if the extension fails on its first word.
        suffix_len, prefix_len = np.zeros((2, len(rows)), np.int64)
        query_mask = (left > 0) & (
            symbols[positions - 1] == symbols[positions + periods - 1]
        )
        suffix_len[query_mask] = grammar.common_suffix(
            rows[query_mask], left[query_mask], right[query_mask]
        )
        min_match = _min_match_length(periods, min_length)
        is_first = suffix_len < min_match
        query_mask = is_first & (
            symbols[positions + 1] == symbols.take(positions + periods + 1, mode="clip")
        )
        prefix_len[query_mask] = grammar.common_prefix(
            rows[query_mask], left[query_mask] + 1, right[query_mask] + 1
        )
        runs = np.stack(
            [positions - suffix_len, positions + periods + 1 + prefix_len, periods]
        )
        run_batches.append(
            runs[:, is_first & (suffix_len + 1 + prefix_len >= min_match)]
        )

    # Deduplicate by start and end: a run is also found at multiples of its period, always with the same boundaries.
    runs = np.concatenate(run_batches, axis=1)
    runs = runs[:, np.lexsort(runs[::-1])]
    starts, _, periods = runs = runs[:, run_start_mask(*runs[:2])]
    return runs[:, np.lexsort((periods, starts))]


def _min_match_length(periods: np.ndarray, min_length: int) -> np.ndarray:
    """Return how many consecutive words must match the word one period later. This is also the grid spacing."""
    return np.maximum(periods, min_length - periods)


def _find_run_candidates(
    symbols: np.ndarray, offsets: np.ndarray, min_length: int
) -> Iterator[np.ndarray]:
    """Yield batches of (row, position, period) for the grid points whose symbol repeats one period later."""
    lengths = np.diff(offsets)
    n_periods = lengths // 2 * (lengths >= min_length)
    rows = lengths_to_row_indices(n_periods)
    periods = concat_ranges(1, n_periods)
    spacings = _min_match_length(periods, min_length)
    n_points = (lengths[rows] - periods) // spacings
    for batch_slice in bounded_slices(n_points, CANDIDATES_AT_ONCE):
        grid_ids = batch_slice.start + lengths_to_row_indices(n_points[batch_slice])
        positions = (
            offsets[rows[grid_ids]]
            + concat_ranges(1, n_points[batch_slice]) * spacings[grid_ids]
            - 1
        )
        matches = np.flatnonzero(
            symbols[positions] == symbols[positions + periods[grid_ids]]
        )
        yield np.stack(
            [rows[grid_ids[matches]], positions[matches], periods[grid_ids[matches]]]
        )


def _rebatch(batches: Iterator[np.ndarray], size: int) -> Iterator[np.ndarray]:
    """Regroup arrays into batches of ``size`` columns. The last batch may be smaller."""
    buffer = np.empty((3, 0), np.int64)
    for batch in batches:
        buffer = np.concatenate([buffer, batch], axis=1)
        while buffer.shape[1] >= size:
            yield buffer[:, :size]
            buffer = buffer[:, size:]
    if buffer.size:
        yield buffer


def _analyse_runs(texts: Texts, min_words: int, separator: str | None) -> pa.Array:
    words = Words.where(texts, non_whitespace_mask(texts.data))
    tokens = texts.spans(words.starts, words.ends).to_arrow()
    starts, ends, periods = maximal_runs(
        tokens.dictionary_encode().indices.to_numpy(), words.offsets, min_words
    )
    run_offsets = np.searchsorted(starts, words.offsets)
    text_starts = np.repeat(words.offsets[:-1], np.diff(run_offsets))
    runs = pa.StructArray.from_arrays(
        [starts - text_starts, ends - starts, periods], ["start", "length", "period"]
    )

    n_starts, n_ends = (
        np.bincount(bounds, minlength=len(tokens) + 1)
        for bounds in (starts + periods, ends)
    )
    dropped = np.cumsum(n_starts - n_ends)[:-1] > 0
    dropped_before = lengths_to_offsets(dropped)[words.offsets]
    if separator is None:
        collapsed = _remove_words(texts, words, np.flatnonzero(dropped))
    else:
        retained = pa.ListArray.from_arrays(
            pa.array(words.offsets - dropped_before, pa.int32()),
            tokens.filter(~dropped),
        )
        collapsed = pc.binary_join(retained, separator.encode())
    columns = {
        "n_words": pa.array(words.counts),
        "runs": pa.ListArray.from_arrays(pa.array(run_offsets, pa.int32()), runs),
        "n_dropped": pa.array(np.diff(dropped_before)),
        "collapsed": collapsed,
    }
    return pa.StructArray.from_arrays(list(columns.values()), list(columns))


def _remove_words(texts: Texts, words: Words, indices: np.ndarray) -> pa.Array:
    """Remove the words at ``indices`` and their preceding whitespace. The first word of a text is never dropped."""
    removed = concat_ranges(
        words.ends[indices - 1], words.ends[indices] - words.ends[indices - 1]
    )
    return Texts(
        np.delete(texts.data, removed),
        texts.offsets - np.searchsorted(removed, texts.offsets),
    ).to_arrow()
