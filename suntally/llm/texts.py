"""Flat byte buffers for batches of texts, with 64-bit hashing of words and shingles."""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from suntally.llm.arrays import (
    GOLDEN_GAMMA,
    bounded_slices,
    mix64,
    lengths_to_offsets,
    lengths_to_row_indices,
    concat_ranges,
)

CHUNK_BYTES = 2 * 2**20
ROW_OVERHEAD_BYTES = 64
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_LOW_BYTE_MASKS = np.array([(1 << 8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64)


@dataclass(frozen=True)
class Texts:
    """Byte strings stored in one contiguous buffer. Text ``i`` is ``data[offsets[i]:offsets[i + 1]]``."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, column: pa.Array | pa.ChunkedArray) -> "Texts":
        """Build a batch from a string or binary column, treating nulls as empty strings."""
        array = column.cast(pa.large_binary()).fill_null(b"")
        if isinstance(array, pa.ChunkedArray):
            array = array.combine_chunks()
        _, offsets, data = array.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(array) + 1, 8 * array.offset)
        return cls(
            np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
            offsets - offsets[0],
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    def owners(self, positions: np.ndarray) -> np.ndarray:
        """Return the index of the text containing each byte position. Positions must be in ascending order."""
        return lengths_to_row_indices(np.diff(np.searchsorted(positions, self.offsets)))

    def lower_ascii(self) -> "Texts":
        is_upper = self.data - np.uint8(ord("A")) < 26
        return Texts(self.data + is_upper.view(np.uint8) * np.uint8(32), self.offsets)

    def spans(self, starts: np.ndarray, ends: np.ndarray) -> "Texts":
        lengths = ends - starts
        parts = [
            self.data[concat_ranges(starts[chunk], lengths[chunk])]
            for chunk in bounded_slices(lengths, 2**17)
        ]
        return Texts(
            np.concatenate([self.data[:0], *parts]), lengths_to_offsets(lengths)
        )

    def to_arrow(self) -> pa.Array:
        buffers = [None, pa.py_buffer(self.offsets), pa.py_buffer(self.data)]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers).cast(
            pa.binary()
        )


@dataclass(frozen=True)
class Words:
    """Byte spans and hashes of the words in a batch. Text ``i`` contains words ``offsets[i]:offsets[i + 1]``."""

    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: Texts) -> "Words":
        """Tokenize texts into matches of ``WORD_PATTERN``, lowercasing ASCII letters."""
        return cls.where(texts.lower_ascii(), non_whitespace_mask(texts.data))

    @classmethod
    def where(cls, texts: Texts, word_mask: np.ndarray) -> "Words":
        """Build words from runs of bytes selected by ``word_mask``, splitting at text boundaries."""
        continues = np.zeros(len(word_mask) + 1, bool)
        continues[1:-1] = word_mask[1:] & word_mask[:-1]
        continues[texts.offsets] = False
        starts = np.flatnonzero(word_mask & ~continues[:-1])
        ends = np.flatnonzero(word_mask & ~continues[1:]) + 1
        return cls(
            starts,
            ends,
            span_hashes(texts.data, starts, ends),
            np.searchsorted(starts, texts.offsets),
        )

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    def ngrams(self, width: int) -> np.ndarray:
        """Hash the n-gram of ``width`` words starting at each word, truncated at the end of its text."""
        sums, powers = self._running_sums
        end_sums = np.empty_like(powers)
        end_sums[: len(sums[width:])] = sums[width:]
        n_short = np.minimum(self.counts, width - 1)
        end_sums[concat_ranges(self.offsets[1:] - n_short, n_short)] = np.repeat(
            sums[self.offsets[1:]], n_short
        )
        return mix64((end_sums - sums[:-1]) * powers * _golden_power(width - 1))

    def ngrams_at(self, starts: np.ndarray, width: int) -> np.ndarray:
        """Return ``ngrams(width)[starts]``. Each start must have at least ``width`` words left in its text."""
        sums, powers = self._running_sums
        return mix64(
            (sums[starts + width] - sums[starts])
            * powers[starts]
            * _golden_power(width - 1)
        )

    @cached_property
    def _running_sums(self) -> tuple[np.ndarray, np.ndarray]:
        """Prefix sums and powers. The polynomial hash of any range is a difference of two sums times a power."""
        powers, inverses = (
            np.cumprod(np.full(len(self.hashes), _golden_power(sign)))
            for sign in (1, -1)
        )
        return (
            np.concatenate([np.zeros(1, np.uint64), np.cumsum(self.hashes * inverses)]),
            powers,
        )

    def shingles(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and hash of every shingle.

        A text with fewer than ``width`` words yields one shingle, or none if it has no words.
        """
        counts = np.maximum(self.counts - width + 1, self.counts > 0)
        return (
            lengths_to_row_indices(counts),
            self.ngrams(width)[concat_ranges(self.offsets[:-1], counts)],
        )


def non_whitespace_mask(data: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes that match ``WORD_PATTERN``."""
    return (data != 0x20) & (data - np.uint8(0x09) > 0x0D - 0x09)


def text_chunks(column: pa.Array, max_bytes: int = CHUNK_BYTES) -> Iterator[slice]:
    """Split a column into slices of whole rows, small enough to allocate arrays with one element per byte."""
    return bounded_slices(
        pc.binary_length(column).fill_null(0).to_numpy() + ROW_OVERHEAD_BYTES, max_bytes
    )


def sliding_view(data: np.ndarray, dtype: str) -> np.ndarray:
    """Return the ``dtype`` value at every byte offset up to and including ``len(data)``, zero-padding the end."""
    padded = np.pad(data, (0, np.dtype(dtype).itemsize))
    return np.ndarray(len(data) + 1, dtype, padded, strides=(1,))


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash each non-empty span by summing its 8-byte lanes, each mixed with its distance from the span's end."""
    lanes = sliding_view(data, "<u8")
    hashes = np.empty(len(starts), np.uint64)
    for chunk in bounded_slices(ends - starts, 2**17):
        chunk_starts = starts[chunk]
        lengths = ends[chunk] - starts[chunk]
        hashes[chunk] = _mix_lanes(lanes[chunk_starts], lengths)
        # Most words fit in one lane, so build the ragged array only for the longer ones.
        long = np.flatnonzero(lengths > 8)
        counts = (lengths[long] - 1) >> 3
        offsets = 8 * concat_ranges(1, counts)
        tail = _mix_lanes(
            lanes[np.repeat(chunk_starts[long], counts) + offsets],
            np.repeat(lengths[long], counts) - offsets,
        )
        hashes[chunk][long] += np.diff(
            np.cumsum(tail)[np.cumsum(counts) - 1], prepend=np.uint64(0)
        )
    return hashes


def _mix_lanes(lanes: np.ndarray, bytes_left: np.ndarray) -> np.ndarray:
    return mix64(
        (lanes & _LOW_BYTE_MASKS.take(bytes_left, mode="clip"))
        + bytes_left.astype(np.uint64) * GOLDEN_GAMMA
    )


def _golden_power(exponent: int) -> np.uint64:
    return np.uint64(pow(int(GOLDEN_GAMMA), exponent, 2**64))


def pack(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Serialize a ragged numeric array to a binary column, which Spark treats as opaque bytes."""
    return Texts(values.view(np.uint8), offsets * values.itemsize).to_arrow()


def unpack(column: pa.ChunkedArray, dtype: type) -> tuple[np.ndarray, np.ndarray]:
    """Deserialize a column produced by ``pack`` into its values and offsets."""
    packed = Texts.of(column)
    return packed.data.view(dtype), packed.offsets // np.dtype(dtype).itemsize
