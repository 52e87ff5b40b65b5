"""SentencePiece unigram encoding (Kudo, 2018), which picks the segmentation with the highest sum of log scores.

Pieces are stored as their surface bytes, with the whitespace marker replaced by a space. A literal marker in the input
is therefore out of vocabulary and uses byte fallback like any other unknown character. Text is not normalised, so
encoding and decoding round-trip exactly.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import Column
from pyspark.sql import functions as F

from suntally.llm.arrays import bounded_slices, lengths_to_offsets
from suntally.llm.double_array import ROOT, DoubleArray
from suntally.llm.texts import CHUNK_BYTES, Texts, sliding_view, text_chunks

# SentencePiece's whitespace marker, surface form for unknown ids, and penalty for out-of-vocabulary characters.
MARKER = "\N{LOWER ONE EIGHTH BLOCK}"
UNKNOWN_SURFACE = " \N{DOUBLE QUESTION MARK} "
UNKNOWN_PENALTY = 10.0
BYTE_PIECES = {f"<0x{byte:02X}>": byte for byte in range(256)}
LONG_STRETCH_BYTES = 512
STARTS_AT_ONCE = 2**14


@dataclass(frozen=True)
class UnigramTokenizer:
    """A trie-based unigram tokenizer with byte fallback.

    ``scores`` is indexed by trie node. ``joinable`` flags byte pairs that can be adjacent within a piece or character.
    """

    trie: DoubleArray
    scores: np.ndarray
    joinable: np.ndarray
    surfaces: pa.Array
    opens_word: np.ndarray
    end_ids: tuple[int, ...] = ()

    @classmethod
    def from_model_file(cls, path: str) -> "UnigramTokenizer":
        """Load the pieces and scores from a SentencePiece model file.

        BPE models store integer ranks instead of log probabilities. Their pieces are assigned log probabilities from
        Zipf's law, in id order.
        """
        model = sentencepiece.SentencePieceProcessor(model_file=str(path))
        ids = list(range(model.get_piece_size()))
        scores = model.get_score(ids)
        if all(float(score).is_integer() for score in scores):
            harmonic = sum(1 / (rank + 1) for rank in ids)
            scores = [-math.log((rank + 1) * harmonic) for rank in ids]
        control_ids = [i for i in ids if model.is_control(i) or model.is_unused(i)]
        tokenizer = cls.from_pieces(
            model.id_to_piece(ids),
            scores,
            unknown_id=model.unk_id(),
            control_ids=control_ids,
        )
        return (
            replace(tokenizer, end_ids=(model.eos_id(),))
            if model.eos_id() >= 0
            else tokenizer
        )

    @classmethod
    def from_pieces(
        cls,
        pieces: Sequence[str],
        scores: Sequence[float],
        *,
        unknown_id: int,
        control_ids: Sequence[int] = (),
    ) -> "UnigramTokenizer":
        """Build a tokenizer from pieces in id order. All 256 byte pieces, ``<0x00>`` to ``<0xFF>``, are required."""
        fallbacks = {
            bytes([BYTE_PIECES[piece]]): i
            for i, piece in enumerate(pieces)
            if piece in BYTE_PIECES
        }
        if len(fallbacks) < 256:
            raise ValueError("The vocabulary has no byte fallback")
        special = {i: byte for byte, i in fallbacks.items()} | dict.fromkeys(
            control_ids, b""
        )
        special |= dict.fromkeys((unknown_id, len(pieces)), UNKNOWN_SURFACE.encode())
        surfaces = [
            special.get(i, piece.replace(MARKER, " ").encode())
            for i, piece in enumerate([*pieces, ""])
        ]
        normal = {surface: i for i, surface in enumerate(surfaces) if i not in special}

        # The trie also holds the byte fallbacks. The penalty applies once per character, on its first byte.
        scores_by_id = np.append(scores, -np.inf)
        penalty = scores_by_id[list(normal.values())].min(initial=0) - UNKNOWN_PENALTY
        scores_by_id[list(fallbacks.values())] = [
            0 if _is_continuation_byte(byte[0]) else penalty for byte in fallbacks
        ]
        trie = DoubleArray.of(fallbacks | normal)

        joinable = _is_continuation_byte(np.arange(2**16) >> 8)
        joinable[
            list(
                {
                    first | second << 8
                    for key in normal
                    for first, second in zip(key, key[1:])
                }
            )
        ] = True
        is_word_start = np.array(
            [piece.startswith(MARKER) for piece in pieces] + [False]
        )
        return cls(
            trie, scores_by_id[trie.values], joinable, pa.array(surfaces), is_word_start
        )

    def encode(self, text: Column | str) -> Column:
        """Encode text as token ids, prepending the whitespace marker.

        Empty text returns an empty array, and null returns null. Ties between segmentations are broken by the longest
        last piece.
        """

        @F.arrow_udf("ARRAY<INT>")
        def encode_pieces(column: pa.Array) -> pa.Array:
            return pa.concat_arrays(
                [self._encode(column[chunk]) for chunk in text_chunks(column)]
            )

        return encode_pieces(text)

    def encode_document(self, text: Column | str) -> Column:
        """Encode text, treating null as empty, and append the EOS token if the vocabulary has one."""
        return F.concat(
            self.encode(F.coalesce(text, F.lit(""))),
            F.lit(list(self.end_ids)).cast("ARRAY<INT>"),
        )

    def decode(self, ids: Column | str) -> Column:
        """Decode token ids to text, stripping the leading whitespace marker. A null array returns null.

        Control ids are skipped, null and unknown ids decode to ``UNKNOWN_SURFACE``, and invalid UTF-8 becomes U+FFFD.
        """

        @F.arrow_udf("BINARY")
        def decode_pieces(column: pa.Array) -> pa.Array:
            chunks = bounded_slices(
                column.value_lengths().fill_null(0).to_numpy(), CHUNK_BYTES // 4
            )
            return pa.concat_arrays([self._decode(column[chunk]) for chunk in chunks])

        return F.make_valid_utf8(decode_pieces(ids).cast("string"))

    def encode_and_verify(self, text: Column | str) -> Column:
        """Return a struct of the token ``ids`` and a ``round_trip`` flag that is true if they decode to the input."""

        def verify_chunk(column: pa.Array) -> pa.Array:
            ids = self._encode(column)
            round_trip = pc.equal(
                self._decode(ids), column.cast(pa.binary())
            ).fill_null(column.is_null())
            return pa.StructArray.from_arrays([ids, round_trip], ["ids", "round_trip"])

        @F.arrow_udf("STRUCT<ids: ARRAY<INT>, round_trip: BOOLEAN>")
        def encode_and_decode(column: pa.Array) -> pa.Array:
            return pa.concat_arrays(
                [verify_chunk(column[chunk]) for chunk in text_chunks(column)]
            )

        return encode_and_decode(text)

    def _encode(self, column: pa.Array) -> pa.Array:
        """Split texts between non-joinable bytes, which no piece can span, and encode each distinct segment once."""
        texts = Texts.of(column)
        data = np.insert(texts.data, texts.offsets[:-1][texts.lengths > 0], ord(" "))
        offsets = lengths_to_offsets(texts.lengths + (texts.lengths > 0))
        is_boundary = np.append(True, ~self.joinable[sliding_view(data, "<u2")[:-1]])
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        segments = Texts(data, boundaries).to_arrow().dictionary_encode()
        encoded = self._viterbi(Texts.of(segments.dictionary)).take(segments.indices)
        token_offsets = encoded.offsets.take(np.searchsorted(boundaries, offsets))
        return pa.ListArray.from_arrays(
            token_offsets, encoded.values, mask=column.is_null()
        )

    def _viterbi(self, texts: Texts) -> pa.ListArray:
        """Return the highest-scoring token ids for each text. Texts must be non-empty.

        All active trie traversals advance in lockstep, one byte at a time. Long texts are processed separately, since
        a single one would keep the vectorized loop running after the rest have finished.
        """
        best_score = np.full(len(texts.data) + 1, -np.inf)
        best_start, best_node = np.zeros((2, len(best_score)), np.int64)
        text_starts = texts.offsets[:-1]
        ends = texts.offsets[1:]
        is_long = texts.lengths > LONG_STRETCH_BYTES
        for start, end in zip(text_starts[is_long], ends[is_long]):
            last_starts, best_node[start + 1 : end + 1] = self._last_pieces(
                texts.data[start:end]
            )
            best_start[start + 1 : end + 1] = start + last_starts
        frontier = text_starts[~is_long]
        frontier_scores = np.zeros(np.count_nonzero(~is_long))
        is_end = np.zeros(len(best_score), bool)
        is_end[ends] = True
        starts = positions = nodes = np.empty(0, np.int64)
        totals = np.empty(0)
        while len(frontier):
            positions = np.concatenate([frontier, positions])
            matched, nodes = self.trie.step(
                np.concatenate([np.full(len(frontier), ROOT), nodes]),
                texts.data[positions],
            )
            starts = np.concatenate([frontier, starts])[matched]
            totals = np.concatenate([frontier_scores, totals])[matched]
            positions = positions[matched] + 1
            candidate_scores = totals + self.scores[nodes]
            np.maximum.at(best_score, positions, candidate_scores)
            # Older traversals come later in the arrays and the last write wins, so ties go to the longest piece.
            best = np.flatnonzero(candidate_scores == best_score[positions])
            best_start[positions[best]], best_node[positions[best]] = (
                starts[best],
                nodes[best],
            )
            active = np.flatnonzero(~is_end[positions])
            starts = starts[active]
            positions = positions[active]
            nodes = nodes[active]
            totals = totals[active]
            frontier = frontier[~is_end[frontier + 1]] + 1
            frontier_scores = best_score[frontier]

        is_token_end = np.zeros(len(best_score), bool)
        for start, end in zip(text_starts[is_long], ends[is_long]):
            while end > start:
                is_token_end[end], end = True, best_start[end]
        ends = ends[~is_long]
        while len(ends):
            is_token_end[ends] = True
            ends = best_start[ends]
            ends = ends[(ends > 0) & ~is_end[ends]]
        token_offsets = pa.array(np.cumsum(is_token_end)[texts.offsets], pa.int32())
        return pa.ListArray.from_arrays(
            token_offsets, self.trie.values[best_node[is_token_end]]
        )

    def _last_pieces(self, data: np.ndarray) -> np.ndarray:
        """Return Viterbi backpointers for one text: the start and trie node of the best last piece of each prefix."""
        best_score = [0.0] + [-math.inf] * len(data)
        backpointers = np.zeros((len(data), 2), np.int64)
        for offset in range(0, len(data), STARTS_AT_ONCE):
            pieces = self._pieces_from(
                data, np.arange(offset, min(offset + STARTS_AT_ONCE, len(data)))
            )
            for start, end, node, score in zip(
                *pieces.tolist(), self.scores[pieces[2]].tolist()
            ):
                if (candidate_score := best_score[start] + score) > best_score[end]:
                    best_score[end], backpointers[end - 1] = candidate_score, (
                        start,
                        node,
                    )
        return backpointers.T

    def _pieces_from(self, data: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Return the start, end and trie node of every piece that begins at one of ``starts``, sorted by start."""
        matches = []
        ends = starts
        nodes = np.full(len(starts), ROOT)
        while len(starts):
            matched, nodes = self.trie.step(nodes, data[ends])
            traversals = np.stack([starts[matched], ends[matched] + 1, nodes])
            matches.append(traversals[:, np.isfinite(self.scores[nodes])])
            starts, ends, nodes = traversals[:, traversals[1] < len(data)]
        pieces = np.concatenate(matches, axis=1)
        return pieces[:, np.argsort(pieces[0], kind="stable")]

    def _decode(self, column: pa.Array) -> pa.Array:
        unknown_id = len(self.surfaces) - 1
        ids = column.flatten().fill_null(unknown_id).to_numpy()
        ids = np.where((ids < 0) | (ids > unknown_id), unknown_id, ids)
        counts = column.value_lengths().fill_null(0).to_numpy()
        token_offsets = lengths_to_offsets(counts)
        pieces = Texts.of(self.surfaces.take(ids))
        # The leading whitespace marker is on the first non-empty piece.
        non_empty = np.append(np.flatnonzero(pieces.lengths), len(ids))
        first_non_empty = non_empty[np.searchsorted(non_empty, token_offsets[:-1])]
        has_marker = (first_non_empty < token_offsets[1:]) & self.opens_word[
            np.append(ids, unknown_id)[first_non_empty]
        ]
        offsets = pieces.offsets[token_offsets]
        texts = Texts(
            np.delete(pieces.data, offsets[:-1][has_marker]),
            offsets - lengths_to_offsets(has_marker),
        )
        return texts.to_arrow().take(
            pa.array(np.arange(len(texts)), mask=column.is_null().to_numpy(False))
        )


def _is_continuation_byte(byte):
    """Check whether a byte is a UTF-8 continuation byte. Works elementwise on arrays."""
    return byte & 0xC0 == 0x80
