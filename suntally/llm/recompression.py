"""Run-length grammar construction by recompression (Jeż, 2015) and longest common extension queries (I, 2017).

Recompression alternates two steps until each sequence is a single symbol. Block compression replaces every maximal run
of one symbol with a nonterminal. Pair compression partitions the alphabet into left and right sets and replaces every
adjacent left-right pair with a nonterminal. Both steps are local, so equal substrings are parsed identically except for
a few boundary symbols per level, and can be compared in a logarithmic number of steps.

Symbol IDs are assigned by dictionary encoding. Hashing is only used to partition the alphabet, so results are exact.
"""

from dataclasses import dataclass, replace
from itertools import count

import numpy as np

from suntally.llm.arrays import run_start_mask, mix64


@dataclass(frozen=True)
class Grammar:
    """A run-length grammar in which a symbol expands to its ``head``, then its ``tail`` repeated to fill ``length``.

    Terminals have length 1. ``roots`` holds the root symbol of each sequence, or -1 for an empty sequence. ``height``
    is the maximum derivation depth.
    """

    head: np.ndarray
    tail: np.ndarray
    length: np.ndarray
    roots: np.ndarray
    height: int

    @classmethod
    def of(cls, terminals: np.ndarray, offsets: np.ndarray) -> "Grammar":
        """Build a grammar from a ragged array of small non-negative integers. Rules never cross row boundaries."""
        symbols = terminals.astype(np.int64)
        non_empty = np.diff(offsets) > 0
        rules = _Grammar(int(symbols.max(initial=-1)) + 1, len(symbols))
        is_row_start = np.zeros(len(symbols), bool)
        is_row_start[offsets[:-1][non_empty]] = True
        for iteration in count():
            if is_row_start.all():
                break
            symbols, is_row_start = _compress_pairs(
                rules, *_compress_blocks(rules, symbols, is_row_start), iteration
            )
        roots = np.full(len(non_empty), -1)
        roots[non_empty] = symbols
        return cls(
            rules.head,
            rules.tail,
            rules.length,
            roots,
            int(rules.height.max(initial=0)),
        )

    def common_prefix(
        self, rows: np.ndarray, pos_a: np.ndarray, pos_b: np.ndarray
    ) -> np.ndarray:
        """Return the length of the longest common prefix starting at ``pos_a`` and ``pos_b`` in each given row."""
        n_queries = len(rows)
        cursors = _DerivationCursors(self, np.tile(self.roots[rows], 2))
        cursors.skip(np.concatenate([pos_a, pos_b]))
        match_lengths = np.zeros(n_queries, np.int64)
        active = np.arange(n_queries)
        while len(
            active := active[
                (cursors.span[active] > 0) & (cursors.span[active + n_queries] > 0)
            ]
        ):
            cursor_pairs = np.stack([active, active + n_queries])
            symbols = cursors.symbol[cursor_pairs]
            is_equal = symbols[0] == symbols[1]
            lengths = self.length[symbols]
            common_span = cursors.span[cursor_pairs[:, is_equal]].min(axis=0)
            match_lengths[active[is_equal]] += common_span
            cursors.advance(cursor_pairs[:, is_equal].ravel(), np.tile(common_span, 2))
            should_expand = ~is_equal & (lengths == lengths.max(axis=0)) & (lengths > 1)
            cursors.expand(cursor_pairs[should_expand])
            active = active[is_equal | should_expand.any(axis=0)]
        return match_lengths

    def common_suffix(
        self, rows: np.ndarray, pos_a: np.ndarray, pos_b: np.ndarray
    ) -> np.ndarray:
        """Return the length of the longest common suffix ending just before both positions in each given row."""
        ends = self.length[self.roots[rows]]
        return replace(self, head=self.tail, tail=self.head).common_prefix(
            rows, ends - pos_a, ends - pos_b
        )


class _Grammar:
    """A preallocated rule table. Each rule shortens a sequence, so there are at most ``n_positions`` rules."""

    def __init__(self, n_terminals: int, n_positions: int):
        self.head, self.tail, self.height = np.zeros(
            (3, n_terminals + n_positions), np.int32
        )
        self.length = np.ones(n_terminals + n_positions, np.int32)
        self.size = n_terminals

    def add(
        self, heads: np.ndarray, tails: np.ndarray, n_tails: np.ndarray | int
    ) -> int:
        """Append rules and return the ID of the first new symbol."""
        new_ids = slice(self.size, self.size + len(heads))
        self.head[new_ids], self.tail[new_ids] = heads, tails
        self.length[new_ids] = self.length[heads] + n_tails * self.length[tails]
        self.height[new_ids] = np.maximum(self.height[heads], self.height[tails]) + 1
        self.size = new_ids.stop
        return new_ids.start


def _compress_blocks(
    rules: _Grammar, symbols: np.ndarray, is_row_start: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    run_starts = np.flatnonzero(run_start_mask(symbols) | is_row_start)
    run_lengths = np.diff(run_starts, append=len(symbols))
    symbols = symbols[run_starts]
    blocks = np.flatnonzero(run_lengths > 1)
    bases, counts, rule_indices = _distinct_pairs(symbols[blocks], run_lengths[blocks])
    symbols[blocks] = rules.add(bases, bases, counts - 1) + rule_indices
    return symbols, is_row_start[run_starts]


def _compress_pairs(
    rules: _Grammar, symbols: np.ndarray, is_row_start: np.ndarray, seed: int
) -> tuple[np.ndarray, np.ndarray]:
    """Merge left-right pairs under a random alphabet partition, which covers a quarter of adjacent pairs on average."""
    is_left = mix64(symbols + (seed + 1 << 32)).view(np.int64) < 0
    pairs = np.flatnonzero(is_left[:-1] & ~is_left[1:] & ~is_row_start[1:])
    heads, tails, rule_indices = _distinct_pairs(symbols[pairs], symbols[pairs + 1])
    symbols[pairs] = rules.add(heads, tails, 1) + rule_indices
    return np.delete(symbols, pairs + 1), np.delete(is_row_start, pairs + 1)


def _distinct_pairs(
    first: np.ndarray, second: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the first and second elements of the distinct pairs, and each input pair's index among them."""
    distinct, inverse = np.unique(first << 32 | second, return_inverse=True)
    return distinct >> 32, distinct & 0xFFFFFFFF, inverse


class _DerivationCursors:
    """A batch of cursors over derivation trees.

    Each cursor points to a run of ``symbol`` covering ``span`` terminals and keeps the remaining runs on a stack. An
    empty span at the bottom of each stack is the end-of-sequence sentinel.
    """

    def __init__(self, grammar: Grammar, roots: np.ndarray):
        self.grammar = grammar
        self.symbol = roots
        self.span = grammar.length[roots].astype(np.int64)
        self.symbols, self.spans = np.zeros(
            (2, 2 * grammar.height + 2, len(roots)), np.int32
        )
        self.depth = np.ones(len(roots), np.int64)

    def skip(self, distances: np.ndarray) -> None:
        """Skip ``distances`` terminals, expanding only the symbols that contain a target position."""
        remaining = distances.astype(np.int64)
        rows = np.flatnonzero(distances)
        while len(rows):
            length = self.grammar.length[self.symbol[rows]]
            steps = np.minimum(self.span[rows], remaining[rows] // length * length)
            remaining[rows] -= steps
            self.advance(rows, steps)
            self.expand(rows[steps == 0])
            rows = rows[remaining[rows] > 0]

    def advance(self, rows: np.ndarray, distances: np.ndarray) -> None:
        """Advance by ``distances`` terminals, which must cover whole repetitions of the current symbols."""
        self.span[rows] -= distances
        exhausted = rows[self.span[rows] == 0]
        self.depth[exhausted] -= 1
        top = self.depth[exhausted], exhausted
        self.symbol[exhausted], self.span[exhausted] = (
            self.symbols[top],
            self.spans[top],
        )

    def expand(self, rows: np.ndarray) -> None:
        """Replace the next occurrence of each current symbol with the right-hand side of its rule."""
        symbols = self.symbol[rows]
        length = self.grammar.length
        heads = self.grammar.head[symbols]
        self._push(rows, symbols, self.span[rows] - length[symbols])
        self._push(rows, self.grammar.tail[symbols], length[symbols] - length[heads])
        self.symbol[rows], self.span[rows] = heads, length[heads]

    def _push(self, rows: np.ndarray, symbols: np.ndarray, spans: np.ndarray) -> None:
        top = self.depth[rows], rows
        self.symbols[top], self.spans[top] = symbols, spans
        self.depth[rows] += spans > 0
