"""Suffix sorting by prefix-free parsing (Boucher, Gagie, Kuhnle, Langmead, Manzini and Mun, 2019).

Trigger strings split a text into phrases that overlap by one trigger. The distinct phrases form the dictionary, and the
text encoded as their ranks is the parse; the more repetitive the text, the smaller both are. A phrase suffix whose only
trigger is at its end cannot be a proper prefix of another. Text suffixes can therefore be ordered by their phrase
suffixes, with ties broken by the parse suffix starting at the next phrase. They are never compared directly.
"""

from dataclasses import dataclass

import numpy as np

from suntally.llm.arrays import GOLDEN_GAMMA, find_syncmers
from suntally.llm.texts import Texts, sliding_view


@dataclass(frozen=True)
class Triggers:
    """A trigger is a closed syncmer: a window whose rolling hash over ``gram`` bytes is minimal at either end.

    Unlike "the hash is 0 modulo p", this rule guarantees that triggers are at most ``gap`` bytes apart in any text.
    """

    gram: int
    gap: int

    @classmethod
    def for_matches_of(cls, length: int) -> "Triggers":
        """Return the sparsest triggers for which every string of ``length`` bytes contains a complete phrase."""
        if length < 3:
            raise ValueError("A match must be at least 3 bytes long")
        gram = min(8, (length + 1) // 4)
        return cls(gram, (length - gram + 1) // 3)

    @property
    def width(self) -> int:
        return self.gram + self.gap

    def find(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """Return the position and text index of every trigger that does not cross a text boundary."""
        grams = sliding_view(texts.data, "<u8")[
            : max(0, len(texts.data) - self.gram + 1)
        ]
        rolling_hashes = grams * (GOLDEN_GAMMA << np.uint64(64 - 8 * self.gram))
        positions = find_syncmers(
            np.ascontiguousarray(rolling_hashes.view("<u4")[1::2]), self.gap
        )
        text_indices = texts.owners(positions)
        in_bounds = positions + self.width <= texts.offsets[text_indices + 1]
        return positions[in_bounds], text_indices[in_bounds]


def sort_suffixes(
    texts: Texts, positions: np.ndarray, triggers: Triggers
) -> np.ndarray:
    """Return the indices that sort the suffixes at ``positions`` lexicographically.

    Each suffix ends at the end of its text and must contain a trigger.
    """
    trigger_starts, text_indices = triggers.find(texts)
    starts = np.sort(np.concatenate([texts.offsets[:-1], trigger_starts]))
    ends = np.sort(np.concatenate([trigger_starts + triggers.width, texts.offsets[1:]]))
    max_length = triggers.gap + triggers.width
    dictionary, parse = _rank_strings(texts.data, starts, ends, max_length)

    next_trigger = np.searchsorted(trigger_starts, positions)
    phrase_indices = next_trigger + text_indices[next_trigger]
    suffix_keys = (
        parse[phrase_indices] * max_length + positions - starts[phrase_indices]
    )
    dictionary_ranks = np.zeros(len(dictionary) * max_length, np.int64)
    dictionary_ranks[suffix_keys] = 1
    distinct_keys = np.flatnonzero(dictionary_ranks)
    entries = dictionary[distinct_keys // max_length]
    _, dictionary_ranks[distinct_keys] = _rank_strings(
        texts.data,
        starts[entries] + distinct_keys % max_length,
        ends[entries],
        max_length,
    )

    phrase_counts = np.bincount(text_indices, minlength=len(texts)) + 1
    parse_ranks = _rank_parse_suffixes(
        parse, np.repeat(np.cumsum(phrase_counts), phrase_counts)
    )
    return np.argsort(
        dictionary_ranks[suffix_keys] * len(parse) + parse_ranks[phrase_indices + 1]
    )


def _rank_strings(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray, max_length: int
) -> tuple[np.ndarray, ...]:
    """Return one index per distinct string, in lexicographic order, and the dense rank of every string."""
    lengths, width = ends - starts, max_length + 4
    keys = sliding_view(data, f"S{width}")[starts]
    key_bytes = keys.view(np.uint8).reshape(-1, width)
    key_bytes *= (
        sliding_view(np.ones(max_length, np.uint8), f"S{width}")[max_length - lengths]
        .view(np.uint8)
        .reshape(-1, width)
    )
    # Append the length to distinguish real zero bytes from padding.
    key_bytes[:, max_length:] = lengths.astype(">u4").view(np.uint8).reshape(-1, 4)
    return np.unique(keys, return_index=True, return_inverse=True)[1:]


def _rank_parse_suffixes(parse: np.ndarray, text_ends: np.ndarray) -> np.ndarray:
    """Compute the inverse suffix array of the parse by prefix doubling. Equal suffixes share a rank."""
    ranks, step = parse, 1
    while True:
        next_positions = np.arange(step, len(parse) + step)
        next_ranks = np.where(
            next_positions < text_ends, ranks.take(next_positions, mode="clip") + 1, 0
        )
        refined_ranks = np.unique(
            ranks * (len(parse) + 1) + next_ranks, return_inverse=True
        )[1]
        if np.array_equal(refined_ranks, ranks):
            return ranks
        ranks, step = refined_ranks, 2 * step
