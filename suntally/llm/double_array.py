"""A double-array trie of byte strings (Aoe, 1989) with vectorized traversal."""

from collections import deque
from collections.abc import Mapping
from dataclasses import dataclass
from itertools import groupby

import numpy as np

ROOT = 0
NO_VALUE = -1


@dataclass(frozen=True)
class DoubleArray:
    """A trie where ``node`` transitions on ``byte`` to ``child = base[node] + byte`` if ``check[child] == node``."""

    base: np.ndarray
    check: np.ndarray
    values: np.ndarray

    @classmethod
    def of(cls, entries: Mapping[bytes, int]) -> "DoubleArray":
        bases, parents, values = {}, {}, {}
        occupied = bytearray(b"\x01" * 256)
        first_free = 256
        queue = deque([(ROOT, 0, sorted(entries))])
        while queue:
            node, depth, keys = queue.popleft()
            if keys and len(keys[0]) == depth:
                values[node], keys = entries[keys[0]], keys[1:]
            branches = {
                byte: list(group)
                for byte, group in groupby(keys, lambda key: key[depth])
            }
            if not branches:
                continue
            # A single child takes the first free slot. Multiple children rarely fit the gaps, so search near the end.
            first_free = _next_free(occupied, first_free)
            bases[node] = _find_free_base(
                occupied,
                list(branches),
                first_free if len(branches) == 1 else len(occupied) - 256,
            )
            for byte, group in branches.items():
                child = bases[node] + byte
                occupied.extend(bytes(max(0, child + 1 - len(occupied))))
                occupied[child], parents[child] = 1, node
                queue.append((child, depth + 1, group))
        size = len(occupied) + 256
        return cls(
            _to_dense_array(bases, size, 0),
            _to_dense_array(parents, size, -1),
            _to_dense_array(values, size, NO_VALUE),
        )

    def step(
        self, nodes: np.ndarray, labels: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Advance each node by its byte label; return the indices of the valid transitions and their child nodes."""
        children = self.base[nodes] + labels
        valid_indices = np.flatnonzero(self.check[children] == nodes)
        return valid_indices, children[valid_indices]


def _next_free(occupied: bytearray, start: int) -> int:
    index = occupied.find(0, start)
    return index if index >= 0 else max(start, len(occupied))


def _find_free_base(occupied: bytearray, labels: list[int], start: int) -> int:
    while True:
        start = _next_free(occupied, start)
        base = start - labels[0]
        if not any(
            base + label < len(occupied) and occupied[base + label] for label in labels
        ):
            return base
        start += 1


def _to_dense_array(entries: dict[int, int], size: int, default: int) -> np.ndarray:
    array = np.full(size, default, np.int32)
    array[list(entries)] = list(entries.values())
    return array
