"""Brute-force reference implementations of periodic run detection and Merkle trees."""

import hashlib
import re
from collections.abc import Sequence
from itertools import groupby

import numpy as np


def sha256(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def find_runs(words: Sequence, min_length: int) -> list[tuple[int, int, int]]:
    """Return the (start, length, period) of every run by comparing all positions at every candidate period."""
    word_ids = np.unique(words, return_inverse=True)[1]
    runs = []
    for period in range(1, len(words) // 2 + 1):
        boundaries = np.flatnonzero(
            np.diff(
                word_ids[:-period] == word_ids[period:], prepend=False, append=False
            )
        )
        spans = boundaries.reshape(-1, 2) + [0, period]
        for start, end in spans[
            spans[:, 1] - spans[:, 0] >= max(min_length, 2 * period)
        ].tolist():
            if not any(
                words[start : end - shift] == words[start + shift : end]
                for shift in range(1, period)
            ):
                runs.append((start, end - start, period))
    return sorted(runs, key=lambda run: (run[0], run[2]))


def collapse_runs(words: list[str], runs: list[tuple[int, int, int]]) -> list[str]:
    dropped_indices = {
        i
        for start, length, period in runs
        for i in range(start + period, start + length)
    }
    return [word for i, word in enumerate(words) if i not in dropped_indices]


def hash_leaf(row: Sequence) -> str:
    return sha256(
        *(
            "-" if value is None else f"{len(str(value).encode())}:{value}"
            for value in row
        )
    )


def build_merkle_tree(nodes: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    """Return the Merkle root and each leaf's inclusion proof, with one (left, right) sibling pair per level."""
    proofs, height = [[] for _ in nodes], 0
    while len(nodes) > 1:
        for leaf_index, proof in enumerate(proofs):
            index = leaf_index >> height
            proof.append(
                (nodes[index - 1], "")
                if index % 2
                else ("", "".join(nodes[index + 1 : index + 2]))
            )
        nodes, height = [
            sha256(*nodes[i : i + 2]) for i in range(0, len(nodes), 2)
        ], height + 1
    return nodes[0], proofs


def build_expected_manifest(rows: list[tuple]) -> list[tuple]:
    """Return (id, leaf, subroot, root, proof) for each (id, source, language, length, text) row, in leaf order."""
    rows = sorted(
        rows,
        key=lambda r: (
            r[2] is not None,
            (r[2] or "").encode(),
            r[0] is None,
            r[0] or 0,
            hash_leaf(r),
        ),
    )
    groups = [list(members) for _, members in groupby(rows, key=lambda row: row[2])]
    subtrees = [
        build_merkle_tree([hash_leaf(row) for row in members]) for members in groups
    ]
    root, subroot_proofs = build_merkle_tree([subroot for subroot, _ in subtrees])
    return [
        (row[0], hash_leaf(row), subroot, root, proof + subroot_proof)
        for members, (subroot, proofs), subroot_proof in zip(
            groups, subtrees, subroot_proofs
        )
        for row, proof in zip(members, proofs)
    ]


def compute_root_from_proof(node_hash: str, proof: list[tuple[str, str]]) -> str:
    for left, right in proof:
        node_hash = sha256(left, node_hash, right)
    return node_hash
