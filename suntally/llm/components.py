"""Connected components by randomised contraction (Bögeholz, Brand and Todor, 2020)."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from suntally.llm.frames import materialize

EDGES_PER_TASK = 1_000_000


def connected_components(
    edges: DataFrame, *, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Map each ``vertex`` in the (``a``, ``b``) edge list to a representative vertex of its ``component``.

    Each iteration hash-partitions the edges, which avoids skew from high-degree vertices, finds local components in
    each partition, and merges every vertex into the locally connected vertex with the lowest random rank. A constant
    fraction of vertices is eliminated each time, so even a long chain takes only O(log n) iterations. Self-loops and
    edges with a null endpoint are ignored.
    """
    mappings = []
    edges = _canonicalize_edges(edges)
    while True:
        n_partitions = max(1, -(-edges.count() // edges_per_task))
        mappings.append(_merge_neighbours(edges, n_partitions, seed=len(mappings)))
        if n_partitions == 1:
            break
        edges = _canonicalize_edges(
            relabel(relabel(edges, "a", mappings[-1]), "b", mappings[-1])
        )
    components = mappings.pop()
    for mapping in reversed(mappings):
        components = materialize(relabel(mapping, "component", components))
    return components


def relabel(df: DataFrame, column: str, components: DataFrame) -> DataFrame:
    """Replace the vertex ids in ``column`` with their component ids, leaving unmatched vertices unchanged."""
    lookup = components.select(
        F.col("vertex").alias(column), F.col("component").alias("merged_into")
    )
    return (
        df.join(lookup, column, "left")
        .withColumn(column, F.coalesce("merged_into", column))
        .drop("merged_into")
    )


def find_component_roots(n_vertices: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Map each vertex (0 to n - 1) of an in-memory graph to the smallest vertex in its component."""
    roots = np.arange(n_vertices)
    while len(a):
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        roots_differ = roots[a] != roots[b]
        a = roots[a[roots_differ]]
        b = roots[b[roots_differ]]
    return roots


def _canonicalize_edges(edges: DataFrame) -> DataFrame:
    valid_edges = edges.where(F.col("a") != F.col("b"))
    return materialize(
        valid_edges.select(
            F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
        ).distinct()
    )


def _merge_neighbours(edges: DataFrame, n_partitions: int, seed: int) -> DataFrame:
    ranks = {f"rank_{endpoint}": F.xxhash64(F.lit(seed), endpoint) for endpoint in "ab"}
    partitions = edges.withColumns(
        ranks | {"share": F.pmod(F.xxhash64("a", "b"), F.lit(n_partitions))}
    ).groupBy("share")
    local_components = partitions.applyInArrow(
        _find_local_components, "vertex BIGINT, component BIGINT, rank BIGINT"
    )
    return materialize(
        local_components.groupBy("vertex").agg(
            F.min_by("component", "rank").alias("component")
        )
    )


def _find_local_components(edges: pa.Table) -> pa.Table:
    endpoints, ranks = (
        np.concatenate([edges[prefix + col].to_numpy() for col in "ab"])
        for prefix in ("", "rank_")
    )
    ranks, first_indices, inverse_indices = np.unique(
        ranks, return_index=True, return_inverse=True
    )
    roots = find_component_roots(len(ranks), *np.split(inverse_indices, 2))
    vertices = endpoints[first_indices]
    return pa.table(
        {"vertex": vertices, "component": vertices[roots], "rank": ranks[roots]}
    )
