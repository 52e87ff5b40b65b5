"""Linking sets that share a signature and reach a Jaccard threshold, without listing the pairs of a large group.

The input has ``tokens``, a sorted list of distinct hashes, and ``signatures``, which must follow from the tokens. It
may have ``n_shared``, an upper bound on how many of a set's tokens any other set holds.

1. Equal sets are reduced to one, and only those that share a signature with another keep their tokens.
2. Each signature elects one of its sets at random, and each set joins the family of the best-ranked set that any of its
   signatures elected. A family's anchor is the member whose signatures are shared most, which among edited copies is
   the original. The sets that match one anchor are connected, so they need not meet each other: a group of near copies
   costs one comparison per member.
3. The sets that match an anchor form a connected cell, and those that do not form a loose one.
4. Variants of a template may match each other but no one anchor. So a crowded loose cell is dealt into blocks at random
   a few times, and what those blocks connect to a large component leaves it as a connected cell of its own.
5. Cells that share a signature are compared, and so is a loose cell with itself. Large cells are cut into blocks in
   order of set size for this, a set goes only to the blocks whose sizes it could match, and a task returns only a
   spanning forest. Most cells hold only a few sets, so many of those are pooled into one block.

So every pair with a common signature is verified, ruled out by its sizes, or already known to be connected.
"""

from collections.abc import Callable
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from suntally.llm.arrays import (
    flatten_lists,
    stable_argsort,
    lengths_to_offsets,
    concat_ranges,
)
from suntally.llm.components import connected_components, find_component_roots, relabel
from suntally.llm.frames import materialize
from suntally.session import broadcast_if_small

# A set weighs its size plus the overhead, so that a block holds at most about 2,000 sets or 250,000 tokens.
BLOCK_WEIGHT = 250_000
SET_OVERHEAD = 128
SAMPLING_ROUNDS = 3
# A pool weighs an eighth of a block on average, and takes only grids of up to a quarter of that.
POOLS_PER_BLOCK = 8
MIN_GRIDS_PER_POOL = 4
SET_COLUMNS = ("tokens", "signatures", "n_shared")


def threshold_to_fraction(threshold: float) -> Fraction:
    """The threshold as the fraction that it was written for, so that a similarity right on it counts."""
    if not 0 < threshold <= 1:
        raise ValueError("The threshold must be above 0 and at most 1")
    return Fraction(threshold).limit_denominator(10**6)


def similarity_classes(
    items: DataFrame, threshold: Fraction, block_weight: int = BLOCK_WEIGHT
) -> DataFrame:
    """The items that have a signature, with an arbitrary ``class_id`` in place of tokens and signatures.

    Items have the same class if a chain of links joins them. ``items`` is read several times, so it should be stored.
    """
    sets = _distinct_sets(items)
    members = _split_skewed_cells(
        _assign_cells(_match_anchors(_find_candidates(items, sets), threshold)),
        threshold,
        block_weight,
    )
    forests = _compare_cells(members, threshold, block_weight, _spanning_forest)
    followed = members.where(F.col("label") != F.col("set_id")).select(
        F.col("set_id").alias("a"), "label"
    )
    leaders = followed.select(F.col("label").alias("a")).distinct()
    chained = followed.withColumnRenamed("label", "b").join(leaders, "a", "semi")
    classes = relabel(
        members.select("set_id", "label"),
        "label",
        connected_components(forests.unionByName(chained)),
    )
    by_digest = sets.join(classes, "set_id", "left").select(
        "digest", F.coalesce("label", "set_id").alias("class_id")
    )
    return (
        _with_digest(items).drop(*SET_COLUMNS).join(by_digest, "digest").drop("digest")
    )


def similar_pairs(
    items: DataFrame, threshold: Fraction, block_weight: int = BLOCK_WEIGHT
) -> tuple[DataFrame, DataFrame]:
    """The items that have a signature with their ``set_id``, and every link ``a`` < ``b`` between different sets."""
    sets = _distinct_sets(items)
    candidates = _find_candidates(items, sets).withColumnRenamed("family", "anchor")
    members = _assign_cells(candidates.withColumn("matches", F.lit(False)))
    links = _compare_cells(
        members, threshold, block_weight, lambda a, b: pa.table({"a": a, "b": b})
    )
    pairs = links.where(F.col("a") != F.col("b")).select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    )
    numbered = (
        _with_digest(items)
        .drop(*SET_COLUMNS)
        .join(sets.select("digest", "set_id"), "digest")
    )
    return numbered.drop("digest"), pairs.distinct()


def _meets_jaccard_threshold(common, size_a, size_b, threshold: Fraction):
    """The Jaccard test in whole numbers, on columns or on arrays."""
    return (
        common * threshold.denominator
        >= (size_a + size_b - common) * threshold.numerator
    )


def _with_digest(items: DataFrame) -> DataFrame:
    digest = F.struct(
        *(F.xxhash64(F.lit(half), "tokens").alias(half) for half in ("high", "low"))
    )
    return items.where(F.size("signatures") > 0).withColumn("digest", digest)


def _distinct_sets(items: DataFrame) -> DataFrame:
    sets = _with_digest(items).select("digest", "signatures").dropDuplicates(["digest"])
    return materialize(sets.withColumn("set_id", F.monotonically_increasing_id()))


def _find_candidates(items: DataFrame, sets: DataFrame) -> DataFrame:
    """The sets that share a signature, with their ``family``, shared ``signatures`` and the ``popularity`` of those."""
    postings = sets.select("set_id", F.explode("signatures").alias("signature"))
    elected = F.min_by("set_id", F.xxhash64("set_id")).alias("family")
    elections = postings.groupBy("signature").agg(elected, F.count("*").alias("n_sets"))
    shared = postings.join(
        materialize(elections.where(F.col("n_sets") > 1)), "signature"
    )
    families = shared.groupBy("set_id").agg(
        F.min_by("family", F.xxhash64("family")).alias("family"),
        F.collect_list("signature").alias("signatures"),
        F.sum("n_sets").alias("popularity"),
    )
    size = F.size("tokens").cast("long")
    n_shared = F.col("n_shared") if "n_shared" in items.columns else size
    tokens = (
        _with_digest(items)
        .select("digest", "tokens", n_shared.alias("n_shared"))
        .dropDuplicates(["digest"])
    )
    candidates = (
        families.join(sets.select("set_id", "digest"), "set_id")
        .join(tokens, "digest")
        .drop("digest")
    )
    return materialize(candidates.withColumn("size", size))


def _match_anchors(candidates: DataFrame, threshold: Fraction) -> DataFrame:
    """The anchors are stored, because a task that is run again could break a tie differently."""
    anchors = materialize(
        candidates.groupBy("family").agg(
            F.max_by("set_id", "popularity").alias("anchor")
        )
    )
    contents = candidates.select(
        F.col("set_id").alias("anchor"), F.struct("tokens", "signatures").alias("other")
    )
    common = F.size(F.array_intersect("tokens", "other.tokens")).cast("long")
    similar = _meets_jaccard_threshold(
        common, F.col("size"), F.size("other.tokens"), threshold
    )
    matches = (F.col("set_id") == F.col("anchor")) | (
        similar & F.arrays_overlap("signatures", "other.signatures")
    )
    compared = candidates.join(
        broadcast_if_small(anchors).join(contents, "anchor"), "family"
    )
    return compared.withColumn("matches", matches).drop("family", "other")


def _assign_cells(matched: DataFrame) -> DataFrame:
    """Cells of matching sets have odd numbers. A set's ``label`` is a set that it is known to be connected to."""
    cell = F.col("anchor") * 2 + F.col("matches").cast("long")
    label = F.when(F.col("matches"), F.col("anchor")).otherwise(F.col("set_id"))
    return materialize(
        matched.withColumns({"cell": cell, "label": label}).drop(
            "anchor", "matches", "popularity"
        )
    )


def _is_unmatched_cell() -> Column:
    return F.col("cell") % 2 == 0


def _split_skewed_cells(
    members: DataFrame, threshold: Fraction, block_weight: int
) -> DataFrame:
    """Move the large components that a few random deals reveal out of the loose cells. This only saves comparisons.

    A deal costs each set one block, where the whole cell would cost it all blocks, so smaller cells are left alone. So
    are the sets that share too few tokens to match one of their own size.
    """
    hopeful = members.where(
        _is_unmatched_cell()
        & _meets_jaccard_threshold(
            F.col("n_shared"), F.col("size"), F.col("size"), threshold
        )
    )
    crowds = (
        hopeful.groupBy("cell")
        .agg(_total_weight())
        .where(F.col("weight") > SAMPLING_ROUNDS * block_weight)
    )
    if crowds.isEmpty():
        return members

    def forest_within(block: pa.Table) -> pa.Table:
        sides = (
            block.append_column("is_host", pa.repeat(side, len(block)))
            for side in (True, False)
        )
        return _spanning_forest(*_links(pa.concat_tables(sides), threshold))

    dealt = hopeful.join(materialize(crowds), "cell").withColumn(
        "deal", F.explode(F.lit(list(range(SAMPLING_ROUNDS))))
    )
    block = F.pmod(
        F.xxhash64("set_id", "deal"), F.ceil(F.col("weight") / block_weight)
    ).alias("block")
    dealt = dealt.select("cell", "deal", block, "label", "size", "tokens", "signatures")
    forests = dealt.groupBy("cell", "deal", "block").applyInArrow(
        forest_within, "a BIGINT, b BIGINT"
    )
    linked = relabel(members, "label", connected_components(forests))
    large = (
        linked.where(_is_unmatched_cell())
        .groupBy("label")
        .agg(_total_weight())
        .where(F.col("weight") > block_weight)
    )
    cell = F.when(F.isnull("weight"), F.col("cell")).otherwise(F.col("label") * 2 + 1)
    return materialize(
        linked.join(materialize(large), "label", "left")
        .withColumn("cell", cell)
        .drop("weight")
    )


def _plan_cell_pairs(members: DataFrame, threshold: Fraction) -> DataFrame:
    """The pairs of cells to compare. The lighter cell is the guest, so a large cell moves once for many small ones."""
    sizes = F.min("size").alias("least"), F.max("size").alias("most")
    cells = materialize(members.groupBy("cell").agg(_total_weight(), *sizes))
    cell = F.struct("weight", "cell", "least", "most")
    host = F.col("host")
    guest = F.col("guest")
    postings = (
        members.select("cell", F.explode("signatures").alias("signature"))
        .distinct()
        .join(cells, "cell")
    )
    hosts, guests = (
        postings.select("signature", cell.alias(side)) for side in ("host", "guest")
    )
    smaller = F.least(host.most, guest.most)
    larger = F.greatest(host.least, guest.least)
    others = hosts.join(guests, "signature").where(
        (host > guest) & _meets_jaccard_threshold(smaller, smaller, larger, threshold)
    )
    unsettled = cells.where(
        _is_unmatched_cell() & (F.col("weight") > F.col("most") + SET_OVERHEAD)
    )
    selves = unsettled.select(cell.alias("host"), cell.alias("guest"))
    visits = others.select("host", "guest").unionByName(selves)
    return materialize(
        visits.select(host.cell.alias("host"), guest.cell.alias("cell")).distinct()
    )


def _total_weight(size: str = "size") -> Column:
    return F.sum(F.col(size) + SET_OVERHEAD).alias("weight")


def _assign_grid_blocks(
    members: DataFrame, threshold: Fraction, block_weight: int
) -> DataFrame:
    """Where each set sits in the grid of a ``host`` cell: its ``host_block`` and its range of ``guest_blocks``.

    The sets of a host are laid out by size, each size on a stretch as long as its weight, and cut into blocks. A guest
    visits the blocks of the sizes that it would match if they held all of its shared tokens. A negative ``host`` is a
    pool of light grids.
    """

    def block_at(position: Column) -> Column:
        return F.call_function("div", position, F.lit(block_weight))

    visits = _plan_cell_pairs(members, threshold)
    hosts = members.select(
        "set_id", F.col("cell").alias("host"), F.col("size").alias("host_size")
    )
    stretches = (
        hosts.groupBy("host", "host_size")
        .agg(_total_weight("host_size"))
        .join(visits, "host", "semi")
    )
    end = F.sum("weight").over(Window.partitionBy("host").orderBy("host_size"))
    layout = {
        "start": end - F.col("weight"),
        "end": end,
        "whole": F.sum("weight").over(Window.partitionBy("host")),
    }
    stretches = materialize(stretches.withColumns(layout).drop("weight"))

    kind = ["cell", "size", "n_shared"]
    block = ["host", "host_block"]
    may_match = _meets_jaccard_threshold(
        F.least("n_shared", "host_size"), F.col("size"), F.col("host_size"), threshold
    )
    reachable = (
        members.groupBy(*kind)
        .agg(_total_weight())
        .join(visits, "cell")
        .join(stretches, "host")
        .where(may_match)
    )
    blocks = F.sequence(block_at(F.min("start")), block_at(F.max("end") - 1)).alias(
        "host_block"
    )
    calls = reachable.groupBy("host", "whole", *kind, "weight").agg(blocks)
    calls = materialize(calls.withColumn("host_block", F.explode("host_block")))
    n_blocks = F.ceil(F.sum("weight") / block_weight)
    weight = F.sum("weight") + F.max("whole")
    grids = materialize(
        calls.groupBy(*block).agg(n_blocks.alias("n_blocks"), weight.alias("weight"))
    )

    draw = F.xxhash64("set_id", "host")
    own_block = block_at(F.col("start") + F.pmod(draw, F.col("end") - F.col("start")))
    hosts = hosts.join(stretches, ["host", "host_size"]).withColumn(
        "host_block", own_block
    )
    guests = members.select("set_id", *kind).join(calls, kind)
    seats = hosts.select("set_id", *block, F.lit(True).alias("is_host")).unionByName(
        guests.select("set_id", *block, F.lit(False).alias("is_host"))
    )
    every = F.sequence(F.lit(0), F.col("n_blocks") - 1)
    own = F.array(F.pmod(draw, F.col("n_blocks")))
    place = {
        "host": _grid_partition_key(grids, block_weight),
        "guest_blocks": F.when(F.col("is_host"), every).otherwise(own),
    }
    return seats.join(grids, block).withColumns(place).drop("weight")


def _grid_partition_key(grids: DataFrame, block_weight: int) -> Column:
    """Handing a block to Python costs as much as comparing a hundred sets, so light grids share one.

    Sets of different grids then meet too, which changes no result, since every link is verified.
    """
    pool_weight = block_weight / POOLS_PER_BLOCK
    is_light = F.col("weight") * MIN_GRIDS_PER_POOL <= pool_weight
    (n_pools,) = (
        grids.where(is_light).agg(F.ceil(F.sum("weight") / pool_weight)).first()
    )
    return F.when(
        is_light, -1 - F.pmod(F.xxhash64("host"), F.lit(n_pools or 1))
    ).otherwise(F.col("host"))


def _compare_cells(
    members: DataFrame,
    threshold: Fraction,
    block_weight: int,
    to_edges: Callable[..., pa.Table],
) -> DataFrame:
    """Edges from a grid of tasks per host: each block of the host against each block of the guests that visit it."""
    return (
        members.join(_assign_grid_blocks(members, threshold, block_weight), "set_id")
        .withColumn("guest_block", F.explode("guest_blocks"))
        .select(
            "host",
            "host_block",
            "guest_block",
            "is_host",
            "label",
            "size",
            "tokens",
            "signatures",
        )
        .groupBy("host", "host_block", "guest_block")
        .applyInArrow(
            lambda block: to_edges(*_links(block, threshold)), "a BIGINT, b BIGINT"
        )
    )


def _links(block: pa.Table, threshold: Fraction) -> list[np.ndarray]:
    """The labels at both ends of each link between a host and a guest."""
    is_host = block["is_host"].to_numpy()
    hosts = block.filter(is_host)
    guests = block.filter(~is_host)
    common = _intersection_sizes(hosts["tokens"], guests["tokens"])
    linked = _meets_jaccard_threshold(
        common, hosts["size"].to_numpy()[:, None], guests["size"].to_numpy(), threshold
    )
    if linked.any():
        linked &= _intersection_sizes(hosts["signatures"], guests["signatures"]) > 0
    return [
        side["label"].to_numpy()[rows]
        for side, rows in zip((hosts, guests), np.nonzero(linked))
    ]


def _spanning_forest(a: np.ndarray, b: np.ndarray) -> pa.Table:
    labels = np.union1d(a, b)
    roots = find_component_roots(
        len(labels), np.searchsorted(labels, a), np.searchsorted(labels, b)
    )
    return pa.table({"a": labels, "b": labels[roots]})


def _intersection_sizes(
    left: pa.ChunkedArray,
    right: pa.ChunkedArray,
    most_pairs: int = 64,
    slab: int = 1024,
) -> np.ndarray:
    """The size of the intersection of every left list with every right list.

    Values that make few pairs are counted pair by pair, and the others as products of incidence matrices.
    """
    (left_rows, left_values), (right_rows, right_values) = flatten_lists(
        left
    ), flatten_lists(right)
    distinct, numbers = np.unique(
        np.concatenate([left_values, right_values]), return_inverse=True
    )
    left_values, right_values = np.split(numbers, [len(left_values)])
    right_counts = np.bincount(right_values, minlength=len(distinct))
    popular = (
        np.bincount(left_values, minlength=len(distinct)) * right_counts > most_pairs
    )

    n_partners = (right_counts * ~popular)[left_values]
    partners = right_rows[stable_argsort(right_values)][
        concat_ranges(lengths_to_offsets(right_counts)[left_values], n_partners)
    ]
    cells = np.repeat(left_rows * len(right), n_partners) + partners
    overlaps = np.bincount(cells, minlength=len(left) * len(right)).reshape(
        len(left), len(right)
    )

    columns = np.where(popular, np.cumsum(popular) - 1, -1)

    def incidence(
        n_rows: int, rows: np.ndarray, values: np.ndarray, number: int
    ) -> np.ndarray:
        matrix = np.zeros((n_rows, slab), np.float32)
        inside = columns[values] // slab == number
        matrix[rows[inside], columns[values[inside]] % slab] = 1
        return matrix

    for number in range(-(-popular.sum() // slab)):
        on_left = incidence(len(left), left_rows, left_values, number)
        overlaps += (
            on_left @ incidence(len(right), right_rows, right_values, number).T
        ).astype(np.int32)
    return overlaps
