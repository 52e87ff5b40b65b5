"""Portfolios: named groups of plants that may contain other portfolios."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from suntally.functions.numbers import KWH_PER_MWH, decimal_sum, to_uah
from suntally.operators.joins import stack
from suntally.session import checkpoint

MAX_SHORTCUT_ROWS = 2_000_000
PATH_KEY = ["portfolio", "target"]


def resolve_portfolios(
    members: DataFrame, sites: DataFrame, shortcut_budget: int = MAX_SHORTCUT_ROWS
) -> DataFrame:
    """Return every ``site_id`` reachable from each portfolio, with its shortest-path ``depth`` (1 for direct members).

    The traversal runs bottom-up from the plants, so it only holds pairs that belong to the result. To resolve deep
    nesting in few iterations, path doubling first adds shortcut edges between portfolios while that join stays within
    ``shortcut_budget`` rows. The budget affects the iteration count, never the result. Each iteration stores only new
    pairs, so the traversal terminates even if the graph has cycles.
    """
    members = checkpoint(members)
    direct_depth = F.lit(1).alias("depth")
    nested = members.join(
        members.select(F.col("portfolio").alias("member")).distinct(), "member"
    )
    edges = frontier = nested.select(
        "portfolio", F.col("member").alias("target"), direct_depth
    )
    stride = 1
    while 0 < _count_extension_rows(frontier, stride, edges) <= shortcut_budget:
        frontier = _extend_paths(frontier, stride, edges, known=edges)
        edges, stride = stack(edges, frontier), 2 * stride

    direct = members.join(
        sites.select(F.col("site").alias("member"), F.col("site_id").alias("target")),
        "member",
    )
    paths = frontier = checkpoint(direct.select(*PATH_KEY, direct_depth))
    depth = 1
    while not _get_paths_at_depth(frontier, depth).isEmpty():
        frontier = _extend_paths(frontier, depth, edges, known=paths)
        paths = stack(paths, frontier)
        depth = depth + stride
    return paths.withColumnRenamed("target", "site_id")


def portfolio_costs(site_months: DataFrame, membership: DataFrame) -> DataFrame:
    """Aggregate monthly plant metrics per portfolio. Joining at monthly rather than hourly grain limits fan-out."""
    totals = (
        site_months.join(membership, "site_id")
        .groupBy("portfolio", "month_start")
        .agg(
            F.count("*").alias("n_sites"),
            F.sum("n_hours").alias("n_hours"),
            F.sum("yield_kwh").alias("yield_kwh"),
            *(
                to_uah(decimal_sum(f"{name}_mkop")).alias(f"{name}_uah")
                for name in ("revenue", "cost_net", "star")
            ),
        )
    )
    return totals.withColumn(
        "cost_net_per_mwh",
        F.try_divide(F.col("cost_net_uah") * KWH_PER_MWH, "yield_kwh"),
    )


def _get_paths_at_depth(paths: DataFrame, depth: int) -> DataFrame:
    return paths.where(F.col("depth") == depth).select(
        F.col("portfolio").alias("via"), "target"
    )


def _extend_paths(
    paths: DataFrame, depth: int, edges: DataFrame, known: DataFrame
) -> DataFrame:
    """Extend paths of exactly ``depth`` by one edge and return the shortest for each pair not already in ``known``."""
    extended = edges.withColumnRenamed("target", "via").join(
        _get_paths_at_depth(paths, depth), "via"
    )
    shortest = extended.groupBy(*PATH_KEY).agg((F.min("depth") + depth).alias("depth"))
    return checkpoint(shortest.join(known, PATH_KEY, "anti"))


def _count_extension_rows(paths: DataFrame, depth: int, edges: DataFrame) -> int:
    """Compute the cardinality of the join in ``_extend_paths`` from the per-key row counts on each side."""
    in_degrees = edges.groupBy(F.col("target").alias("via")).agg(
        F.count("*").alias("arriving")
    )
    out_degrees = (
        _get_paths_at_depth(paths, depth)
        .groupBy("via")
        .agg(F.count("*").alias("leaving"))
    )
    return (
        in_degrees.join(out_degrees, "via")
        .agg(F.sum(F.col("arriving") * F.col("leaving")))
        .first()[0]
        or 0
    )
