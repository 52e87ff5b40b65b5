"""Merkle tree manifest: a root hash for the whole dataset and a compact inclusion proof for each row.

Each row is a leaf. Within a group, leaves are sorted by id and hashed pairwise up to a subroot. The subroots, sorted by
group, are hashed the same way to produce the root. An unpaired last node is hashed alone. All hashes are SHA-256 and
are concatenated as lowercase hex strings.

Document text is read once and never shuffled. ``bitmap_rank`` assigns each leaf a position, which identifies a tile and
one of its 64 slots. A tile is a single row that reduces six tree levels locally, and the tile roots feed the next tier.
As a result, no task has to hold an entire group, and the proof path above a tile is stored once for all its leaves.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from suntally.llm.bitmap_rank import (
    SLOT_BITS,
    SLOTS,
    slot_array,
    slot_of,
    with_positions,
)
from suntally.llm.frames import doc_id_of, doc_key, let, materialize
from suntally.operators.ranking import assign_ids

DOCUMENT_FIELDS = ("doc_id", "source", "lang", "n_chars", "text")


@dataclass(frozen=True)
class Manifest:
    """``groups`` has each group's ``label``, ``n_leaves`` and ``subroot``. ``root`` is ``None`` for an empty table."""

    root: str | None
    fields: Sequence[str]
    groups: DataFrame
    leaves: DataFrame
    tiles: DataFrame

    def write(self, folder: str) -> None:
        """Write the manifest to a new folder. The summary is written last and serves as a completion marker."""
        for name in ("groups", "leaves", "tiles"):
            getattr(self, name).write.parquet(f"{folder}/{name}")
        summary = F.lit(self.root).cast("string").alias("root"), F.lit(
            list(self.fields)
        ).alias("fields")
        self.groups.sparkSession.range(1, numPartitions=1).select(
            *summary
        ).write.parquet(f"{folder}/summary")

    @classmethod
    def read(cls, spark: SparkSession, folder: str) -> "Manifest":
        summary, *tables = (
            spark.read.parquet(f"{folder}/{name}")
            for name in ("summary", "groups", "leaves", "tiles")
        )
        return cls(*summary.first(), *tables)

    def proofs(self) -> DataFrame:
        """Return ``doc_id``, ``group``, ``position``, ``leaf``, ``subroot``, ``root`` and ``proof`` for each leaf.

        A proof has one step per level, with the sibling hash in ``left`` or ``right``. Unused sides are empty strings.
        """
        return self._with_proofs(self.leaves)

    def verify(self, docs: DataFrame) -> DataFrame:
        """Verify each row and return its stored ``proofs`` columns plus ``folded_root`` and ``verified``.

        ``folded_root`` is recomputed from the row's current hash and the stored proof. The row is verified if it equals
        the manifest root. If several leaves share the row's id, the first with a matching hash is used, falling back
        to the first with that id. Rows with unknown ids get nulls and fail verification.
        """
        first_leaf = F.min(F.struct("group", "position", "leaf"))
        by_hash = self.leaves.groupBy("id", F.col("leaf").alias("claimed")).agg(
            first_leaf.alias("same")
        )
        by_id = self.leaves.groupBy("id").agg(first_leaf.alias("namesake"))
        hashed = docs.select(
            _doc_order().alias("id"), leaf_hash(self.fields).alias("claimed")
        )
        matched = hashed.join(materialize(by_hash), ["id", "claimed"], "left").join(
            materialize(by_id), "id", "left"
        )
        resolved = matched.select(
            "id", "claimed", F.inline_outer(F.array(F.coalesce("same", "namesake")))
        )
        recomputed = self._with_proofs(materialize(resolved)).withColumn(
            "folded_root", compute_root_from_proof("claimed", "proof")
        )
        verified = F.coalesce(F.col("folded_root") == F.col("root"), F.lit(False))
        return recomputed.withColumn("verified", verified).drop("claimed")

    def missing(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``leaf`` and the count ``n_missing`` for manifest rows deleted or modified in ``docs``."""
        expected = self.leaves.select("id", "leaf", F.lit(1).alias("n_missing"))
        actual = docs.select(_doc_order(), leaf_hash(self.fields), F.lit(-1))
        diff = (
            expected.union(actual)
            .groupBy("id", "leaf")
            .agg(F.sum("n_missing").alias("n_missing"))
        )
        return diff.where(F.col("n_missing") > 0).select(
            doc_id_of("id").alias("doc_id"), "leaf", "n_missing"
        )

    def _with_proofs(self, df: DataFrame) -> DataFrame:
        joined = _join_proofs(df, F.col("position"), self.tiles, "left")
        root = F.lit(self.root).cast("string").alias("root")
        return joined.select(
            doc_id_of("id").alias("doc_id"),
            *df.drop("id").columns,
            "subroot",
            root,
            "proof",
        )


def build_manifest(
    docs: DataFrame, *, fields: Sequence[str] = DOCUMENT_FIELDS, group_by: str = "lang"
) -> Manifest:
    """Build a manifest over the ``fields`` of all rows, with one subtree per ``group_by`` value.

    Groups are sorted by the UTF-8 bytes of that value cast to string, nulls first. Every row becomes a leaf, including
    duplicates. Ties on id are broken by leaf hash, and null ids sort last. Null and empty fields hash differently, text
    is hashed in full, and other columns are ignored. The result is independent of input order and partitioning.
    """
    # Wrap the label in an array, which is never null, to get a null-safe join key.
    label = F.array(F.col(group_by).cast("string")).alias("group")
    hashed = materialize(
        docs.select(label, _doc_order().alias("id"), leaf_hash(fields).alias("leaf"))
    )
    sizes = hashed.groupBy("group").agg(F.count("*").alias("width"))
    groups = materialize(assign_ids(sizes, "number", ["group"], after=-1))
    ranked = with_positions(hashed, tie_break="leaf").join(groups, "group")
    leaves = materialize(
        ranked.select("id", F.col("number").alias("group"), "position", "leaf", "width")
    )
    n_groups, max_width = groups.agg(F.count("*"), F.max("width")).first()

    tiers = _build_tree_tiers(leaves.withColumnRenamed("leaf", "node"), max_width or 0)
    subroots = materialize(_get_group_roots(tiers))
    top_tree_cols = {
        "position": F.col("group"),
        "group": F.lit(0),
        "width": F.lit(n_groups),
    }
    top_tiers = _build_tree_tiers(subroots.withColumns(top_tree_cols), n_groups)
    root = _get_group_roots(top_tiers)

    empty_proof = F.array().cast("ARRAY<STRUCT<left: STRING, right: STRING>>")
    top_tiles = _propagate_proofs(
        top_tiers,
        root.select(
            "group", F.col("node").alias("subroot"), empty_proof.alias("proof")
        ),
    )
    group_proofs = _join_proofs(
        subroots.withColumns(top_tree_cols), F.col("position"), top_tiles
    )
    group_proofs = materialize(
        group_proofs.select(
            F.col("position").alias("group"), F.col("node").alias("subroot"), "proof"
        )
    )
    group_info = groups.select(F.col("number"), F.col("group")[0], F.col("width")).toDF(
        "group", "label", "n_leaves"
    )
    return Manifest(
        root=root.first().node if n_groups else None,
        fields=tuple(fields),
        groups=group_info.join(group_proofs.drop("proof"), "group"),
        leaves=leaves.drop("width"),
        tiles=materialize(_propagate_proofs(tiers, group_proofs)),
    )


def leaf_hash(fields: Sequence[str]) -> Column:
    """Hash a row. Fields are encoded as ``<bytes>:<value>``, or ``-`` if null, so their boundaries are unambiguous."""
    values = (F.col(name).cast("string") for name in fields)
    encoded = (
        F.coalesce(F.concat(F.octet_length(value), F.lit(":"), value), F.lit("-"))
        for value in values
    )
    return F.sha2(F.concat(*encoded), 256)


def compute_root_from_proof(leaf: Column | str, proof: Column | str) -> Column:
    """Compute the Merkle root from a leaf hash and its inclusion proof."""
    return F.aggregate(
        proof,
        leaf,
        lambda node, step: F.sha2(F.concat(step["left"], node, step["right"]), 256),
    )


def _doc_order() -> Column:
    return doc_key()["doc_order"]


def _build_tree_tiers(nodes: DataFrame, max_width: int) -> list[DataFrame]:
    """Build tiers of tiles bottom-up from rows of ``group``, ``position``, ``node`` and group ``width``.

    Each tile stores its root as ``top`` and the nodes below it as ``levels``. A group's last tier is the one where it
    fits in a single tile.
    """

    def append_parent_level(levels: Column, _height: Column) -> Column:
        return F.array_append(levels, let(F.element_at(levels, -1), _hash_parent_level))

    tiers = []
    while not tiers or max_width > SLOTS ** len(tiers):
        tiles = nodes.groupBy(
            "group", "width", F.shiftright("position", SLOT_BITS).alias("tile")
        )
        tiles = tiles.agg(slot_array(F.col("position"), "node").alias("slots"))
        merge_spans = F.filter(
            F.lit([1 << height for height in range(SLOT_BITS)]),
            lambda span: span < F.col("width"),
        )
        levels = F.aggregate(
            merge_spans,
            F.array("slots").cast("ARRAY<ARRAY<STRING>>"),
            append_parent_level,
        )
        tile_cols = {
            "top": F.element_at("levels", -1)[0],
            "levels": F.slice("levels", 1, F.size("levels") - 1),
        }
        tiers.append(
            materialize(
                tiles.withColumn("levels", levels).withColumns(tile_cols).drop("slots")
            )
        )
        nodes = (
            tiers[-1]
            .where(F.col("width") > SLOTS)
            .withColumnsRenamed({"tile": "position", "top": "node"})
        )
        nodes = nodes.withColumn(
            "width", F.shiftright(F.col("width") + (SLOTS - 1), SLOT_BITS)
        )
    return tiers


def _hash_parent_level(level: Column) -> Column:
    left_indices = F.sequence(F.lit(0), F.size(level) - 1, F.lit(2))
    return F.transform(
        left_indices,
        lambda i: F.sha2(F.concat_ws("", level[i], F.get(level, i + 1)), 256),
    )


def _get_group_roots(tiers: list[DataFrame]) -> DataFrame:
    """Return the root ``node`` of each ``group``."""
    roots = (
        tiers[0]
        .where(F.col("width") <= SLOTS)
        .select("group", F.col("top").alias("node"))
    )
    return roots.union(_get_group_roots(tiers[1:])) if tiers[1:] else roots


def _propagate_proofs(tiers: list[DataFrame], group_proofs: DataFrame) -> DataFrame:
    """Propagate group proofs down and return the bottom tiles, each with its ``subroot`` and its root's ``proof``."""
    tiles = tiers[0].where(F.col("width") <= SLOTS).join(group_proofs, "group")
    if tiers[1:]:
        child_tiles = tiers[0].where(F.col("width") > SLOTS)
        tiles = tiles.unionByName(
            _join_proofs(
                child_tiles, F.col("tile"), _propagate_proofs(tiers[1:], group_proofs)
            )
        )
    return tiles.select("group", "tile", "levels", "subroot", "proof")


def _join_proofs(
    nodes: DataFrame, position: Column, tiles: DataFrame, how: str = "inner"
) -> DataFrame:
    """Add ``subroot`` and ``proof``. A node's proof is its sibling path within its tile, then the tile's proof."""
    lookup = tiles.withColumnsRenamed({"tile": "holder", "levels": "held"})
    joined = nodes.withColumn("holder", F.shiftright(position, SLOT_BITS)).join(
        lookup, ["group", "holder"], how
    )

    def build_proof_step(height: int) -> Column:
        node_index = F.shiftright(slot_of(position), height)
        sibling = F.coalesce(
            F.get(F.get("held", height), node_index.bitwiseXOR(1)), F.lit("")
        )
        sides = {"left": node_index % 2 == 1, "right": node_index % 2 == 0}
        return F.struct(
            *(
                F.when(condition, sibling).otherwise("").alias(side)
                for side, condition in sides.items()
            )
        )

    local_proof = F.slice(
        F.array(*map(build_proof_step, range(SLOT_BITS))), 1, F.array_size("held")
    )
    return joined.select(
        *nodes.columns, "subroot", F.concat(local_proof, "proof").alias("proof")
    )
