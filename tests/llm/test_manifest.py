import random

import pytest
from pyspark.sql import functions as F

from suntally.llm.bitmap_rank import with_positions
from suntally.llm.manifest import Manifest, build_manifest
from tests.comparing import values
from tests.llm.brute_force import (
    compute_root_from_proof,
    hash_leaf,
    build_expected_manifest,
)

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string"


def table(spark, rows: list[tuple]):
    colliding_columns = {
        name: F.lit(name)
        for name in ("id", "group", "leaf", "position", "root", "proof", "claimed")
    }
    return spark.createDataFrame(rows, SCHEMA).withColumns(colliding_columns)


def collect_entries(manifest: Manifest) -> list[tuple]:
    rows = manifest.proofs().orderBy("group", "position").collect()
    return [
        (
            row.doc_id,
            row.leaf,
            row.subroot,
            row.root,
            [tuple(step) for step in row.proof],
        )
        for row in rows
    ]


def test_positions_for_dense_sparse_negative_and_extreme_ids(spark):
    rng = random.Random(1)
    ids = {
        *range(-200, 9000),
        -(2**63),
        2**63 - 1,
        *(rng.randrange(-(2**bits), 2**bits) for bits in [*range(63)] * 9),
    }
    rows = sorted((rng.choice([0, 0, 1, 2]), row_id) for row_id in ids)
    ranked = with_positions(
        spark.createDataFrame(rng.sample(rows, len(rows)), "group int, id long"), "id"
    )
    group_offsets = {group: i for i, (group, _) in reversed(list(enumerate(rows)))}
    assert values(ranked, "group", "id", "position") == [
        (*row, i - group_offsets[row[0]]) for i, row in enumerate(rows)
    ]
    assert (
        "rangepartitioning"
        not in ranked._jdf.queryExecution().executedPlan().toString()
    )


def test_positions_for_skewed_ids(spark):
    df = spark.range(30_000).selectExpr(
        "0 AS group", "if(id % 3 = 0, 5000, id) AS id", "id % 2 AS tie"
    )
    assert [
        row[2] for row in values(with_positions(df, "tie"), "id", "tie", "position")
    ] == list(range(30_000))


def test_group_sizes_at_tile_boundaries_match_brute_force(spark):
    sizes = {None: 3, "": 1, "Z": 2, "a": 63, "b": 64, "c": 65, "￮": 129, "🙂": 4097}
    languages = [lang for lang, size in sizes.items() for _ in range(size)]
    random.Random(2).shuffle(languages)
    rows = [
        (7 * i - 900, "web", lang, i, f"text {i}") for i, lang in enumerate(languages)
    ]
    manifest = build_manifest(table(spark, rows))
    assert collect_entries(manifest) == build_expected_manifest(rows)
    assert [
        row[1:] for row in values(manifest.groups, "group", "label", "n_leaves")
    ] == list(sizes.items())


def test_group_count_exceeding_tile_size(spark):
    rows = [(doc_id, "web", f"l{doc_id % 131}", 1, "x") for doc_id in range(200)]
    assert collect_entries(
        build_manifest(table(spark, rows).repartition(7))
    ) == build_expected_manifest(rows)


EDGE_CASE_ROWS = [
    (1, None, None, None, None),
    (2, "", "en", 0, ""),
    (3, "-", "en", -1, "é🙂"),
    (4, "web", "en", 5, "long " * 400_000),
    *[(5, "web", "en", 1, "x")] * 2,
    (5, "web", "en", 1, "y"),
    (5, "web", "de", 1, "x"),
    (None, "web", "en", 1, "x"),
    (None, "web", "en", 1, "z"),
    (900, "web", "en", 1, "x"),
]


@pytest.fixture(scope="module")
def stored(spark, tmp_path_factory) -> Manifest:
    path = str(tmp_path_factory.mktemp("manifest") / "v1")
    build_manifest(table(spark, EDGE_CASE_ROWS)).write(path)
    return Manifest.read(spark, path)


def test_edge_case_rows_become_leaves_and_pass_verification(spark, stored):
    assert collect_entries(stored) == build_expected_manifest(EDGE_CASE_ROWS)
    assert values(stored.verify(table(spark, EDGE_CASE_ROWS)), "verified") == [
        True
    ] * len(EDGE_CASE_ROWS)
    assert stored.missing(table(spark, EDGE_CASE_ROWS)).isEmpty()


def test_distinguishes_modified_added_and_missing_rows(spark, stored):
    modified_row = (2, None, "en", 0, "")
    added_row = (77, "web", "en", 1, "x")
    modified_docs = table(
        spark,
        [
            EDGE_CASE_ROWS[0],
            modified_row,
            added_row,
            *EDGE_CASE_ROWS[2:4],
            *EDGE_CASE_ROWS[5:],
        ],
    )
    (proof,) = (
        entry[4] for entry in build_expected_manifest(EDGE_CASE_ROWS) if entry[0] == 2
    )
    assert values(
        stored.verify(modified_docs).where("NOT verified"),
        "doc_id",
        "leaf",
        "folded_root",
    ) == [
        (
            2,
            hash_leaf(EDGE_CASE_ROWS[1]),
            compute_root_from_proof(hash_leaf(modified_row), proof),
        ),
        (77, None, None),
    ]
    assert values(stored.missing(modified_docs), "doc_id", "n_missing") == [
        (2, 1),
        (5, 1),
    ]


def test_root_is_leaf_hash_for_single_row_and_none_for_empty_input(spark):
    assert collect_entries(build_manifest(table(spark, EDGE_CASE_ROWS[:1]))) == [
        (1, *[hash_leaf(EDGE_CASE_ROWS[0])] * 3, [])
    ]
    empty_manifest = build_manifest(table(spark, []))
    assert empty_manifest.root is None and collect_entries(empty_manifest) == []
    assert values(
        empty_manifest.verify(table(spark, EDGE_CASE_ROWS[:1])), "verified"
    ) == [False]
