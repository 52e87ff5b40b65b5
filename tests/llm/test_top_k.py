import random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from suntally.llm import queries, statements
from suntally.llm import top_k as search
from suntally.llm.top_k import quantize, top_k
from tests.comparing import assert_same_rows, values
from tests.llm.corpora import run_reference_sql

VECTOR_SCHEMA = "id long, terms array<int>, weights array<long>, score string"


def make_sparse_vectors(spark, vectors: dict[int, dict]):
    return spark.createDataFrame(
        [(vec_id, list(v), list(v.values()), "clash") for vec_id, v in vectors.items()],
        VECTOR_SCHEMA,
    )


@pytest.mark.parametrize("exclude_self", [False, True])
def test_blockwise_search_matches_brute_force_on_sparse_vectors_with_ties(
    spark, exclude_self
):
    rng = random.Random(14)
    vectors = {
        vec_id: {
            term: rng.randint(-2, 2)
            for term in [0, *rng.sample(range(1, 60), 3)][: rng.randrange(5)]
        }
        for vec_id in range(-50, 250)
    }
    query_vectors = {
        vec_id: vector for vec_id, vector in vectors.items() if vec_id % 3 == 0
    }
    expected = []
    for query_id, query in query_vectors.items():
        scores = {
            vec_id: sum(w * query.get(term, 0) for term, w in vector.items())
            for vec_id, vector in vectors.items()
        }
        ranked = sorted(
            (-score, vec_id)
            for vec_id, score in scores.items()
            if not (exclude_self and vec_id == query_id)
        )
        expected += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(ranked[:4], 1)
        ]
    result_df = top_k(
        make_sparse_vectors(spark, query_vectors),
        make_sparse_vectors(spark, vectors),
        4,
        exclude_self=exclude_self,
        block_rows=40,
    )
    assert values(result_df, *result_df.columns) == expected


def test_handles_edge_case_rows_and_clamps_scores_on_overflow(spark):
    rows = [
        (1, [0], [2**40], None),
        (1, [0], [2**40], None),
        (2, [0, 0], [1, 2], None),
        (3, [], [], None),
    ]
    rows += [
        (None, [0], [1], None),
        (4, None, None, None),
        (5, [0], [None], None),
        (6, [0, 1], [1], None),
    ]
    corpus_df = spark.createDataFrame(rows, VECTOR_SCHEMA)
    result_df = top_k(corpus_df.where("id = 1"), corpus_df, 10)
    hits = [(1, 2**63 - 1)] * 4 + [(2, 3 * 2**40)] * 2 + [(3, 0)] * 2
    assert values(result_df, "rank", "id", "score") == [
        (rank, *hit) for rank, hit in enumerate(hits, 1)
    ]


def test_skewed_ids_do_not_create_oversized_blocks(spark, monkeypatch):
    original_search_block = search._search_block

    def search_block_with_size_limit(query_block, corpus_block, *options):
        if max(len(query_block), len(corpus_block)) > 100:
            raise MemoryError("The block is too large")
        return original_search_block(query_block, corpus_block, *options)

    monkeypatch.setattr(search, "_search_block", search_block_with_size_limit)
    vector_columns = {"terms": F.array(F.lit(0)), "weights": F.array(F.col("id") + 1)}
    corpus_df = (
        spark.range(5000)
        .withColumns(vector_columns)
        .withColumn("id", F.least("id", F.lit(99)))
    )
    result_df = top_k(corpus_df.where("id >= 98"), corpus_df, 2, block_rows=50)
    expected = [
        (98, 1, 99, 99 * 5000),
        (98, 2, 99, 99 * 4999),
        (99, 1, 99, 5000 * 5000),
        (99, 2, 99, 5000 * 4999),
    ]
    assert values(result_df, *result_df.columns) == expected


def test_scores_all_rows_with_duplicate_ids(spark, tmp_path):
    rng = random.Random(15)
    ids = (
        [0] * 200
        + [rng.choice([1, 2, 3, 50, 100]) for _ in range(100)]
        + list(range(150, 1000, 50))
    )
    rows = [
        {"vec_id": vec_id, "embedding": [rng.uniform(-1, 1) for _ in range(4)]}
        for vec_id in ids
    ]
    pq.write_table(
        pa.Table.from_pylist(rows + rows[::4]), tmp_path / "embeddings.parquet"
    )
    pq.write_table(pa.table({"doc_id": [1]}), tmp_path / "documents.parquet")
    corpus_dir = str(tmp_path)
    assert_same_rows(
        queries.nearest_vectors(spark, corpus_dir),
        run_reference_sql(statements.NEAREST_VECTORS, corpus_dir),
    )


def test_quantize_rounds_down_and_drops_invalid_vectors(spark):
    dense = [
        [0.5, 0.001, -0.001],
        None,
        [1.0, None],
        [float("nan")],
        [float("-inf")],
        [],
    ]
    vectors_df = quantize(
        spark.createDataFrame(list(enumerate(dense)), "n int, x array<float>"), "n", "x"
    )
    assert values(vectors_df, "id", "terms", "weights") == [
        (0, [0, 2], [128, -1]),
        (5, [], []),
    ]


def test_extra_columns_do_not_collide_with_internal_columns(spark):
    def add_conflicting_columns(df, *extra_names: str):
        names = [
            "cell",
            "task",
            "copies",
            "count",
            "query_id",
            "rank",
            "score",
            "x",
            *extra_names,
        ]
        return df.withColumns({name: F.lit(name) for name in names})

    dense_df = spark.createDataFrame(
        [(1, [1.0, 0.0]), (2, [2.0, 1.0]), (3, [0.0, 3.0])],
        "vec_id long, v array<double>",
    )
    vectors_df = add_conflicting_columns(
        quantize(
            add_conflicting_columns(dense_df, "id", "terms", "weights"),
            "vec_id",
            "v",
            scale=1,
        )
    )
    result_df = top_k(vectors_df, vectors_df, 1, exclude_self=True)
    assert values(result_df, *result_df.columns) == [
        (1, 1, 2, 2),
        (2, 1, 3, 3),
        (3, 1, 2, 3),
    ]


def test_empty_queries_or_corpus_return_no_rows(spark):
    single_row_df = make_sparse_vectors(spark, {1: {0: 1}})
    empty_df = make_sparse_vectors(spark, {})
    assert (
        top_k(single_row_df, empty_df, 3).count()
        == top_k(empty_df, single_row_df, 3).count()
        == 0
    )


def test_query_matches_reference_sql(spark, corpus):
    assert_same_rows(
        queries.nearest_vectors(spark, corpus),
        run_reference_sql(statements.NEAREST_VECTORS, corpus),
    )
