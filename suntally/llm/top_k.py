"""Exact top-k inner product search by term-at-a-time accumulation.

Vectors are sparse rows: ``id``, ``terms`` and integer ``weights``. Queries and corpus are both partitioned into blocks,
and each pair of blocks is searched independently. The search builds an inverted index of the corpus block, accumulates
each term's weighted postings into dense score arrays, and selects the top k per query with a partial sort. Only those
hits are shuffled for the final merge. Nothing is broadcast, so either side can be arbitrarily large.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from suntally.llm.arrays import flatten_lists, runs

BLOCK_ROWS = 16_384
SCORES_PER_TILE = 2**18
HITS_SCHEMA = "query_id BIGINT, id BIGINT, score BIGINT"
LONGS = np.iinfo(np.int64)


def quantize(
    df: DataFrame, id_column: str, vector_column: str, *, scale: int = 256
) -> DataFrame:
    """Quantize dense vectors to sparse rows of ``floor(scale * x)``, omitting zeros.

    Vectors that are null or contain a null or non-finite component are dropped.
    """
    dense = df.select(
        F.col(id_column).cast("long"), F.col(vector_column).cast("ARRAY<DOUBLE>")
    ).toDF("id", "x")
    finite = dense.where(F.forall("x", lambda x: F.abs(x) < float("inf")))
    quantized = finite.select(
        "id", F.transform("x", lambda x: F.floor(scale * x)).alias("weights")
    )
    return quantized.select(
        "id",
        F.array_compact(
            F.transform("weights", lambda weight, term: F.when(weight != 0, term))
        ).alias("terms"),
        F.array_remove("weights", 0).alias("weights"),
    )


def top_k(
    queries: DataFrame,
    corpus: DataFrame,
    k: int,
    *,
    exclude_self: bool = False,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Return up to ``k`` highest inner products per query as ``query_id``, ``rank``, ``id`` and ``score``.

    Ranks start at 1, and ties are broken by ascending id. Missing terms have weight 0, so an empty vector scores 0
    against every other. ``exclude_self`` skips corpus rows with the same id as the query. Rows containing any null or
    with mismatched list lengths are dropped. Duplicate ids and duplicate rows are kept, and queries with the same id
    share one ranking. Scores are exact, but clamped to the range of a long.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    queries, corpus = (
        _with_copy_counts(_filter_valid_vectors(df)) for df in (queries, corpus)
    )
    query_blocks = queries.count() // block_rows + 1
    parallelism = corpus.sparkSession.sparkContext.defaultParallelism
    corpus_blocks = max(
        corpus.count() // block_rows + 1, -(-parallelism // query_blocks)
    )

    def group_by_cell(
        df: DataFrame,
        n_blocks: int,
        stride: int,
        n_other_blocks: int,
        other_stride: int,
    ) -> GroupedData:
        start = F.pmod(F.xxhash64("id", "terms", "weights"), F.lit(n_blocks)) * stride
        cells = F.sequence(
            start,
            start + (n_other_blocks - 1) * other_stride,
            F.lit(other_stride).cast("long"),
        )
        replicated = df.withColumn("cell", F.explode(cells))
        replicated = replicated.withColumn(
            "task", F.pmod("cell", F.lit(corpus_blocks)).cast("int")
        )
        return replicated.repartitionById(corpus_blocks, "task").groupBy("task", "cell")

    hits = (
        group_by_cell(queries, query_blocks, corpus_blocks, corpus_blocks, 1)
        .cogroup(group_by_cell(corpus, corpus_blocks, 1, query_blocks, corpus_blocks))
        .applyInArrow(
            lambda left, right: _search_block(left, right, k, exclude_self), HITS_SCHEMA
        )
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    )
    return hits.select("query_id", rank.alias("rank"), "id", "score").where(
        F.col("rank") <= k
    )


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    array_columns = [
        F.col(name).cast("ARRAY<BIGINT>").alias(name) for name in ("terms", "weights")
    ]
    n_non_null = F.size(F.array_compact(F.concat("terms", "weights")))
    typed = df.select(F.col("id").cast("long").alias("id"), *array_columns).dropna()
    return typed.where(
        (F.size("terms") == F.size("weights")) & (n_non_null == 2 * F.size("terms"))
    )


def _with_copy_counts(df: DataFrame) -> DataFrame:
    """Deduplicate rows and add a ``copies`` count, since duplicates hash to the same block and could cause skew."""
    return df.groupBy("id", "terms", "weights").agg(F.count("*").alias("copies"))


def _search_block(
    queries: pa.Table, corpus: pa.Table, k: int, exclude_self: bool
) -> pa.Table:
    results = [np.empty((3, 0), np.int64)]
    if len(queries) and len(corpus):
        queries = queries.sort_by("id")
        corpus = corpus.sort_by("id")
        corpus_ids = corpus["id"].to_numpy()
        dtype = _score_type(queries, corpus)
        inverted_index = _build_postings(corpus, dtype)
        copies = corpus["copies"].to_numpy()
        tile_rows = max(1, SCORES_PER_TILE // len(corpus))
        for start in range(0, len(queries), tile_rows):
            tile = queries.slice(start, tile_rows)
            scores = np.zeros((len(tile), len(corpus)), dtype)
            for term, (query_idx, query_weights) in _build_postings(
                tile, dtype
            ).items():
                if term in inverted_index:
                    corpus_idx, weights = inverted_index[term]
                    both_sparse = isinstance(query_idx, np.ndarray) and isinstance(
                        corpus_idx, np.ndarray
                    )
                    scores[
                        query_idx[:, None] if both_sparse else query_idx, corpus_idx
                    ] += (query_weights[:, None] * weights)
            if dtype is object:
                scores = np.clip(scores, LONGS.min, LONGS.max).astype(np.int64)
            query_ids = tile["id"].to_numpy()
            rows, columns = _top_k_indices(
                scores, k, (query_ids[:, None] == corpus_ids) & exclude_self
            )
            n_pairs = np.minimum(tile["copies"].to_numpy()[rows], k) * np.minimum(
                copies[columns], k
            )
            hits = np.stack(
                [query_ids[rows], corpus_ids[columns], scores[rows, columns]]
            )
            results.append(np.repeat(hits, np.minimum(n_pairs, k), axis=1))
    return pa.table(list(np.concatenate(results, axis=1)), ["query_id", "id", "score"])


def _score_type(queries: pa.Table, corpus: pa.Table) -> type:
    """Return the narrowest dtype that can accumulate the scores without overflow."""
    bound = 1.0
    for vectors in (queries, corpus):
        rows, weights = flatten_lists(vectors["weights"])
        bound *= np.bincount(rows, np.abs(weights.astype(float))).max(initial=1)
    return np.int32 if bound < 2**31 else np.int64 if bound < 2**62 else object


def _build_postings(
    vectors: pa.Table, dtype: type
) -> dict[int, tuple[np.ndarray | slice, np.ndarray]]:
    """Map each term to its row indices and weights. Frequent terms are stored densely for faster accumulation."""
    rows, terms = flatten_lists(vectors["terms"])
    order = np.argsort(terms, kind="stable")
    run_starts, _ = runs(terms[order], rows[order])
    weights = np.add.reduceat(
        flatten_lists(vectors["weights"])[1][order].astype(dtype),
        run_starts,
        dtype=dtype,
    )
    rows, terms = rows[order[run_starts]], terms[order[run_starts]]
    postings = {}
    for start, length in zip(*(array.tolist() for array in runs(terms))):
        term_rows = rows[start : start + length]
        term_weights = weights[start : start + length]
        if 8 * length > len(vectors):
            dense = np.zeros(len(vectors), dtype)
            dense[term_rows] = term_weights
            term_rows, term_weights = slice(None), dense
        postings[int(terms[start])] = term_rows, term_weights
    return postings


def _top_k_indices(
    scores: np.ndarray, k: int, excluded: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of each row's ``k`` highest non-excluded scores, breaking ties by ascending column."""
    k = min(k, scores.shape[1])
    scores = np.where(excluded, np.iinfo(scores.dtype).min, scores)
    rows, columns = np.nonzero(
        (scores >= np.partition(scores, -k, axis=1)[:, -k, None]) & ~excluded
    )
    order = np.lexsort((columns, ~scores[rows, columns], rows))
    selected = order[np.arange(len(rows)) - np.searchsorted(rows, rows) < k]
    return rows[selected], columns[selected]
