"""Small test corpora. All text is generated from random syllables."""

import os
import random
import re
from collections import defaultdict
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from suntally.llm.queries import PIECE_MODEL

SYLLABLES = "ka lo mi ren tus bé ño ül dra vex so pin ost ega 字".split()

# Column names that the operators use internally, added to the input to detect name collisions.
CLASHING_COLUMNS = "doc_order text_hash shard start end tokens size count key pos col content length document".split()


def random_text(
    rng: random.Random, n_words: int, syllables: list[str] = SYLLABLES
) -> str:
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(2, 4))) for _ in range(n_words)
    )


def replace_random_words(rng: random.Random, text: str, n_edits: int) -> str:
    """Return the text with ``n_edits`` randomly chosen words replaced."""
    words = text.split(" ")
    for position in rng.sample(range(len(words)), n_edits):
        words[position] = random_text(rng, 1)
    return " ".join(words)


def make_documents(
    spark: SparkSession, rows: Iterable[tuple], extra_schema: str = ""
) -> DataFrame:
    """Build a DataFrame of ``doc_id`` and ``text``, plus each of ``CLASHING_COLUMNS`` set to its own name."""
    docs = (
        spark.createDataFrame(list(rows), f"doc_id long, text string{extra_schema}")
        .coalesce(2)
        .checkpoint()
    )
    return docs.withColumns({name: F.lit(name) for name in CLASHING_COLUMNS})


def assert_other_columns_kept(result: DataFrame) -> None:
    assert [
        tuple(row) for row in result.select(*CLASHING_COLUMNS).distinct().collect()
    ] == [tuple(CLASHING_COLUMNS)]


def decode_documents(sequences: DataFrame) -> dict:
    """Decode packed sequences with SentencePiece into texts by ``doc_id``, asserting that each ends with EOS."""
    model = sentencepiece.SentencePieceProcessor(
        model_file=os.path.join(os.environ["TOKENIZER_DIR"], PIECE_MODEL)
    )
    tokens_by_doc = defaultdict(list)
    for row in sequences.orderBy("piece").collect():
        assert (row.token_start, row.n_tokens) == (
            len(tokens_by_doc[row.doc_id]),
            len(row.ids),
        )
        tokens_by_doc[row.doc_id] += row.ids
    assert {token_ids[-1] for token_ids in tokens_by_doc.values()} == {model.eos_id()}
    return {
        doc_id: model.decode(token_ids) for doc_id, token_ids in tokens_by_doc.items()
    }


def split_lowercase_words(text: str | None) -> list[bytes]:
    return re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())


def shingle_set(text: str | None, width: int) -> frozenset:
    words = split_lowercase_words(text)
    return frozenset(
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, bool(words)))
    )


def find_connected_components(vertices: Iterable, edges: Iterable[tuple]) -> dict:
    components = {vertex: {vertex} for vertex in vertices}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components |= dict.fromkeys(merged, merged)
    return {vertex: min(component) for vertex, component in components.items()}


def run_reference_sql(
    statement: str, data_dir: str, **extra_tables: pa.Table
) -> pa.Table:
    with duckdb.connect() as connection:
        for table in ("documents", "embeddings"):
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{Path(data_dir) / table}.parquet'"
            )
        for table, rows in extra_tables.items():
            connection.register(table, rows)
        return connection.sql(statement).to_arrow_table()
