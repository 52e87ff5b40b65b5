import hashlib
import random
import re

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from suntally.llm import corpus_totals, queries, suffix_dedup
from suntally.llm.prefix_free import Triggers, sort_suffixes
from suntally.llm.suffix_dedup import remove_repeated_substrings
from suntally.llm.texts import Texts
from tests.comparing import values
from tests.llm.corpora import (
    assert_other_columns_kept,
    make_documents,
    replace_random_words,
    random_text,
)


def brute_force_dedup(texts: list[str | None], length: int) -> list[tuple[bytes, int]]:
    """Remove repeated substrings and return each text's remaining bytes and number of removed spans."""
    seen, results = set(), []
    for data in ((text or "").encode() for text in texts):
        removed_mask = bytearray(len(data))
        for start in range(len(data) - length + 1):
            if data[start : start + length] in seen:
                removed_mask[start : start + length] = b"\x01" * length
            seen.add(data[start : start + length])
        kept_bytes = bytes(
            byte for byte, is_removed in zip(data, removed_mask) if not is_removed
        )
        results.append((kept_bytes, len(re.findall(b"\x01+", removed_mask))))
    return results


@settings(deadline=None)
@given(
    st.lists(st.text("ab\x00", max_size=60), min_size=1, max_size=5), st.integers(3, 30)
)
def test_prefix_free_parsing_sorts_suffixes_lexicographically(strings, length):
    texts = Texts.of(pa.array(strings * 2))
    triggers = Triggers.for_matches_of(length)
    suffixes = {
        int(offset) + pos: text[pos:]
        for offset, text in zip(texts.offsets, strings * 2)
        for pos in range(len(text) - length + 1)
    }
    positions = np.array(list(suffixes), np.int64)
    assert [
        suffixes[pos] for pos in positions[sort_suffixes(texts, positions, triggers)]
    ] == sorted(suffixes.values())


@pytest.mark.parametrize(("length", "route_size"), [(100, 4), (17, 8192)])
def test_removes_exactly_the_repeated_bytes(spark, length, route_size):
    rng = random.Random(length)
    base = random_text(rng, 150)
    passage = random_text(rng, 20)
    letters = "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=length))
    texts = [
        *(
            None,
            "",
            "short",
            "short",
            f"<{letters}>",
            f"[{letters}]",
            f"({letters[:-1]})",
        ),
        *(
            letters[: length // 2],
            letters[length // 2 :],
            "a" * 30_000,
            "ab" * 90,
            "a" * length,
        ),
        *(replace_random_words(rng, base, rng.randrange(4)) for _ in range(30)),
        *(f"{random_text(rng, 9)} {passage} {random_text(rng, 9)}" for _ in range(30)),
        random_text(rng, 30_000) + base,
    ]
    deduped_df = remove_repeated_substrings(
        make_documents(spark, enumerate(texts, -3)),
        min_bytes=length,
        route_size=route_size,
    )
    actual = [
        (kept_bytes, len(spans))
        for _, kept_bytes, spans in values(
            deduped_df, "doc_id", "kept_bytes", "removed_spans"
        )
    ]
    assert actual == brute_force_dedup(texts, length)
    assert_other_columns_kept(deduped_df)


def test_handles_null_ids_duplicate_rows_and_split_multibyte_characters(spark):
    rows = [
        (None, "1 shared text"),
        (4, "2 shared text"),
        (4, "2 shared text"),
        (5, None),
    ]
    rows += [
        (6, "shared bytes é"),
        (7, "x:shared bytes è!"),
        (8, "tie of two ids A"),
        (8, "tie of two ids B"),
    ]
    actual = values(
        remove_repeated_substrings(make_documents(spark, rows), min_bytes=10),
        "doc_id",
        "n_removed",
        "text",
    )
    assert actual[:5] == [
        *[(4, 0, "2 shared text")] * 2,
        (5, 0, None),
        (6, 0, "shared bytes é"),
        (7, 14, "x:!"),
    ]
    assert [row[:2] for row in actual[5:]] == [(8, 0), (8, 15), (None, 12)]


def test_route_size_for_frequent_passage_stays_bounded_with_many_shards(
    spark, monkeypatch
):
    rng = random.Random(2)
    original_settle = suffix_dedup._settle_common_excerpts
    max_route_sizes = []
    passage = random_text(rng, 40)
    texts = [f"{i}{passage}{i}" for i in range(600)]

    def record_route_sizes(excerpts):
        for df in (excerpts, settled_df := original_settle(excerpts)):
            max_route_sizes.append(
                max(
                    values(
                        df.where("content IS NOT NULL").groupBy("route").count(),
                        "count",
                    )
                )
            )
        return settled_df

    monkeypatch.setattr(suffix_dedup, "_settle_common_excerpts", record_route_sizes)
    monkeypatch.setattr(corpus_totals, "SHARD_BYTES", 2000)
    deduped_df = remove_repeated_substrings(
        make_documents(spark, enumerate(texts)), route_size=8
    )
    assert [
        kept_bytes for _, kept_bytes in values(deduped_df, "doc_id", "kept_bytes")
    ] == [kept_bytes for kept_bytes, _ in brute_force_dedup(texts, 100)]
    assert max_route_sizes[0] > 100 and max_route_sizes[1] <= 24


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_substrings(make_documents(spark, [])).count() == 0


def test_query_matches_brute_force(spark, small_corpus):
    texts = (
        pq.read_table(f"{small_corpus}/documents.parquet")
        .sort_by("doc_id")["text"]
        .to_pylist()
    )
    expected = [
        (
            len(text.encode()),
            len(text.encode()) - len(kept_bytes),
            n_spans,
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for text, (kept_bytes, n_spans) in zip(texts, brute_force_dedup(texts, 100))
    ]
    result_df = queries.repeated_substrings(spark, small_corpus)
    assert [row[1:] for row in values(result_df, *result_df.columns)] == expected
