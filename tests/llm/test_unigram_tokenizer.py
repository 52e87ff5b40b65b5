import os
import random
import struct
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st

from suntally.llm import queries, unigram_tokenizer
from suntally.llm.double_array import NO_VALUE, ROOT, DoubleArray
from suntally.llm.unigram_tokenizer import (
    BYTE_PIECES,
    MARKER,
    UNKNOWN_SURFACE,
    UnigramTokenizer,
)
from tests.comparing import values
from tests.llm.corpora import assert_other_columns_kept, make_documents

RNG = random.Random(15)
WORD_PIECES = sorted(
    {"".join(RNG.choices(f"ab{MARKER}é", k=RNG.randint(1, 4))) for _ in range(80)}
    - {"b"}
)
PIECES = ["<unk>", "<s>", *BYTE_PIECES, *WORD_PIECES]
SCORES = [0] * 258 + [-RNG.randint(1, 6) for _ in WORD_PIECES]


@pytest.fixture(scope="module")
def tokenizer():
    return UnigramTokenizer.from_pieces(PIECES, SCORES, unknown_id=0, control_ids=[1])


@cache
def best_segmentation(marked: str) -> tuple[int, list[int]]:
    """Return the score and token IDs of the best segmentation.

    Try each possible final piece, longest first, then byte fallback for the last character.
    """
    if not marked:
        return 0, []
    suffixes = [marked[i:] for i in range(len(marked)) if marked[i:] in WORD_PIECES]
    candidates = [
        (len(piece), SCORES[PIECES.index(piece)], [PIECES.index(piece)])
        for piece in suffixes
    ]
    candidates.append(
        (
            1,
            min(SCORES) - 10,
            [2 + byte for byte in marked[-1].replace(MARKER, " ").encode()],
        )
    )
    paths = [
        (best_segmentation(marked[:-length]), score, ids)
        for length, score, ids in candidates
    ]
    return max(
        (
            (prefix_score + score, prefix_ids + ids)
            for (prefix_score, prefix_ids), score, ids in paths
        ),
        key=lambda path: path[0],
    )


@settings(deadline=None)
@given(
    st.dictionaries(st.binary(max_size=4), st.integers(0, 99), max_size=60),
    st.lists(st.binary(max_size=4)),
)
def test_double_array_trie_lookups_match_dict(entries, extra_keys):
    trie = DoubleArray.of(entries)
    for key in [*entries, *(key[:-1] for key in entries), *extra_keys]:
        nodes = np.array([ROOT])
        for byte in key:
            _, nodes = trie.step(nodes, np.full(len(nodes), byte, np.uint8))
        assert (trie.values[nodes[0]] if len(nodes) else NO_VALUE) == entries.get(
            key, NO_VALUE
        )


def test_viterbi_matches_reference_segmentation_including_ties(spark, tokenizer):
    texts = [
        "".join(RNG.choices("aaabb éx字", k=RNG.randint(1, 25))) for _ in range(400)
    ]
    encoded_df = make_documents(spark, enumerate(texts)).withColumn(
        "ids", tokenizer.encode("text")
    )
    expected = [
        best_segmentation(MARKER + text.replace(" ", MARKER))[1] for text in texts
    ]
    assert values(encoded_df, "doc_id", "ids") == list(enumerate(expected))
    assert_other_columns_kept(encoded_df)


def test_long_spans_match_reference_segmentation(tokenizer, monkeypatch):
    monkeypatch.setattr(unigram_tokenizer, "LONG_STRETCH_BYTES", 6)
    monkeypatch.setattr(unigram_tokenizer, "STARTS_AT_ONCE", 5)
    texts = [
        "".join(RNG.choices("aaaabbb ééx", k=RNG.randint(1, 60))) for _ in range(400)
    ]
    expected = [
        best_segmentation(MARKER + text.replace(" ", MARKER))[1] for text in texts
    ]
    assert tokenizer._encode(pa.array(texts)).to_pylist() == expected


def build_unigram_model(scores: list[float]) -> bytes:
    """``PIECES`` as a SentencePiece model file: a unigram model with byte fallback that keeps all white space."""

    def encode_field(field_number: int, payload: bytes) -> bytes:
        return bytes([field_number << 3 | 2, len(payload)]) + payload

    # SentencePiece piece types: 1 = normal, 2 = unknown, 3 = control, 6 = byte.
    piece_types = [2, 3] + [6] * 256 + [1] * len(WORD_PIECES)
    entries = (
        encode_field(
            1,
            encode_field(1, piece.encode())
            + struct.pack("<BfBB", 0x15, score, 0x18, piece_type),
        )
        for piece, score, piece_type in zip(PIECES, scores, piece_types)
    )
    byte_fallback = b"\x98\x02\x01"
    keep_spaces = b"\x20\x00"
    return (
        b"".join(entries)
        + encode_field(2, byte_fallback)
        + encode_field(3, keep_spaces)
    )


def test_segmentation_scores_match_sentencepiece(tmp_path):
    scores = np.array([0] * 258 + [-RNG.randint(64, 640) / 64 for _ in WORD_PIECES])
    (tmp_path / "pieces.model").write_bytes(build_unigram_model(scores.tolist()))
    reference_tokenizer = sentencepiece.SentencePieceProcessor(
        model_file=str(tmp_path / "pieces.model")
    )
    texts = [
        "".join(RNG.choices("aaabb éx字", k=RNG.randint(1, 40))) for _ in range(300)
    ]
    actual = (
        UnigramTokenizer.from_model_file(tmp_path / "pieces.model")
        ._encode(pa.array(texts))
        .to_pylist()
    )
    expected = reference_tokenizer.encode(texts)
    assert [scores[ids].sum() for ids in actual] == [
        scores[ids].sum() for ids in expected
    ]
    assert sum(
        actual_ids == expected_ids for actual_ids, expected_ids in zip(actual, expected)
    ) > 0.95 * len(texts)


def test_decode_handles_null_special_and_invalid_ids(spark, tokenizer):
    word_id = next(
        piece_id
        for piece_id, piece in enumerate(PIECES)
        if piece[0] == MARKER and piece[1:].isalpha()
    )
    id_lists = [None, [], [1], [1, word_id, word_id], [0, None, -1, 10**6], [2 + 0xC3]]
    ids_df = spark.createDataFrame(list(enumerate(id_lists)), "n int, ids array<int>")
    decoded_df = ids_df.withColumn("text", tokenizer.decode("ids"))
    surface = PIECES[word_id][1:]
    expected = [
        None,
        "",
        "",
        f"{surface} {surface}",
        UNKNOWN_SURFACE * 4,
        "\N{REPLACEMENT CHARACTER}",
    ]
    assert values(decoded_df, "n", "text") == list(enumerate(expected))


def test_rejects_vocabulary_without_byte_pieces():
    with pytest.raises(ValueError, match="byte fallback"):
        UnigramTokenizer.from_pieces(["<unk>", "a"], [0, -1], unknown_id=0)


def test_edge_case_texts_round_trip_with_pretrained_model(spark):
    pretrained = UnigramTokenizer.from_model_file(
        Path(os.environ["TOKENIZER_DIR"]) / queries.PIECE_MODEL
    )
    texts = [
        None,
        "",
        "the world",
        " ",
        "  two  spaces ",
        f"a{MARKER}b",
        "<s><0x41>",
        "\x00\t\r\n🙂𠀀",
        "a" * 3000,
    ]
    texts.append("A very long text. " * 150_000)
    encoded_df = make_documents(spark, enumerate(texts)).withColumn(
        "ids", pretrained.encode("text")
    )
    actual = values(
        encoded_df.withColumn("again", pretrained.decode("ids")),
        "doc_id",
        "again",
        "ids",
    )
    assert [decoded for _, decoded, _ in actual] == texts
    assert [ids and len(ids) for *_, ids in actual[:3]] == [None, [], 2]
    assert (
        make_documents(spark, [])
        .select(pretrained.decode(pretrained.encode("text")))
        .count()
        == 0
    )


def test_query_round_trips_every_document(spark, corpus):
    assert values(queries.sentence_pieces(spark, corpus), "round_trip") == [True] * 1000
