import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from suntally.llm import queries
from suntally.llm.arrays import mix64
from suntally.llm.paragraph_dedup import Banding, remove_repeated_paragraphs
from tests.comparing import values
from tests.llm.corpora import (
    assert_other_columns_kept,
    make_documents,
    random_text,
    shingle_set,
)

RNG = random.Random(5)
PARAGRAPH = random_text(RNG, 60)
PASSAGE = random_text(RNG, 50)
FOOTER = random_text(RNG, 15)


def replace_words(text: str, *positions: int) -> str:
    return " ".join(
        f"new{i}" if i in positions else word for i, word in enumerate(text.split(" "))
    )


def jaccard_similarity(text_a: str, text_b: str) -> float:
    sets = shingle_set(text_a, 5), shingle_set(text_b, 5)
    return len(sets[0] & sets[1]) / len(sets[0] | sets[1])


NEAR, NEARER_TO_THAT, FAR = (
    replace_words(PARAGRAPH, *positions) for positions in ([30], [30, 15], [9, 29, 49])
)
TEXTS = {
    1: f"{random_text(RNG, 40)}\n{PARAGRAPH}\n{FOOTER}",
    2: f"Title\n{NEAR.replace('k', 'K')}\n{FOOTER}",
    3: NEARER_TO_THAT,
    4: f"{FAR}\n{FOOTER}",
    5: "\n".join([random_text(RNG, 70)] * 3),
    6: None,
    7: "",
    8: f"{random_text(RNG, 30_000)} {PASSAGE} {random_text(RNG, 100)}",
    9: PASSAGE.replace(" ", "\n"),
    None: PARAGRAPH,
} | {
    doc_id: f"{random_text(RNG, 40)} {PASSAGE} {random_text(RNG, 40)}"
    for doc_id in range(10, 40)
}


@pytest.fixture(scope="module")
def cut(spark):
    return remove_repeated_paragraphs(
        make_documents(spark, [*TEXTS.items(), (1, TEXTS[1])])
    ).checkpoint()


@pytest.fixture(scope="module")
def left(cut) -> dict:
    return dict(values(cut, "doc_id", "text"))


def test_tuned_lsh_bands_meet_target_recall():
    banding = Banding.tuned(0.8, 0.999, 64)
    assert (banding.bands, banding.rows) == (14, 4)
    shingles = mix64(np.arange(1, 500_001))
    starts = np.arange(0, 500_000, 50)
    sizes = np.full(10_000, 45)
    collides = (
        banding.keys(shingles, starts, sizes)
        == banding.keys(shingles, starts + 5, sizes)
    ).any(axis=1)
    assert collides.mean() >= 0.998
    with pytest.raises(ValueError, match="cannot reach"):
        Banding.tuned(0.1, 0.999, 8)


def test_removes_direct_and_transitive_near_duplicates(left):
    assert (
        jaccard_similarity(PARAGRAPH, NEARER_TO_THAT)
        < 0.8
        <= jaccard_similarity(NEAR, NEARER_TO_THAT)
    )
    assert [left[doc_id] for doc_id in (2, 3, None)] == ["Title\n", "", ""]


def test_keeps_first_occurrences_short_lines_and_dissimilar_paragraphs(left):
    assert jaccard_similarity(PARAGRAPH, FAR) < 0.8
    assert all(left[doc_id] == TEXTS[doc_id] for doc_id in (1, 4, 5, 6, 7, 8))


def test_removes_duplicate_passage_and_keeps_surrounding_text(left):
    for doc_id in range(10, 40):
        words = TEXTS[doc_id].split()
        assert left[doc_id].split() == words[:40] + words[-40:]
    assert left[9] == ""


def test_removes_exactly_the_word_windows_seen_in_earlier_documents(spark):
    rng = random.Random(7)
    source = random_text(rng, 1500).split()

    def sample_passage(n_words: int) -> str:
        start = rng.randrange(len(source) - n_words)
        return " ".join(source[start : start + n_words])

    passages = [" ".join(source[:700])]
    passages += [
        f"{sample_passage(n_words)} {random_text(rng, 3)} {sample_passage(n_words)}"
        for n_words in range(30, 70)
    ]
    passages += [" ".join(source[start : start + 33]) for start in range(660, 730)]
    passages += ["kalo " * 40, "kalo " * 90, "mi ren tus " * 30, "ren tus mi " * 12]
    texts = [
        f"{random_text(rng, 200)} {passage} {random_text(rng, 200)}"
        for passage in passages
    ]
    seen, expected = set(), []
    for words in map(str.split, texts):
        windows = [tuple(words[i : i + 32]) for i in range(len(words) - 31)]
        removed = {
            i + offset
            for i, window in enumerate(windows)
            if window in seen
            for offset in range(32)
        }
        expected.append([word for i, word in enumerate(words) if i not in removed])
        seen.update(windows)
    deduped_df = remove_repeated_paragraphs(make_documents(spark, enumerate(texts)))
    assert [
        text.split() for _, text in values(deduped_df, "doc_id", "text")
    ] == expected


def test_returns_every_row_with_repeated_and_removed_counts(cut):
    counts = values(cut, "doc_id", "n_repeated", "n_removed")
    assert len(counts) == len(TEXTS) + 1
    assert {doc_id for doc_id, n_repeated, _ in counts if not n_repeated} == {
        4,
        5,
        6,
        7,
    }
    assert {doc_id for doc_id, _, n_removed in counts if not n_removed} == {
        1,
        4,
        5,
        6,
        7,
        8,
    }
    assert_other_columns_kept(cut)


def test_removes_short_duplicates_but_keeps_isolated_boilerplate(spark):
    rng = random.Random(6)
    short_doc, paragraph, line_a, line_b = (
        random_text(rng, n_words) for n_words in (29, 24, 8, 9)
    )
    unique_texts = [random_text(rng, 40) for _ in range(5)]
    cases = [
        (short_doc, short_doc),
        (short_doc, ""),
        (f"{paragraph}\n{unique_texts[0]}\n{line_a}\n{FOOTER}",) * 2,
        (f"{unique_texts[1]}\n{replace_words(paragraph, 23)}", f"{unique_texts[1]}\n"),
        (f"{unique_texts[2]}\n{paragraph}\n{FOOTER}", f"{unique_texts[2]}\n\n"),
        (f"{line_a}\n{unique_texts[3]}", f"\n{unique_texts[3]}"),
        (f"kalo mi\n{line_b}",) * 2,
        *[(f"kalo mi\n{line_b}", "\n")] * 3,
        (f"kalo mi\n{unique_texts[4]}\n{FOOTER}",) * 2,
    ]
    texts, expected = zip(*cases)
    deduped_df = remove_repeated_paragraphs(make_documents(spark, enumerate(texts)))
    _, actual, n_repeated = zip(*values(deduped_df, "doc_id", "text", "n_repeated"))
    assert actual == expected
    assert n_repeated == (1, 1, 3, 1, 2, 1, 2, 2, 2, 2, 0)


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_paragraphs(make_documents(spark, [])).count() == 0


def test_reports_spared_spans_and_bytes_removed_by_lsh(cut):
    rows = {row.doc_id: row for row in cut.collect()}
    assert [TEXTS[4].encode()[start:end] for start, end in rows[4].spared_spans] == [
        FOOTER.encode()
    ]
    assert rows[1].spared_spans == rows[2].spared_spans == []
    assert (
        rows[3].n_banded
        == rows[3].n_removed
        > 0
        == rows[10].n_banded
        < rows[10].n_removed
    )


def test_removes_near_duplicates_regardless_of_line_wrapping(spark):
    def wrap_text(text: str, width: int) -> str:
        words = text.split(" ")
        return "\r\n".join(
            " ".join(words[i : i + width]) for i in range(0, len(words), width)
        )

    texts = [
        wrap_text(PARAGRAPH, 12),
        wrap_text(NEAR, 9),
        wrap_text(NEAR, 4),
        wrap_text(FAR, 7),
    ]
    deduped_df = remove_repeated_paragraphs(
        make_documents(
            spark, enumerate(f"Top{n}\n \n{text}" for n, text in enumerate(texts))
        )
    )
    assert values(deduped_df, "doc_id", "n_banded") == [
        (n, len(texts[n].encode()) * (n in (1, 2))) for n in range(4)
    ]


def test_query_finds_all_duplicate_lines_found_by_brute_force(spark, corpus):
    result = {
        row.doc_id: row for row in queries.repeated_paragraphs(spark, corpus).collect()
    }
    inverted_index = defaultdict(set)
    outcomes = Counter()
    for doc_id, text in values(
        queries.read_table(spark, corpus, "documents"), "doc_id", "text"
    ):
        lines = {
            line.span(): shingle_set(line[0].decode(), 5)
            for line in re.finditer(rb"\S(?:.*\S)?", text.encode())
        }
        spans = result[doc_id].removed_spans + result[doc_id].spared_spans
        for (start, end), shingles in lines.items():
            overlaps = Counter(
                other for shingle in shingles for other in inverted_index[shingle]
            )
            max_jaccard = max(
                (n / (len(shingles) + len(other) - n) for other, n in overlaps.items()),
                default=0,
            )
            if max_jaccard >= 0.8:
                outcomes[
                    "equal" if max_jaccard == 1 else "near",
                    any(a <= start and end <= b for a, b in spans),
                ] += 1
        for shingles in lines.values():
            for shingle in shingles:
                inverted_index[shingle].add(shingles)
    assert outcomes.keys() == {("equal", True), ("near", True)}
