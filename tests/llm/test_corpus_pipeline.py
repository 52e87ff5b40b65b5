"""Tests for the corpus pipeline. Toxic content is represented by a made-up nonsense word."""

import random

import pytest

import corpus_pipeline
from suntally.llm.frames import materialize
from tests.comparing import values
from tests.llm.corpora import (
    assert_other_columns_kept,
    decode_documents,
    make_documents,
    replace_random_words,
    random_text,
)

RNG = random.Random(16)
PASSAGE = random_text(RNG, 60)
CLEAN = {doc_id: random_text(RNG, 150) for doc_id in range(60)}
CLEAN |= {60: f"{random_text(RNG, 150)} {PASSAGE}", None: random_text(RNG, 9000)}
TOXIC = {
    doc_id: f"{random_text(RNG, 70)} grelk {random_text(RNG, 70)}"
    for doc_id in range(100, 120)
}
LETTERLESS = {200: None, 201: "", 202: "12 34"}
DUPLICATES = {300: CLEAN[1], 301: replace_random_words(RNG, CLEAN[2], 1)}
CONTAMINATED = {400: f"Quoted:{PASSAGE}", 401: PASSAGE[:200]}
COLUMNS = ", lang string, n_chars long, toxicity string"


def write_tables(spark, folder, rows: list[tuple], labels: list[tuple]) -> str:
    docs = make_documents(
        spark,
        [(doc_id, text, "xx", text and len(text) or 0, "own") for doc_id, text in rows],
        COLUMNS,
    )
    docs.write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(
        f"{folder}/labels.parquet"
    )
    return str(folder)


@pytest.fixture(scope="module")
def stages(spark, tmp_path_factory) -> dict:
    """Return the input and each stage's output. The last four toxic documents are unlabelled."""
    rows = [
        *(CLEAN | TOXIC | LETTERLESS | DUPLICATES | CONTAMINATED).items(),
        (5, CLEAN[5]),
    ]
    labels = [(doc_id, 0) for doc_id in range(60)] + [
        (doc_id, 1) for doc_id in range(100, 116)
    ]
    folder = write_tables(spark, tmp_path_factory.mktemp("corpus"), rows, labels)
    results = {"input": (docs := spark.read.parquet(f"{folder}/documents.parquet"))}
    for name, stage in corpus_pipeline.STAGES:
        results[name] = docs = materialize(stage(spark, docs, folder))
    return results


def test_each_stage_drops_expected_documents(stages):
    ids = [set(values(result, "doc_id")) for result in stages.values()]
    dropped_ids = [before - after for before, after in zip(ids, ids[1:])]
    assert dropped_ids == [*map(set, (TOXIC, LETTERLESS, DUPLICATES)), {401}, set()]


def test_stages_before_packing_preserve_input_columns(stages):
    for result in list(stages.values())[1:-1]:
        assert result.dtypes == stages["input"].dtypes
    assert_other_columns_kept(stages["repeated_substrings"])
    assert set(values(stages["repeated_substrings"], "toxicity")) == {"own"}


def test_packs_texts_after_substring_deduplication(stages):
    expected = CLEAN | {400: "Quoted:"}
    actual = values(stages["repeated_substrings"], "doc_id", "text", "n_chars")
    assert len(actual) == len(expected) and set(actual) == {
        (n, text, len(text)) for n, text in expected.items()
    }
    assert decode_documents(stages["packing"]) == expected


def test_language_filter_drops_text_mixing_three_languages(spark):
    languages = {"aa": ["ab", "ba"], "bb": ["cd", "dc"], "cc": ["ef", "fe"]}
    rows = [
        (doc_id, random_text(RNG, 200, syllables), lang)
        for doc_id, (lang, syllables) in enumerate(languages.items())
    ]
    rows += [(3, " ".join(text for _, text, _ in rows), None), (4, rows[0][1], None)]
    filtered_df = corpus_pipeline.drop_unidentified(
        spark, make_documents(spark, rows, ", lang string"), ""
    )
    assert values(filtered_df, "doc_id") == [0, 1, 2, 4]


def test_language_filter_keeps_all_documents_when_none_is_labelled(spark):
    docs = make_documents(
        spark, [(1, CLEAN[1], None), (2, None, None)], ", lang string"
    )
    with pytest.warns(UserWarning, match="none is dropped"):
        assert values(corpus_pipeline.drop_unidentified(spark, docs, ""), "doc_id") == [
            1,
            2,
        ]


def test_empty_tables(spark, tmp_path):
    with pytest.warns(UserWarning, match="none is dropped"):
        assert (
            corpus_pipeline.run_pipeline(
                spark, write_tables(spark, tmp_path, [], [])
            ).count()
            == 0
        )
