"""Tests for toxicity scoring, using made-up words in place of real insults."""

import math
import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from suntally.llm import queries
from suntally.llm.texts import Texts, Words
from suntally.llm.toxicity import fit_toxicity, maximal_segments
from tests.comparing import values
from tests.llm.corpora import (
    assert_other_columns_kept,
    make_documents,
    replace_random_words,
    random_text,
)

INSULTS = ["grelk", "zwörp", "quax"]
LABEL_SCHEMA = "doc_id long, toxic int"


def brute_force_segments(scores: list[int], offset: int = 0) -> list[tuple]:
    """Find maximal segments by taking the shortest highest-scoring one and recursing on both sides."""
    spans = [
        (start, end)
        for start in range(len(scores))
        for end in range(start + 1, len(scores) + 1)
    ]
    start, end = max(
        spans,
        key=lambda span: (sum(scores[slice(*span)]), span[0] - span[1]),
        default=(0, 0),
    )
    if sum(scores[start:end]) <= 0:
        return []
    best = offset + start, offset + end, sum(scores[start:end])
    return [
        *brute_force_segments(scores[:start], offset),
        best,
        *brute_force_segments(scores[end:], offset + end),
    ]


@settings(deadline=None, max_examples=500)
@given(st.lists(st.integers(-6, 5), max_size=25))
def test_maximal_segments_match_brute_force(scores):
    assert maximal_segments(np.array(scores, float)) == brute_force_segments(scores)


@pytest.fixture(scope="module")
def model(spark):
    """Fit a toxicity model on synthetic examples.

    A third of the examples are near-duplicates of one toxic text, which also contains the benign word "bystander".
    """
    rng = random.Random(8)
    toxic_text = f"{random_text(rng, 100)} bystander grelk quax {random_text(rng, 100)}"
    examples = [(random_text(rng, 100), 0) for _ in range(160)] + [
        (None, 0),
        ("", 1),
        (random_text(rng, 9), None),
    ]
    examples += [
        (" ".join(f"{random_text(rng, 30)} {rng.choice(INSULTS)}" for _ in range(3)), 1)
        for _ in range(40)
    ]
    examples += [(replace_random_words(rng, toxic_text, 1), 1) for _ in range(100)]
    docs_df = make_documents(
        spark,
        [(doc_id, text) for doc_id, (text, _) in enumerate(examples)]
        + [(None, "quax")],
    )
    labels = [(doc_id, label) for doc_id, (_, label) in enumerate(examples)] + [
        (None, 1),
        (0, 0),
        (9999, 1),
    ]
    return fit_toxicity(docs_df, spark.createDataFrame(labels, LABEL_SCHEMA))


def test_finds_all_toxic_passages_in_long_text(spark, model):
    rng = random.Random(9)
    text = f"{random_text(rng, 20_000)} Grelk, “ZWÖRP” quax! {random_text(rng, 20_000)} quax {random_text(rng, 2)} grelk"
    scored_row = model.score(make_documents(spark, [(1, text)])).first()
    assert scored_row.toxicity > 0.9 and scored_row.n_words == 40_007
    assert [(passage.start, passage.end) for passage in scored_row.passages] == [
        (20_000, 20_003),
        (40_003, 40_007),
    ]


def test_scores_match_brute_force_under_extreme_value_distribution(spark, model):
    rng = random.Random(23)
    vocabulary = [*INSULTS, "kalo", "miren"]
    log_odds_by_hash = dict(
        zip(model.words.hashes.tolist(), model.words.log_odds.tolist())
    )
    hashes = Words.of(Texts.of(pa.array(vocabulary))).hashes.tolist()
    log_odds = {
        word: log_odds_by_hash.get(key, model.words.background)
        for word, key in zip(vocabulary, hashes)
    }
    assert min(log_odds[word] for word in INSULTS) > 0 > log_odds["kalo"]

    texts = [
        " ".join(rng.choices(vocabulary, [1, 1, 1, 60, 60], k=rng.randint(1, 200)))
        for _ in range(25)
    ]
    for row in model.score(
        make_documents(spark, enumerate(texts)), significance=1
    ).collect():
        segments = brute_force_segments(
            [log_odds[word] for word in row.text.split(" ")]
        )
        p_values = [
            -math.expm1(-model.rate * row.n_words * math.exp(-model.decay * total))
            for *_, total in segments
        ]
        evidence = math.log1p(-sum(map(math.log, p_values)))
        assert [(passage.start, passage.end) for passage in row.passages] == [
            segment[:2] for segment in segments
        ]
        assert row.toxicity == pytest.approx(
            1 / (1 + math.exp(-model.intercept - model.slope * evidence))
        )


def test_clean_null_and_empty_texts_get_minimum_score_regardless_of_id(spark, model):
    rows = [
        (1, None),
        (2, ""),
        (2, ""),
        (None, random_text(random.Random(10), 5000)),
        (4, "bystander"),
    ]
    scored_df = model.score(make_documents(spark, rows))
    ((toxicity, passages),) = {
        (row.toxicity, tuple(row.passages)) for row in scored_df.collect()
    }
    assert 0 < toxicity < 0.1 and not passages and scored_df.count() == len(rows)
    assert_other_columns_kept(scored_df)


def test_toxic_word_scores_lower_in_longer_text(spark, model):
    rows = [(length, "ka " * length + "quax") for length in (10, 10_000)]
    (_, short_text_score), (_, long_text_score) = values(
        model.score(make_documents(spark, rows)), "doc_id", "toxicity"
    )
    assert short_text_score > long_text_score


def test_duplicate_training_rows_do_not_change_scores(spark):
    rng = random.Random(11)
    rows = [
        (doc_id, f"{random_text(rng, 30)} {'grelk' * (doc_id < 20)}")
        for doc_id in range(100)
    ]
    duplicates = [(100, f"{random_text(rng, 30)} bystander grelk")] * 50
    labels_df = spark.createDataFrame(
        [(doc_id, int(not 20 <= doc_id < 100)) for doc_id in range(101)], LABEL_SCHEMA
    )
    baseline_model, duplicates_model = (
        fit_toxicity(make_documents(spark, rows + extra_rows), labels_df)
        for extra_rows in (duplicates[:1], duplicates)
    )
    eval_df = make_documents(spark, [(1, "bystander"), (2, "grelk")])
    scores = values(duplicates_model.score(eval_df), "doc_id", "toxicity")
    assert scores == values(baseline_model.score(eval_df), "doc_id", "toxicity")
    assert [toxicity >= 0.5 for _, toxicity in scores] == [False, True]


def test_model_fit_on_empty_input_predicts_non_toxic(spark):
    model = fit_toxicity(
        make_documents(spark, []), spark.createDataFrame([], LABEL_SCHEMA)
    )
    assert model.score(make_documents(spark, [])).count() == 0
    assert model.score(make_documents(spark, [(1, "quax")])).first().toxicity < 0.5


def test_precision_and_recall_on_held_out_documents(spark, large_corpus):
    labels_df = spark.read.parquet(f"{large_corpus}/labels.parquet")
    held_out_df = (
        queries.toxicity_scores(spark, large_corpus)
        .where("held_out")
        .join(labels_df, "doc_id")
    )
    outcomes = values(held_out_df, "toxic", "predicted")
    true_positives = outcomes.count((1, 1))
    assert true_positives / (true_positives + outcomes.count((1, 0))) >= 0.9
    assert true_positives / (true_positives + outcomes.count((0, 1))) >= 0.9


def test_unmatched_labels_do_not_count_toward_max_examples(spark):
    rng = random.Random(3)
    docs_df = make_documents(
        spark,
        [
            (doc_id, f"{random_text(rng, 50)} {'grelk' * (doc_id < 20)}")
            for doc_id in range(60)
        ],
    )
    labels_df = spark.range(100_000).selectExpr("id AS doc_id", "int(id < 20) AS toxic")
    scored_df = fit_toxicity(docs_df, labels_df, max_examples=60).score(docs_df)
    assert values(scored_df.where("toxicity >= 0.5"), "doc_id") == list(range(20))
