import math
import random
import zlib
from collections import Counter
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from suntally.llm import queries, statements
from suntally.llm.context_mixing import (
    COUNT_OF_CODE,
    MAP_BUCKETS,
    Mixer,
    encode_counts,
    fit_context_mixing,
)
from suntally.llm.word_baseline import unigram_scores
from tests.comparing import assert_same_rows, values
from tests.llm.corpora import (
    assert_other_columns_kept,
    make_documents,
    run_reference_sql,
    random_text,
    split_lowercase_words,
)

RNG = random.Random(11)
TRAINING = [
    *enumerate(random_text(RNG, 200) for _ in range(150)),
    (None, None),
    (0, ""),
]


@pytest.fixture(scope="module")
def model(spark):
    return fit_context_mixing(make_documents(spark, TRAINING), table_bits=18)


def compute_bit_costs(model, ngrams: list[bytes]) -> np.ndarray:
    packed_ngrams = np.array([int.from_bytes(ngram, "big") for ngram in ngrams])
    return model.mixer.cost_in_bits(
        model.counters.value, model.table_bits, packed_ngrams
    )


@pytest.mark.parametrize("context", [b" kalo", b"\xff" * 5, b"#+*?!"])
def test_next_byte_probabilities_sum_to_one(model, context):
    assert np.exp2(
        -compute_bit_costs(model, [context + bytes([byte]) for byte in range(256)])
    ).sum() == pytest.approx(1, abs=1e-4)


def test_text_cost_is_sum_of_byte_and_end_marker_costs(spark, model):
    rows = [
        (1, None),
        (2, ""),
        (3, "Ka"),
        (3, "Ka"),
        (4, "\x00é"),
        (None, random_text(RNG, 20_000)),
    ]
    scored = model.score(make_documents(spark, rows))
    for _, text, bits, bits_per_byte in values(
        scored, "doc_id", "text", "bits", "bits_per_byte"
    ):
        data = b"\xff" * 5 + (text or "").encode().lower() + b"\xff"
        assert bits == pytest.approx(
            compute_bit_costs(
                model, [data[i : i + 6] for i in range(len(data) - 5)]
            ).sum()
        )
        assert bits_per_byte == pytest.approx(bits / (len(data) - 5))
    assert_other_columns_kept(scored)


def bits_with_context(text: str | None) -> list[tuple[bytes, str, int]]:
    """Return (previous five bytes, bit prefix of the current byte, bit) for each bit of the text and its end marker."""
    data = b"\xff" * 5 + (text or "").encode().lower() + b"\xff"
    encoded_bytes = ((data[i - 5 : i], f"{data[i]:08b}") for i in range(5, len(data)))
    return [
        (context, bits[:n], int(bits[n]))
        for context, bits in encoded_bytes
        for n in range(8)
    ]


def test_scores_match_bitwise_reference_with_exact_counts(spark):
    rng = random.Random(21)
    train_texts, texts = (
        [random_text(rng, 12, ["ka", "Lo", "é"]) for _ in range(n)] + [None]
        for n in (20, 5)
    )
    train_samples = (
        sample for text in train_texts for sample in bits_with_context(text)
    )
    counts = Counter(
        (context[-order:], prefix, bit)
        for context, prefix, bit in train_samples
        for order in range(1, 6)
    )
    model = fit_context_mixing(
        make_documents(spark, enumerate(train_texts)), table_bits=20
    )

    def compute_cost(context: bytes, prefix: str, bit: int) -> float:
        count_pairs = [
            [counts[context[-order:], prefix, value] + 0.2 for value in (0, 1)]
            for order in range(1, 6)
        ]
        gate = len(context.rpartition(b" ")[2]) * 8 + len(prefix)
        for pair in (count_pairs[4], count_pairs[3]):
            gate = gate * 5 + min(int(0.6 * math.log2(sum(pair) + 1.5)), 4)
        weights = model.mixer.weights[:, gate].tolist()
        logit = sum(
            weight * math.log(ones / zeros)
            for weight, (zeros, ones) in zip(weights, count_pairs)
        )
        bucket = int(min(max(1.5 * logit + MAP_BUCKETS / 2, 0), MAP_BUCKETS - 1))
        corrected_logit = logit + float(
            model.mixer.corrections[int("1" + prefix, 2) * MAP_BUCKETS + bucket]
        )
        return math.log2(1 + math.exp(-corrected_logit if bit else corrected_logit))

    scores = [
        bits
        for _, bits in values(
            model.score(make_documents(spark, enumerate(texts))), "doc_id", "bits"
        )
    ]
    assert scores == pytest.approx(
        [
            sum(compute_cost(*sample) for sample in bits_with_context(text))
            for text in texts
        ],
        rel=1e-3,
    )


def test_unseen_text_scores_near_entropy_and_trained_mixer_lowers_cost(spark, model):
    text = random_text(RNG, 3000)
    entropy = 3000 * (math.log2(3) + 3 * math.log2(15))
    docs = make_documents(
        spark, enumerate([text, "".join(RNG.sample(text, len(text)))])
    )
    (_, text_bits), (_, shuffled_bits) = values(model.score(docs), "doc_id", "bits")
    (_, untrained_bits), _ = values(
        replace(model, mixer=Mixer.untrained()).score(docs), "doc_id", "bits"
    )
    assert (
        0.97 * entropy
        < text_bits
        < min(1.15 * entropy, untrained_bits, shuffled_bits / 3)
    )


def test_model_is_independent_of_partitioning(spark, model):
    refitted = fit_context_mixing(
        make_documents(spark, TRAINING).repartition(5), table_bits=18
    )
    assert np.array_equal(refitted.counters.value, model.counters.value)
    assert np.array_equal(refitted.mixer.weights, model.mixer.weights)


def test_counter_table_grows_with_distinct_ngrams_up_to_size_limit(spark):
    rng = random.Random(12)
    # Synthetic noise, so nearly every n-gram is unique.
    docs = make_documents(
        spark, [(doc_id, rng.randbytes(5000).hex()) for doc_id in range(30)]
    )
    auto_sized = fit_context_mixing(docs)
    capped = fit_context_mixing(docs, max_table_bytes=2**24)
    assert (auto_sized.table_bits, capped.table_bits) == (22, 20)
    assert capped.counters.value.nbytes <= 2**24 < auto_sized.counters.value.nbytes
    assert (
        auto_sized.counters.value.sum(dtype=float)
        == capped.counters.value.sum(dtype=float)
        == 5 * 8 * 30 * 10_001
    )


def test_count_encoding_is_exact_for_small_counts_and_approximate_for_large():
    small = np.arange(2**15 + 1)
    large = np.geomspace(2**15, 1.4e14, 100_000).astype(np.int64)
    assert np.array_equal(COUNT_OF_CODE[encode_counts(small)], small)
    assert np.abs(COUNT_OF_CODE[encode_counts(large)] / large - 1).max() < 4e-4
    assert COUNT_OF_CODE[encode_counts(np.array([2**62]))] == COUNT_OF_CODE.max()


def test_empty_input(spark):
    empty_docs = make_documents(spark, [])
    untrained = fit_context_mixing(empty_docs, table_bits=16)
    assert (
        untrained.score(empty_docs).count()
        == unigram_scores(empty_docs, F.lit(True)).count()
        == 0
    )
    assert untrained.score(
        make_documents(spark, [(1, "any text")])
    ).first().bits_per_byte == pytest.approx(8)


def test_unigram_scores_for_edge_case_rows(spark):
    rows = [
        (1, "a B a"),
        (1, "a B a"),
        (2, None),
        (3, "É é\x0bb"),
        (None, "b c"),
        (9, "c " * 50_000),
        (8, ""),
    ]
    counts = Counter(
        token for _, text in rows[:4] for token in [*split_lowercase_words(text), "end"]
    )
    assert (counts.total(), len(counts)) == (13, 5)
    scored = unigram_scores(make_documents(spark, rows), F.col("doc_id") < 5)
    actual = values(
        scored, "doc_id", "text", "n_tokens", "n_known", "train_tokens", "base_score"
    )
    assert len(actual) == len(rows)
    for _, text, *metrics in actual:
        token_counts = [
            counts[token] for token in [*split_lowercase_words(text), "end"]
        ]
        score = sum(math.log10((count + 0.5) / 16) for count in token_counts)
        assert metrics == pytest.approx(
            [len(token_counts), sum(map(bool, token_counts)), 13, score]
        )
    assert_other_columns_kept(scored)


def test_query_baseline_matches_reference_sql(spark, small_corpus):
    ids = values(spark.read.parquet(f"{small_corpus}/documents.parquet"), "doc_id")
    folds = pa.table(
        {
            "doc_id": ids,
            "held_out": [zlib.crc32(str(doc_id).encode()) % 5 == 1 for doc_id in ids],
        }
    )
    expected = run_reference_sql(statements.UNIGRAM_SCORES, small_corpus, folds=folds)
    scored = queries.text_likelihoods(spark, small_corpus).toArrow()
    assert_same_rows(scored.select(expected.column_names), expected)
    assert 1.5 < np.median(scored.filter(scored["held_out"])["bits_per_byte"]) < 2.5
