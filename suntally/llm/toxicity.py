"""Toxic passage detection using maximal-scoring segments, a technique from sequence analysis.

Each word is scored by its log-odds in toxic versus clean text, under Dirichlet priors (Monroe, Colaresi and Quinn,
2008). A linear scan finds all maximal-scoring segments (Ruzzo and Tompa, 1999). In clean text of n words, segments
scoring at least s occur about ``K * n * exp(-lambda * s)`` times (Karlin and Altschul, 1990), so the top score follows
an extreme-value distribution. Fitting K and lambda on clean documents gives each segment a p-value adjusted for text
length. A document's p-values are combined, and a logistic function maps the result to a probability.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from suntally.llm.arrays import (
    list_array,
    mix64,
    lengths_to_row_indices,
    runs,
    sorted_unique_pairs,
)
from suntally.llm.frames import (
    DOC_KEY,
    select_keyed_texts,
    materialize,
    text_or_empty,
    with_struct_fields,
)
from suntally.llm.texts import Texts, Words, span_hashes, text_chunks

STEM_BYTES = 5
SKETCH_HASHES = 4
SCAN_TYPE = "STRUCT<n_words: BIGINT, passages: ARRAY<STRUCT<start: BIGINT, end: BIGINT, log_odds: DOUBLE>>>"


@dataclass(frozen=True)
class WordScores:
    """Log-odds of discriminative words and stems, sorted by hash, with a background score for all other words."""

    hashes: np.ndarray
    log_odds: np.ndarray
    background: float

    def scan(self, text: Column) -> Column:
        """Return the word count and the maximal-scoring segments as word ranges ``[start, end)``."""

        @F.arrow_udf(SCAN_TYPE)
        def maximal_passages(column: pa.Array) -> pa.Array:
            return pa.concat_arrays(
                [self._scan(column[chunk]) for chunk in text_chunks(column)]
            )

        return maximal_passages(F.make_valid_utf8(text))

    def _scan(self, column: pa.Array) -> pa.Array:
        words, stems = _words_and_stems(column)
        vocab = pa.array(self.hashes)
        vocab_indices = pc.coalesce(
            pc.index_in(words.hashes, vocab), pc.index_in(stems, vocab), len(vocab)
        )
        scores = np.append(self.log_odds, self.background)[vocab_indices.to_numpy()]
        passages = [[] for _ in range(len(column))]
        for row in np.unique(
            np.searchsorted(words.offsets, np.flatnonzero(scores > 0), "right") - 1
        ):
            passages[row] = maximal_segments(
                scores[words.offsets[row] : words.offsets[row + 1]]
            )
        passage_type = pa.struct(
            [("start", pa.int64()), ("end", pa.int64()), ("log_odds", pa.float64())]
        )
        return pa.StructArray.from_arrays(
            [pa.array(words.counts), pa.array(passages, pa.list_(passage_type))],
            ["n_words", "passages"],
        )


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted model. ``rate`` and ``decay`` are K and lambda; ``intercept`` and ``slope`` are the logistic weights."""

    words: WordScores
    rate: float
    decay: float
    intercept: float = 0.0
    slope: float = 0.0

    def score(self, docs: DataFrame, *, significance: float = 0.05) -> DataFrame:
        """Add ``toxicity`` (the probability of the toxic label), ``n_words`` and the significant ``passages``.

        Each passage has a zero-based word range ``[start, end)``, a ``log_odds`` and a ``p_value``. Only the text is
        read. Texts that are null, empty or have no positive-scoring word get the model's lowest probability.
        """
        scanned = with_struct_fields(docs, self.words.scan(text_or_empty()))
        scored = F.transform(
            "passages",
            lambda passage: passage.withField(
                "p_value", F.exp(-self._surprise(passage))
            ),
        )
        return scanned.withColumns(
            {
                "toxicity": 1
                / (1 + F.exp(-self.intercept - self.slope * self.evidence())),
                "passages": F.filter(
                    scored, lambda passage: passage.p_value <= significance
                ),
            }
        )

    def evidence(self) -> Column:
        """Combine a scanned document's segment p-values using Fisher's method, on a log scale."""
        return F.log1p(
            F.aggregate(
                "passages",
                F.lit(0.0),
                lambda acc, passage: acc + self._surprise(passage),
            )
        )

    def _surprise(self, passage: Column) -> Column:
        """Return the negative log probability that clean text of this length has a segment scoring at least as high."""
        log_expected = (
            F.log(self.rate * F.col("n_words")) - self.decay * passage.log_odds
        )
        return F.when(log_expected < -30, -log_expected).otherwise(
            -F.log(-F.expm1(-F.exp(log_expected)))
        )


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    *,
    max_examples: int = 100_000,
    prior: float = 1.0,
    min_deviance: float = 15.0,
) -> ToxicityModel:
    """Fit a model on the documents labelled 0 or 1 in ``labels`` (``doc_id``, ``toxic``).

    At most ``max_examples`` documents are sampled, by a hash of the id. Null labels, other values and labels with no
    matching document are ignored; an id with both labels counts as toxic. Duplicate rows, duplicate texts and near
    duplicates count once, as does each word within a document. ``prior`` is the Dirichlet pseudo-count per word, split
    between the classes in proportion to their sizes. A word gets its own score if its likelihood-ratio statistic is at
    least ``min_deviance``, and otherwise falls back to its stem under the same test. A model fitted without toxic
    examples flags nothing as toxic.
    """
    examples = _deduplicate_examples(docs, labels, max_examples)
    word_scores = _fit_word_scores(examples, prior, min_deviance)
    scanned = materialize(
        with_struct_fields(examples, word_scores.scan(F.col("text"))).drop("text")
    )
    model = _fit_exponential_tail(word_scores, scanned.where(F.col("toxic") == 0))
    histogram = (
        scanned.groupBy(F.round(model.evidence(), 3).alias("evidence"), "toxic")
        .count()
        .collect()
    )
    intercept, slope = _fit_logistic(
        *np.array(sorted(histogram), float).reshape(-1, 3).T
    )
    return replace(model, intercept=intercept, slope=slope)


def maximal_segments(scores: np.ndarray) -> list[tuple[int, int, float]]:
    """Return the start, exclusive end and sum of every maximal-scoring segment, in linear time.

    Each candidate on the stack stores the prefix sums before and after it, and a link to the nearest earlier candidate
    that starts at a lower prefix sum.
    """
    prefix_sums = np.append(0, np.cumsum(scores))
    positives = np.flatnonzero(scores > 0)
    stack: list[tuple[int, int, float, float, int]] = []
    for i, low, high in zip(
        positives.tolist(),
        prefix_sums[positives].tolist(),
        prefix_sums[positives + 1].tolist(),
    ):
        start, prev = i, len(stack) - 1
        while prev >= 0:
            prev_start, _, prev_low, prev_high, link = stack[prev]
            if prev_low < low:
                if prev_high >= high:
                    break
                start, low = prev_start, prev_low
                del stack[prev:]
            prev = link
        stack.append((start, i + 1, low, high, prev))
    return [(start, end, high - low) for start, end, low, high, _ in stack]


def _words_and_stems(column: pa.Array) -> tuple[Words, np.ndarray]:
    """Return lowercased words, split on ASCII, Latin-1 and general punctuation, and hashes of their prefixes."""
    texts = Texts.of(pc.utf8_lower(column))
    data = texts.data
    word_mask = (
        (data - np.uint8(ord("a")) < 26)
        | (data - np.uint8(ord("0")) < 10)
        | (data >= 0x80)
    )
    latin_starts = np.flatnonzero(data == 0xC2)
    general_starts = np.flatnonzero(data == 0xE2)
    word_mask[latin_starts[:, None] + np.arange(2)] = False
    word_mask[general_starts[data[general_starts + 1] == 0x80, None] + np.arange(3)] = (
        False
    )
    words = Words.where(texts, word_mask)
    return words, mix64(
        span_hashes(
            data, words.starts, np.minimum(words.ends, words.starts + STEM_BYTES)
        )
    )


def _deduplicate_examples(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Sample examples (``text``, ``toxic``), dropping any that share a MinHash with an earlier one of their class."""

    @F.arrow_udf("ARRAY<BIGINT>")
    def sketch(column: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [_minhash_sketch(column[chunk]) for chunk in text_chunks(column)]
        )

    non_null = labels.select(
        F.col("doc_id").cast("long").alias("doc_order"), F.col("toxic").cast("int")
    ).dropna()
    sample = (
        non_null.where(F.col("toxic").isin(0, 1))
        .groupBy("doc_order")
        .agg(F.max("toxic").alias("toxic"))
    )
    texts = select_keyed_texts(docs).withColumn("text", F.make_valid_utf8("text"))
    sample = sample.join(texts.select("doc_order").distinct(), "doc_order", "semi")
    sample = materialize(sample.orderBy(F.xxhash64("doc_order")).limit(max_examples))
    sketches = texts.join(F.broadcast(sample), "doc_order").select(
        *DOC_KEY, "toxic", F.posexplode(sketch("text"))
    )
    first_per_bucket = sketches.groupBy("toxic", "pos", "col").agg(
        F.min(F.struct(*DOC_KEY)).alias("first")
    )
    first_counts = (
        first_per_bucket.select("toxic", "first.*").groupBy("toxic", *DOC_KEY).count()
    )
    deduped = (
        first_counts.where(F.col("count") == SKETCH_HASHES)
        .groupBy("doc_order", "toxic")
        .agg(F.min("text_hash"))
    )
    deduped = materialize(deduped.toDF("doc_order", "toxic", "text_hash"))
    return materialize(
        texts.join(F.broadcast(deduped), DOC_KEY)
        .dropDuplicates(DOC_KEY)
        .select("text", "toxic")
    )


def _minhash_sketch(column: pa.Array) -> pa.Array:
    row_indices, shingles = Words.of(Texts.of(column)).shingles(5)
    run_starts, _ = runs(row_indices)
    signatures = np.zeros((len(column), SKETCH_HASHES), np.uint64)
    # Each value combines three minima, so boilerplate shared by many documents rarely determines it.
    for i, multiplier in enumerate(mix64(np.arange(1, 3 * SKETCH_HASHES + 1)) | 1):
        signatures[row_indices[run_starts], i // 3] += np.minimum.reduceat(
            shingles * multiplier, run_starts
        )
    return list_array(
        signatures.ravel(),
        np.repeat(np.arange(len(column)), SKETCH_HASHES),
        len(column),
    )


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows in (
        batch[chunk] for batch in batches for chunk in text_chunks(batch["text"])
    ):
        words, stems = _words_and_stems(rows["text"])
        for is_word, hashes in ((True, words.hashes), (False, stems)):
            row_indices, hashes = sorted_unique_pairs(
                lengths_to_row_indices(words.counts), hashes
            )
            distinct, inverse = np.unique(hashes, return_inverse=True)
            counts = np.bincount(
                2 * inverse + rows["toxic"].to_numpy()[row_indices],
                minlength=2 * len(distinct),
            )
            columns = [
                distinct.view(np.int64),
                np.full(len(distinct), is_word),
                counts[0::2],
                counts[1::2],
            ]
            yield pa.record_batch(columns, ["hash", "is_word", "clean", "toxic"])


def _fit_word_scores(
    examples: DataFrame, prior: float, min_deviance: float
) -> WordScores:
    sums = [F.sum(label).alias(label) for label in ("clean", "toxic")]
    partial_counts = examples.mapInArrow(
        _count_words, "hash BIGINT, is_word BOOLEAN, clean BIGINT, toxic BIGINT"
    )
    counts = materialize(partial_counts.groupBy("hash", "is_word").agg(*sums))
    n_clean, n_toxic = counts.where("is_word").agg(*sums).first()
    if not n_clean or not n_toxic:
        return WordScores(np.empty(0, np.uint64), np.empty(0), 0.0)

    shares = {
        "clean": n_clean / (n_clean + n_toxic),
        "toxic": n_toxic / (n_clean + n_toxic),
    }
    total = F.col("clean") + F.col("toxic")
    deviance = 2 * sum(
        F.coalesce(F.col(label) * F.log(F.col(label) / (total * share)), F.lit(0.0))
        for label, share in shares.items()
    )
    log_odds = F.log(F.col("toxic") / shares["toxic"] + prior) - F.log(
        F.col("clean") / shares["clean"] + prior
    )
    vocab = (
        counts.where(deviance >= min_deviance)
        .withColumn("log_odds", log_odds)
        .toArrow()
        .sort_by("hash")
    )

    # All other words get the log-odds of not being a toxic word, so the cumulative score of clean text drifts down.
    toxic_words = vocab.filter(pc.field("is_word") & (pc.field("log_odds") > 0))
    in_clean, in_toxic = (toxic_words[label].to_numpy().sum() for label in shares)
    background = math.log1p(-(in_toxic + prior) / (n_toxic + 2 * prior)) - math.log1p(
        -in_clean / (n_clean + prior)
    )
    return WordScores(
        vocab["hash"].to_numpy().view(np.uint64),
        vocab["log_odds"].to_numpy(),
        min(background, 0.0),
    )


def _fit_exponential_tail(
    word_scores: WordScores, clean_docs: DataFrame
) -> ToxicityModel:
    """Fit an exponential tail to the segment scores of clean documents, adding one pseudo-segment with lambda = 1."""
    min_score = float(word_scores.log_odds[word_scores.log_odds > 0].min(initial=30.0))
    excess = F.aggregate(
        "passages", F.lit(0.0), lambda acc, passage: acc + passage.log_odds - min_score
    )
    totals = clean_docs.agg(
        F.sum("n_words"),
        F.sum(F.size("passages")),
        F.sum(excess.cast("DECIMAL(28, 6)")),
    ).first()
    n_words, n_segments, total_excess = (float(total or 0) + 1 for total in totals)
    decay = min(n_segments / total_excess, 1.0)
    return ToxicityModel(
        word_scores, n_segments / n_words * math.exp(decay * min_score), decay
    )


def _fit_logistic(
    evidence: np.ndarray, toxic: np.ndarray, counts: np.ndarray
) -> tuple[float, float]:
    """Fit the intercept and slope by Platt scaling, whose smoothed targets keep them finite for separable classes."""
    n_toxic = counts @ toxic
    n_clean = counts @ (1 - toxic)
    if not n_toxic:
        return -math.log(n_clean + 2), 0.0
    targets = np.where(toxic == 1, (n_toxic + 1) / (n_toxic + 2), 1 / (n_clean + 2))
    features = np.column_stack([np.ones(len(evidence)), evidence])
    weights = np.zeros(2)
    for _ in range(100):
        fitted = 0.5 + 0.5 * np.tanh(features @ weights / 2)
        hessian = (
            features.T * counts * fitted * (1 - fitted)
        ) @ features + 1e-3 * np.eye(2)
        step = np.linalg.solve(hessian, features.T @ (counts * (targets - fitted)))
        weights += step / max(1.0, np.abs(step).max())
    return float(weights[0]), max(float(weights[1]), 0.0)
