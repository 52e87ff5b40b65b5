"""Language identification with a byte-level bidirectional recurrent network.

Each text is split into windows that are processed in both directions. The network predicts language probabilities for
every byte, which are mean-pooled per document.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from suntally.llm.arrays import (
    lengths_to_offsets,
    lengths_to_row_indices,
    concat_ranges,
)
from suntally.llm.frames import text_or_empty, with_struct_fields
from suntally.llm.recurrent import PADDING, Adam, Network
from suntally.llm.texts import Texts, text_chunks

UNDETERMINED = "und"
WINDOW_BYTES = 128
WINDOWS_PER_BATCH = 1024
TRAINING_WINDOW_BYTES = 48
TRAINING_BATCH = 96
PREDICTION_TYPE = "STRUCT<lang_pred: STRING, lang_score: DOUBLE, lang_share: DOUBLE>"


@dataclass(frozen=True)
class LanguageModel:
    languages: tuple[str, ...]
    network: Network | None

    def predict(self, docs: DataFrame) -> DataFrame:
        """Add ``lang_pred``, ``lang_score`` (its mean probability) and ``lang_share`` (its fraction of byte labels).

        Only ``text`` is read. Text that is null or has no letters gets ``und`` with zero scores, as does every text if
        the model has no languages. Ties go to the language that sorts first.
        """

        @F.arrow_udf(PREDICTION_TYPE)
        def identify_language(column: pa.Array) -> pa.Array:
            return pa.concat_arrays(
                [
                    self._predict(_lower_case(column[chunk]))
                    for chunk in text_chunks(column)
                ]
            )

        return with_struct_fields(
            docs,
            identify_language(
                F.when(_has_letter(), F.make_valid_utf8(text_or_empty()))
            ),
        )

    def _predict(self, texts: Texts) -> pa.Array:
        """Predict each text's language. Label 0 means undetermined and is chosen only when no bytes were scored."""
        prob_sums, votes = np.zeros((2, len(texts), len(self.languages) + 1))
        n_windows = -(-texts.lengths // WINDOW_BYTES) * bool(self.languages)
        doc_indices = lengths_to_row_indices(n_windows)
        starts = texts.offsets[doc_indices] + WINDOW_BYTES * concat_ranges(0, n_windows)
        for batch_start in range(0, len(doc_indices), WINDOWS_PER_BATCH):
            batch = slice(batch_start, batch_start + WINDOWS_PER_BATCH)
            windows = _extract_windows(
                texts, doc_indices[batch], starts[batch], WINDOW_BYTES
            )
            probabilities = self.network.probabilities(windows)
            valid_mask = (windows != PADDING)[:, None]
            is_top_label = valid_mask & (
                probabilities == probabilities.max(axis=1, keepdims=True)
            )
            np.add.at(
                prob_sums[:, 1:],
                doc_indices[batch],
                (probabilities * valid_mask).sum(axis=0).T,
            )
            np.add.at(
                votes[:, 1:],
                doc_indices[batch],
                is_top_label.sum(axis=0, dtype=np.uint8).T,
            )
        pred_labels = prob_sums.argmax(axis=1)
        rows = np.arange(len(texts))
        lengths = np.maximum(texts.lengths, 1)
        columns = {
            "lang_pred": pa.array([UNDETERMINED, *self.languages]).take(pred_labels),
            "lang_score": pa.array(np.round(prob_sums[rows, pred_labels] / lengths, 5)),
            "lang_share": pa.array(votes[rows, pred_labels] / lengths),
        }
        return pa.StructArray.from_arrays(list(columns.values()), list(columns))


def fit_language_id(
    docs: DataFrame,
    *,
    max_examples: int = 20_000,
    max_languages: int = 1000,
    n_hidden: int = 16,
    steps: int = 300,
    seed: int = 0,
) -> LanguageModel:
    """Fit a model on the rows with a non-null ``lang`` and at least one letter in ``text``.

    The network is trained on at most ``max_examples`` rows, roughly balanced across languages, using short windows at
    random offsets. Rows and windows are sampled by hash, so the model is independent of input partitioning. Raises
    ``ValueError`` if there are more than ``max_languages`` distinct labels. For dozens of languages, increase
    ``n_hidden`` and ``steps``.
    """
    sample = _sample_balanced_windows(
        docs, max_examples, 2 * steps * TRAINING_BATCH, max_languages, seed
    )
    sample = sample.sort_by([(name, "ascending") for name in sample.column_names])
    if not len(sample):
        return LanguageModel((), None)
    languages, lang_counts = np.unique(
        np.array(sample["lang"].to_pylist(), object), return_counts=True
    )
    texts = _lower_case(sample["window"])
    rng = np.random.default_rng(seed)
    network = Network.random(n_hidden, len(languages), rng)
    optimizer = Adam(network)
    for learning_rate in np.linspace(0.04, 0.002, steps):
        labels = rng.integers(len(languages), size=TRAINING_BATCH)
        rows = lengths_to_offsets(lang_counts)[labels] + rng.integers(
            lang_counts[labels]
        )
        windows = _extract_windows(
            texts, rows, texts.offsets[rows], TRAINING_WINDOW_BYTES
        )
        optimizer.step(network.gradients(windows, labels), float(learning_rate))
    return LanguageModel(tuple(languages), network)


def _sample_balanced_windows(
    docs: DataFrame, max_examples: int, n_windows: int, max_languages: int, seed: int
) -> pa.Table:
    """Sample training windows, stratified by language.

    Each row's sampling key is uniform up to its language's row count, so the lowest keys cover all languages evenly.
    """
    labelled = docs.where(F.col("lang").isNotNull() & _has_letter()).select(
        F.col("lang").cast("string"),
        "text",
        F.xxhash64(F.lit(seed), "doc_id", "text").alias("draw"),
    )
    lang_counts = labelled.groupBy("lang").count().limit(max_languages + 1).collect()
    if len(lang_counts) > max_languages:
        raise ValueError(f"More than {max_languages} different languages")
    count_by_lang = F.create_map(
        *(F.lit(value) for row in lang_counts for value in row)
    ).cast("MAP<STRING, DOUBLE>")
    sampling_key = (F.col("draw") / 2.0**64 + 0.5) * count_by_lang[F.col("lang")]
    lang_fraction = 1 / max(len(lang_counts), 1)
    windows_per_doc = F.ceil(
        n_windows
        * lang_fraction
        / F.least(count_by_lang[F.col("lang")], F.lit(max_examples * lang_fraction))
    )

    def sample_window(window_index: Column) -> Column:
        start = F.pmod(F.xxhash64("draw", window_index), "length").cast("int") + 1
        return F.make_valid_utf8(F.substring("text", start, TRAINING_WINDOW_BYTES))

    sampled = labelled.where(sampling_key <= max_examples * lang_fraction).withColumn(
        "length", F.length("text")
    )
    windows = F.transform(F.sequence(F.lit(1), windows_per_doc), sample_window)
    examples = sampled.select(
        sampling_key.alias("ticket"), "lang", windows.alias("windows")
    )
    return (
        examples.orderBy(*examples.columns)
        .limit(max_examples)
        .select("lang", F.explode("windows").alias("window"))
        .toArrow()
    )


def _has_letter() -> Column:
    return text_or_empty().rlike(r"\p{L}")


def _lower_case(column: pa.Array | pa.ChunkedArray) -> Texts:
    return Texts.of(pc.utf8_lower(column))


def _extract_windows(
    texts: Texts, doc_indices: np.ndarray, starts: np.ndarray, width: int
) -> np.ndarray:
    """Return ``width`` bytes from each start offset as a [position, window] array, padded past the end of the text."""
    positions = starts + np.arange(width)[:, None]
    return np.where(
        positions < texts.offsets[doc_indices + 1],
        texts.data.take(positions, mode="clip"),
        PADDING,
    )
