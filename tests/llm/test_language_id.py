import random

import numpy as np
import pytest

from suntally.llm import queries
from suntally.llm.language_id import WINDOW_BYTES, LanguageModel, fit_language_id
from suntally.llm.recurrent import PADDING, Network
from tests.comparing import values
from tests.llm.corpora import assert_other_columns_kept, make_documents, random_text

# Two synthetic languages that share an alphabet and differ only in letter order.
LANGUAGES = {"fw": ["abc", "def", "ghi"], "bw": ["cba", "fed", "ihg"]}


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    network = Network.random(3, 2, rng, np.float64)
    labels = np.array([0, 1, 1])
    windows = rng.integers(3, size=(6, 3)).astype(np.uint8)
    windows[4:, 0] = PADDING

    def compute_loss() -> float:
        return -np.log(network.probabilities(windows)[:, labels, np.arange(3)])[
            windows != PADDING
        ].mean()

    for parameters, gradient in zip(network, network.gradients(windows, labels)):
        perturbation = rng.normal(size=parameters.shape) * 1e-6
        parameters += perturbation
        loss_plus = compute_loss()
        parameters -= 2 * perturbation
        assert (loss_plus - compute_loss()) / 2 == pytest.approx(
            (gradient * perturbation).sum(), rel=1e-5
        )
        parameters += perturbation


def test_network_uses_bidirectional_context_and_ignores_padding():
    network = Network.random(4, 2, np.random.default_rng(1))

    def predict_at_second_byte(*window: int) -> np.ndarray:
        return network.probabilities(np.array(window, np.uint8)[:, None])[1]

    assert predict_at_second_byte(1, 2, 3) == pytest.approx(
        predict_at_second_byte(1, 2, 3, PADDING, PADDING), abs=1e-6
    )
    assert predict_at_second_byte(1, 2, 3) != pytest.approx(
        predict_at_second_byte(9, 2, 3), abs=1e-6
    )
    assert predict_at_second_byte(1, 2, 3) != pytest.approx(
        predict_at_second_byte(1, 2, 9), abs=1e-6
    )


@pytest.fixture(scope="module")
def model(spark):
    """Fit a model on training data with a 20:1 class imbalance."""
    rng = random.Random(12)
    rows = [
        (n, random_text(rng, 20, LANGUAGES[lang]), lang)
        for n, lang in enumerate(["fw"] * 200 + ["bw"] * 10)
    ]
    rows += [(None, None, "xx"), (1, "123", "yy"), (2, "abc", None)]
    return fit_language_id(
        make_documents(spark, rows, ", lang string"), max_examples=40, steps=60
    )


def test_training_skips_rows_without_letters_or_label(model):
    assert model.languages == ("bw", "fw")


def reference_gru_probabilities(network: Network, window: bytes) -> np.ndarray:
    """Compute per-position probabilities directly from the GRU equations, without batching or padding."""
    logits = np.tile(network.bias[:, 0].astype(float), (len(window), 1))
    for direction, positions in enumerate(
        [range(len(window)), reversed(range(len(window)))]
    ):
        state = np.zeros(network.output.shape[2])
        for t in positions:
            input_proj = network.embedding[direction, :, window[t]]
            hidden_proj = state @ network.recurrent[direction]
            reset_gate, update_gate = 1 / (
                1 + np.exp(-input_proj[:2] - hidden_proj[:2])
            )
            state = update_gate * state + (1 - update_gate) * np.tanh(
                input_proj[2] + reset_gate * hidden_proj[2]
            )
            logits[t] += network.output[direction] @ state
    return np.exp(logits) / np.exp(logits).sum(axis=1, keepdims=True)


def test_predictions_match_mean_pooled_reference_gru(spark, model):
    rng = random.Random(22)
    syllables = [*LANGUAGES["fw"], *LANGUAGES["bw"], "Ñé"]
    texts = [random_text(rng, n_words, syllables) for n_words in (1, 2, 13, 14, 40, 90)]
    for row in model.predict(make_documents(spark, enumerate(texts))).collect():
        data = row.text.lower().encode()
        windows = (
            data[start : start + WINDOW_BYTES]
            for start in range(0, len(data), WINDOW_BYTES)
        )
        pooled = np.concatenate(
            [reference_gru_probabilities(model.network, window) for window in windows]
        ).mean(axis=0)
        assert row.lang_pred == model.languages[pooled.argmax()]
        assert row.lang_score == pytest.approx(pooled.max(), abs=1e-4)


def test_prediction_uses_full_text_of_long_document(spark, model):
    rng = random.Random(13)
    text = (
        random_text(rng, 5000, LANGUAGES["fw"])
        + " "
        + random_text(rng, 15_000, LANGUAGES["bw"]).upper()
    )
    predicted = model.predict(make_documents(spark, [(1, text)])).first()
    assert predicted.lang_pred == "bw"
    assert (
        predicted.lang_share == pytest.approx(0.75, abs=0.02)
        and 0.6 < predicted.lang_score < 0.8
    )


def test_texts_without_letters_are_undetermined(spark, model):
    predicted = model.predict(
        make_documents(
            spark, [(1, None), (2, ""), (3, "12 + 3!"), *[(None, "abcdef ghi")] * 2]
        )
    )
    actual = values(predicted, "doc_id", "lang_pred", "lang_score")
    assert actual[:3] == [(1, "und", 0), (2, "und", 0), (3, "und", 0)]
    assert actual[3] == actual[4] and actual[3][1] == "fw"
    assert_other_columns_kept(predicted)


def test_model_fit_on_empty_input_predicts_undetermined(spark):
    model = fit_language_id(make_documents(spark, [], ", lang string"))
    assert model.predict(make_documents(spark, [])).count() == 0
    assert values(
        model.predict(make_documents(spark, [(1, "abc")])), "lang_pred", "lang_score"
    ) == [("und", 0)]


def test_accuracy_on_held_out_documents(spark, corpus):
    ground_truth = spark.read.parquet(f"{corpus}/documents.parquet")
    held_out = queries.document_languages(spark, corpus).where("held_out")
    label_pairs = values(held_out.join(ground_truth, "doc_id"), "lang", "lang_pred")
    assert (
        len(label_pairs) > 300
        and np.mean([lang == predicted for lang, predicted in label_pairs]) >= 0.97
    )


def test_training_covers_full_length_of_single_long_example(spark):
    """Each text has four segments with different alphabets, so a single excerpt covers at most two of them."""
    rng = random.Random(4)
    alphabets = ["abcdef", "ghijkl", "mnopqr", "stuvwx"]

    def make_segment(lang: str, letters: str, n_words: int) -> str:
        return random_text(rng, n_words, [letters[:3], letters[3:]])[
            :: 1 if lang == "fw" else -1
        ]

    examples = [
        (1, " ".join(make_segment(lang, letters, 2000) for letters in alphabets), lang)
        for lang in LANGUAGES
    ]
    model = fit_language_id(make_documents(spark, examples, ", lang string"))
    eval_rows = [
        (1, make_segment(lang, letters, 9), lang)
        for lang in LANGUAGES
        for letters in alphabets
    ]
    predicted = model.predict(make_documents(spark, eval_rows, ", lang string"))
    assert predicted.where("lang_pred = lang AND lang_score > 0.9").count() == len(
        eval_rows
    )


def test_ties_are_broken_by_language_sort_order(spark):
    network = Network.random(2, 2, np.random.default_rng(0))
    for parameters in network:
        parameters *= 0
    predicted = LanguageModel(("aa", "bb"), network).predict(
        make_documents(spark, [(1, "text")])
    )
    assert values(predicted, "lang_pred", "lang_score") == [("aa", 0.5)]
