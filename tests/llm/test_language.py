"""Test GRU gradients and document language identification."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import avg, col, lit

from invoice_chaser.llm import gru, language, queries
from tests.comparing import to_multiset
from tests.llm.corpus import documents, prose, with_conflicting_columns

ALPHABETS = {"first": "abcdefgh", "second": "stuvwxyz", "greek": "αβγδεζηθ"}


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (prose(seed, 60, alphabet), lang)
        for lang, alphabet in ALPHABETS.items()
        for seed in range(10)
    ]
    rows += [(None, "first"), ("1234", "digits"), ("abc", None)]
    return language.fit_language_model(
        with_conflicting_columns(
            spark.createDataFrame(rows, "text string, lang string")
        ),
        steps=40,
    )


def test_backpropagation_matches_finite_differences():
    rng = np.random.default_rng(0)
    network = gru.Network(
        *(values.astype(np.float64) for values in gru.init_network(3, 4, rng))
    )
    windows = rng.integers(5, size=(7, 6))
    labels = rng.integers(4, size=6)
    weights = rng.random((7, 6))

    def compute_loss(perturbed_network):
        return -(
            np.log(
                gru.probabilities(perturbed_network, windows)[labels, :, np.arange(6)]
            ).T
            * weights
        ).sum()

    for name, gradient in (
        gru.compute_gradient(network, windows, weights, labels)._asdict().items()
    ):
        step = 1e-6 * rng.standard_normal(gradient.shape)
        loss_plus, loss_minus = (
            compute_loss(
                network._replace(**{name: getattr(network, name) + sign * step})
            )
            for sign in (1, -1)
        )
        assert (loss_plus - loss_minus) / 2 == pytest.approx(
            np.vdot(gradient, step), rel=1e-4
        ), name


def reference_mean_probabilities(network, text):
    """Compute the network's mean language probabilities one byte at a time."""

    def softsign(values):
        return values / (1 + np.abs(values))

    def iter_logits(window, direction):
        state = np.zeros(network.recurrent.shape[-1])
        for byte in window:
            input_proj = network.byte_inputs[direction, :, byte]
            hidden_proj = state @ network.recurrent[direction]
            reset, update = (softsign(input_proj[:2] + hidden_proj[:2]) + 1) / 2
            state = update * state + (1 - update) * softsign(
                input_proj[2] + reset * hidden_proj[2]
            )
            yield network.readout[direction] @ state

    data, exp_logits = text.encode(), []
    for start in range(0, len(data), language.WINDOW_BYTES):
        window = data[start : start + language.WINDOW_BYTES].ljust(
            language.WINDOW_BYTES
        )
        logits = np.add(
            list(iter_logits(window, 0)), list(iter_logits(window[::-1], 1))[::-1]
        )
        exp_logits += list(np.exp(logits + network.bias.ravel()))
    return np.mean(
        [scores / scores.sum() for scores in exp_logits[: len(data)]], axis=0
    )


def test_mean_probabilities_match_bytewise_reference(model):
    texts = ["a", prose(1, 50, "abcxyzαβγ"), "x" * language.WINDOW_BYTES, prose(2, 9)]
    expected = np.array(
        [reference_mean_probabilities(model.network, text) for text in texts]
    )
    assert model.shares(pa.array(texts)) == pytest.approx(expected, abs=1e-4)


def test_language_ties_break_alphabetically(spark, model):
    uniform_model = language.LanguageModel(
        model.languages, gru.Network(*map(np.zeros_like, model.network))
    )
    assert (
        language.identify_languages(documents(spark, [(1, "αβγ")]), uniform_model)
        .first()
        .lang_pred
        == "first"
    )


def test_learns_from_heavily_duplicated_texts_and_ends_of_long_texts(spark):
    greek_text = lit([prose(seed, 200, ALPHABETS["greek"]) for seed in range(3)])[
        col("id") % 3
    ]
    duplicates_df = spark.range(60_000).select(
        greek_text.alias("text"), lit("greek").alias("lang")
    )
    rows = [
        (f"{'0123456789' * 2000} {prose(1, 3000, ALPHABETS[lang])}", lang)
        for lang in ("first", "second")
    ]
    docs_df = duplicates_df.union(spark.createDataFrame(rows, duplicates_df.schema))
    fitted_model = language.fit_language_model(docs_df, docs_per_language=1, steps=80)
    probabilities = fitted_model.shares(
        pa.array(prose(9, 50, ALPHABETS[lang]) for lang in fitted_model.languages)
    )
    assert fitted_model.languages == (
        "first",
        "greek",
        "second",
    ) and probabilities.argmax(axis=1).tolist() == [0, 1, 2]


def test_scores_full_text_and_marks_texts_without_letters_undetermined(spark, model):
    first, second, greek = (prose(99, 400, alphabet) for alphabet in ALPHABETS.values())
    rows = [
        (1, first),
        (1, first),
        (None, greek),
        (2, f"{first} {second * 200}"),
        (3, None),
        (4, ""),
        (5, "12 + ½ 🙂"),
    ]
    predictions = language.identify_languages(documents(spark, rows), model).collect()
    assert [row.lang_pred for row in predictions] == [
        "first",
        "first",
        "greek",
        "second",
        "und",
        "und",
        "und",
    ]
    assert all(0.9 < row.score <= 1 for row in predictions[:4]) and all(
        row.score == 0 for row in predictions[4:]
    )


def test_texts_without_a_majority_language_are_dropped(spark, model):
    first, second, greek = (prose(99, 400, alphabet) for alphabet in ALPHABETS.values())
    docs_df = documents(
        spark, enumerate([first, f"{first} {second} {greek[:1300]}", None, "?!"])
    )
    assert to_multiset(language.drop_unidentified(docs_df, model)) == to_multiset(
        docs_df.filter("doc_id = 0")
    )


def test_held_out_accuracy_exceeds_threshold(spark, sample_dir):
    predictions_df = queries.document_languages(spark, sample_dir).filter("held_out")
    joined_df = predictions_df.join(
        queries.read_table(spark, sample_dir, "documents"), "doc_id"
    )
    assert (
        joined_df.agg(avg((col("lang_pred") == col("lang")).cast("int"))).first()[0]
        > 0.97
    )
