"""Tests for the GRU language identifier: gradient correctness, accuracy and full-text prediction."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfwise.llm.language_id import fit_language_model, filter_by_language_score
from shelfwise.llm.tasks import gru
from tests.comparing import assert_rows_equal
from tests.llm.corpora import SYLLABLES, make_edge_case_rows, generate_words, table

DOC_SCHEMA = "doc_id long, text string, lang string"


def make_labelled_rows(seed):
    rng = random.Random(seed)
    languages = enumerate(rng.choices(list(SYLLABLES), [8, 1, 1], k=300))
    return [
        (doc_id, " ".join(generate_words(rng, rng.randint(3, 200), lang)), lang)
        for doc_id, lang in languages
    ]


TRAINING_ROWS = [
    *make_labelled_rows(10),
    *((*row, "aa") for row in make_edge_case_rows()),
    (1, "ka lo", None),
    (2, "123", "digits"),
]


@pytest.fixture(scope="module")
def model(spark):
    return fit_language_model(
        table(spark, TRAINING_ROWS, DOC_SCHEMA), examples_per_language=50
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    network = gru.Network(
        *(param.astype(float) for param in gru.init_network(3, 4, rng))
    )
    symbols = rng.integers(5, size=(9, 6))
    labels = rng.integers(3, size=6)
    symbols[6:, :2] = 256

    def compute_loss(weights):
        probabilities, _ = gru.predict_positions(weights, symbols)
        return -np.log(probabilities[:, labels, np.arange(6)])[symbols != 256].mean()

    for name, gradient in (
        gru.compute_gradients(network, symbols, labels)._asdict().items()
    ):
        delta = 1e-7 * rng.normal(size=gradient.shape)
        loss_plus, loss_minus = (
            compute_loss(
                network._replace(**{name: getattr(network, name) + sign * delta})
            )
            for sign in (1, -1)
        )
        assert (loss_plus - loss_minus) / 2 == pytest.approx(
            (gradient * delta).sum(), rel=1e-4, abs=0
        )


def test_identifies_language_of_held_out_texts(spark, model):
    docs = table(spark, make_labelled_rows(11), DOC_SCHEMA)
    assert model.languages == ("aa", "bb", "cc")
    assert docs.filter(model.predict("text")["lang"] == docs["lang"]).count() >= 297


def test_model_is_independent_of_partitioning_and_duplicates(spark, model):
    retrained = fit_language_model(
        table(spark, TRAINING_ROWS[::-1] * 2, DOC_SCHEMA).repartition(5),
        examples_per_language=50,
    )
    assert all(map(np.array_equal, retrained.network, model.network))


def test_prediction_uses_full_text_and_is_undetermined_without_letters(spark, model):
    rng = random.Random(12)
    mixed_text = " ".join(
        generate_words(rng, 20_000, "aa") + generate_words(rng, 40_000, "bb")
    )
    docs = table(
        spark,
        [
            (1, mixed_text),
            (2, None),
            (3, ""),
            (None, "12 !? 😀"),
            *[(5, "жилова стияко")] * 2,
        ],
    )
    predictions = dict(docs.select("doc_id", model.predict("text")).collect())
    assert predictions[1] == ("bb", pytest.approx(2 / 3, abs=0.05))
    assert predictions[2] == predictions[3] == predictions[None] == ("und", 0.0)
    assert_rows_equal(
        filter_by_language_score(docs, model, min_score=0.8), docs.filter("doc_id = 5")
    )


def test_rejects_unseen_scripts_but_keeps_texts_quoting_them(spark, model):
    unseen_script_texts = [
        "Αυτό είναι ένα ελληνικό κείμενο.",
        "هذا نص باللغة العربية",
        "これは日本語の文章です。",
        "यह एक हिंदी वाक्य है",
    ]
    texts_with_quotes = [
        " ".join([*generate_words(random.Random(13), 60, lang), text])
        for lang in SYLLABLES
        for text in unseen_script_texts
    ]
    docs = table(spark, list(enumerate(unseen_script_texts + texts_with_quotes)))
    assert_rows_equal(
        filter_by_language_score(docs, model).select("text"),
        [(text,) for text in texts_with_quotes],
    )
    assert docs.filter(~model.predict("text")["lang"].isin(*model.languages)).isEmpty()


def test_single_language_model_trained_on_invalid_utf8_rejects_other_scripts(spark):
    docs = table(spark, make_labelled_rows(14), DOC_SCHEMA).filter(
        "lang IN ('aa', 'cc')"
    )
    malformed_docs = docs.filter("lang = 'aa'").withColumn(
        "text", F.concat("text", F.unhex(F.lit("FFC3")).cast("string"))
    )
    assert_rows_equal(
        filter_by_language_score(docs, fit_language_model(malformed_docs)),
        docs.filter("lang = 'aa'"),
    )


def test_untrained_model_rejects_only_texts_without_letters(spark):
    model = fit_language_model(table(spark, [], DOC_SCHEMA))
    docs = table(spark, [(1, "ka lo"), (2, "12")])
    assert docs.select(model.predict("text")["lang"]).distinct().collect() == [("und",)]
    assert_rows_equal(filter_by_language_score(docs, model).select("doc_id"), [(1,)])
