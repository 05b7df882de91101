"""Tests for the quality and toxicity classifiers, using synthetic low-quality and toxic text."""

import math
import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from shelfwise.llm.quality import fit_quality_model
from shelfwise.llm.tasks import linear
from shelfwise.llm.toxicity import fit_toxicity_model, log_count_ratios
from tests.llm.corpora import SYLLABLES, make_edge_case_rows, generate_words, table

LABEL_SCHEMA = "doc_id long, label int"


def as_junk(draws, words):
    all_caps = [f"{word.upper()}!!" for word in words]
    nav_menu = [f"{word} |" for word in words]
    return draws.choice([words[:1] * len(words), all_caps, nav_menu])


def with_insult(draws, words):
    return [
        *words,
        draws.choice(["Grumblewort", "snarkfiend"])
        + draws.choice(["", "s", "ish", "!"]),
    ]


def make_rows_with_signal(add_signal):
    rng = random.Random(9)
    texts = (generate_words(rng, rng.randint(10, 120)) for _ in range(900))
    return [
        (doc_id, " ".join(add_signal(rng, words) if doc_id % 4 == 0 else words))
        for doc_id, words in enumerate(texts)
    ]


LABELS = [(doc_id, int(doc_id % 4 == 0)) for doc_id in range(600)]


@pytest.mark.parametrize(
    ("fit", "mark"), [(fit_quality_model, as_junk), (fit_toxicity_model, with_insult)]
)
def test_classifies_held_out_rows_and_scores_edge_cases(spark, fit, mark):
    rows = make_rows_with_signal(mark) + make_edge_case_rows()
    edge_case_labels = [
        (None, 1),
        (700, None),
        (701, 7),
        (0, 0),
        (5000, 1),
        *((doc_id, 0) for doc_id, _ in make_edge_case_rows()),
    ]
    docs = table(spark, rows)
    labels = table(spark, LABELS + edge_case_labels, LABEL_SCHEMA)
    model = fit(docs, labels)
    scored = docs.select("doc_id", "text", model.score("text")).collect()
    assert len(scored) == len(rows) and all(0 <= score <= 1 for *_, score in scored)
    assert (
        sum(
            (score >= 0.5) == (doc_id % 4 == 0)
            for doc_id, _, score in scored
            if doc_id in range(600, 900)
        )
        >= 294
    )
    assert [score for _, text, score in scored if not text] == [
        pytest.approx(1 / (1 + math.exp(-model.intercept)))
    ] * 3
    assert np.array_equal(
        fit(table(spark, rows[::-1]).repartition(5), labels).weights, model.weights
    )


@pytest.mark.parametrize("fit", [fit_quality_model, fit_toxicity_model])
def test_score_is_defined_for_missing_labels_and_invalid_utf8(spark, fit):
    docs = table(spark, [(doc_id, "ka lo") for doc_id in range(40)])
    negative_labels = [(doc_id, 0) for doc_id in range(40)]
    docs = docs.withColumn(
        "text", F.concat("text", F.unhex(F.lit("FFC3")).cast("string"))
    )
    untrained_model = fit(table(spark, []), table(spark, [], LABEL_SCHEMA))
    assert docs.select(untrained_model.score("text")).distinct().collect() == [(0.5,)]
    assert docs.filter(
        fit(docs, table(spark, negative_labels, LABEL_SCHEMA)).score("text") >= 0.5
    ).isEmpty()


@pytest.mark.parametrize("bound", [{"max_examples": 3}, {"max_bytes": 15}])
def test_training_sample_respects_size_limits(spark, bound):
    docs = table(spark, [(doc_id, f"w{doc_id:03}w") for doc_id in range(600)])
    model = fit_quality_model(docs, table(spark, LABELS, LABEL_SCHEMA), l1=0.0, **bound)
    n_words, n_shapes = 3, 1
    assert len(model.weights.columns) == n_words + n_shapes


def test_log_count_ratios_use_document_frequency(spark):
    docs = table(
        spark,
        [
            (doc_id, ("aaaa" if label else "b") + " " * doc_id)
            for doc_id, label in LABELS
        ],
    )
    ratios = log_count_ratios(
        docs, table(spark, LABELS, LABEL_SCHEMA), orders=[1], prior=30
    )
    values = linear.character_features(pa.array(["A", "b", "c"]), [1], ratios).values
    assert values.tolist() == pytest.approx([math.log(630 / 30), math.log(30 / 630)])


def test_log_count_ratios_cover_all_discriminative_ngrams(spark):
    passage = " ".join(
        word
        for lang in SYLLABLES
        for word in generate_words(random.Random(3), 4000, lang)
    )
    docs = table(
        spark,
        [
            (doc_id, f"{passage if label else 'ka'} {doc_id}")
            for doc_id, label in LABELS[:40]
        ],
    )
    ratios = log_count_ratios(
        docs, table(spark, LABELS, LABEL_SCHEMA), (4, 5, 6), min_deviations=0.0
    )
    ngrams = linear.character_features(pa.array([passage]), (4, 5, 6)).columns
    assert len(ngrams) > 20_000 and np.isin(ngrams, ratios.columns).all()


def test_duplicates_of_long_toxic_text_do_not_change_model(spark):
    rng = random.Random(4)
    toxic_text = " ".join(
        with_insult(
            rng,
            [word for lang in SYLLABLES for word in generate_words(rng, 4000, lang)],
        )
    )
    rows = make_rows_with_signal(with_insult)

    def fit_with_duplicates(n_copies):
        ids = range(1000, 1000 + n_copies)
        docs = table(
            spark,
            rows
            + [(doc_id, toxic_text) for doc_id in ids]
            + [(1000, toxic_text)] * (n_copies // 10),
        )
        return fit_toxicity_model(
            docs, table(spark, LABELS + [(doc_id, 1) for doc_id in ids], LABEL_SCHEMA)
        )

    model = fit_with_duplicates(len(LABELS) // 2)
    flagged_ids = {
        row.doc_id
        for row in table(spark, rows[600:]).filter(model.score("text") >= 0.5).collect()
    }
    toxic_ids = set(range(600, 900, 4))
    assert (
        len(flagged_ids & toxic_ids) >= 0.95 * len(toxic_ids)
        and len(flagged_ids - toxic_ids) <= 2
    )
    assert np.array_equal(model.weights, fit_with_duplicates(1).weights)


def test_flags_repeated_insults_but_not_single_mention_at_any_text_length(spark):
    rng = random.Random(5)

    def make_text(n_words, n_insults):
        return " ".join(
            generate_words(rng, n_words)
            + [f"snarkfiend {word}" for word in generate_words(rng, n_insults)]
        )

    docs = table(
        spark,
        [
            (doc_id, make_text(60, 6 if label else doc_id % 3 // 2))
            for doc_id, label in LABELS
        ],
    )
    model = fit_toxicity_model(docs, table(spark, LABELS, LABEL_SCHEMA))
    held_out = table(
        spark,
        [
            (count, make_text(n_words, count))
            for count in (0, 1, 6)
            for n_words in (5, 60, 50_000)
        ],
    )
    assert set(held_out.select("doc_id", model.score("text") >= 0.5).collect()) == {
        (0, False),
        (1, False),
        (6, True),
    }


def test_first_ftrl_update_matches_published_formula():
    example = np.array([3, 5]), np.array([2.0, 0.1]), 1
    weights, intercept = linear.fit_ftrl([example], epochs=1, rate=0.5, l1=0.1, l2=1.0)
    assert weights.columns.tolist() == [3]
    assert [*weights.values, intercept] == pytest.approx(
        [(1 - 0.1) / (1 / 0.5 + 1), (0.5 - 0.1) / (0.5 / 0.5 + 1)]
    )
