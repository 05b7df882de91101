"""Toxicity scoring with character n-grams scaled by naive Bayes log-count ratios (Wang and Manning, 2012)."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.linear_model import LinearModel, fit_linear_model, clean_labels
from shelfwise.llm.steps import materialize_for_join, run_with_cleanup, stored_steps
from shelfwise.llm.tasks import linear
from shelfwise.sources.scratch import materialize_with_metrics, temporary_steps

_PRIOR = 30.0
_MIN_DEVIATIONS = 4.0


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    orders: Sequence[int] = (4, 5, 6),
    max_examples: int = 20_000,
    max_bytes: int = 64 * 2**20,
    epochs: int = 5,
    rate: float = 0.3,
    l1: float = 4.0,
    l2: float = 10.0,
) -> LinearModel:
    """Train a toxicity classifier on ``docs (doc_id, text)`` and ``labels (doc_id, label)``.

    Features are log-scaled character n-gram counts, each multiplied by its log-count ratio over
    all labelled texts. The linear weights are fitted on a sample of whole texts bounded by
    ``max_examples`` and ``max_bytes``. Use the model's ``score`` column for predictions.

    Rows with a null id or label are ignored. Examples are deduplicated by text and label for both the
    ratios and the sample. Null and empty texts have no features. If all n-gram weights are zero, every
    text scores the smoothed fraction of toxic examples, which is 0.5 if there are no examples.
    """
    spark = docs.sparkSession
    with temporary_steps(spark):
        examples = run_with_cleanup(spark, lambda: _deduplicate_examples(docs, labels))
        # Fit outside this block: the sample is streamed from a shuffle that ``stored_steps`` would release too early.
        with stored_steps(spark):
            ratios = _compute_ratios(examples, orders)
        featurize = partial(
            linear.character_features, orders=tuple(orders), scales=ratios
        )
        model = fit_linear_model(
            examples,
            examples,
            featurize,
            max_examples,
            max_bytes,
            epochs=epochs,
            rate=rate,
            l1=l1,
            l2=l2,
        )
        return (
            model
            if len(model.weights.columns)
            else replace(model, intercept=_log_odds(examples))
        )


def log_count_ratios(
    docs: DataFrame,
    labels: DataFrame,
    orders: Sequence[int],
    prior: float = _PRIOR,
    min_deviations: float = _MIN_DEVIATIONS,
) -> linear.SparseVector:
    """Return the log ratio of each significant n-gram's rate under label 1 to its rate under label 0.

    Each distinct text counts once per label. Rates are smoothed with a label-neutral pseudocount, ``prior``.
    An n-gram is significant if its counts are at least ``min_deviations`` standard deviations from those
    expected by chance. The result is empty if either label is absent, and feature hashing limits it to
    ``linear.N_FEATURES`` entries.
    """
    with stored_steps(docs.sparkSession):
        return _compute_ratios(
            _deduplicate_examples(docs, labels), orders, prior, min_deviations
        )


def _deduplicate_examples(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Deduplicate by ``(label, text)``, keeping the minimum ``doc_id``. Duplicates add no evidence for a label."""
    texts = docs.select("doc_id", F.make_valid_utf8("text").alias("text"))
    labelled = texts.join(materialize_for_join(clean_labels(labels)), "doc_id")
    return labelled.groupBy("label", "text").agg(
        F.min(F.col("doc_id").cast("bigint")).alias("doc_id")
    )


def _log_odds(examples: DataFrame) -> float:
    """Return the labels' smoothed log odds. With very few examples, regularisation keeps a fitted intercept at 0."""
    counts = dict(examples.groupBy("label").count().collect())
    return math.log((counts.get(1, 0) + 1) / (counts.get(0, 0) + 1))


def _compute_ratios(
    examples: DataFrame,
    orders: Sequence[int],
    prior: float = _PRIOR,
    min_deviations: float = _MIN_DEVIATIONS,
) -> linear.SparseVector:
    featurize = partial(linear.character_features, orders=tuple(orders))
    partial_counts = examples.select("label", "text").mapInArrow(
        partial(linear.class_counts, featurize=featurize),
        "feature long, negatives int, positives int",
    )
    counts = partial_counts.groupBy("feature").agg(
        *(F.sum(name).alias(name) for name in ("negatives", "positives"))
    )
    negatives = F.col("negatives")
    positives = F.col("positives")
    counts, positive_rate = materialize_with_metrics(
        counts, F.try_divide(F.sum(positives), F.sum(positives + negatives))
    )
    positive_rate = positive_rate or 0.0
    expected = positive_rate * (positives + negatives)
    z_score = F.try_divide(
        F.abs(positives - expected), F.sqrt(expected * (1 - positive_rate))
    )
    ratio = (F.try_divide(positives, F.lit(positive_rate)) + prior) / (
        F.try_divide(negatives, F.lit(1 - positive_rate)) + prior
    )
    significant = counts.filter(z_score >= min_deviations).withColumn(
        "ratio", F.log(ratio).cast("float")
    )
    table = (
        significant.select(F.col("feature").cast("int"), "ratio")
        .toArrow()
        .sort_by("feature")
    )
    return linear.SparseVector(table["feature"].to_numpy(), table["ratio"].to_numpy())
