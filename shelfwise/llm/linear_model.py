"""Linear text classifiers: training on a size-limited sample and distributed scoring."""

from __future__ import annotations

from bisect import bisect_right
from dataclasses import dataclass
from functools import partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.draws import hash_uniform
from shelfwise.llm.steps import ROW_KEY, select_keyed_texts, stored_steps
from shelfwise.llm.tasks import linear
from shelfwise.sources.scratch import materialize_with_metrics, create_small_df


@dataclass(frozen=True)
class LinearModel:
    """A logistic regression model: a sparse text featurizer, the non-zero weights and the intercept."""

    featurize: linear.Featurizer
    weights: linear.SparseVector
    intercept: float

    def score(self, text: Column | str) -> Column:
        """Return the probability of label 1. Null and empty texts are scored using only the intercept."""
        featurize = self.featurize
        weights = self.weights
        intercept = self.intercept

        @F.arrow_udf("double")
        def probability(texts: pa.Array) -> pa.Array:
            return linear.predict_probabilities(texts, featurize, weights, intercept)

        return probability(F.make_valid_utf8(text))


def clean_labels(labels: DataFrame) -> DataFrame:
    """Return one ``(doc_id, label)`` row per id labelled 0 or 1. Conflicting labels resolve to 1."""
    non_null_labels = labels.select(
        F.col("doc_id").cast("bigint"), F.col("label").cast("int")
    ).dropna()
    return (
        non_null_labels.filter(F.col("label").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max("label").alias("label"))
    )


def fit_linear_model(
    docs: DataFrame,
    labels: DataFrame,
    featurize: linear.Featurizer,
    max_examples: int,
    max_bytes: int,
    **fit_params,
) -> LinearModel:
    """Fit a model on a random sample of labelled documents, capped at ``max_examples`` and ``max_bytes`` of text.

    Texts are featurized on the executors, and only the vectors are collected. Sampling and training
    order are derived from the ids, so the model does not depend on partitioning. Duplicate rows count
    as one example. ``fit_params`` is passed to ``fit_ftrl``.
    """
    texts = select_keyed_texts(docs).withColumn("text", F.make_valid_utf8("text"))
    sample_key = hash_uniform("examples", *ROW_KEY)
    sizes = texts.select(
        *ROW_KEY, F.coalesce(F.octet_length("text"), F.lit(0)).alias("size")
    )
    labelled = (
        sizes.filter(F.col("size") <= max_bytes)
        .distinct()
        .join(clean_labels(labels), "doc_id")
    )
    with stored_steps(docs.sparkSession):
        labelled, n_labelled = materialize_with_metrics(labelled, F.count("*"))
        # Pre-filter so that each task does not emit its own top ``max_examples`` rows.
        sampled_rows = (
            labelled.filter(sample_key * n_labelled < 1.2 * max_examples + 200)
            .orderBy(sample_key, *ROW_KEY)
            .take(max_examples)
        )
    sampled_rows = sampled_rows[
        : bisect_right(list(accumulate(row.size for row in sampled_rows)), max_bytes)
    ]
    sample = create_small_df(
        docs.sparkSession,
        [
            (row.doc_id, row.text_key, row.label, index)
            for index, row in enumerate(sampled_rows)
        ],
        "doc_id long, text_key long, label int, turn int",
    )
    sampled_texts = texts.join(F.broadcast(sample), ROW_KEY).select(
        "turn", "label", "text"
    )
    vectors = sampled_texts.mapInArrow(
        partial(linear.feature_rows, featurize=featurize),
        "turn int, label int, columns binary, values binary",
    )
    examples = [
        (
            np.frombuffer(row["columns"], np.int32),
            np.frombuffer(row["values"], np.float32),
            row.label,
        )
        for row in sorted(vectors.dropDuplicates(["turn"]).toLocalIterator())
    ]
    return LinearModel(featurize, *linear.fit_ftrl(examples, **fit_params))
