"""Text quality classification using logistic regression over hashed word n-grams."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame

from shelfwise.llm.linear_model import LinearModel, fit_linear_model
from shelfwise.llm.tasks.linear import word_features


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    orders: Sequence[int] = (1, 2),
    max_examples: int = 10_000,
    max_bytes: int = 16 * 2**20,
    epochs: int = 3,
    rate: float = 1.0,
    l1: float = 0.01,
    l2: float = 0.05,
) -> LinearModel:
    """Fit a classifier on ``docs (doc_id, text)`` and ``labels (doc_id, label)`` using the FTRL optimizer.

    Features are word and word-shape n-grams of the given ``orders``. Training uses a sample of
    untruncated texts, capped by ``max_examples`` and ``max_bytes``. Scoring with the model's
    ``score`` method takes one sparse dot product per full text and requires no shuffle.

    Null ids and labels are ignored, and duplicate rows count once. Null and empty texts have no
    features. With no training examples, every text scores 0.5.
    """
    featurize = partial(word_features, orders=tuple(orders))
    return fit_linear_model(
        docs,
        labels,
        featurize,
        max_examples,
        max_bytes,
        epochs=epochs,
        rate=rate,
        l1=l1,
        l2=l2,
    )
