"""Language identification with a byte-level bidirectional GRU.

A closed-set classifier is overconfident on scripts it has never seen. The model therefore has
an extra "unknown" class, trained on random words generated from other scripts.
"""

from __future__ import annotations

import random
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.draws import SEED
from shelfwise.llm.tasks import gru

UNDETERMINED = "und"

# Scripts are identified by code point block, from the end of ASCII up to the surrogates.
_BLOCK_SIZE = 128
_UNICODE_BLOCKS = range(1, 0xD800 // _BLOCK_SIZE)
# Blocks below this fraction of a language's characters are treated as noise, such as occasional quotations.
_MIN_SCRIPT_SHARE = 0.001


@dataclass(frozen=True)
class LanguageModel:
    """Ordered language labels and their classifier. ``network`` is None if there are no languages."""

    languages: tuple[str, ...]
    network: gru.Network | None

    def predict(self, text: Column | str) -> Column:
        """Return ``struct<lang, score>``: the language with the highest mean per-byte probability, and that mean.

        Ties resolve to the first language. Text in a script unseen in training scores near 0.
        Text that is null or has no letters gets ``und`` with score 0, as does every text if
        the model has no languages.
        """
        undetermined = F.struct(
            F.lit(UNDETERMINED).alias("lang"), F.lit(0.0).alias("score")
        )
        network, languages = self.network, self.languages
        if network is None:
            return undetermined

        @F.arrow_udf("lang string, score double")
        def predict_language(texts: pa.Array) -> pa.Array:
            labels, scores = gru.predict_labels(network, texts, len(languages))
            return pa.StructArray.from_arrays(
                [pa.array(languages).take(labels), scores], ["lang", "score"]
            )

        return F.when(has_letter(text), predict_language(text)).otherwise(undetermined)


def has_letter(text: Column | str) -> Column:
    """Check whether the text contains a Unicode letter; false for null."""
    return F.coalesce(F.rlike(text, F.lit(r"\p{L}")), F.lit(False))


def fit_language_model(
    docs: DataFrame,
    units: int = 8,
    steps_per_language: int = 60,
    examples_per_language: int = 1000,
    max_examples: int = 50_000,
    excerpt_length: int = 512,
    seed: int = SEED,
) -> LanguageModel:
    """Train on ``docs (text, lang)`` with ``units`` hidden units per direction; use over eight for many languages.

    Samples up to ``examples_per_language`` texts per language and ``max_examples`` in total, taking
    ``excerpt_length`` characters from a random offset in each. Sampling is based on a hash of the
    text, so the model does not depend on partitioning. Rows with a null language or no letters
    are ignored, and duplicates count once.
    """
    text_hash = F.xxhash64(F.lit(seed), "text")
    start = 1 + F.pmod(
        text_hash, F.greatest(F.length("text") - excerpt_length + 1, F.lit(1))
    ).cast("int")
    labelled = docs.select("text", "lang").filter(
        F.col("lang").isNotNull() & has_letter("text")
    )
    # Sample one text per (language, hash bucket), spreading even the most frequent language across many tasks.
    buckets = labelled.groupBy(
        "lang", F.pmod(text_hash, F.lit(examples_per_language)).alias("slot")
    )
    sampled_keys = (
        buckets.agg(F.min(text_hash).alias("draw"))
        .orderBy("slot", "draw", "lang")
        .limit(max_examples)
    )
    excerpts = labelled.withColumn("draw", text_hash).join(
        F.broadcast(sampled_keys), ["lang", "draw"], "left_semi"
    )
    excerpts = excerpts.select(
        "lang",
        F.make_valid_utf8(F.substring("text", start, excerpt_length)).alias("text"),
    )
    sample = (
        excerpts.distinct()
        .toArrow()
        .sort_by([("lang", "ascending"), ("text", "ascending")])
    )
    if not len(sample):
        return LanguageModel((), None)
    languages, labels = np.unique(sample["lang"].to_numpy(), return_inverse=True)
    texts = sample["text"].to_pylist()
    n_languages = len(languages)
    negatives = _generate_unseen_script_texts(texts, n_languages, seed)
    labels = np.append(labels, np.full(len(negatives), n_languages))
    network = gru.train(
        pa.array(texts + negatives),
        labels,
        units,
        steps_per_language * (n_languages + 1),
        seed,
    )
    return LanguageModel(tuple(languages), network)


def filter_by_language_score(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.4
) -> DataFrame:
    """Filter ``docs`` to rows whose text contains a letter and has a language score of at least ``min_score``.

    If the model has no languages, scoring is skipped and only texts without letters are dropped.
    """
    if not model.languages:
        return docs.filter(has_letter("text"))
    return docs.filter(
        has_letter("text") & (model.predict("text")["score"] >= min_score)
    )


def _generate_unseen_script_texts(
    texts: list[str], n_languages: int, seed: int
) -> list[str]:
    """Generate random-word texts in scripts that ``texts`` do not use, matching the average count per language."""
    code_points = np.frombuffer("".join(texts).encode("utf-32-le"), "<u4")
    block_shares = (
        np.bincount(code_points // _BLOCK_SIZE, minlength=_UNICODE_BLOCKS.stop)
        * n_languages
        / len(code_points)
    )
    alphabets = {
        block: letters
        for block in _UNICODE_BLOCKS
        if block_shares[block] < _MIN_SCRIPT_SHARE
        and (letters := _letters_in_block(block))
    }
    # Favour low blocks: each contains a whole alphabet, while later scripts span hundreds of blocks each.
    weights = [1 / block for block in alphabets]
    rng = random.Random(seed)

    def generate_text() -> str:
        scripts = rng.choices(list(alphabets.values()), weights, k=32)
        return " ".join(
            "".join(rng.choices(letters, k=rng.randint(1, 9))) for letters in scripts
        )

    return (
        [generate_text() for _ in range(len(texts) // n_languages)] if alphabets else []
    )


def _letters_in_block(block: int) -> list[str]:
    return list(
        filter(
            str.isalpha, map(chr, range(block * _BLOCK_SIZE, (block + 1) * _BLOCK_SIZE))
        )
    )
