"""Synthetic test corpora and reference implementations of the operators."""

from __future__ import annotations

import random
import re
from collections.abc import Sequence
from fractions import Fraction
from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm.steps import WORD_PATTERN
from shelfwise.sources.scratch import create_small_df

SYLLABLES = {
    "aa": ("ka", "lo", "mi", "tu", "re", "sa", "no", "pe", "vi", "da"),
    "bb": ("sch", "ü", "ung", "ber", "zt", "ö", "ich", "ge", "ß", "auf"),
    "cc": ("жи", "ло", "ва", "ст", "ия", "ко", "ны", "че", "му", "др"),
}

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "score",
    "label",
    "key",
    "row",
    "text_key",
    "row_key",
    "rank",
    "size",
    "spans",
    "position",
    "count",
    "draw",
)


def generate_words(rng: random.Random, n_words: int, lang: str = "aa") -> list[str]:
    """Generate random words in a synthetic language."""
    return [
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(n_words)
    ]


def apply_random_edits(
    rng: random.Random, words: Sequence[str], n_edits: int
) -> list[str]:
    """Return a copy of ``words`` with random substitutions, deletions and insertions."""
    words = list(words)
    for _ in range(n_edits):
        index, (n_deleted, n_inserted) = rng.randrange(len(words)), rng.choice(
            [(1, 1), (1, 0), (0, 1)]
        )
        words[index : index + n_deleted] = generate_words(rng, n_inserted, "bb")
    return words


def make_edge_case_rows(first_id: int = 10**12) -> list[tuple[int | None, str | None]]:
    """Build rows with null, empty, blank and very long texts, a duplicate row, an ID with two texts, and null IDs."""
    rng = random.Random(99)
    texts = [
        None,
        "",
        " \t\r\n\x0b\x0c",
        "é",
        "x" * 100_000,
        " ".join(generate_words(rng, 120_000)),
    ]
    duplicate_text = " ".join(generate_words(rng, 70))
    other_text = " ".join(generate_words(rng, 70))
    duplicate_id_rows = [
        (first_id - 1, text) for text in (duplicate_text, duplicate_text, other_text)
    ]
    return [
        *enumerate(texts, first_id),
        *duplicate_id_rows,
        (None, duplicate_text),
        (None, None),
    ]


def table(
    spark: SparkSession,
    rows: Sequence[Sequence],
    schema: str = "doc_id long, text string",
) -> DataFrame:
    """Create a three-partition DataFrame with extra columns that collide with the operators' internal names."""
    df = create_small_df(spark, rows, schema).repartition(3)
    return df.withColumns(
        {
            name: F.lit("extra")
            for name in CONFLICTING_COLUMN_NAMES
            if name not in df.columns
        }
    )


def split_words(text: str | None) -> list[str]:
    return re.findall(WORD_PATTERN, text or "")


def reference_components(
    rows: Sequence[tuple], width: int, threshold: float
) -> list[tuple]:
    """Compute ``(doc_id, n_shingles, component_id, n_links)`` by brute-force pairwise Jaccard comparison."""
    shingle_sets = []
    for _, text in rows:
        words = split_words((text or "").encode().lower().decode())
        shingle_sets.append(
            {
                tuple(words[i : i + width])
                for i in range(max(len(words) - width + 1, 1))
                if words
            }
        )
    components = [{index} for index in range(len(rows))]
    n_links = [0] * len(rows)
    valid_indices = [
        index
        for index, (doc_id, _) in enumerate(rows)
        if doc_id is not None and shingle_sets[index]
    ]
    for a, b in combinations(valid_indices, 2):
        overlap = len(shingle_sets[a] & shingle_sets[b])
        if overlap and Fraction(
            overlap, len(shingle_sets[a]) + len(shingle_sets[b]) - overlap
        ) >= Fraction(str(threshold)):
            n_links[a], n_links[b] = n_links[a] + 1, n_links[b] + 1
            if components[a] is not components[b]:
                for member in (merged := components[a] | components[b]):
                    components[member] = merged
    return [
        (doc_id, len(shingles), min(rows[member][0] for member in component), degree)
        for (doc_id, _), shingles, component, degree in zip(
            rows, shingle_sets, components, n_links
        )
    ]
