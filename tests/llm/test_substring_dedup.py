"""Substring deduplication is exact regardless of the sketch's false positive rate."""

import random

import pytest

from shelfwise.llm.steps import select_keyed_texts
from shelfwise.llm.substring_dedup import (
    find_candidate_duplicates,
    remove_repeated_passages,
    normalize_whitespace,
)
from tests.comparing import assert_rows_equal
from tests.llm.corpora import (
    apply_random_edits,
    make_edge_case_rows,
    generate_words,
    table,
    split_words,
)


def reference_substring_dedup(rows, width):
    def iter_windows(words):
        return enumerate(
            " ".join(words[i : i + width]) for i in range(len(words) - width + 1)
        )

    min_doc_ids = {}
    for doc_id, text in sorted(
        (row for row in rows if row[0] is not None), key=lambda row: row[0]
    ):
        for _, window in iter_windows(split_words(text)):
            min_doc_ids.setdefault(window, doc_id)
    for doc_id, text in rows:
        words = split_words(text)
        starts = [
            i
            for i, window in iter_windows(words)
            if doc_id is not None and min_doc_ids[window] < doc_id
        ]
        removed = {start + offset for start in starts for offset in range(width)}
        yield doc_id, " ".join(
            word for i, word in enumerate(words) if i not in removed
        ), len(words), len(removed)


def make_overlapping_rows():
    rng = random.Random(1)
    passage = generate_words(rng, 200)
    texts = [
        generate_words(rng, rng.randrange(40))
        + passage[: rng.randint(45, 200)]
        + generate_words(rng, 9)
        for _ in range(30)
    ]
    texts += (
        [apply_random_edits(rng, passage, 3) for _ in range(20)]
        + [passage] * 30
        + [generate_words(rng, 150) for _ in range(20)]
    )
    texts += [
        ["la"] * 49,
        ["la"] * 50,
        ["la"] * 300,
        ["la", "lo"] * 80,
        ["lo", "la"] * 40,
        generate_words(rng, 60) * 2,
    ]
    rng.shuffle(texts)
    rows = [
        (doc_id - 5, rng.choice([" ", "\n", " \t"]).join(words))
        for doc_id, words in enumerate(texts)
    ]
    return rows + make_edge_case_rows()


@pytest.mark.parametrize(
    ("width", "sketch"),
    [(50, {}), (7, {"cells_per_stretch": 0.01}), (1, {"shard_stretches": 5000})],
)
def test_dedup_matches_reference(spark, without_broadcasts, width, sketch):
    rows = make_overlapping_rows()
    deduplicated = remove_repeated_passages(table(spark, rows), width, **sketch)
    assert_rows_equal(
        deduplicated.withColumn("text", normalize_whitespace("text")),
        reference_substring_dedup(rows, width),
    )


def test_dedup_preserves_whitespace_and_compares_original_windows(spark):
    rows = [
        (1, "a b c"),
        (2, " x\n\ny a\tb c  z\n"),
        (3, "x y z"),
        (4, "y a b"),
        (5, "A b c"),
        (6, None),
    ]
    expected = [
        (1, "a b c", 3, 0),
        (2, " x\n\ny z\n", 6, 3),
        (3, "x y z", 3, 0),
        (4, "", 3, 3),
        (5, "A b c", 3, 0),
    ]
    assert_rows_equal(
        remove_repeated_passages(table(spark, rows), width=3),
        [*expected, (6, None, 0, 0)],
    )


def test_sketch_has_low_false_positive_rate(spark):
    rng = random.Random(2)
    texts = select_keyed_texts(
        table(
            spark,
            [(doc_id, " ".join(generate_words(rng, 549))) for doc_id in range(200)],
        )
    )
    candidates = find_candidate_duplicates(
        texts, 50, cells_per_stretch=6.0, shard_stretches=1000
    ).collect()
    assert sum(candidate.n_windows for candidate in candidates) < 0.02 * 200 * 500


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(table(spark, [])).collect() == []
