"""Tests that benchmark contamination is detected at the target recall with no false positives."""

import random
import re

from shelfwise.llm.decontamination import (
    find_benchmark_passages,
    drop_contaminated,
    flag_contaminated,
)
from tests.comparing import assert_rows_equal
from tests.llm.corpora import (
    apply_random_edits,
    make_edge_case_rows,
    generate_words,
    table,
)

ITEM_SCHEMA = "item_id long, text string"


def edit_distance(item, words, match_substring):
    """Return the word-level edit distance from ``item`` to ``words``, or to the closest span if ``match_substring``."""
    row = [0 if match_substring else index for index in range(len(words) + 1)]
    for item_word in item:
        prev_row, row = row, [row[0] + 1]
        for index, word in enumerate(words):
            row.append(
                min(
                    prev_row[index] + (word != item_word),
                    prev_row[index + 1] + 1,
                    row[-1] + 1,
                )
            )
    return min(row) if match_substring else row[-1]


def test_distances_are_exact_and_recall_meets_target(spark):
    rng = random.Random(6)
    items = [generate_words(rng, rng.randint(10, 70)) for _ in range(30)]
    texts = []
    for doc_id in range(600):
        item = items[doc_id % 30]
        n_edits = [0, len(item) // 5, len(item) // 5, len(item) // 2][doc_id // 30 % 4]
        prefix = generate_words(rng, rng.randrange(30))
        passage = apply_random_edits(rng, item, n_edits)
        texts.append(prefix + passage + generate_words(rng, rng.randrange(30)))
    docs = table(spark, list(enumerate(map(" ".join, texts))))
    benchmark = table(spark, list(enumerate(map(" ".join, items))), ITEM_SCHEMA)
    matches = find_benchmark_passages(docs, benchmark, bytes_per_pass=3000).collect()

    distances = {
        doc_id: edit_distance(items[doc_id % 30], words, True)
        for doc_id, words in enumerate(texts)
    }
    expected = {
        doc_id: distance
        for doc_id, distance in distances.items()
        if distance <= len(items[doc_id % 30]) // 5
    }
    for row in matches:
        passage = " ".join(texts[row.doc_id])[row.start : row.end].split()
        assert (
            row.distance
            == expected[row.doc_id]
            == edit_distance(items[row.item_id], passage, False)
        )
    missed_distances = [
        expected[doc_id] for doc_id in expected.keys() - {row.doc_id for row in matches}
    ]
    assert 0 not in missed_distances and len(missed_distances) <= 0.05 * sum(
        map(bool, expected.values())
    )


def test_ignores_case_and_punctuation_and_handles_edge_cases(spark, without_broadcasts):
    item = "What is the capital of Österreich? Answer with one word, and don't explain."
    reformatted = "😀 … WHAT IS THE CAPITAL\nOF ÖSTERREICH — answer with one word (and don’t explain) 😀"
    contaminated = [
        (1, reformatted),
        (2, item),
        (2, item),
        (None, item),
        (3, "so " * 200_000 + item * 2),
    ]
    clean = [(2, "What is the capital of France?"), *make_edge_case_rows()]
    docs = table(spark, contaminated + clean)
    benchmark = table(
        spark, [(7, item), (7, item), (8, None), (9, ""), (10, "?!")], ITEM_SCHEMA
    )
    passages = find_benchmark_passages(docs, benchmark)
    (span,) = passages.filter("doc_id = 1").select("start", "end").collect()
    assert tuple(span) == re.search("WHAT.*explain", reformatted, re.DOTALL).span()
    flags = [(doc_id, True, 1, 7, 0) for doc_id, _ in contaminated] + [
        (doc_id, False, 0, None, None) for doc_id, _ in clean
    ]
    assert_rows_equal(flag_contaminated(docs, passages), flags)
    assert_rows_equal(drop_contaminated(docs, passages), table(spark, clean))


def test_short_items_require_exact_match_and_ties_break_by_lowest_id(spark):
    docs = table(
        spark,
        [(1, "a zebra"), (2, "one two three"), (3, "one too three"), (4, "zebras")],
    )
    benchmark = table(
        spark, [(2, "Zebra"), (1, "zebra!"), (None, "one two three")], ITEM_SCHEMA
    )
    flags = flag_contaminated(docs, find_benchmark_passages(docs, benchmark)).filter(
        "contaminated"
    )
    assert_rows_equal(flags, [(1, True, 2, 1, 0), (2, True, 1, None, 0)])


def test_long_item_matches_with_edits_but_not_with_half_overlap(spark):
    rng = random.Random(16)
    item = generate_words(rng, 3000)
    texts = [
        generate_words(rng, 5000) + apply_random_edits(rng, item, 550),
        item[500:],
        item[:1500] + generate_words(rng, 1500),
    ]
    docs = table(spark, list(enumerate(map(" ".join, texts))))
    benchmark = [(1, " ".join(item))]
    assert_rows_equal(
        find_benchmark_passages(docs, table(spark, benchmark, ITEM_SCHEMA)).select(
            "doc_id"
        ),
        [(0,), (1,)],
    )


def test_empty_inputs_return_no_passages(spark):
    assert find_benchmark_passages(
        table(spark, [(1, "a b")]), table(spark, [], ITEM_SCHEMA)
    ).isEmpty()
    assert find_benchmark_passages(
        table(spark, []), table(spark, [(1, "a b")], ITEM_SCHEMA)
    ).isEmpty()
