"""Tests that the metric join produces the same links and link counts as brute-force pairwise comparison."""

import random
from fractions import Fraction

import numpy as np
import pytest

from shelfwise.llm.components import connected_components
from shelfwise.llm.jaccard_join import drop_near_duplicates, cluster_near_duplicates
from shelfwise.llm.metric_join import join_regions
from shelfwise.llm.tasks import regions
from shelfwise.sources.scratch import create_small_df
from tests.comparing import assert_rows_equal
from tests.llm.corpora import (
    apply_random_edits,
    make_edge_case_rows,
    reference_components,
    generate_words,
    table,
)


def make_near_duplicate_rows():
    """Build exact duplicates, tight and loose clusters, a chain of edits, texts with a shared footer and short texts."""
    rng = random.Random(3)
    tight_base = generate_words(rng, 400)
    loose_base = generate_words(rng, 120)
    footer = generate_words(rng, 40)
    chain = [generate_words(rng, 150)]
    for _ in range(40):
        chain.append(apply_random_edits(rng, chain[-1], 2))
    texts = (
        [apply_random_edits(rng, tight_base, 1) for _ in range(50)]
        + [loose_base] * 30
        + chain
    )
    texts += [apply_random_edits(rng, loose_base, rng.randint(1, 4)) for _ in range(70)]
    texts += [generate_words(rng, rng.randrange(30)) + footer for _ in range(40)] + [
        generate_words(rng, 50) for _ in range(20)
    ]
    texts += [
        ["A"],
        ["a"],
        ["a", "b"],
        ["a", "B"],
        ["É"],
        ["a"] * 5,
        ["a"] * 9,
        ["a", "a"],
    ]
    rng.shuffle(texts)
    return [
        (doc_id - 7, " ".join(words)) for doc_id, words in enumerate(texts)
    ] + make_edge_case_rows()


def test_clusters_match_reference_implementation(spark):
    rows = make_near_duplicate_rows()
    assert_rows_equal(
        cluster_near_duplicates(table(spark, rows)), reference_components(rows, 5, 0.8)
    )


def test_clusters_match_reference_when_regions_exceed_task_capacity(
    spark, without_broadcasts
):
    rows = make_near_duplicate_rows()
    assert_rows_equal(
        cluster_near_duplicates(table(spark, rows), 3, 0.9, capacity=16_000),
        reference_components(rows, 3, 0.9),
    )


def test_similarity_threshold_is_inclusive(spark):
    texts = [
        range(10),
        range(9),
        range(100, 1100),
        range(200, 1100),
        range(2000, 3000),
        range(2101, 3000),
    ]
    rows = [(doc_id, " ".join(map(str, words))) for doc_id, words in enumerate(texts)]
    clusters = cluster_near_duplicates(
        table(spark, rows), width=1, threshold=0.9
    ).select("doc_id", "component_id")
    assert_rows_equal(clusters, enumerate([0, 0, 2, 2, 4, 5]))


def make_single_region_df(spark, sets):
    rows = [
        (0, set_id, 1, [], len(shingles), np.uint64(shingles).tobytes())
        for set_id, shingles in enumerate(sets)
    ]
    schema = "region long, set_id long, copies long, marks array<long>, n_shingles long, shingles binary"
    return create_small_df(spark, rows, schema)


def test_links_across_voronoi_boundaries_are_counted_once(spark):
    windows = [list(range(start, start + 100)) for start in range(150)]
    *_, cells = regions.voronoi_partition(
        [np.uint64(shingles) for shingles in windows], np.uint64(windows[::40]), 0.05
    )
    assert 150 < cells.sum() < 200
    links = join_regions(
        make_single_region_df(spark, windows), Fraction(19, 20), capacity=30_000
    )
    expected = [
        (set_id, min(set_id, 2) + min(149 - set_id, 2)) for set_id in range(150)
    ]
    assert_rows_equal(links.groupBy("set_id").sum("n_links"), expected)


def test_empty_voronoi_cell_does_not_affect_links(spark):
    def make_variant(variant_id, replaced):
        return sorted(
            shingle + 1000 * variant_id * (shingle in replaced)
            for shingle in range(100)
        )

    original = list(range(100))
    unrelated = list(range(500, 600))
    pivots = [
        make_variant(1, range(15)),
        original,
        original,
        make_variant(2, range(15, 27)),
        make_variant(3, range(27, 39)),
    ]
    sets = [
        shingles for pivot in pivots + [unrelated] * 4 for shingles in (pivot, original)
    ]
    *_, cells = regions.voronoi_partition(np.uint64(sets), np.uint64(sets[::2]), 0.2)
    assert not cells.any(axis=0).all()

    links = join_regions(
        make_single_region_df(spark, sets), Fraction(4, 5), capacity=30_000
    )
    counts = [
        sum(5 * len({*left} & {*right}) >= 4 * len({*left, *right}) for right in sets)
        - 1
        for left in sets
    ]
    assert_rows_equal(
        links.select("set_id", "n_links"),
        [(set_id, count) for set_id, count in enumerate(counts) if count],
    )


def test_dense_cluster_is_linked_without_pairwise_comparison(spark):
    cluster = [
        [*range(200), *range(1000 + 10 * set_id, 1010 + 10 * set_id)]
        for set_id in range(600)
    ]
    links = join_regions(
        make_single_region_df(spark, cluster), Fraction(9, 10), capacity=20_000
    )
    assert_rows_equal(links, [(set_id, 0, 599) for set_id in range(600)])


def test_deduplication_keeps_one_unmodified_row_per_cluster(spark):
    words = generate_words(random.Random(4), 100)
    text = " ".join(words)
    near_duplicate = " ".join(words[1:]).upper()
    other_text = " ".join(reversed(words))
    expected = [(1, text), (2, other_text), (4, ""), (4, ""), (5, None), (None, text)]
    docs = table(
        spark, [*expected, (1, text), (2, near_duplicate), (3, text), (3, text)]
    )
    assert_rows_equal(drop_near_duplicates(docs), table(spark, expected))


def test_tie_break_for_same_id_and_text_is_independent_of_row_order(spark):
    rows = [(1, "ka lo", {"crawl": crawl}) for crawl in range(12)]
    schema = "doc_id long, text string, `meta.data` map<string, int>"
    first, second = (
        drop_near_duplicates(create_small_df(spark, ordered_rows, schema)).collect()
        for ordered_rows in (rows, rows[::-1])
    )
    assert first == second and len(first) == 1 and tuple(first[0]) in rows


def test_long_shuffled_path_forms_one_component(spark):
    nodes = random.Random(5).sample(range(300), 300)
    edges = create_small_df(
        spark,
        [*zip(nodes, nodes[1:]), (500, 500), (601, 600), (600, 601)],
        "a long, b long",
    )
    assert_rows_equal(
        connected_components(edges),
        [*((node, 0) for node in range(1, 300)), (601, 600)],
    )


def test_empty_input_returns_no_clusters_and_zero_threshold_raises(spark):
    assert cluster_near_duplicates(table(spark, [])).collect() == []
    with pytest.raises(ValueError, match="threshold"):
        cluster_near_duplicates(table(spark, []), threshold=0)
