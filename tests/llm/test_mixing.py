"""Source mixing meets its word count targets, and shard contents are consistent with a uniform shuffle."""

import math
import random
import re
from collections import Counter
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from shelfwise.functions.draws import SEED
from shelfwise.llm import mixing
from shelfwise.llm.mixing import round_robin_weights, plan_mix
from shelfwise.llm.splitting_tree import count_draws_before, split_quotas
from shelfwise.sources.scratch import materialize, create_small_df
from tests.comparing import assert_rows_equal
from tests.llm.corpora import make_edge_case_rows, generate_words, table, split_words

DOC_SCHEMA = "doc_id long, text string, source string"


def reference_targets(sizes, weights=(5, 2, 1)):
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    uncapped_weights = {
        source: weights[rank % len(weights)]
        for rank, source in enumerate(sorted_sources)
    }
    targets = {}
    while True:
        remaining = sum(sizes.values()) - sum(targets.values())
        shares = {
            source: remaining * weight / sum(uncapped_weights.values())
            for source, weight in uncapped_weights.items()
        }
        if not (
            over_cap := [
                source for source in shares if shares[source] > 3 * sizes[source]
            ]
        ):
            return targets | shares
        for source in over_cap:
            targets[source] = 3.0 * sizes[source]
            del uncapped_weights[source]


def count_words_by_source(rows):
    word_counts = Counter()
    for _, text, source, *_ in rows:
        word_counts[source] += len(split_words(text))
    return word_counts


def reference_sampled_word_counts(docs, weights=(5, 2, 1)):
    """Return word counts per source, sampling documents in seeded order until the total is closest to the target."""
    rows = (
        docs.orderBy(F.xxhash64(F.lit(SEED), "doc_id"))
        .select("doc_id", "text", "source")
        .collect()
    )
    sampled_counts = Counter()
    for source, target in reference_targets(
        count_words_by_source(rows), weights
    ).items():
        totals = accumulate(
            [len(split_words(row.text)) for row in rows if row.source == source] * 3,
            initial=0,
        )
        sampled_counts[source] = -min(
            (abs(total - target), -total) for total in totals
        )[1]
    return sampled_counts


@pytest.mark.parametrize(
    ("share", "n_copies"),
    [(0.1, 0), (0.35, 1), (0.375, 2), (0.4, 2), (1.1, 4), (1.15, 5)],
)
def test_sampling_rounds_target_to_whole_documents(spark, share, n_copies):
    text = " ka lo mi tu re\nsa no pe vi da "
    docs = table(spark, [(doc_id, text, "web") for doc_id in range(4)], DOC_SCHEMA)
    mix = plan_mix(
        docs, round_robin_weights([1]), share=share, block_words=5, min_shards=2
    )
    assert [row.text for row in mix.documents(docs).collect()] == [text] * n_copies
    assert sum(row.taken for row in mix.summary().collect()) == 10 * n_copies


def test_sources_meet_capped_targets_regardless_of_partitioning(spark, monkeypatch):
    rng = random.Random(8)
    sources = rng.choices(
        ["A", "b", "hot", "é", "\uffff", "😀", "", None],
        [1, 9, 40, 2, 9, 9, 1, 9],
        k=900,
    )
    rows = [
        (doc_id, " ".join(generate_words(rng, rng.randrange(60))), source)
        for doc_id, source in enumerate(sources)
    ]
    mix = plan_mix(
        table(spark, rows, DOC_SCHEMA), round_robin_weights([5, 2, 1]), block_words=50
    )
    sizes = count_words_by_source(rows)
    sampled_counts = Counter()
    targets = reference_targets(sizes)
    summary = mix.summary().collect()
    assert_rows_equal(
        (row[:4] for row in summary),
        [(i, len(split_words(t)), sizes[s], targets[s]) for i, t, s in rows],
    )
    for row in summary:
        sampled_counts[sources[row.doc_id]] += row.taken
        epochs = row.target / row.source_size
        assert (
            math.floor(epochs) * row.size
            <= row.taken
            <= math.ceil(epochs) * row.size
            <= 3 * row.size
        )
    assert sampled_counts == reference_sampled_word_counts(
        table(spark, rows, DOC_SCHEMA)
    )
    shard_sizes = [
        size for _, size in mix.placements.groupBy("shard").sum("n_words").collect()
    ]
    assert len(shard_sizes) == 8 and max(shard_sizes) < 1.4 * min(shard_sizes)

    monkeypatch.setattr(mixing, "_STRETCH", 16)
    repartitioned_mix = plan_mix(
        table(spark, rows[::-1], DOC_SCHEMA).repartition(5),
        round_robin_weights([5, 2, 1]),
        block_words=50,
    )
    assert_rows_equal(repartitioned_mix.placements, mix.placements)


def test_mixing_handles_edge_cases_without_python_udfs(
    spark, without_broadcasts, written_plans
):
    rows = [
        (doc_id, text, "long" if len(text or "") > 10**5 else None)
        for doc_id, text in make_edge_case_rows()
    ]
    docs = table(spark, [*rows, (1, None, "wordless")], DOC_SCHEMA)
    mixed = materialize(
        plan_mix(docs, round_robin_weights([1])).documents(docs)
    ).collect()
    assert count_words_by_source(mixed) == reference_sampled_word_counts(docs, [1])
    short_docs = [row[:2] for row in rows if row[2] is None and split_words(row[1])]
    assert Counter(row[:2] for row in mixed if row.source is None) == Counter(
        short_docs * 3
    )
    (long_doc,) = [row for row in mixed if row.source == "long"]
    assert (
        long_doc.text == dict(make_edge_case_rows())[long_doc.doc_id]
        and long_doc.score == "extra"
    )
    for shard in {row.shard for row in mixed}:
        positions = [row.position for row in mixed if row.shard == shard]
        assert positions == list(range(len(positions)))
    assert not re.search(
        "Python|Arrow|Pandas|Cartesian|NestedLoop", "".join(written_plans)
    )


def test_split_quotas_preserves_counts_and_balances_shards(spark):
    counts = {"a": 1, "b": 0, "c": 3000, "d": 777, "e": 6222}
    starts = [sum(list(counts.values())[:i]) for i in range(len(counts))]
    quotas = create_small_df(
        spark,
        zip(counts, starts, counts.values()),
        "source string, start long, count long",
    )
    allocations = split_quotas(quotas, n_blocks=10_000, n_shards=37, seed=1).collect()
    for source, count in counts.items():
        draw_indices = [
            first + offset
            for name, _, first, n in allocations
            if name == source
            for offset in range(n)
        ]
        assert sorted(draw_indices) == list(range(count))
    assert {
        sum(n for _, shard, _, n in allocations if shard == shard_id)
        for shard_id in range(37)
    } == {270, 271}
    variance = (
        sum((n - 3000 / 37) ** 2 for source, _, _, n in allocations if source == "c")
        / 37
    )
    assert 0.5 < variance / (270 * 0.3 * 0.7) < 1.7


def test_draws_follow_the_hypergeometric_distribution(spark):
    position, population, n_draws = (
        F.lit(value).cast("bigint") for value in (7, 19, 9)
    )
    observed = dict(
        spark.range(20_000)
        .groupBy(count_draws_before(position, population, n_draws, F.col("id"), 5))
        .count()
        .collect()
    )
    for count in range(8):
        probability = math.comb(7, count) * math.comb(12, 9 - count) / math.comb(19, 9)
        assert observed.get(count, 0) / 20_000 == pytest.approx(probability, abs=0.01)


@pytest.mark.parametrize("rows", [[], [(1, None, None), (2, "", "a")]])
def test_samples_nothing_when_corpus_has_no_words(spark, rows):
    summary = plan_mix(
        table(spark, rows, DOC_SCHEMA), round_robin_weights([5, 2, 1])
    ).summary()
    assert_rows_equal(summary, [(doc_id, 0, 0, 0.0, 0) for doc_id, *_ in rows])


def test_preserves_columns_with_special_characters_in_names(spark):
    docs = table(
        spark, [(1, "ka lo", "web")], "doc_id long, text string, source string"
    )
    docs = docs.selectExpr("*", "'a' AS `meta.url`", "map('k', 1) AS `odd``name`")
    mixed = plan_mix(docs, round_robin_weights([1])).documents(docs)
    assert mixed.select("doc_id", "text", "`meta.url`", "`odd``name`").collect() == [
        (1, "ka lo", "a", {"k": 1})
    ]


@pytest.mark.parametrize("setting", [{"max_epochs": 0}, {"share": -1.0}])
def test_rejects_invalid_settings(spark, setting):
    with pytest.raises(ValueError, match="A mix needs"):
        plan_mix(table(spark, [], DOC_SCHEMA), round_robin_weights([1]), **setting)
