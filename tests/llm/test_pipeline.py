"""Each pipeline stage applies its changes and preserves clean documents. The email address is synthetic."""

import random

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from shelfwise.sources.scratch import materialize
from tests.comparing import assert_rows_equal
from tests.llm.corpora import (
    apply_random_edits,
    make_edge_case_rows,
    generate_words,
    table,
)
from tests.llm.test_mixing import reference_sampled_word_counts, count_words_by_source

DOC_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def write_corpus(spark, corpus_dir, rows, benchmark_items):
    documents = [(*row, None if row[1] is None else len(row[1])) for row in rows]
    table(spark, documents, DOC_SCHEMA).write.parquet(
        str(corpus_dir / "documents.parquet")
    )
    table(
        spark, list(enumerate(benchmark_items)), "item_id long, text string"
    ).write.parquet(str(corpus_dir / "benchmark.parquet"))
    return str(corpus_dir)


@pytest.fixture(scope="module")
def outputs(spark, tmp_path_factory):
    rng = random.Random(15)
    texts = [generate_words(rng, 150, ["aa", "bb"][doc_id % 2]) for doc_id in range(60)]
    benchmark_item = generate_words(rng, 30)
    rows = [
        (n, " ".join(words), ["aa", "bb"][n % 2], "xyz"[n % 3])
        for n, words in enumerate(texts)
    ]
    dirty_texts = [
        ["123", "!!"],
        texts[0],
        apply_random_edits(rng, texts[2], 1),
        generate_words(rng, 50) + benchmark_item,
    ]
    dirty_texts += [
        ["ka@example.com", *benchmark_item[::-1]],
        generate_words(rng, 150, "cc"),
    ]
    rows += [
        (doc_id, " ".join(words), None, "x")
        for doc_id, words in enumerate(dirty_texts, 100)
    ]
    rows += [(*row, None, None) for row in make_edge_case_rows()]
    corpus_dir = write_corpus(
        spark, tmp_path_factory.mktemp("corpus"), rows, [" ".join(benchmark_item)]
    )
    outputs = {"input": (docs := spark.read.parquet(f"{corpus_dir}/documents.parquet"))}
    for name, stage in corpus_pipeline.STAGES:
        outputs[name] = docs = materialize(stage(spark, docs, corpus_dir))
    return outputs


@pytest.mark.parametrize(
    ("stage", "planted"),
    [
        ("language_id", {101, 102, 103, 104}),
        ("near_duplicates", {103, 104}),
        ("decontamination", {104}),
        ("pii", {104}),
    ],
)
def test_stages_drop_expected_documents_and_preserve_schema(outputs, stage, planted):
    assert outputs[stage].dtypes == outputs["input"].dtypes
    assert_rows_equal(
        outputs[stage].filter("doc_id < 60"), outputs["input"].filter("doc_id < 60")
    )
    assert {
        row.doc_id
        for row in outputs[stage].filter("doc_id BETWEEN 100 AND 200").collect()
    } == planted


def test_pii_is_redacted_and_mix_size_matches_filtered_corpus(outputs):
    assert outputs["pii"].filter("doc_id = 104").first().text.startswith("[EMAIL] ")
    filtered, mixed = (outputs[stage].collect() for stage in ("pii", "mixing"))
    assert count_words_by_source(
        (row.doc_id, row.text, row.source) for row in mixed
    ) == reference_sampled_word_counts(outputs["pii"])
    assert {(row.doc_id, row.text) for row in mixed} <= {
        (row.doc_id, row.text) for row in filtered
    }
    assert {row.epoch for row in mixed} == {0, 1, 2} and all(
        row.n_chars == len(row.text) for row in mixed
    )


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [], [])).collect()
        == []
    )


def test_cli_writes_shards_sorted_by_position(spark, small_shop, tmp_path):
    corpus_pipeline.main(["--input", small_shop, "--output", str(tmp_path / "shards")])
    shards = [
        pq.read_table(shard_dir)["position"].to_pylist()
        for shard_dir in (tmp_path / "shards").glob("shard=*")
    ]
    assert len(shards) == 8 and all(
        positions == list(range(len(positions))) for positions in shards
    )
