"""Tests for the built-in corpus reports, run against the sample tables."""

import hashlib
import re
import zlib
from collections import Counter

import pytest

from shelfwise.llm import pii, queries
from tests.comparing import assert_matches_sql, assert_rows_equal, run_sql
from tests.llm.corpora import reference_components, table
from tests.llm.test_mixing import reference_sampled_word_counts
from tests.llm.test_pii import REFERENCE_PII_FORMATS, plain_spans
from tests.test_lost_executors import losing_executor_state


def select(sql, data_dir):
    return run_sql(sql, data_dir)[1]


@pytest.mark.parametrize(
    "name", ["repeated_passages", "top_inner_products", "url_verdicts"]
)
def test_report_matches_reference_sql(spark, medium_shop, name):
    assert_matches_sql(
        getattr(queries, name)(spark, medium_shop),
        getattr(queries, f"{name.upper()}_SQL"),
        medium_shop,
    )


@pytest.mark.parametrize(
    ("report", "prediction", "truth", "fold", "accuracy"),
    [
        (queries.quality_scores, "predicted", "quality FROM labels", (1, 3), 0.98),
        (queries.toxicity_scores, "predicted", "toxic FROM labels", (0, 5), 0.95),
        (queries.languages, "lang_pred", "lang FROM documents", (2, 4), 0.98),
    ],
)
def test_held_out_accuracy(
    spark, medium_shop, report, prediction, truth, fold, accuracy
):
    rows = report(spark, medium_shop).collect()
    labels = dict(select(f"SELECT doc_id, {truth}", medium_shop))
    ids = select("SELECT doc_id FROM documents", medium_shop)
    assert_rows_equal(
        (row[:2] for row in rows),
        [(i, zlib.crc32(str(i).encode()) % fold[1] == fold[0]) for (i,) in ids],
    )
    is_correct = [
        row[prediction] == labels[row.doc_id]
        for row in rows
        if row.held_out and row.doc_id in labels
    ]
    assert sum(is_correct) >= accuracy * len(is_correct) > 0


def test_near_duplicates_match_reference(spark, medium_shop):
    rows = select("SELECT doc_id, text FROM documents", medium_shop)
    assert_rows_equal(
        queries.near_duplicates(spark, medium_shop), reference_components(rows, 3, 0.9)
    )


def test_contamination_flags_documents_containing_benchmark_items(spark, medium_shop):
    sql = "SELECT DISTINCT doc_id FROM documents d JOIN benchmark b ON contains(d.text, b.text)"
    expected = select(sql, medium_shop)
    assert expected
    assert_rows_equal(
        queries.contamination(spark, medium_shop)
        .filter("contaminated")
        .select("doc_id"),
        expected,
    )


def test_pii_report_matches_reference(spark, medium_shop):
    expected = []
    for doc_id, text in select("SELECT doc_id, text FROM documents", medium_shop):
        spans = plain_spans(text)
        counts, serialized = Counter(kind for kind, *_ in spans), ",".join(
            "{}:{}:{}".format(*span) for span in spans
        )
        digest = hashlib.sha256(serialized.encode()).hexdigest()
        expected.append(
            (
                doc_id,
                *(counts[kind] for kind in REFERENCE_PII_FORMATS),
                digest,
                serialized,
            )
        )
    assert_rows_equal(queries.personal_data(spark, medium_shop), expected)


def test_bootstrapping_finds_held_out_access_tokens_without_false_positives(
    spark, medium_shop
):
    texts = dict(select("SELECT doc_id, text FROM documents", medium_shop))
    tokens = sorted(
        {
            token
            for text in texts.values()
            for token in re.findall(r'token = "(\w+)"', text or "", re.I)
        }
    )
    seed_rows = [(token,) for i, token in enumerate(tokens) if i % 4]
    detected = pii.detect_pii(
        table(spark, list(texts.items())),
        seeds=table(spark, seed_rows, "identifier string"),
    )
    spans = (
        detected.selectExpr("doc_id", "inline(spans)")
        .filter(f"kind = '{pii.DISCOVERED_KIND}'")
        .collect()
    )
    assert 0 < len(seed_rows) < len(tokens)
    assert {texts[span.doc_id][span.start : span.end] for span in spans} == set(tokens)


def test_source_mix_meets_per_source_targets(spark, medium_shop):
    rows = select("SELECT doc_id, text, source FROM documents", medium_shop)
    source_by_doc_id = {doc_id: source for doc_id, _, source in rows}
    sampled_counts = Counter()
    for row in queries.source_mix(spark, medium_shop).collect():
        sampled_counts[source_by_doc_id[row.doc_id]] += row.taken
    assert sampled_counts == reference_sampled_word_counts(
        spark.read.parquet(f"{medium_shop}/documents.parquet")
    )


@pytest.mark.parametrize(
    "report",
    [
        queries.repeated_passages,
        queries.source_mix,
        queries.near_duplicates,
        queries.personal_data,
    ],
)
def test_results_are_unchanged_after_shuffle_data_loss(spark, small_shop, report):
    expected = report(spark, small_shop).collect()
    with losing_executor_state(spark, every_jobs=3) as injected_failures:
        actual = report(spark, small_shop).collect()
    assert len(injected_failures) >= 3
    assert_rows_equal(actual, expected)
