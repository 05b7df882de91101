"""Predefined corpus reports. Each takes a SparkSession and a data directory and returns a DataFrame.

Reports that can be expressed in plain SQL have a DuckDB reference query named ``<NAME>_SQL``
next to the function, and the tests check that both return the same result.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm import pii, spans, top_k_search
from shelfwise.llm.corpus import Corpus
from shelfwise.llm.decontamination import find_benchmark_passages, flag_contaminated
from shelfwise.llm.jaccard_join import cluster_near_duplicates
from shelfwise.llm.language_id import fit_language_model
from shelfwise.llm.linear_model import LinearModel
from shelfwise.llm.mixing import round_robin_weights, plan_mix
from shelfwise.llm.quality import fit_quality_model
from shelfwise.llm.substring_dedup import remove_repeated_passages, normalize_whitespace
from shelfwise.llm.toxicity import fit_toxicity_model
from shelfwise.llm.url_filter import RULE_SCHEMA, apply_url_rules
from shelfwise.sources.scratch import create_small_df

SOURCE_WEIGHTS = (5, 2, 1)

URL_RULES = (
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
)

REPEATED_PASSAGES_SQL = r"""
WITH texts AS (SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words FROM documents),
words AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts),
windows AS (
    SELECT doc_id, place, string_agg(word, ' ') OVER fifty AS passage FROM words
    WINDOW fifty AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 49 FOLLOWING)
    QUALIFY count(*) OVER fifty = 50
),
repeats AS (
    SELECT doc_id, place, true AS repeated FROM windows QUALIFY doc_id > min(doc_id) OVER (PARTITION BY passage)
),
kept AS (
    SELECT doc_id, place, word FROM words LEFT JOIN repeats USING (doc_id, place)
    QUALIFY count(repeated) OVER (PARTITION BY doc_id ORDER BY place ROWS 49 PRECEDING) = 0
)
SELECT doc_id, n_words, n_words - count(word) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place), '')) AS kept_sha256
FROM (SELECT doc_id, len(words) AS n_words FROM texts) LEFT JOIN kept USING (doc_id)
GROUP BY doc_id, n_words
"""


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words in 50-word passages duplicated from an earlier document, and hash the rest."""
    deduplicated = remove_repeated_passages(Corpus(spark, data_dir).documents, width=50)
    return deduplicated.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalize_whitespace("text"), 256).alias("kept_sha256"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the words sampled per document for a corpus-sized mix with round-robin source weights 5, 2, 1."""
    docs = Corpus(spark, data_dir).documents.select("doc_id", "text", "source")
    return plan_mix(
        docs, round_robin_weights(SOURCE_WEIGHTS), share=1.0, max_epochs=3
    ).summary()


def contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents containing a benchmark item with at most 20% of its words changed, and report the closest match."""
    corpus = Corpus(spark, data_dir)
    return flag_contaminated(
        corpus.documents, find_benchmark_passages(corpus.documents, corpus.benchmark)
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's cluster and link count, using a Jaccard similarity threshold of 0.9 on word trigrams."""
    return cluster_near_duplicates(
        Corpus(spark, data_dir).documents, width=3, threshold=0.9
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's span count per validated PII format, a hash of those spans, and all spans as text."""
    detections = pii.detect_pii(Corpus(spark, data_dir).documents)
    validated_spans = F.filter(
        "spans", lambda span: span["kind"] != pii.DISCOVERED_KIND
    )

    def count_spans(kind: str) -> Column:
        return (
            F.size(F.filter("spans", lambda span: span["kind"] == kind))
            .cast("bigint")
            .alias(f"n_{kind}")
        )

    return detections.select(
        "doc_id",
        *(count_spans(pii_format.kind) for pii_format in pii.PII_FORMATS),
        F.sha2(spans.format_spans(validated_spans), 256).alias("base_sha256"),
        spans.format_spans(F.col("spans")).alias("spans"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being high quality. A third of the labels are held out of training."""
    return _fit_and_score(
        Corpus(spark, data_dir), fit_quality_model, "quality", _in_fold(1, of=3)
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being toxic. A fifth of the labels are held out of training."""
    return _fit_and_score(
        Corpus(spark, data_dir), fit_toxicity_model, "toxic", _in_fold(0, of=5)
    )


TOP_INNER_PRODUCTS_SQL = """
WITH components AS (
    SELECT vec_id, floor(256 * unnest(embedding)::DOUBLE)::BIGINT AS x, generate_subscripts(embedding, 1) AS place
    FROM embeddings WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
),
scores AS (
    SELECT q.vec_id AS query_id, c.vec_id, sum(q.x * c.x)::BIGINT AS score
    FROM components q JOIN components c ON q.place = c.place AND q.vec_id <> c.vec_id
    WHERE q.vec_id % 50 = 0 GROUP BY ALL
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank, vec_id, score
FROM scores QUALIFY rank <= 5
"""


def top_inner_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every 50th vector, return the top five other vectors by quantized inner product."""
    vectors = top_k_search.quantize(Corpus(spark, data_dir).embeddings, scale=256)
    return top_k_search.search(
        top_k_search.build_index(vectors),
        vectors.filter(F.col("vec_id") % 50 == 0),
        k=5,
    )


URL_VERDICTS_SQL = f"""
WITH rules(host, path, verdict) AS (VALUES {", ".join(map(repr, URL_RULES))}),
urls AS (
    SELECT page_id, coalesce(regexp_extract(url, '://[^/?#]*([^?#]*)', 1), '') AS path,
           translate(coalesce(regexp_extract(url, '://([^/?#]*)', 1), ''),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host
    FROM pages
)
SELECT page_id, u.host, u.path, r.host || r.path AS rule, coalesce(r.verdict, 'allow') AS verdict
FROM urls u LEFT JOIN rules r ON ends_with('.' || u.host, '.' || r.host) AND starts_with(u.path, r.path)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(rule) DESC) = 1
"""


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's host, path, longest matching rule in ``URL_RULES`` and allow/block verdict."""
    return apply_url_rules(
        Corpus(spark, data_dir).pages, create_small_df(spark, URL_RULES, RULE_SCHEMA)
    )


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. A quarter of the documents are held out of training."""
    docs = Corpus(spark, data_dir).documents
    held_out = _in_fold(2, of=4)
    prediction = fit_language_model(docs.filter(~held_out)).predict("text")
    predictions = docs.select(
        "doc_id", held_out.alias("held_out"), prediction.alias("prediction")
    )
    return predictions.select(
        "doc_id",
        "held_out",
        F.col("prediction.lang").alias("lang_pred"),
        "prediction.score",
    )


def _in_fold(number: int, of: int) -> Column:
    return (F.crc32(F.col("doc_id").cast("string")) % of).eqNullSafe(number)


def _fit_and_score(
    corpus: Corpus,
    fit: Callable[[DataFrame, DataFrame], LinearModel],
    label: str,
    held_out: Column,
) -> DataFrame:
    model = fit(
        corpus.documents,
        corpus.labels.filter(~held_out).select("doc_id", F.col(label).alias("label")),
    )
    scores = corpus.documents.select(
        "doc_id", held_out.alias("held_out"), model.score("text").alias("score")
    )
    return scores.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
