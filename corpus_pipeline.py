"""Five-stage pipeline that turns raw documents into shuffled training shards.

Each stage takes a SparkSession, the previous stage's output and the corpus directory. Every stage
except the last preserves the input columns. All stages accept an empty DataFrame.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py --input CORPUS --output SHARDS
"""

from __future__ import annotations

from argparse import ArgumentParser
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm.corpus import Corpus
from shelfwise.llm.decontamination import find_benchmark_passages, drop_contaminated
from shelfwise.llm.jaccard_join import drop_near_duplicates
from shelfwise.llm.language_id import fit_language_model, filter_by_language_score
from shelfwise.llm.mixing import round_robin_weights, plan_mix
from shelfwise.llm.pii import redact_pii
from shelfwise.llm.queries import SOURCE_WEIGHTS
from shelfwise.llm.steps import run_with_cleanup, stored_steps
from shelfwise.session import start_session
from shelfwise.sources.scratch import materialize


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a language classifier on labelled rows and drop texts that are null, have no letters or score too low.

    Each row is scored on its text alone, so duplicates and nulls in other columns have no effect.
    """
    return filter_by_language_score(docs, fit_language_model(docs))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest id in each near-duplicate cluster (Jaccard similarity >= 0.8 on five-word shingles).

    Duplicate rows are kept once. Rows with a null id or no words are not clustered and are always kept.
    """
    return drop_near_duplicates(docs, width=5, threshold=0.8)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop every row that contains a benchmark item, regardless of its id. Null and empty texts are kept."""
    return drop_contaminated(
        docs, find_benchmark_passages(docs, Corpus(spark, sf_dir).benchmark)
    )


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with a placeholder for its type. No rows are dropped, and null texts stay null."""
    return _recompute_n_chars(redact_pii(docs))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample sources to their weights, and add ``shard``, ``position`` and ``epoch`` columns.

    Null counts as its own source, duplicate rows are separate documents, and texts with no words are excluded.
    """
    return plan_mix(docs, round_robin_weights(SOURCE_WEIGHTS)).documents(docs)


STAGES = [
    ("language_id", identify_languages),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", decontaminate),
    ("pii", redact),
    ("mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing intermediate Parquet in the shared directory."""
    return run_with_cleanup(spark, lambda: _run_stages(spark, sf_dir))


def main(arguments: Sequence[str] | None = None) -> None:
    """Run the pipeline and write one folder of Parquet for each shard."""
    parser = ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "--input",
        required=True,
        help="folder with documents.parquet and benchmark.parquet",
    )
    parser.add_argument("--output", required=True, help="new folder for the shards")
    options = parser.parse_args(arguments)
    spark = start_session("shelfwise-corpus")
    with stored_steps(spark):
        _run_stages(spark, options.input).write.partitionBy("shard").parquet(
            options.output
        )


def _run_stages(spark: SparkSession, sf_dir: str) -> DataFrame:
    docs = Corpus(spark, sf_dir).documents
    for stage_index, (_, stage) in enumerate(STAGES):
        docs = stage(spark, materialize(docs) if stage_index else docs, sf_dir)
    return docs


def _recompute_n_chars(docs: DataFrame) -> DataFrame:
    """Recompute ``n_chars`` from ``text`` if the column exists."""
    return (
        docs.withColumn("n_chars", F.length("text").cast("bigint"))
        if "n_chars" in docs.columns
        else docs
    )


if __name__ == "__main__":
    main()
