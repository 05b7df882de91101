"""Reader for a corpus directory with one Parquet file or directory per table."""

from __future__ import annotations

import posixpath
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from shelfwise.sources import files
from shelfwise.sources.shop import read_table

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source")

# Spark's minimum file split size, which applies however expensive the rows are to process.
_MIN_SPLIT_BYTES = 4 * 2**20


@dataclass
class Corpus:
    """Lazily loaded corpus tables in ``folder``."""

    spark: SparkSession
    folder: str

    @cached_property
    def documents(self) -> DataFrame:
        """Text documents, repartitioned if the table is too small to yield an input split per core."""
        docs = self._table("documents", *DOCUMENT_COLUMNS)
        parallelism = self.spark.sparkContext.defaultParallelism
        is_small = (
            files.total_bytes(self.spark, self._path("documents"))
            < parallelism * _MIN_SPLIT_BYTES
        )
        return docs.repartition(parallelism) if is_small else docs

    @cached_property
    def labels(self) -> DataFrame:
        """Binary (0 or 1) quality and toxicity labels for a subset of the documents."""
        return self._table("labels", "doc_id", "quality", "toxic")

    @cached_property
    def benchmark(self) -> DataFrame:
        """Evaluation items that must be excluded from the training data."""
        return self._table("benchmark", "item_id", "text")

    @cached_property
    def pages(self) -> DataFrame:
        """Crawled web pages."""
        return self._table("pages", "page_id", "url")

    @cached_property
    def embeddings(self) -> DataFrame:
        """Embedding vectors for similarity search."""
        return self._table("embeddings", "vec_id", "embedding")

    def _table(self, name: str, *required_columns: str) -> DataFrame:
        return read_table(self.spark, self._path(name), required_columns)

    def _path(self, name: str) -> str:
        return posixpath.join(self.folder, f"{name}.parquet")
