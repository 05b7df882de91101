"""Readers for the shop's raw tables, each stored as a Parquet file or directory."""

from __future__ import annotations

import posixpath
from collections.abc import Iterable
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from shelfwise.errors import InputError
from shelfwise.sources import files, schemas


def require_columns(
    actual_columns: Iterable[str], required_columns: Iterable[str], source: str
) -> None:
    """Raise ``InputError`` listing any required columns missing from ``source``."""
    present = set(actual_columns)
    missing = [column for column in required_columns if column not in present]
    if missing:
        raise InputError(f"{source} lacks the column(s) {', '.join(missing)}")


def read_table(
    spark: SparkSession, path: str, required_columns: Iterable[str]
) -> DataFrame:
    """Read a Parquet file or directory. Raise ``InputError`` if the path or a required column is missing."""
    if not files.exists(spark, path):
        raise InputError(f"{path} is missing")
    df = spark.read.parquet(path)
    require_columns(df.columns, required_columns, path)
    return df


@dataclass
class Shop:
    """The raw tables in ``folder``, loaded on first access. ID columns keep their stored type."""

    spark: SparkSession
    folder: str

    @cached_property
    def products(self) -> DataFrame:
        """The catalog export, which may contain duplicate product IDs."""
        return self.table(schemas.PRODUCTS.name, schemas.PRODUCTS.columns)

    @cached_property
    def reviews(self) -> DataFrame:
        """Product reviews, with one row per user-submitted rating."""
        return self.table(schemas.REVIEW_LOG.name, schemas.REVIEWS.columns)

    @cached_property
    def events(self) -> DataFrame:
        """The click log."""
        return self.table(schemas.EVENT_LOG.name, schemas.EVENTS.columns)

    @property
    def events_if_any(self) -> DataFrame | None:
        """The click log, or None if it does not exist."""
        return self.events if self.has(schemas.EVENT_LOG.name) else None

    @cached_property
    def prompts(self) -> DataFrame:
        """User prompts sent to the assistant."""
        return self.table(schemas.PROMPTS.name, schemas.PROMPTS.columns)

    @cached_property
    def product_updates(self) -> DataFrame:
        """Catalog changes made after the export."""
        return self.table(schemas.PRODUCT_UPDATES.name, schemas.PRODUCT_UPDATES.columns)

    @cached_property
    def export_lines(self) -> DataFrame:
        """Unparsed lines from the CSV exports."""
        return self.table(schemas.EXPORT_LINES.name, schemas.EXPORT_LINES.columns)

    def has(self, name: str) -> bool:
        """Return whether the named table exists."""
        return files.exists(self.spark, self._path(name))

    def table(self, name: str, required_columns: Iterable[str] = ()) -> DataFrame:
        """Read the named table and validate that it has the required columns."""
        return read_table(self.spark, self._path(name), required_columns)

    def _path(self, name: str) -> str:
        return posixpath.join(self.folder, f"{name}.parquet")
