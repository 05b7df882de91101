"""Scratch storage for intermediate results that must survive executor loss."""

from __future__ import annotations

import atexit
import gc
import posixpath
import shutil
import tempfile
import time
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from typing import Any

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shelfwise.sources.files import temporary_folder

CHECKPOINT_SETTING = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# Py4J notifies the JVM of released object references about once per second.
_DETACH_SECONDS = 1.5

_step_folder: ContextVar[str | None] = ContextVar("step_folder", default=None)
_step_cleanup: ContextVar[ExitStack | None] = ContextVar("step_cleanup", default=None)


def resolve_checkpoint_root(spark: SparkSession) -> str:
    """Return the shared root for intermediate results, and use it as Spark's checkpoint directory if unset.

    The path comes from ``spark.checkpoint.dir``. The setting is optional only in local mode,
    which falls back to a temporary directory that is deleted on process exit.
    """
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that every executor can reach"
            )
        root = tempfile.mkdtemp(prefix="shelfwise-")
        atexit.register(shutil.rmtree, root, ignore_errors=True)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path under this application's scratch directory."""
    return posixpath.join(_application_folder(spark), f"{label}-{uuid.uuid4().hex}")


def materialize(rows: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Write ``rows`` to Parquet in the scratch directory and read them back.

    This truncates the lineage and gives Spark accurate size statistics, so downstream joins
    broadcast the result only if it is small. Pass ``spark`` to read with a different session.
    """
    spark = spark or rows.sparkSession
    return _written(spark, _new_step_path(spark), rows)


def materialize_with_metrics(
    rows: DataFrame, *metrics: Column
) -> tuple[DataFrame, *tuple[Any, ...]]:
    """Return the materialized DataFrame followed by the aggregate metrics observed during the write."""
    observation = Observation()
    named_metrics = {f"measure_{i}": metric for i, metric in enumerate(metrics)}
    result_df = materialize(
        rows.observe(
            observation, *(metric.alias(name) for name, metric in named_metrics.items())
        )
    )
    values = observation.get
    return result_df, *(values[name] for name in named_metrics)


def materialize_result(
    spark: SparkSession, steps: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the DataFrame returned by ``steps`` and delete its intermediate results."""
    folder = _new_step_path(spark)
    with temporary_steps(spark):
        return _written(spark, folder, steps())


def create_shuffle_cleanup_session(spark: SparkSession) -> SparkSession:
    """Return a session with the same config that deletes each query's shuffle files when it finishes.

    By default they remain until garbage collection. Intended for a sequence of materialized steps.
    The session is separate because concurrent work, such as a Spark ML fit, may reuse shuffle output.
    """
    if spark.conf.get(_SHUFFLE_CLEANUP) == "true":
        return spark
    session = spark.newSession()
    for key, value in spark.conf.getAll.items():
        if spark.conf.isModifiable(key):
            session.conf.set(key, value)
    session.conf.set(_SHUFFLE_CLEANUP, "true")
    return session


def releasing(rows: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Rebind ``rows`` to a session with shuffle cleanup enabled, which derived DataFrames inherit.

    The session is based on ``spark`` if given, otherwise on the DataFrame's own session.
    See ``create_shuffle_cleanup_session``.
    """
    session = create_shuffle_cleanup_session(spark or rows.sparkSession)
    # A union uses the session of its left input, and the optimizer prunes the empty relation.
    return session.createDataFrame([], rows.schema).limit(0).union(rows)


def release_unused_resources(spark: SparkSession) -> None:
    """Trigger garbage collection to free unreferenced shuffle files and cached blocks, including Spark ML's.

    Spark only detects them during garbage collection, which it triggers every 30 minutes by default.
    """
    gc.collect()
    time.sleep(_DETACH_SECONDS)
    spark._jvm.System.gc()


def share(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast a value of bounded size and destroy it when the enclosing ``temporary_steps`` block exits."""
    broadcast = spark.sparkContext.broadcast(value)
    if cleanup := _step_cleanup.get():
        cleanup.callback(broadcast.destroy)
    return broadcast


@contextmanager
def temporary_steps(spark: SparkSession) -> Iterator[None]:
    """Clean up the block's materialized data and broadcasts on exit. Final results must be saved elsewhere."""
    with (
        temporary_folder(spark, _application_folder(spark)) as folder,
        ExitStack() as cleanup,
    ):
        cleanup.callback(_step_folder.reset, _step_folder.set(folder))
        cleanup.callback(_step_cleanup.reset, _step_cleanup.set(cleanup))
        yield


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence], columns: str
) -> DataFrame:
    """Create a DataFrame from a few local rows. ``columns`` is a DDL schema such as ``"k int, cost double"``."""
    schema = StructType.fromDDL(columns)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def _new_step_path(spark: SparkSession) -> str:
    return posixpath.join(
        _step_folder.get() or _application_folder(spark), f"step-{uuid.uuid4().hex}"
    )


def _written(spark: SparkSession, folder: str, rows: DataFrame) -> DataFrame:
    rows.write.parquet(folder)
    return spark.read.schema(rows.schema).parquet(folder)


def _application_folder(spark: SparkSession) -> str:
    return posixpath.join(
        resolve_checkpoint_root(spark), f"shelfwise-{spark.sparkContext.applicationId}"
    )
