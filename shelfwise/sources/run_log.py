"""An append-only log of training runs: status, parameters and metrics."""

from __future__ import annotations

import posixpath
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field
from datetime import UTC, datetime
from typing import Any

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfwise.sources import files
from shelfwise.sources.scratch import create_small_df

_RUN_LOG_SCHEMA = (
    "run_id string, name string, status string, started_at timestamp, ended_at timestamp, "
    "params map<string, string>, metrics map<string, double>, error string"
)


def _now() -> str:
    return datetime.now(UTC).isoformat()


@dataclass
class Run:
    """An active run. Populate ``params`` and ``metrics`` as they become available."""

    name: str
    params: dict[str, Any]
    metrics: dict[str, float | None] = field(default_factory=dict)
    run_id: str = field(default_factory=lambda: uuid.uuid4().hex)
    started_at: str = field(default_factory=_now)


@dataclass(frozen=True)
class RunLog:
    """A log directory with one JSON file for the start of each run and one for its end."""

    spark: SparkSession
    folder: str

    @contextmanager
    def record(self, name: str, **params: Any) -> Iterator[Run]:
        """Log the enclosed block as a run. On an exception, mark the run as ``failed`` and re-raise."""
        run = Run(name, params)
        self._append(run, "running")
        try:
            yield run
        except Exception as error:
            self._append(
                run, "failed", ended_at=_now(), error=f"{type(error).__name__}: {error}"
            )
            raise
        self._append(run, "finished", ended_at=_now())

    def read(self) -> DataFrame:
        """Return the latest entry for each run. A run whose process was killed stays ``running``."""
        if not files.exists(self.spark, self.folder):
            return create_small_df(self.spark, [], _RUN_LOG_SCHEMA)
        entries = self.spark.read.schema(_RUN_LOG_SCHEMA).json(self.folder)
        latest_first = Window.partitionBy("run_id").orderBy(
            F.desc_nulls_last("ended_at")
        )
        return (
            entries.withColumn("_age", F.row_number().over(latest_first))
            .filter("_age = 1")
            .drop("_age")
        )

    def _append(self, run: Run, status: str, **extra_fields: str) -> None:
        entry = {
            "run_id": run.run_id,
            "name": run.name,
            "status": status,
            "started_at": run.started_at,
            "params": {name: str(value) for name, value in run.params.items()},
            "metrics": run.metrics,
            **extra_fields,
        }
        files.write_json(
            self.spark,
            posixpath.join(self.folder, f"{run.run_id}-{status}.json"),
            entry,
        )
