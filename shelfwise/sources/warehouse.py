"""Versioned Parquet output tables that can be replaced or appended to while other jobs read them.

Overwriting Parquet in place leaves a partial table if the job fails. Instead, each write goes to
a new directory and becomes visible only once it is committed to the journal. Existing files are
never overwritten or deleted.
"""

from __future__ import annotations

import posixpath
import uuid
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelfwise.errors import MissingTableError
from shelfwise.sources.files import Journal, exists
from shelfwise.sources.run_log import RunLog
from shelfwise.sources.scratch import new_scratch_path

_LAYER = "layer"
_PART = "table_part"


class BatchId(NamedTuple):
    """Identifies an input batch for idempotent writes. Batch numbers increase monotonically per source."""

    source: str
    number: int = 0


class _Version(NamedTuple):
    """A journal entry with the metadata needed to read one snapshot of the table.

    ``layers`` maps each data directory, oldest first, to the number of appends it contains.
    ``parts`` maps each partition of an upserted table to its directory.
    """

    number: int
    schema: dict[str, Any]
    layers: dict[str, int]
    parts: dict[str, str]
    deliveries: dict[str, dict[str, Any]]
    properties: dict[str, Any]


class Table:
    """A versioned, single-writer table. Each write method returns the rows it wrote."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        partition_by: Sequence[str] = (),
        merge_factor: int = 8,
    ) -> None:
        self.spark = spark
        self.folder = folder
        self._partition_by = list(partition_by)
        self._fold_after = merge_factor
        self._journal = Journal(spark, posixpath.join(folder, "_versions"))

    def exists(self) -> bool:
        """Return whether the table has a committed version."""
        return self._current().number > 0

    def properties(self) -> dict[str, Any]:
        """Return the table properties, such as model settings."""
        return self._current().properties

    def next_delivery(self, source: str) -> BatchId:
        """Return the batch ID that follows the last one committed from ``source``."""
        last_batch = self._current().deliveries.get(source)
        return BatchId(source, last_batch["number"] + 1 if last_batch else 0)

    def has(self, batch_id: BatchId) -> bool:
        """Return whether the batch has already been committed."""
        return batch_id.number < self.next_delivery(batch_id.source).number

    def live_folders(self) -> list[str]:
        """List the directories that readers and resumed jobs still need. A retention policy may delete the rest."""
        version = self._current()
        live = {
            *version.layers,
            *version.parts.values(),
            *(batch["layer"] for batch in version.deliveries.values()),
        }
        return [posixpath.join(self.folder, layer) for layer in sorted(live)]

    def read(
        self, matching: DataFrame | None = None, where: Column | None = None
    ) -> DataFrame:
        """Read the current version, optionally filtered by ``where`` and semi-joined with ``matching``."""
        version = self._current()
        if not version.number:
            raise MissingTableError(f"No table has been written to {self.folder}")
        df = self._rows(version, list(version.parts.values()))
        if where is not None:
            df = df.filter(where)
        if matching is not None:
            df = df.join(matching, matching.columns, "left_semi")
        return df.select(_get_column_names(version))

    def replace(
        self,
        df: DataFrame,
        batch_id: BatchId | None = None,
        properties: Mapping[str, Any] | None = None,
    ) -> DataFrame:
        """Replace the table's contents with ``df`` and its properties with ``properties``."""
        empty_version = self._current()._replace(
            layers={}, parts={}, properties=dict(properties or {})
        )
        return self._add_layer(empty_version, df, batch_id, n_writes=0)

    def append(self, df: DataFrame, batch_id: BatchId | None = None) -> DataFrame:
        """Append ``df`` to the table."""
        return self._add_layer(self._folded(), df, batch_id)

    def upsert(
        self,
        df: DataFrame,
        key_cols: Sequence[str],
        batch_id: BatchId | None = None,
        delete: DataFrame | None = None,
        part: Column | None = None,
    ) -> DataFrame:
        """Insert or replace one row per key, and delete any other rows whose keys appear in ``delete``.

        ``part`` is an integer partition expression derived from the key, such as its day, and must be
        the same for every upsert. Only partitions with changed keys are rewritten. If it is omitted,
        the table has a single partition.
        """
        if batch_id is not None and self.has(batch_id):
            return self._stored_for(batch_id)
        base, part = self._current(), (
            F.lit(0) if part is None else F.coalesce(part, F.lit(0))
        )
        new_version, layer = self._written(base, df, batch_id)
        changes = self._scan(new_version, [layer])
        keys = (
            changes.select(*key_cols)
            if delete is None
            else changes.select(*key_cols).union(delete.select(*key_cols))
        )
        pending_keys = keys.union(
            self._scan(new_version, base.layers).select(*key_cols)
        )
        affected = {
            str(part_id)
            for (part_id,) in pending_keys.select(part).distinct().collect()
        }

        target = self._rows(
            new_version, [path for name, path in base.parts.items() if name in affected]
        ).alias("stored")
        join_cond = [
            F.col(f"stored.{name}").eqNullSafe(F.col(f"changed.{name}"))
            for name in key_cols
        ]
        merged = (
            target.join(keys.alias("changed"), join_cond, "left_anti")
            .union(changes)
            .withColumn(_PART, part)
        )
        batch_dir = _new_folder_name(
            "batch", batch_id.number if batch_id else new_version.number
        )
        merged.hint("rebalance", _PART).write.partitionBy(_PART).parquet(
            posixpath.join(self.folder, batch_dir)
        )

        partitions = {
            name: path for name, path in base.parts.items() if name not in affected
        }
        for name in sorted(affected):
            path = f"{batch_dir}/{_PART}={name}"
            if exists(self.spark, posixpath.join(self.folder, path)):
                partitions[name] = path
        self._commit(new_version._replace(layers={}, parts=partitions))
        return changes

    def _folded(self) -> _Version:
        """Run tiered compaction and return the resulting version.

        The newest ``merge_factor`` layers are merged whenever they contain the same number of writes, so
        the layer count and write amplification grow logarithmically with the number of writes.
        """
        while True:
            version = self._current()
            layers = list(version.layers.items())
            older = dict(layers[: -self._fold_after])
            newest = dict(layers[-self._fold_after :])
            if len(newest) < self._fold_after or len(set(newest.values())) > 1:
                return version
            merged = self._scan(version, newest)
            self._add_layer(
                version._replace(layers=older), merged, None, sum(newest.values())
            )

    def _add_layer(
        self, base: _Version, df: DataFrame, batch_id: BatchId | None, n_writes: int = 1
    ) -> DataFrame:
        if batch_id is not None and self.has(batch_id):
            return self._stored_for(batch_id)
        new_version, layer = self._written(base, df, batch_id)
        self._commit(new_version._replace(layers={**base.layers, layer: n_writes}))
        return self._scan(new_version, [layer])

    def _written(
        self, base: _Version, df: DataFrame, batch_id: BatchId | None
    ) -> tuple[_Version, str]:
        """Write a batch to a new layer and return the uncommitted version and the layer name."""
        layer = _new_folder_name(_LAYER, base.number + 1)
        df.write.partitionBy(self._partition_by).parquet(
            posixpath.join(self.folder, layer)
        )
        batch_entry = (
            {}
            if batch_id is None
            else {batch_id.source: {"number": batch_id.number, "layer": layer}}
        )
        last_batches = {**base.deliveries, **batch_entry}
        return (
            base._replace(
                number=base.number + 1,
                schema=df.schema.jsonValue(),
                deliveries=last_batches,
            ),
            layer,
        )

    def _commit(self, new_version: _Version) -> None:
        if self._current().number != new_version.number - 1:
            raise FileExistsError(
                f"{self.folder} was written by another job in the meantime"
            )
        self._journal.add(new_version._asdict())

    def _stored_for(self, batch_id: BatchId) -> DataFrame:
        """Return the rows originally written for a replayed batch, so a restarted job can resume from them.

        Only a source's latest batch can be partially processed; older batches return an empty DataFrame.
        """
        version = self._current()
        last_batch = version.deliveries[batch_id.source]
        df = self._scan(version, [last_batch["layer"]])
        return df if last_batch["number"] == batch_id.number else df.limit(0)

    def _current(self) -> _Version:
        entry = dict(self._journal.latest() or {})
        if entry.pop("merge_key", None):
            raise ValueError(
                f"{self.folder} holds unmerged upserts of an older format; build it in a new warehouse"
            )
        return _Version(0, {}, {}, {}, {}, {})._replace(**entry)

    def _rows(self, version: _Version, partition_dirs: Sequence[str]) -> DataFrame:
        df = self._scan(version, version.layers)
        return df.union(self._scan(version, partition_dirs)) if partition_dirs else df

    def _scan(self, version: _Version, layers: Iterable[str]) -> DataFrame:
        schema = StructType.fromJson(version.schema).add(_LAYER, "string")
        paths = [posixpath.join(self.folder, layer) for layer in layers]
        df = (
            self.spark.read.schema(schema)
            .option("basePath", self.folder)
            .parquet(*paths)
        )
        return df.select(_get_column_names(version))


def _get_column_names(version: _Version) -> list[str]:
    return StructType.fromJson(version.schema).names


def _new_folder_name(prefix: str, number: int) -> str:
    return f"{prefix}={number:010d}-{uuid.uuid4().hex[:12]}"


@dataclass(frozen=True)
class Warehouse:
    """A directory of tables and the log of the runs that wrote them."""

    spark: SparkSession
    folder: str

    @classmethod
    def scratch(cls, spark: SparkSession, label: str) -> Warehouse:
        """Create an empty warehouse in the shared checkpoint directory for a one-off run."""
        return cls(spark, new_scratch_path(spark, label))

    @property
    def runs(self) -> RunLog:
        """The run log, with each run's status, parameters and metrics."""
        return RunLog(self.spark, posixpath.join(self.folder, "run_log"))

    def table(self, name: str, partition_by: Sequence[str] = ()) -> Table:
        """Return a handle to the named table, which may not exist yet."""
        return Table(self.spark, posixpath.join(self.folder, name), partition_by)

    def read(self, name: str) -> DataFrame:
        """Read the current version of the named table."""
        return self.table(name).read()

    def publish(self, name: str, df: DataFrame) -> DataFrame:
        """Replace the named table with ``df`` and return the written rows."""
        return self.table(name).replace(df)
