"""Parquet sink tables with idempotent micro-batch writes."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import max_by, struct
from pyspark.sql.types import LongType, StructField, StructType
from pyspark.sql.streaming import DataStreamWriter

from visitloom.runtime import create_local_dataframe
from visitloom.sources.folders import exists, list_directory, write_json

_BATCH_COLUMN = "batch"

# Maximum number of times a row in a ``CompactingTable`` is rewritten.
_COMPACTION_LEVELS = 3


@dataclass(frozen=True)
class AppendTable:
    """An append-only table with one directory per batch. A commit marker makes a batch visible."""

    spark: SparkSession
    folder: str
    schema: StructType

    def append(self, df: DataFrame, batch_id: int) -> None:
        """Write a batch unless it is already committed."""
        marker_path = f"{self.folder}/_complete/{batch_id}"
        if exists(self.spark, marker_path):
            # Spark commits streaming state only when the batch is consumed, so run a no-op write.
            df.write.format("noop").mode("append").save()
            return
        df.write.mode("overwrite").parquet(self._path(batch_id))
        write_json(self.spark, marker_path, {})

    def batches(self) -> list[int]:
        return sorted(map(int, list_directory(self.spark, f"{self.folder}/_complete")))

    def read_batches(self, batch_ids: Sequence[int]) -> DataFrame:
        """Read the given batches, with each row's batch ID in a ``batch`` column."""
        schema = StructType([*self.schema, StructField(_BATCH_COLUMN, LongType())])
        if not batch_ids:
            return create_local_dataframe(self.spark, [], schema)
        reader = self.spark.read.schema(schema).option("basePath", self.folder)
        return reader.parquet(*map(self._path, batch_ids))

    def _path(self, batch_id: int) -> str:
        return f"{self.folder}/{_BATCH_COLUMN}={batch_id}"


@dataclass(frozen=True)
class CompactingTable:
    """An append-only table that uses tiered compaction to limit the directories a read scans.

    Level 0 has one directory per batch. When a level reaches ``folders_per_merge`` directories,
    they are compacted into one at the next level, named after the last batch ID. A compaction is
    visible only once committed; its inputs are then no longer read and may be expired.
    """

    spark: SparkSession
    folder: str
    schema: StructType
    folders_per_merge: int = 24

    def append(self, df: DataFrame, batch_id: int) -> None:
        """Append a batch idempotently. Batch IDs must be ascending, as in a streaming query."""
        self._level(0).append(df, batch_id)
        for level in range(_COMPACTION_LEVELS):
            live_ids = self._live_batches(level)
            if len(live_ids) >= self.folders_per_merge:
                compacted = (
                    self._level(level).read_batches(live_ids).drop(_BATCH_COLUMN)
                )
                self._level(level + 1).append(compacted.hint("rebalance"), live_ids[-1])

    def read(self) -> DataFrame:
        level_dfs, last_compacted_id = [], -1
        for level in map(self._level, range(_COMPACTION_LEVELS, -1, -1)):
            # List each level once so that a concurrent compaction cannot drop or duplicate rows.
            live_ids = [
                batch_id for batch_id in level.batches() if batch_id > last_compacted_id
            ]
            last_compacted_id = max(live_ids, default=last_compacted_id)
            level_dfs.append(level.read_batches(live_ids))
        return reduce(DataFrame.union, level_dfs).drop(_BATCH_COLUMN)

    def _live_batches(self, level: int) -> list[int]:
        higher_levels = map(self._level, range(level + 1, _COMPACTION_LEVELS + 1))
        last_compacted_id = max(
            (batch_id for table in higher_levels for batch_id in table.batches()),
            default=-1,
        )
        return [
            batch_id
            for batch_id in self._level(level).batches()
            if batch_id > last_compacted_id
        ]

    def _level(self, level: int) -> AppendTable:
        path = f"{self.folder}/_merged/{level}" if level else self.folder
        return AppendTable(self.spark, path, self.schema)


@dataclass(frozen=True)
class UpsertTable:
    """A merge-on-read table with one current row per key.

    Each batch writes only changed rows, so its cost does not grow with the table. Reads select
    the latest row per key, and periodic snapshots bound that work. Directories older than the
    latest snapshot are no longer read and may be expired.
    """

    spark: SparkSession
    folder: str
    schema: StructType
    keys: Sequence[str]
    batches_per_snapshot: int = 24

    def follow(self, aggregate: DataFrame) -> DataStreamWriter:
        """Return a writer that upserts a streaming aggregate grouped by this table's keys."""
        return aggregate.writeStream.outputMode("update").foreachBatch(self.upsert)

    def upsert(self, df: DataFrame, batch_id: int) -> None:
        """Insert new keys and update existing ones. ``df`` must have at most one row per key."""
        self._changes.append(df, batch_id)
        if len(self._live_batches()[1]) >= self.batches_per_snapshot:
            self._snapshots.append(self.read(), batch_id)

    def changes(self, batch_id: int) -> DataFrame:
        """Return the rows inserted or updated by a batch."""
        return self._changes.read_batches([batch_id]).drop(_BATCH_COLUMN)

    def read(self) -> DataFrame:
        snapshot_ids, change_ids = self._live_batches()
        snapshot = self._snapshots.read_batches(snapshot_ids)
        versions = snapshot.union(self._changes.read_batches(change_ids))
        if len(snapshot_ids) + len(change_ids) <= 1:
            return versions.drop(_BATCH_COLUMN)
        values = struct(*[name for name in self.schema.names if name not in self.keys])
        latest = versions.groupBy(*self.keys).agg(
            max_by(values, _BATCH_COLUMN).alias("newest")
        )
        return latest.select(*self.keys, "newest.*").select(*self.schema.names)

    def _live_batches(self) -> tuple[list[int], list[int]]:
        """Return the batch IDs of the latest snapshot, if any, and of the changes after it."""
        snapshot_ids = self._snapshots.batches()[-1:]
        return snapshot_ids, [
            b for b in self._changes.batches() if b > max(snapshot_ids, default=-1)
        ]

    @property
    def _changes(self) -> AppendTable:
        return AppendTable(self.spark, f"{self.folder}/changes", self.schema)

    @property
    def _snapshots(self) -> AppendTable:
        return AppendTable(self.spark, f"{self.folder}/snapshots", self.schema)
