"""Storage for nested sessions, partitioned by date and then by delivery ID."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit, struct, to_json, xxhash64

from visitloom.periods import Period, parse_day
from visitloom.runtime import create_local_dataframe
from visitloom.sources.folders import exists, write_json
from visitloom.sources.partitions import (
    list_partitions,
    read_partitions,
    overwrite_partitions,
)
from visitloom.sources.schemas import WEB_SESSIONS_SCHEMA


@dataclass(frozen=True)
class SessionStore:
    """A store at ``<data_dir>/web_sessions.parquet`` can be the input of every batch job."""

    spark: SparkSession
    folder: str

    def deliver(
        self,
        sessions: DataFrame,
        delivery_id: str | None = None,
        replacing: Collection[str] = (),
    ) -> None:
        """Append sessions to their date partitions, idempotently per ``delivery_id``.

        Only the dates in ``replacing`` are overwritten, so late-arriving rows do not remove
        existing data. The ID defaults to a content hash. Repeating a completed delivery is a
        no-op, and rerunning an interrupted one completes it.
        """
        sessions = sessions.to(WEB_SESSIONS_SCHEMA)
        replaced_days = sorted(set(replacing), key=parse_day)
        delivery_id = delivery_id or _compute_content_hash(sessions, replaced_days)
        if not re.fullmatch(r"[A-Za-z0-9][A-Za-z0-9_.-]*", delivery_id):
            raise ValueError(
                f"A delivery id has letters, digits and _.- only, unlike {delivery_id!r}"
            )
        marker_path = f"{self.folder}/_deliveries/{delivery_id}.json"
        if exists(self.spark, marker_path):
            return
        with_delivery_id = sessions.withColumn("delivery", lit(delivery_id))
        overwrite_partitions(with_delivery_id, self.folder, "date", "delivery")
        for day in replaced_days:
            self._empty_other_deliveries(day, delivery_id)
        write_json(self.spark, marker_path, {"replaced": replaced_days})

    def read(self, period: Period | None = None) -> DataFrame:
        """Read all sessions, or only those in ``period`` using partition pruning."""
        df = read_partitions(self.spark, self.folder, WEB_SESSIONS_SCHEMA)
        sessions = df.select(*WEB_SESSIONS_SCHEMA.names)
        return sessions.filter(period.covers("date")) if period else sessions

    def _empty_other_deliveries(self, day: str, delivery_id: str) -> None:
        partition_path = f"{self.folder}/date={day}"
        empty_df = create_local_dataframe(self.spark, [], WEB_SESSIONS_SCHEMA).drop(
            "date"
        )
        for other_id in set(list_partitions(self.spark, partition_path, "delivery")) - {
            delivery_id
        }:
            empty_df.write.mode("overwrite").parquet(
                f"{partition_path}/delivery={other_id}"
            )


def _compute_content_hash(sessions: DataFrame, replaced_days: list[str]) -> str:
    """Hash the session rows and replaced days. The result is independent of row order."""
    row_hash = xxhash64(to_json(struct("*"))).cast("decimal(38, 0)")
    row_count, hash_sum = sessions.agg(count("*"), F.sum(row_hash)).first()
    return (
        "rows-"
        + hashlib.sha256(
            f"{row_count} {hash_sum} {replaced_days}".encode()
        ).hexdigest()[:20]
    )
