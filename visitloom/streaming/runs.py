"""Incremental execution of streaming queries over the data added since their last run."""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamWriter

from visitloom.runtime import session_settings
from visitloom.sources.partitions import WRITE_SETTINGS

FILES_PER_BATCH = 1_000

# State grows with the number of visitors, so use RocksDB to keep it off the executor heap.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def run_available_now(
    spark: SparkSession, writer: DataStreamWriter, checkpoint_path: str
) -> None:
    """Process all available input and stop. The next run resumes from ``checkpoint_path``."""
    writer = writer.option("checkpointLocation", checkpoint_path).trigger(
        availableNow=True
    )
    with session_settings(spark, _STATE_SETTINGS | WRITE_SETTINGS):
        query = writer.start()
    try:
        query.awaitTermination()
    finally:
        query.stop()
