"""Readers for input tables, each a Parquet file or directory at ``<data_dir>/<name>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from visitloom.periods import Period
from visitloom.sources.folders import exists, is_directory
from visitloom.sources.schemas import TABLE_SCHEMAS


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema to avoid schema inference from file footers."""
    df = spark.read.schema(TABLE_SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")
    # Partition discovery adds partition columns even if they are not in the declared schema.
    return df.select(*TABLE_SCHEMAS[name].names)


def read_sessions(
    spark: SparkSession, data_dir: str, period: Period | None = None
) -> DataFrame:
    """Read the nested sessions, optionally filtered to ``period``."""
    sessions = read_table(spark, data_dir, "web_sessions")
    return sessions.filter(period.covers("date")) if period else sessions


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int
) -> DataFrame:
    """Read a table's existing and newly arriving files as a stream."""
    path = f"{data_dir}/{name}.parquet"
    if not exists(spark, path):
        raise FileNotFoundError(f"There is no table at {path}")
    if not is_directory(spark, path):
        # The file source requires a directory or glob, so match a single file with a glob.
        path = f"{data_dir}/{{{name}}}.parquet"
    reader = spark.readStream.schema(TABLE_SCHEMAS[name]).option(
        "maxFilesPerTrigger", files_per_batch
    )
    return reader.parquet(path)
