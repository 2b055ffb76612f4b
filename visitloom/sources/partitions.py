"""Helpers for partitioned Parquet tables written with dynamic partition overwrite."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, array_compact, col, count, lit, when
from pyspark.sql.types import StructType

from visitloom.operators.joins import LookupTable
from visitloom.runtime import materialize, session_settings
from visitloom.sources.folders import list_directory

# Each partition needs a file regardless of its row count, so parallelize even small writes.
WRITE_SETTINGS = {"spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k"}

_LISTING_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


def overwrite_partitions(df: DataFrame, path: str, *partition_cols: str) -> None:
    """Overwrite the partitions present in ``df`` and leave all others untouched.

    Partitions are committed only after the whole write succeeds, so a retried or interrupted
    write never duplicates rows. Rebalancing writes a small partition as one file and splits a
    large one across many tasks.
    """
    writer = df.hint("rebalance", partition_cols[0]).write.partitionBy(*partition_cols)
    with session_settings(df.sparkSession, WRITE_SETTINGS):
        writer.mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(
            path
        )


def overwrite_partitions_without_null_columns(
    df: DataFrame, path: str, partition_col: str, optional_cols: Sequence[str]
) -> None:
    """Overwrite each partition, dropping any ``optional_cols`` that are entirely null in it.

    Partitions with the same all-null columns are written together.
    """
    df = materialize(df)
    null_cols_expr = array_compact(
        array(*[when(count(name) == 0, name) for name in optional_cols])
    )
    null_cols_lookup = LookupTable.of(
        df.groupBy(partition_col).agg(null_cols_expr.alias("_empty")), [partition_col]
    )
    for (null_cols,) in null_cols_lookup.table.select("_empty").distinct().collect():
        matching_rows = null_cols_lookup.attach_to(df).filter(
            col("_empty") == lit(null_cols)
        )
        overwrite_partitions(
            matching_rows.drop("_empty", *null_cols), path, partition_col
        )


def list_partitions(spark: SparkSession, path: str, partition_col: str) -> list[str]:
    """Return the partition values under ``path`` as strings."""
    prefix = f"{partition_col}="
    names = list_directory(spark, path)
    return [name.removeprefix(prefix) for name in names if name.startswith(prefix)]


def require_partitions(spark: SparkSession, path: str, partition_col: str) -> None:
    """Raise if ``path`` has no partitions, since it would otherwise be read as an empty table."""
    if not list_partitions(spark, path, partition_col):
        raise FileNotFoundError(f"There are no chunks in {path}")


def read_partitions(
    spark: SparkSession, path: str, schema: StructType | None = None
) -> DataFrame:
    """Read all partitions, matching columns by name and filling missing columns with null.

    If no schema is given, the file schemas are merged.
    """
    reader = (
        spark.read.schema(schema) if schema else spark.read.option("mergeSchema", True)
    )
    # Cap partition discovery parallelism; Spark would otherwise launch one task per directory.
    parallelism = str(spark.sparkContext.defaultParallelism)
    with session_settings(spark, {_LISTING_PARALLELISM_KEY: parallelism}):
        return reader.parquet(path)
