"""Read corpus tables stored at ``<data_dir>/<name>.parquet`` as a Parquet file or directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table such as ``documents``, ``embeddings`` or ``benchmark`` with all its columns."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")
