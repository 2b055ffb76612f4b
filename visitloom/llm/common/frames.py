"""Small DataFrame helpers."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit

from visitloom.runtime import materialize, session_settings

_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def checkpoint_and_free_shuffles(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to the shared directory and let Spark clean up upstream shuffle files."""
    with session_settings(df.sparkSession, _SHUFFLE_CLEANUP_CONF):
        # Spark reads this setting when a DataFrame is created, so create a new one.
        return materialize(df.select("*"))


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, replacing null text with an empty string."""
    text = coalesce(col("text").cast("string"), lit(""))
    return docs.select(col("doc_id").cast("long").alias("doc_id"), text.alias("text"))


def unique_column_names(df: DataFrame, *base_names: str) -> list[str]:
    """Return temporary column names that do not collide with any column of ``df``."""
    existing = {name.lower() for name in df.columns}
    prefix = "_"
    while any(prefix + base_name in existing for base_name in base_names):
        prefix += "_"
    return [prefix + base_name for base_name in base_names]


def file_order_keys(df: DataFrame) -> list[Column]:
    """Return sort keys for the row order of the source Parquet files, or [] for other sources."""
    try:
        metadata = df.metadataColumn("_metadata")
        keys = [metadata["file_path"], metadata["row_index"]]
        df.select(*keys)
    except AnalysisException:
        return []
    return keys
