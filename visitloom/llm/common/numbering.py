"""Consecutive row numbering for groups of any size, with a single shuffle of the rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, count, row_number

from visitloom.llm.common.frames import unique_column_names
from visitloom.operators.ordering import with_running_totals


def with_row_numbers(
    df: DataFrame,
    output_col: str,
    group_by: Sequence[str],
    bucket: Column,
    order_by: Sequence[Column],
) -> DataFrame:
    """Add a 0-based row number within each group, ordered by ``bucket`` and then ``order_by``.

    ``bucket`` splits each group into small ranges; it and the ``group_by`` columns must be non-null.
    Only bucket sizes are accumulated across a group, so a task processes one bucket at a time. The
    numbering depends only on row values, regardless of partitioning or retries.
    """
    bucket_col, size_col, offset_col = unique_column_names(
        df, "cell", "cell_size", "before"
    )
    keys = [*group_by, bucket_col]
    bucketed = df.withColumn(bucket_col, bucket)
    sizes = bucketed.groupBy(*keys).agg(count("*").alias(size_col))
    offsets = with_running_totals(sizes, group_by, [bucket_col], [size_col]).select(
        *keys, (col(f"{size_col}_so_far") - col(size_col)).alias(offset_col)
    )
    local_idx = row_number().over(Window.partitionBy(*keys).orderBy(*order_by)) - 1
    joined = bucketed.join(offsets.hint("shuffle_hash"), keys)
    return joined.withColumn(output_col, col(offset_col) + local_idx).drop(
        bucket_col, offset_col
    )
