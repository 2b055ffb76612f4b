"""Skew-tolerant rankings, running totals and transition counts within groups.

A window partitioned only by group would send a large group to a single task. Instead, rows are
range-partitioned evenly, each partition is processed independently, and a few summary rows per
partition correct the results across partition boundaries.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    col,
    desc_nulls_last,
    lead,
    lit,
    row_number,
    spark_partition_id,
    struct,
    when,
)

from visitloom.functions.arithmetic import zero_if_null
from visitloom.operators.joins import left_join
from visitloom.runtime import materialize

MAX_ROWS_PER_WINDOW = 1_000_000

_PARTITION_COL = "_block"


def top_per_group(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str], count: int
) -> DataFrame:
    """Return the top ``count`` rows per group, with a 1-based ``position`` column.

    Spark applies the group limit within each task before the shuffle.
    """
    position = row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn("position", position).filter(col("position") <= count)


def top_rows(
    df: DataFrame, metric_col: str, tiebreakers: Sequence[str], count: int
) -> DataFrame:
    """Return the top ``count`` rows by ``metric_col``, then ``tiebreakers``, with nulls last."""
    return df.orderBy(
        desc_nulls_last(metric_col), *map(asc_nulls_last, tiebreakers)
    ).limit(count)


def top_rows_where(
    df: DataFrame,
    condition: Column,
    metric_col: str,
    tiebreakers: Sequence[str],
    count: int,
) -> DataFrame:
    """Apply the ``top_rows`` limit to rows matching ``condition`` and pass the rest through.

    Non-matching rows are partitioned by ``tiebreakers``, so there must be few of them per value.
    """
    keys = [condition, *[when(~condition, col(name)) for name in tiebreakers]]
    order = [desc_nulls_last(metric_col), *map(asc_nulls_last, tiebreakers)]
    rank = row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return (
        df.withColumn("_place", rank)
        .filter(~condition | (col("_place") <= count))
        .drop("_place")
    )


def with_running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    sum_cols: Sequence[str],
) -> DataFrame:
    """Add an inclusive running total and a group total for each column in ``sum_cols``.

    The new columns are ``<column>_so_far`` and ``<column>_in_all``. Rows must be unique on ``keys``
    and ``order``, as they are after grouping by those columns.
    """
    partitioned_df = _range_partition_and_sort(df, [*keys, *order])
    window = Window.partitionBy(*keys, _PARTITION_COL).orderBy(*order)
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    totals = []
    for name in sum_cols:
        totals += [
            (F.sum(name).over(running_window) + zero_if_null(f"_{name}_before")).alias(
                f"{name}_so_far"
            ),
            (F.sum(name).over(full_window) + zero_if_null(f"_{name}_elsewhere")).alias(
                f"{name}_in_all"
            ),
        ]
    offsets_df = broadcast(_cross_partition_totals(partitioned_df, keys, sum_cols))
    return left_join(partitioned_df, offsets_df, [*keys, _PARTITION_COL]).select(
        *df.columns, *totals
    )


def _cross_partition_totals(
    partitioned_df: DataFrame, keys: Sequence[str], sum_cols: Sequence[str]
) -> DataFrame:
    """Compute each group's totals from preceding partitions and from all other partitions.

    Returns at most two rows per partition, since only its first and last groups can span a boundary.
    """
    group_window = Window.partitionBy(*keys)
    totals = []
    for name in sum_cols:
        totals += [
            (F.sum(name).over(group_window.orderBy(_PARTITION_COL)) - col(name)).alias(
                f"_{name}_before"
            ),
            (F.sum(name).over(group_window) - col(name)).alias(f"_{name}_elsewhere"),
        ]
    return (
        partitioned_df.groupBy(*keys, _PARTITION_COL)
        .agg(*[F.sum(name).alias(name) for name in sum_cols])
        .select(
            *keys,
            _PARTITION_COL,
            *totals,
            F.count("*").over(group_window).alias("_pieces"),
        )
        .filter(col("_pieces") > 1)
    )


def count_transitions(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    value_col: str,
    max_group_size: int | None = None,
) -> DataFrame:
    """Count transitions from ``value_col`` to the next value in its group, named ``following``.

    Transitions to null are excluded, and ties in ``order`` are broken by value. Passing an
    estimated ``max_group_size`` saves a scan; it only selects the plan and never affects the result.
    """
    order = [*order, value_col]
    if max_group_size is None:
        max_group_size = (
            df.groupBy(*keys).count().agg(zero_if_null(F.max("count"))).first()[0]
        )
    if max_group_size <= MAX_ROWS_PER_WINDOW:
        pairs_df = _adjacent_pairs(df, keys, order, value_col, value_col)
    else:
        pairs_df = _adjacent_pairs_by_partition(df, keys, order, value_col)
    transitions_df = pairs_df.filter(col("following").isNotNull() & (col("count") > 0))
    return transitions_df.groupBy(value_col, "following").agg(
        F.sum("count").alias("count")
    )


def _adjacent_pairs(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], from_col: str, to_col: str
) -> DataFrame:
    next_value = lead(to_col).over(Window.partitionBy(*keys).orderBy(*order))
    return df.select(from_col, next_value.alias("following"), lit(1).alias("count"))


def _adjacent_pairs_by_partition(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], value_col: str
) -> DataFrame:
    counts_df = _range_partition_and_sort(
        df.groupBy(*keys, *order).count(), [*keys, *order]
    )
    boundaries_df = counts_df.groupBy(*keys, _PARTITION_COL).agg(
        F.min(struct(*order))[value_col].alias("first"),
        F.max(struct(*order))[value_col].alias("last"),
    )
    within_partition_df = _adjacent_pairs(
        counts_df, [*keys, _PARTITION_COL], order, value_col, value_col
    )
    cross_partition_df = _adjacent_pairs(
        boundaries_df, keys, [_PARTITION_COL], "last", "first"
    )
    duplicate_pairs_df = counts_df.select(value_col, value_col, col("count") - 1)
    return within_partition_df.union(cross_partition_df).union(duplicate_pairs_df)


def _range_partition_and_sort(
    df: DataFrame, order: Sequence[Column | str]
) -> DataFrame:
    """Range-partition by ``order`` and add the partition ID.

    The result is materialized because Spark resamples the range boundaries on every action.
    """
    return materialize(
        df.repartitionByRange(*order).withColumn(_PARTITION_COL, spark_partition_id())
    )
