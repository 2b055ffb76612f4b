"""Skew-aware joins between detail rows and per-key lookup tables."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    spark_partition_id,
)
from pyspark.sql.types import ArrayType, BinaryType, StringType, StructType

from visitloom.functions.arithmetic import sum_columns, zero_if_null
from visitloom.runtime import materialize

MAX_BROADCAST_BYTES = 32 * 2**20
MAX_ROWS_PER_KEY_AND_TASK = 500_000
MAX_SALTED_KEYS = 100_000

_SALT_COL = "_salt"
_SALT_COUNT_COL = "_salts"


def left_join(
    left_df: DataFrame, right_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Left join on ``keys`` with null-safe equality, preserving the column order of ``left_df``."""
    aliases = {key: f"_other_{key}" for key in keys}
    conditions = [col(key).eqNullSafe(col(alias)) for key, alias in aliases.items()]
    return left_df.join(right_df.withColumnsRenamed(aliases), conditions, "left").drop(
        *aliases.values()
    )


def row_bytes(schema: StructType) -> Column:
    """Estimate the in-memory size in bytes of a row of scalars and numeric arrays."""
    sizes = [lit(16 * len(schema)).cast("long")]
    for field in schema:
        if isinstance(field.dataType, StringType | BinaryType):
            sizes.append(zero_if_null(octet_length(field.name)))
        elif isinstance(field.dataType, ArrayType):
            sizes.append(zero_if_null(array_size(field.name)) * 8)
    return sum_columns(sizes)


@dataclass(frozen=True)
class LookupTable:
    """A table with at most one row per key, and a size estimate for choosing the join strategy."""

    table: DataFrame
    keys: Sequence[str]
    size_bytes: int

    @classmethod
    def of(cls, table: DataFrame, keys: Sequence[str]) -> LookupTable:
        """Checkpoint the table and estimate its size."""
        checkpoint_df = materialize(table)
        return cls(
            checkpoint_df,
            keys,
            checkpoint_df.agg(
                zero_if_null(F.sum(row_bytes(checkpoint_df.schema)))
            ).first()[0],
        )

    def attach_to(self, df: DataFrame) -> DataFrame:
        """Left join the lookup table onto ``df``. Its columns are null for unmatched keys."""
        if self.size_bytes <= MAX_BROADCAST_BYTES:
            return left_join(df, broadcast(self.table), self.keys)
        return _salted_join(df, self.table, self.keys)


def _salted_join(df: DataFrame, table: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Run a sort-merge left join, salting each skewed key in proportion to its row count.

    The salt is derived from the input partition ID. Unlike a row hash, it spreads exact
    duplicates, and unlike a random salt, it is stable across task retries.
    The list of skewed keys is broadcast, so its size is capped. Any key beyond the cap is joined
    unsalted and accounts for less than ``1 / MAX_SALTED_KEYS`` of the rows.
    """
    skewed_keys_df = materialize(
        df.groupBy(*keys)
        .agg(
            ceil(count("*") / MAX_ROWS_PER_KEY_AND_TASK)
            .cast("int")
            .alias(_SALT_COUNT_COL)
        )
        .filter(col(_SALT_COUNT_COL) > 1)
        .orderBy(desc(_SALT_COUNT_COL))
        .limit(MAX_SALTED_KEYS)
    )
    num_salts = coalesce(_SALT_COUNT_COL, lit(1))

    def add_salt(input_df: DataFrame, salt: Column) -> DataFrame:
        return (
            left_join(input_df, broadcast(skewed_keys_df), keys)
            .withColumn(_SALT_COL, salt)
            .drop(_SALT_COUNT_COL)
        )

    salted_df = add_salt(df, pmod(spark_partition_id(), num_salts))
    replicated_df = add_salt(table, explode(sequence(lit(0), num_salts - 1)))
    return left_join(salted_df, replicated_df.hint("merge"), [*keys, _SALT_COL]).drop(
        _SALT_COL
    )
