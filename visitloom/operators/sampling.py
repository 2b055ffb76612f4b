"""Deterministic splits and samples that are independent of row and file order."""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bround,
    col,
    concat,
    count,
    count_if,
    explode,
    least,
    lit,
    md5,
    sequence,
    struct,
    to_json,
    try_divide,
    unhex,
    when,
)

from visitloom.functions.arithmetic import flag, zero_if_null
from visitloom.functions.draws import SEED, uniform_draw
from visitloom.operators.joins import LookupTable
from visitloom.operators.ordering import with_running_totals
from visitloom.runtime import run_concurrently

TRAIN = "train"
TEST = "test"
TEST_SHARE = 0.2

_COPIES_PER_CHUNK = 10_000


def with_holdout(
    df: DataFrame,
    keys: Sequence[str],
    test_fraction: float = TEST_SHARE,
    seed: int = SEED,
) -> DataFrame:
    """Add a ``split`` column, assigned per key so that no key appears in both train and test."""
    is_test = uniform_draw("holdout", keys, seed) < test_fraction
    return df.withColumn("split", when(is_test, TEST).otherwise(TRAIN))


def split_train_test(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the train and test sets defined by the ``split`` column."""
    return df.filter(col("split") == TRAIN), df.filter(col("split") == TEST)


def with_class_weights(df: DataFrame, label_col: str) -> DataFrame:
    """Add a ``weight`` column with mean 1 that balances the classes of a 0/1 label."""
    total, positives = df.agg(count("*"), count_if(col(label_col) == 1)).first()
    num_classes = 2 if 0 < positives < total else 1
    class_size = when(col(label_col) == 1, positives).otherwise(total - positives)
    return df.withColumn("weight", try_divide(lit(total / num_classes), class_size))


def repeat_rows(
    df: DataFrame,
    num_copies: Column,
    num_partitions: int | None = None,
    number: str | None = None,
) -> DataFrame:
    """Replicate each row ``num_copies`` times, distributing large counts across tasks.

    If given, ``number`` names an output column for the 1-based index of each copy.
    """
    chunk_starts = sequence(lit(1), col("_times"), lit(_COPIES_PER_CHUNK))
    chunks_df = (
        df.withColumn("_times", num_copies.cast("long"))
        .filter(col("_times") > 0)
        .withColumn("_first", explode(chunk_starts))
    )
    rebalanced_df = (
        chunks_df.repartition(num_partitions)
        if num_partitions
        else chunks_df.hint("rebalance")
    )
    chunk_end = least("_times", col("_first") + (_COPIES_PER_CHUNK - 1))
    copies_df = rebalanced_df.withColumn(
        "_copy", explode(sequence("_first", chunk_end))
    )
    return copies_df.select(
        *df.columns, *([col("_copy").alias(number)] if number else [])
    )


def stratified_sample(
    df: DataFrame, group_cols: Sequence[str], fraction: float, seed: int = SEED
) -> DataFrame:
    """Sample ``fraction`` of each group without replacement, rounding sample sizes half to even.

    Every row, including each duplicate, gets its own sort key from a seeded hash of its content,
    and the lowest keys in each group are selected. Only these keys are sorted. Full rows are then
    filtered before any shuffle, using a per-group cutoff and a small lookup of sampled duplicates.
    """
    if not 0 <= fraction <= 1:
        raise ValueError(f"A share lies from 0 to 1, unlike {fraction}")
    hash_input = concat(lit(str(seed)), to_json(struct(*df.columns)))
    hashed_df = df.withColumn("_digest", unhex(md5(hash_input)))
    counts_df = hashed_df.groupBy(*group_cols, "_digest").count()
    copies_df = repeat_rows(counts_df, col("count"), number="_number").withColumn(
        "rows", lit(1)
    )
    is_first = col("_number") == 1
    duplicate_hash = unhex(md5(concat(F.hex("_digest"), "_number")))
    sort_keys_df = copies_df.withColumn(
        "_lot", when(is_first, col("_digest")).otherwise(duplicate_hash)
    )
    sample_size = bround(col("rows_in_all") * lit(Decimal(str(fraction))))
    sampled_keys_df = with_running_totals(
        sort_keys_df, group_cols, ["_lot"], ["rows"]
    ).filter(col("rows_so_far") <= sample_size)

    cutoffs_df = sampled_keys_df.groupBy(*group_cols).agg(
        F.max("_lot").alias("_cut_off")
    )
    duplicates_df = (
        sampled_keys_df.filter(~is_first)
        .groupBy("_digest")
        .agg(count("*").alias("_further"))
    )
    lookup_builders = partial(LookupTable.of, cutoffs_df, group_cols), partial(
        LookupTable.of, duplicates_df, ["_digest"]
    )
    for lookup in run_concurrently(df.sparkSession, *lookup_builders):
        hashed_df = lookup.attach_to(hashed_df)
    num_copies = flag(col("_digest") <= col("_cut_off")) + zero_if_null("_further")
    sampled_df = hashed_df.filter(num_copies > 0).dropDuplicates(["_digest"])
    return repeat_rows(sampled_df, num_copies).select(*df.columns)
