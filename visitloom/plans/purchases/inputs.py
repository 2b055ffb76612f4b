"""Datasets, train/test splits, class weights and feature vectors for purchase models."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, map_keys

from visitloom.features.sessions import (
    purchase_features,
    sales_sessions,
    session_extract,
    with_purchase_label,
)
from visitloom.functions.arithmetic import zero_if_null
from visitloom.functions.draws import SEED
from visitloom.functions.sessions import session_day
from visitloom.models.inputs import (
    VECTOR_COL,
    Features,
    InputEncoder,
    CategoryEncoding,
    nonzero_entries,
    with_hashed_categories,
)
from visitloom.operators.codes import value_counts
from visitloom.operators.sampling import TEST_SHARE, with_class_weights, with_holdout
from visitloom.periods import TRAINING_YEAR, Period
from visitloom.runtime import materialize
from visitloom.sources.tables import read_sessions
from visitloom.sources.workspace import Workspace

NUMERIC_COLUMNS = ("pageviews", "timeOnSite")
TEXT_COLUMNS = ("source", "deviceCategory", "country")


def purchase_dataset(
    spark: SparkSession,
    data_dir: str,
    *,
    period: Period = TRAINING_YEAR,
    workspace: Workspace | None = None,
) -> DataFrame:
    """Build one labelled example per session and save the result as ``purchase_features``."""
    workspace = workspace or Workspace.scratch(spark)
    sessions_df = read_sessions(spark, data_dir, period)
    return workspace.save_table("purchase_features", purchase_features(sessions_df))


def session_holdout_split(
    spark: SparkSession,
    data_dir: str,
    *,
    period: Period = TRAINING_YEAR,
    test_share: float = TEST_SHARE,
    seed: int = SEED,
) -> DataFrame:
    """Deterministically assign each session to the train or test split."""
    sales_df = sales_sessions(
        read_sessions(spark, data_dir, period), keep=[session_day()]
    )
    labelled_df = with_purchase_label(sales_df).select(
        "session_id", "date", "made_purchase"
    )
    return with_holdout(labelled_df, ["session_id"], test_share, seed)


def purchase_class_weights(
    spark: SparkSession, data_dir: str, *, period: Period = TRAINING_YEAR
) -> DataFrame:
    """Add class weights that balance purchasing and non-purchasing sessions."""
    labelled_df = with_purchase_label(
        sales_sessions(read_sessions(spark, data_dir, period))
    )
    return with_class_weights(
        labelled_df.select("session_id", "made_purchase"), "made_purchase"
    )


def assemble_model_inputs(
    spark: SparkSession,
    data_dir: str,
    *,
    period: Period = TRAINING_YEAR,
    workspace: Workspace | None = None,
) -> DataFrame:
    """Assemble session vectors of z-scores and one-hot features, and unpack them for inspection.

    Saves ``session_vectors`` and the index-to-feature mapping ``vector_positions``. The encoder is
    saved as the ``session_inputs`` model for reuse on new data.
    """
    workspace = workspace or Workspace.scratch(spark)
    sessions_df = session_extract(read_sessions(spark, data_dir, period))
    df = sessions_df.select("session_id", *TEXT_COLUMNS, *NUMERIC_COLUMNS)
    encoder = InputEncoder.learn(
        df, Features(NUMERIC_COLUMNS, TEXT_COLUMNS, standardize=True)
    )
    encoder.save(workspace.model_path("session_inputs"))
    vectors_df = encoder.with_vectors(
        df, CategoryEncoding.INDICATORS
    ).withColumnRenamed(VECTOR_COL, "inputs")
    saved_tables = workspace.save_tables(
        session_vectors=vectors_df, vector_positions=encoder.indicator_positions()
    )
    unpacked_df = saved_tables["session_vectors"].withColumn(
        "entries", nonzero_entries("inputs")
    )
    one_hot_indices = F.slice(
        map_keys("entries"), -len(TEXT_COLUMNS), len(TEXT_COLUMNS)
    )
    return unpacked_df.select(
        "session_id",
        *TEXT_COLUMNS,
        zero_if_null(col("entries")[0]).alias("pageviews_input"),
        zero_if_null(col("entries")[1]).alias("time_on_site_input"),
        lit(encoder.width(CategoryEncoding.INDICATORS)).alias("width"),
        one_hot_indices[0].alias("source_slot"),
        one_hot_indices[1].alias("device_slot"),
        one_hot_indices[2].alias("country_slot"),
    )


def hash_session_categories(
    spark: SparkSession,
    data_dir: str,
    *,
    period: Period = TRAINING_YEAR,
    width: int = 256,
    workspace: Workspace | None = None,
) -> DataFrame:
    """Return the hash bucket of each source, device and country to help identify collisions.

    Also saves each session's hashed feature vector as ``hashed_sessions``.
    """
    workspace = workspace or Workspace.scratch(spark)
    df = session_extract(read_sessions(spark, data_dir, period)).select(
        "session_id", *TEXT_COLUMNS
    )
    workspace.save_table(
        "hashed_sessions", with_hashed_categories(df, TEXT_COLUMNS, width, "inputs")
    )
    counts_df = materialize(
        value_counts(df, TEXT_COLUMNS).filter(col("value").isNotNull())
    )

    def get_hash_buckets(feature: str) -> DataFrame:
        values_df = counts_df.filter(col("column_name") == feature).withColumn(
            feature, col("value")
        )
        return with_hashed_categories(values_df, [feature], width, "inputs").select(
            col("column_name").alias("feature"),
            "value",
            col("row_count").alias("sessions"),
            map_keys(nonzero_entries("inputs"))[0].alias("slot"),
        )

    return reduce(DataFrame.union, map(get_hash_buckets, TEXT_COLUMNS))
