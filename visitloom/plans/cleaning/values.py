"""Imputation, scaling and encoding of session columns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from visitloom.features.cleaned import fit_session_cleaner
from visitloom.features.sessions import flatten_sessions, fill_missing_counters
from visitloom.operators.cleaning import Cleaner, standardize_within
from visitloom.operators.codes import CodeBook
from visitloom.operators.imputation import fill_column, means, medians, modes
from visitloom.operators.nested import flatten_records
from visitloom.periods import TRAINING_YEAR, Period
from visitloom.runtime import run_concurrently
from visitloom.sources.chunks import ChunkDirectory
from visitloom.sources.tables import read_sessions
from visitloom.sources.workspace import Workspace

TEXT_COLUMNS = (
    "trafficSource_source",
    "trafficSource_medium",
    "trafficSource_campaign",
    "device_deviceCategory",
    "geoNetwork_country",
)
ENGAGEMENT_COLUMNS = ("totals_hits", "totals_pageviews", "totals_timeOnSite")
MODEL_INPUTS = (
    "totals_pageviews",
    "totals_timeOnSite",
    "trafficSource_source",
    "device_deviceCategory",
    "geoNetwork_country",
)


def impute_session_values(
    spark: SparkSession, data_dir: str, *, constant: str = "missing"
) -> DataFrame:
    """Compare median, mean, mode and constant imputation of missing session values."""
    flat_df = flatten_sessions(read_sessions(spark, data_dir))
    pageviews, duration = numeric_cols = ["totals_pageviews", "totals_timeOnSite"]
    country, campaign = categorical_cols = [
        "geoNetwork_country",
        "trafficSource_campaign",
    ]
    median, mean, mode = run_concurrently(
        spark,
        lambda: medians(flat_df, numeric_cols),
        lambda: means(flat_df, numeric_cols),
        lambda: modes(flat_df, categorical_cols),
    )
    return flat_df.withColumns(
        {name: col(name).cast("double") for name in numeric_cols}
    ).select(
        "session_id",
        fill_column(pageviews, median[pageviews]).alias("pageviews_median"),
        fill_column(pageviews, mean[pageviews]).alias("pageviews_mean"),
        fill_column(duration, median[duration]).alias("time_on_site_median"),
        fill_column(duration, mean[duration]).alias("time_on_site_mean"),
        fill_column(country, mode[country]).alias("country_mode"),
        fill_column(campaign, mode[campaign]).alias("campaign_mode"),
        fill_column(campaign, constant).alias("campaign_constant"),
    )


def scale_within_day(
    spark: SparkSession, data_dir: str, *, period: Period = TRAINING_YEAR
) -> DataFrame:
    """Standardise session hits, pageviews and duration within each day."""
    flat_df = flatten_sessions(read_sessions(spark, data_dir, period))
    engagement_df = flat_df.select("session_id", "date", *ENGAGEMENT_COLUMNS)
    return standardize_within(engagement_df, ["date"], ENGAGEMENT_COLUMNS)


def category_code_book(
    spark: SparkSession, data_dir: str, *, workspace: Workspace | None = None
) -> DataFrame:
    """Map categorical values and visitor IDs to consecutive integer codes in sorted order.

    Also saves the flattened, label-encoded sessions as ``encoded_sessions``.
    """
    workspace = workspace or Workspace.scratch(spark)
    renames = {column: column.partition("_")[2] for column in TEXT_COLUMNS}
    flat_df = flatten_records(
        read_sessions(spark, data_dir).drop("hits")
    ).withColumnsRenamed(renames)
    code_book = CodeBook.learn(flat_df, ["fullVisitorId", *renames.values()])
    workspace.save_table("encoded_sessions", code_book.encode(flat_df))
    return code_book.entries.select("column_name", "value", "code", "row_count")


def clean_new_sessions(
    spark: SparkSession,
    data_dir: str,
    *,
    period: Period = TRAINING_YEAR,
    cleaner: str | None = None,
    workspace: Workspace | None = None,
) -> DataFrame:
    """Clean sessions dated after the training period using the training statistics.

    ``cleaner`` is the directory of a saved cleaner. If omitted, a cleaner is first fitted on
    ``period`` and saved as the ``session_cleaner`` model.
    """
    if cleaner is None:
        cleaner = (workspace or Workspace.scratch(spark)).model_path("session_cleaner")
        train_df = flatten_sessions(read_sessions(spark, data_dir, period)).select(
            *MODEL_INPUTS
        )
        fit_session_cleaner(train_df).save(cleaner)
    new_df = flatten_sessions(
        read_sessions(spark, data_dir).filter(col("date") > period.end)
    )
    return Cleaner.load(spark, cleaner).clean(
        new_df.select("session_id", *MODEL_INPUTS)
    )


def daily_cleaning_job(
    spark: SparkSession,
    data_dir: str,
    *,
    period: Period = TRAINING_YEAR,
    chunk_days: int = 1,
    folder: str | None = None,
) -> DataFrame:
    """Write cleaned sessions in date chunks that share the same imputation, scaling and encoding.

    Transactions and revenue are labels and are not scaled. Returns the rows read back from storage.
    """
    label_cols = ["totals_transactions", "totals_transactionRevenue"]
    columns = [
        *label_cols,
        "totals_visits",
        *ENGAGEMENT_COLUMNS,
        "totals_bounces",
        *TEXT_COLUMNS,
    ]
    flat_df = flatten_sessions(read_sessions(spark, data_dir, period))
    filled_df = fill_missing_counters(flat_df.select("session_id", "date", *columns))
    folder = folder or Workspace.scratch(spark).table_path("cleaned_days")
    chunks = ChunkDirectory(spark, folder, period, chunk_days)
    chunks.write(fit_session_cleaner(filled_df).clean(filled_df))
    return chunks.read().select("session_id", "date", "chunk", *columns)
