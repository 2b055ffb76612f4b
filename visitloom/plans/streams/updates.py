"""Incremental streaming jobs that process the available files, stop and return the updated table.

Rerunning a job with the same workspace resumes from its checkpoint, including after a failure.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, count_if

from visitloom.features.interactions import filter_net_purchases
from visitloom.features.sessions import sales_sessions, with_purchase_label
from visitloom.features.visitors import CHURN_GAP_DAYS
from visitloom.functions.arithmetic import zero_if_null
from visitloom.functions.sessions import session_day
from visitloom.models.classifiers import LOGISTIC, Logistic
from visitloom.models.predictor import Predictor
from visitloom.periods import TRAINING_YEAR, Period
from visitloom.plans.purchases.prediction import PURCHASE
from visitloom.sources.tables import read_sessions, stream_table
from visitloom.sources.workspace import Workspace
from visitloom.streaming.arrivals import (
    create_date_partitioned_writer,
    parse_session_exports,
    build_scoring_stream,
)
from visitloom.streaming.runs import FILES_PER_BATCH, run_available_now
from visitloom.streaming.traffic import build_daily_traffic_stream
from visitloom.streaming.visitors import (
    build_activity_stream,
    build_purchase_totals_stream,
    with_current_churn,
)


def stream_daily_traffic(
    spark: SparkSession,
    data_dir: str,
    *,
    files_per_batch: int = FILES_PER_BATCH,
    workspace: Workspace | None = None,
) -> DataFrame:
    """Update ``daily_traffic`` with daily visits, engagement and revenue, including late data."""
    workspace = workspace or Workspace.scratch(spark)
    sessions = stream_table(spark, data_dir, "web_sessions", files_per_batch)
    writer, traffic_table = build_daily_traffic_stream(
        sessions, workspace.table_path("daily_traffic")
    )
    run_available_now(spark, writer, workspace.progress_path("daily_traffic"))
    return traffic_table.read()


def stream_churn_upsert(
    spark: SparkSession,
    data_dir: str,
    *,
    gap_days: int = CHURN_GAP_DAYS,
    files_per_batch: int = FILES_PER_BATCH,
    workspace: Workspace | None = None,
) -> DataFrame:
    """Upsert into ``visitor_activity`` and return churn status as of the latest session."""
    workspace = workspace or Workspace.scratch(spark)
    sessions = stream_table(spark, data_dir, "web_sessions", files_per_batch)
    writer, activity_table = build_activity_stream(
        sessions, workspace.table_path("visitor_activity")
    )
    run_available_now(spark, writer, workspace.progress_path("visitor_activity"))
    return with_current_churn(activity_table.read(), gap_days)


def stream_interaction_upsert(
    spark: SparkSession,
    data_dir: str,
    *,
    files_per_batch: int = FILES_PER_BATCH,
    workspace: Workspace | None = None,
) -> DataFrame:
    """Upsert into ``purchase_totals`` and return each visitor's net purchases to date."""
    workspace = workspace or Workspace.scratch(spark)
    sessions = stream_table(spark, data_dir, "web_sessions", files_per_batch)
    writer, totals_table = build_purchase_totals_stream(
        sessions, workspace.table_path("purchase_totals")
    )
    run_available_now(spark, writer, workspace.progress_path("purchase_totals"))
    return filter_net_purchases(totals_table.read())


def stream_export_ingest(
    spark: SparkSession,
    data_dir: str,
    *,
    files_per_batch: int = FILES_PER_BATCH,
    workspace: Workspace | None = None,
) -> DataFrame:
    """Parse new JSON sessions into ``decoded_exports`` and summarize each stored day."""
    workspace = workspace or Workspace.scratch(spark)
    output_path = workspace.table_path("decoded_exports")
    parsed_df = parse_session_exports(
        stream_table(spark, data_dir, "session_exports", files_per_batch)
    )
    run_available_now(
        spark,
        create_date_partitioned_writer(parsed_df, output_path),
        workspace.progress_path("decoded_exports"),
    )
    stored_df = spark.read.schema(parsed_df.schema).parquet(output_path)
    return stored_df.groupBy("date").agg(
        count("*").alias("sessions"),
        count_if("unreadable").alias("unreadable"),
        count_distinct("geoNetwork_country").alias("countries"),
        zero_if_null(F.sum("totals_pageviews")).alias("pageviews"),
        zero_if_null(F.sum("totals_transactionRevenue")).alias("revenue_micros"),
    )


def stream_purchase_scoring(
    spark: SparkSession,
    data_dir: str,
    *,
    period: Period = TRAINING_YEAR,
    files_per_batch: int = FILES_PER_BATCH,
    workspace: Workspace | None = None,
) -> DataFrame:
    """Append each new session's purchase probability to ``purchase_scores``.

    Uses the workspace's ``purchase_logistic_regression`` model, training it on ``period`` first if
    it does not exist.
    """
    workspace = workspace or Workspace.scratch(spark)
    model_path = workspace.model_path(PURCHASE.model_name(LOGISTIC))
    if not Predictor.is_saved(spark, model_path):
        examples = with_purchase_label(
            sales_sessions(read_sessions(spark, data_dir, period))
        )
        PURCHASE.train({LOGISTIC: Logistic()}, examples, workspace)
    sessions = stream_table(spark, data_dir, "web_sessions", files_per_batch)
    writer, scores_table = build_scoring_stream(
        with_purchase_label(sales_sessions(sessions, keep=[session_day()])),
        Predictor.load(spark, model_path),
        workspace.table_path("purchase_scores"),
    )
    run_available_now(spark, writer, workspace.progress_path("purchase_scores"))
    return scores_table.read().select(
        "session_id", "date", "made_purchase", "probability", "predicted_made_purchase"
    )
