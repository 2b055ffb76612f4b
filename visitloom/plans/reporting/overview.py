"""Traffic and sales summary reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from visitloom.features.sessions import sales_sessions
from visitloom.periods import REPORT_DAY, TRAINING_YEAR, Period
from visitloom.reports.sales import build_sales_breakdown
from visitloom.reports.traffic import build_traffic_report
from visitloom.sources.tables import read_sessions
from visitloom.sources.workspace import Workspace


def traffic_day_report_job(
    spark: SparkSession, data_dir: str, *, day: str = REPORT_DAY
) -> DataFrame:
    """Report a day's visits, engagement and bounces.

    Includes overall totals and breakdowns by source, device and top countries.
    """
    return build_traffic_report(read_sessions(spark, data_dir, Period.of_day(day)))


def sales_table(
    spark: SparkSession,
    data_dir: str,
    *,
    period: Period = TRAINING_YEAR,
    workspace: Workspace | None = None,
) -> DataFrame:
    """Save session channel, device, country and sales as the flat table ``sales_sessions``."""
    workspace = workspace or Workspace.scratch(spark)
    sessions_df = read_sessions(spark, data_dir, period)
    return workspace.save_table("sales_sessions", sales_sessions(sessions_df))


def sales_breakdown_job(
    spark: SparkSession,
    data_dir: str,
    *,
    period: Period = TRAINING_YEAR,
    workspace: Workspace | None = None,
) -> DataFrame:
    """Break down visits, transactions and revenue by source, device and country.

    Saves ``sales_sessions`` and builds the report from that table.
    """
    return build_sales_breakdown(
        sales_table(spark, data_dir, period=period, workspace=workspace)
    )
