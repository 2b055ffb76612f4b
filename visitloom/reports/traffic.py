"""Traffic volume and engagement report by source, device and country."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_distinct,
    count_if,
    inline,
    lit,
    struct,
    try_divide,
    when,
)

from visitloom.operators.ordering import top_rows_where
from visitloom.runtime import create_local_dataframe

OVERALL = "overall"
SECTIONS = {
    "source": "trafficSource.source",
    "device": "device.deviceCategory",
    "country": "geoNetwork.country",
}


def build_traffic_report(sessions: DataFrame, max_countries: int = 10) -> DataFrame:
    """Compute metrics overall, by source, by device and for the top countries by average pageviews.

    ``visits`` counts distinct visit IDs in the overall section and sessions in the others. A bounce
    is a session with one pageview. All sections are computed in a single pass.
    """
    section_structs = [
        _build_section_struct(name, col(field), lit(None))
        for name, field in SECTIONS.items()
    ]
    exploded = sessions.select(
        inline(
            array(
                _build_section_struct(OVERALL, lit(None), col("visitId")),
                *section_structs,
            )
        ),
        lit(1).alias("session"),
        "totals.pageviews",
        "totals.timeOnSite",
    )
    # The placeholder affects no metric but ensures an overall row for a day without sessions.
    placeholder = create_local_dataframe(
        sessions.sparkSession, [(OVERALL,)], "section string"
    )
    session_count = count("session")
    visits = when(col("section") == OVERALL, count_distinct("visit")).otherwise(
        session_count
    )
    report = (
        exploded.unionByName(placeholder, allowMissingColumns=True)
        .groupBy("section", "label")
        .agg(
            visits.alias("visits"),
            avg("pageviews").alias("avg_pageviews"),
            avg("timeOnSite").alias("avg_time_on_site"),
            try_divide(count_if(col("pageviews") == 1), session_count).alias(
                "bounce_rate"
            ),
        )
    )
    return top_rows_where(
        report, col("section") == "country", "avg_pageviews", ["label"], max_countries
    )


def _build_section_struct(section: str, label: Column, visit_id: Column) -> Column:
    return struct(
        lit(section).alias("section"), label.alias("label"), visit_id.alias("visit")
    )
