"""Minimum route lead times, derived from reported transit times."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    isnotnull,
    isnull,
    lit,
    struct,
)

from lanewright.functions.measures import lead_time_minutes
from lanewright.operators.joins import lookup_join
from lanewright.settings import Settings
from lanewright.sources.tables import Tables
from lanewright.vocabulary import ROUTE_KEY

# The currently applied report per route. Maintained by both the daily job and the stream.
REPORT_TABLE = "applied_transit_reports"
REPORT_COLUMNS = [*ROUTE_KEY, "transittime", "loaded_at"]

# Replaces a null lead time in comparisons. It is outside the range of an integer column.
_NULL_SENTINEL = 2**31


def get_latest_reports(reports: DataFrame) -> DataFrame:
    """Return the latest report per route, with the ``minleadtime`` derived from it.

    Ties are broken by the longest transit time. This is a plain aggregation, so it works on both
    batch and streaming DataFrames.
    """
    return (
        reports.dropna(subset=ROUTE_KEY)
        .groupBy(*ROUTE_KEY)
        .agg(F.max(struct("loaded_at", "transittime")).alias("report"))
        .select(*ROUTE_KEY, "report.transittime", "report.loaded_at")
        .withColumn("minleadtime", lead_time_minutes(col("transittime")))
    )


def with_lead_times(routes: DataFrame, latest_reports: DataFrame) -> DataFrame:
    """Update ``minleadtime`` on each route row, adding ``old_minleadtime`` and ``matched``.

    A null transit time sets the lead time to null. Routes without a report keep their lead time.
    """
    updates = latest_reports.selectExpr(
        *ROUTE_KEY, "minleadtime AS reported", "true AS matched"
    )
    return (
        lookup_join(routes, updates, ROUTE_KEY, "left")
        .withColumns(
            {
                "minleadtime": expr("if(matched, reported, minleadtime)"),
                "old_minleadtime": col("minleadtime"),
                "matched": isnotnull("matched"),
            }
        )
        .drop("reported")
    )


def reported_routes(tables: Tables, settings: Settings) -> DataFrame:
    """Return each reported route with its latest report and ``sourcing_rows`` count.

    ``differs`` is true if the lead time of any of those rows differs from the reported one.
    """
    route_stats = tables.sourcing.groupBy(*ROUTE_KEY).agg(
        count(lit(1)).alias("sourcing_rows"),
        *(
            expr(f"{agg_name}(nvl(minleadtime, {_NULL_SENTINEL})) AS {agg_name}")
            for agg_name in ("min", "max")
        ),
    )
    lead_time_differs = expr(f"min < max OR min <> nvl(minleadtime, {_NULL_SENTINEL})")
    routes = get_latest_reports(tables.transit_times).join(route_stats, ROUTE_KEY)
    return routes.withColumn("differs", lead_time_differs).drop("min", "max")


def find_conflicting_reports(reports: DataFrame) -> DataFrame:
    """Find routes with conflicting transit times. A null conflicts with any non-null time."""
    return (
        reports.dropna(subset=ROUTE_KEY)
        .groupBy(*ROUTE_KEY)
        .agg(
            count(lit(1)).alias("reports"),
            count_if(isnull("transittime")).alias("reports_without_time"),
            F.min("transittime").alias("quickest"),
            F.max("transittime").alias("slowest"),
        )
        .where(
            "quickest < slowest OR (quickest IS NOT NULL AND reports_without_time > 0)"
        )
    )
