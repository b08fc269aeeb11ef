"""Cutoff timestamps for incremental processing of a feed.

A cutoff is an ISO string with no time zone, matching the feeds' zoneless timestamps. It can be
stored in a commit and is unaffected by the session or system time zone.
"""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from lanewright.sources.store import TableStore

RECENT_DAYS = 56


def compute_recent_cutoff(df: DataFrame, column: str, days: int) -> str:
    """Return the column's maximum timestamp minus ``days``. Dates are treated as midnight."""
    max_timestamp = df.agg(F.max(column).cast("string")).first()[0] or "1970-01-01"
    return (datetime.fromisoformat(max_timestamp) - timedelta(days=days)).isoformat(" ")


def cutoff_literal(cutoff: str) -> Column:
    """Return the cutoff as a literal to allow predicate pushdown."""
    return lit(cutoff).cast("timestamp_ntz")


def unmerged_rows_filter(store: TableStore, table: str, cutoff: str) -> Column:
    """Build a filter for rows loaded since ``cutoff``, or the table's saved cutoff if earlier.

    The saved cutoff prevents missed rows when an incremental merge has not run for a long time.
    """
    return col("loaded_at") >= cutoff_literal(
        min(cutoff, store.progress.get(table, cutoff))
    )
