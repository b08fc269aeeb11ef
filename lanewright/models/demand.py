"""A four-week forecast of each item's issues and collections."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    date_add,
    datediff,
    floor,
    get,
    lit,
    sort_array,
    when,
)

from lanewright.functions.measures import total, week_of
from lanewright.rules.demand import get_orders
from lanewright.sources.store import TableStore
from lanewright.sources.tables import Inputs, Tables
from lanewright.vocabulary import COLLECTION, ISSUE

FORECAST_TABLE = "demand_forecast"
ERROR_TABLE = "demand_forecast_errors"


def item_demand_forecast(
    spark: SparkSession,
    inputs: Inputs,
    output: str | None = None,
    horizon_weeks: int = 4,
    history_weeks: int = 26,
) -> DataFrame:
    """Return forecast and actual weekly demand per item, using the latest weeks as a holdout.

    Most series are intermittent, and for those the median of recent weeks has a much lower absolute
    error than the mean or the last week's value. The errors of the forecast and of two baselines
    are written to ``demand_forecast_errors``.
    """
    tables = Tables.open(spark, inputs)
    store = TableStore(spark, output)
    first_week, last_week = tables.sku_demand.agg(
        week_of(F.min("eff")), week_of(F.max("eff"))
    ).first()
    holdout_start = (last_week or date.today()) - timedelta(weeks=horizon_weeks - 1)
    lookback_weeks = max(
        min(history_weeks, (holdout_start - (first_week or holdout_start)).days // 7), 1
    )

    # Week offsets are relative to the first holdout week.
    offset, qty = col("offset"), col("qty")
    series = (
        get_orders(tables, ISSUE, COLLECTION)
        .groupBy(
            "item",
            "category",
            floor(datediff("eff", lit(holdout_start)) / 7).alias("offset"),
        )
        .agg(F.sum(qty).alias("qty"))
        .groupBy("item", "category")
        .agg(
            F.min(offset).alias("since"),
            _median_weekly_qty(
                when(offset.between(-lookback_weeks, -1), qty), lookback_weeks
            ).alias("forecast_qty"),
            total(qty, offset == -1).alias("last_week_qty"),
            array(*(total(qty, offset == n) for n in range(horizon_weeks))).alias(
                "actuals"
            ),
        )
        .where("since < 0")
        .join(tables.item_master, "item", "left_semi")
    )
    weekly_forecast = series.selectExpr(
        "*", "posexplode(actuals) AS (offset, actual_qty)"
    ).select(
        "item",
        "category",
        date_add(lit(holdout_start), 7 * offset).alias("week"),
        "actual_qty",
        "forecast_qty",
        "last_week_qty",
    )
    forecast = store.replace(FORECAST_TABLE, weekly_forecast)
    errors = forecast.rows.selectExpr(
        "sum(abs(actual_qty - forecast_qty)) AS forecast_error",
        "double(sum(abs(actual_qty - last_week_qty))) AS last_week_error",
        "double(sum(actual_qty)) AS zero_error",
    )
    store.commit(forecast, store.replace(ERROR_TABLE, errors))
    return forecast.rows.drop("last_week_qty")


def _median_weekly_qty(qty: Column, num_weeks: int) -> Column:
    """Return the median over ``num_weeks`` weeks, treating missing weeks as 0.

    Assumes that quantities are positive.
    """
    sorted_desc = sort_array(collect_list(qty.cast("double")), asc=False)
    middle_indices = ((num_weeks - 1) // 2, num_weeks // 2)
    return sum(coalesce(get(sorted_desc, i), lit(0.0)) for i in middle_indices) / 2
