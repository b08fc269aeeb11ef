"""Column expressions for quantities, prices and times."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, trunc, when

MINUTES_PER_DAY = 1440

PRICE_TYPE = "decimal(10,2)"
TIER_VALUE_TYPE = "decimal(12,3)"
TOTAL_TYPE = "decimal(22,2)"


def total(qty: Column | str, where: Column | None = None) -> Column:
    """Return the exact sum of ``qty`` over rows matching ``where``, or 0 if none match."""
    qty = col(qty) if isinstance(qty, str) else qty
    qty_sum = F.sum(qty if where is None else when(where, qty))
    return coalesce(qty_sum, lit(0)).cast(TOTAL_TYPE)


def price_or_default(price: Column | str, default: Decimal) -> Column:
    """Return the load price, or ``default`` if it is null."""
    return coalesce(price, lit(default).cast(PRICE_TYPE))


def unit_price(load_price: Column, units_per_load: int) -> Column:
    """Return the price per unit, rounded exactly to three decimals (half away from zero)."""
    return F.round(load_price / units_per_load, 3).cast(TIER_VALUE_TYPE)


def lead_time_minutes(days: Column) -> Column:
    """Round to whole days and convert to minutes. Values under one day become 0; nulls are kept."""
    return when(days < 1, 0).otherwise(F.round(days, 0) * MINUTES_PER_DAY).cast("int")


def week_of(day: Column | str) -> Column:
    """Truncate a date to the start of its week (Monday)."""
    return trunc(day, "week")


def distance_band(distance: Column, width: int) -> Column:
    """Round a positive distance down to a multiple of ``width``."""
    return distance - distance % width
