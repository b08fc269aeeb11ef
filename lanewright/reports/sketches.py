"""Profile the demand feed using approximate sketches to avoid shuffling the full feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    count,
    date_format,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    trunc,
    when,
)

from lanewright.rules.masters import get_item_materials
from lanewright.sources.store import TableStore
from lanewright.sources.tables import Inputs, Tables
from lanewright.vocabulary import ISSUE

SKETCH_TABLE = "customer_reach_sketches"

# 2**14 registers give a standard error of 0.8%.
_SKETCH_LG_CONFIG_K = 14


def approx_customer_reach(
    spark: SparkSession, inputs: Inputs, output: str | None = None
) -> DataFrame:
    """Estimate the number of distinct locations ordering each material, per month and overall.

    Monthly HyperLogLog sketches are persisted, and later loads are merged into the existing
    sketches in ``output``. Reloading the same rows is idempotent.
    """
    tables = Tables.open(spark, inputs)
    store = TableStore(spark, output)
    sketches = (
        tables.sku_demand.where(f"category = {ISSUE} AND qty > 0 AND loc IS NOT NULL")
        .join(get_item_materials(tables), "item")
        .groupBy("material", trunc("eff", "month").alias("month"))
        .agg(hll_sketch_agg("loc", _SKETCH_LG_CONFIG_K).alias("sketch"))
    )
    if SKETCH_TABLE in store:
        all_sketches = sketches.unionByName(store.read(SKETCH_TABLE))
        sketches = all_sketches.groupBy("material", "month").agg(
            hll_union_agg("sketch").alias("sketch")
        )
    store.commit(store.replace(SKETCH_TABLE, sketches))

    periods = array(date_format("month", "yyyy-MM"), lit("ALL"))
    return (
        store.read(SKETCH_TABLE)
        .withColumn("period", explode(periods))
        .groupBy("material", "period")
        .agg(hll_sketch_estimate(hll_union_agg("sketch")).alias("customers"))
    )


def approx_heavy_demand_keys(
    spark: SparkSession, inputs: Inputs, one_in: int = 200
) -> DataFrame:
    """Find heavy hitters: items and locations in at least ``1 / one_in`` of the demand rows.

    A frequent-items sketch yields a bounded set of candidates, which are counted in a second pass.
    """
    dimensions = ["item", "loc"]
    demand = Tables.open(spark, inputs).sku_demand.select(*dimensions)
    # freqItems only guarantees values more frequent than the support, so set it below the threshold.
    candidates = demand.freqItems(dimensions, support=0.8 / one_in).first()
    codes = demand.select(
        *(
            when(col(name).isin(values), col(name)).alias(name)
            for name, values in zip(dimensions, candidates, strict=True)
        )
    )
    return (
        codes.unpivot([], dimensions, "dimension", "code")
        .where("code IS NOT NULL")
        .groupBy("dimension", "code")
        .agg(count(lit(1)).alias("estimated_rows"))
        .where(col("estimated_rows") * one_in >= demand.agg(count(lit(1))).scalar())
    )
