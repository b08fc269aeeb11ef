"""Maintenance jobs outside the daily run: reprice tiers, purge routes and check integrity."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, isnull, lit, some, when

from lanewright.concurrency import run_concurrently
from lanewright.operators.joins import lookup_join, union_all
from lanewright.plans.run import open_plan
from lanewright.rules.dependents import ROUTE_TARGETS, lanes_in_use, compute_tier_values
from lanewright.settings import DEFAULT_SETTINGS, Settings
from lanewright.sources.records import (
    KEY_FAMILIES,
    expected_key,
    build_new_records,
    record_key,
)
from lanewright.sources.scratch import materialize
from lanewright.sources.store import StagedChange
from lanewright.sources.tables import Inputs, Tables
from lanewright.vocabulary import CUSTOMER, LABELLED_ROUTE_KEY


def cost_tier_refresh(
    spark: SparkSession,
    inputs: Inputs,
    output: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Reprice the cost tiers from the current quotes, keeping one tier per cost key.

    A tier whose lane is no longer in use keeps its value. Returns old and new values.
    """
    tables, store = open_plan(spark, inputs, output)
    new_tiers = compute_tier_values(
        tables, lanes_in_use(tables), settings
    ).withColumnRenamed("value", "fresh")
    existing_tiers = (
        tables.costtier.where("cost IS NOT NULL")
        .groupBy("cost")
        .agg(F.max("value").alias("old_value"), lit(True).alias("stands"))
    )
    action = (
        when(isnull("stands"), "inserted")
        .when(isnull("fresh"), "untouched")
        .when(col("fresh") == col("old_value"), "unchanged")
        .otherwise("updated")
    )
    tiers = materialize(
        existing_tiers.join(new_tiers, "cost", "full").select(
            "cost",
            "old_value",
            expr("nvl(fresh, old_value) AS value"),
            action.alias("action"),
        )
    )
    store.commit(store.replace("costtier", build_new_records("costtier", tiers)))
    return tiers


def stale_sourcing_purge(
    spark: SparkSession, inputs: Inputs, output: str | None = None
) -> DataFrame:
    """Delete routes that can no longer be used, so that they stop blocking the daily rules.

    Their draws, yields and requirements are deleted in the same commit. Returns the deleted routes
    with the reason for each.
    """
    tables, store = open_plan(spark, inputs, output)
    stale_routes = materialize(find_stale_routes(tables))

    def purge(target: str) -> StagedChange:
        retained_rows = tables[target].join(
            stale_routes, LABELLED_ROUTE_KEY, "left_anti"
        )
        return store.replace(target, retained_rows.select(*tables[target].columns))

    purge_tasks = [partial(purge, target) for target in ("sourcing", *ROUTE_TARGETS)]
    store.commit(*run_concurrently(spark, *purge_tasks))

    dependent_counts = (
        union_all(
            [tables[target].select(*LABELLED_ROUTE_KEY) for target in ROUTE_TARGETS]
        )
        .join(stale_routes, LABELLED_ROUTE_KEY, "left_semi")
        .groupBy(*LABELLED_ROUTE_KEY)
        .agg(count(lit(1)).alias("dependent_rows"))
    )
    return stale_routes.join(dependent_counts, LABELLED_ROUTE_KEY, "left").fillna(
        {"dependent_rows": 0}
    )


def find_stale_routes(tables: Tables) -> DataFrame:
    """Return the labelled routes that cannot be used, with the first ``reason`` that applies."""
    routes = tables.sourcing.groupBy(*LABELLED_ROUTE_KEY).agg(
        count(lit(1)).alias("sourcing_rows")
    )
    known_items = tables.item_master.selectExpr("item", "true AS item_known")
    routes = routes.join(known_items, "item", "left")
    stock_flags = tables.sku.withColumn("stocked", lit(True))
    demand_flags = tables.sku_demand.where("qty > 0").selectExpr(
        "item", "loc", "true AS wanted"
    )
    sku_flags = (
        union_all([stock_flags, demand_flags])
        .groupBy("item", "loc")
        .agg(F.max("stocked").alias("stocked"), F.max("wanted").alias("wanted"))
    )
    for endpoint in ("source", "dest"):
        customer_flags = tables.loc_master.selectExpr(
            f"loc AS {endpoint}", f"loc_type <=> {CUSTOMER} AS {endpoint}_is_customer"
        )
        endpoint_flags = sku_flags.toDF(
            "item", endpoint, f"{endpoint}_stocks", f"{endpoint}_wants"
        )
        routes = lookup_join(
            routes.join(customer_flags, endpoint, "left"),
            endpoint_flags,
            ["item", endpoint],
            "left",
        )
    reason_expr = """
        CASE WHEN item_known IS NULL THEN 'unknown_item'
             WHEN source_is_customer IS NULL OR dest_is_customer IS NULL THEN 'unknown_location'
             WHEN source = dest THEN 'self_supply'
             WHEN source_stocks IS NULL OR dest_stocks IS NULL THEN 'no_sku'
             WHEN source_is_customer AND source_wants IS NULL
               OR dest_is_customer AND dest_wants IS NULL THEN 'no_demand'
        END AS reason
    """
    return routes.selectExpr(*LABELLED_ROUTE_KEY, reason_expr, "sourcing_rows").where(
        "reason IS NOT NULL"
    )


def repeated_route_purge(
    spark: SparkSession, inputs: Inputs, output: str | None = None
) -> DataFrame:
    """Deduplicate the sourcing table, to which the relocation rule adds exact duplicates daily.

    Rows that differ in any column are kept. Returns the deleted row count per labelled route.
    """
    tables, store = open_plan(spark, inputs, output)
    row_counts = materialize(tables.sourcing.groupBy(*tables.sourcing.columns).count())
    store.commit(store.replace("sourcing", row_counts.drop("count")))
    return (
        row_counts.groupBy(*LABELLED_ROUTE_KEY)
        .agg(count(lit(1)).alias("rows_kept"), expr("sum(count - 1) AS rows_deleted"))
        .where("rows_deleted > 0")
    )


def dependent_integrity(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Find missing, orphaned and duplicate records in the seven dependent tables."""
    tables = Tables.open(spark, inputs)
    return union_all(
        [_find_integrity_errors(tables, targets) for targets in KEY_FAMILIES]
    )


def _find_integrity_errors(tables: Tables, targets: Sequence[str]) -> DataFrame:
    """Check targets with the same key type in one pass, so that each key is shuffled once."""
    actual_keys = [
        tables[target].select(
            record_key(target).alias("record_key"), lit(target).alias("target")
        )
        for target in targets
    ]
    expected_keys = tables.sourcing.select(expected_key(targets[0]).alias("record_key"))
    all_keys = union_all([*actual_keys, expected_keys])
    counts = all_keys.groupBy("record_key").agg(
        some(isnull("target")).alias("expected"),
        *(count_if(col("target") == target).alias(target) for target in targets),
    )
    error_type = (
        when(expr("expected AND records = 0"), "missing")
        .when(expr("NOT expected AND records > 0"), "orphan")
        .when(expr("records > 1"), "repeated")
    )
    return (
        counts.unpivot(["record_key", "expected"], list(targets), "target", "records")
        .select("target", "record_key", error_type.alias("problem"), "records")
        .where("problem IS NOT NULL")
    )
