"""Rebuild plans from the rules alone, diff them against the existing plan and refresh them."""

from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, every, explode, isnull, min_by, some, when

from lanewright.concurrency import JobPool, run_concurrently
from lanewright.functions.codes import padded
from lanewright.operators.joins import semi_join, union_all
from lanewright.plans import steps
from lanewright.plans.run import open_plan
from lanewright.rules.collections import plant_stock
from lanewright.rules.demand import demand_pairs, update_demand_pairs
from lanewright.rules.limits import usable_required
from lanewright.rules.masters import get_locations
from lanewright.rules.offers import has_widely_made_item, producers
from lanewright.rules.relocations import PermitHolders
from lanewright.settings import DEFAULT_SETTINGS, Settings
from lanewright.sources.arrivals import (
    RECENT_DAYS,
    unmerged_rows_filter,
    compute_recent_cutoff,
)
from lanewright.sources.records import build_new_records
from lanewright.sources.scratch import materialize
from lanewright.sources.store import StagedChange, TableStore
from lanewright.sources.tables import Inputs, Tables
from lanewright.vocabulary import LABELLED_ROUTE_KEY, PLANT, ROUTE_KEY, SERVICE_SITE

ALL_RULES_SETTINGS = Settings(rules=tuple(rule.name for rule in steps.RULES))

# Rule views that do not depend on demand or quotes.
_MASTER_VIEWS = (usable_required, producers, has_widely_made_item, plant_stock)


def write_rule_routes(
    tables: Tables, store: TableStore, settings: Settings
) -> list[StagedChange]:
    """Stage the routes that each rule adds to ``tables.sourcing``, without committing them."""
    with JobPool(tables.spark) as pool:
        futures = steps.write_steps(
            pool, steps.get_rules_by_name(settings.rules), tables, store, settings
        )
        return [future.result().change for future in futures]


def compute_new_routes(tables: Tables, settings: Settings) -> DataFrame:
    """Return the labelled routes that the rules would add to ``tables.sourcing``."""
    temp_store = TableStore(tables.spark)
    return temp_store.preview(write_rule_routes(tables, temp_store, settings)).select(
        *LABELLED_ROUTE_KEY
    )


def clear_existing_routes(tables: Tables) -> Tables:
    """Return the tables with an empty ``sourcing`` table."""
    return tables.replacing(
        sourcing=build_new_records("sourcing", tables.spark.range(0)).limit(0)
    )


def get_rebuild_store(spark: SparkSession, output: str | None) -> TableStore:
    """Return the store for the rebuilt plan, in the ``rebuilt`` subfolder of the existing plan."""
    return TableStore(spark, output and f"{output}/rebuilt")


def rebuild_sourcing_table(
    tables: Tables, store: TableStore, settings: Settings
) -> list[DataFrame]:
    """Overwrite the store's ``sourcing`` table with a full rebuild and return each rule's rows."""
    first, *rest = changes = write_rule_routes(
        clear_existing_routes(tables), store, settings
    )
    store.commit(replace(first, replaces=True), *rest)
    return [change.rows for change in changes]


def sourcing_rebuild_diff(
    spark: SparkSession,
    inputs: Inputs,
    output: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Rebuild the routes from the rules alone and show which would be added, dropped and kept.

    The rebuilt table is stored in the ``rebuilt`` subfolder. The existing table is not modified.
    """
    tables, _ = open_plan(spark, inputs, output)
    existing_routes = tables.sourcing.selectExpr(*ROUTE_KEY, "sourcing AS old")
    routes_by_rule = [
        routes.selectExpr(*ROUTE_KEY, "sourcing AS new", f"{rule_index} AS rule")
        for rule_index, routes in enumerate(
            rebuild_sourcing_table(tables, get_rebuild_store(spark, output), settings)
        )
    ]
    change_type = (
        when(isnull("old_label"), "added")
        .when(isnull("new_label"), "dropped")
        .otherwise("kept")
    )
    return (
        union_all([existing_routes, *routes_by_rule])
        .groupBy(*ROUTE_KEY)
        .agg(F.min("old").alias("old_label"), min_by("new", "rule").alias("new_label"))
        .select(*ROUTE_KEY, change_type.alias("change"), "old_label", "new_label")
    )


def rule_change_impact(
    spark: SparkSession, inputs: Inputs, proposed: Settings = ALL_RULES_SETTINGS
) -> DataFrame:
    """Show which routes the next daily run would gain and lose under the proposed settings.

    The default proposal enables both optional rules. Nothing is stored.
    """
    tables = Tables.open(spark, inputs)
    temp_store = TableStore(spark)
    old_rules = steps.get_rules_by_name(DEFAULT_SETTINGS.rules)
    new_rules = steps.get_rules_by_name(proposed.rules)
    unaffected = _get_unaffected_rules(DEFAULT_SETTINGS, proposed)
    with JobPool(spark) as pool:
        tables = tables.sharing(pool, steps.find_common_views(steps.RULES))
        old_futures = steps.write_steps(
            pool, old_rules, tables, temp_store, DEFAULT_SETTINGS
        )
        reusable_futures = {
            rule.name: future
            for rule, future in zip(old_rules, old_futures)
            if rule.name in unaffected
        }
        new_futures = steps.write_steps(
            pool, new_rules, tables, temp_store, proposed, started=reusable_futures
        )
        plans = [
            temp_store.preview([future.result().change for future in futures])
            for futures in (old_futures, new_futures)
        ]
    return diff_plans(*plans)


def _get_unaffected_rules(old_settings: Settings, new_settings: Settings) -> set[str]:
    """Return the names of the rules guaranteed to add the same routes under both settings."""
    unaffected = set()
    if replace(new_settings, rules=old_settings.rules) == old_settings:
        toggled_rules = set(old_settings.rules) ^ set(new_settings.rules)
        for rule in steps.RULES:
            if rule.name not in toggled_rules and all(
                upstream.name in unaffected for upstream in rule.after
            ):
                unaffected.add(rule.name)
    return unaffected


def sourcing_incremental_refresh(
    spark: SparkSession,
    inputs: Inputs,
    output: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
    recent_days: int = RECENT_DAYS,
) -> DataFrame:
    """Incrementally refresh the rebuilt plan with recent demand and quotes, merging only changes.

    Rows loaded since ``recent_days`` before the latest due date count as recent. If no plan is
    stored yet, it is first built from the earlier rows. Returns the inserted and deleted routes.
    """
    tables, store = Tables.open(spark, inputs), get_rebuild_store(spark, output)
    cutoff = compute_recent_cutoff(tables.sku_demand, "eff", recent_days)
    is_recent = unmerged_rows_filter(store, "sourcing", cutoff)

    if "sourcing" not in store:
        baseline_inputs = {
            name: tables[name].where(~is_recent)
            for name in ("sku_demand", "lane_rates")
        }
        baseline, tables = _share_common_views(
            tables.replacing(**baseline_inputs), tables, is_recent, settings
        )

    def ensure_baseline_plan() -> None:
        if "sourcing" not in store:
            rebuild_sourcing_table(baseline, store, settings)

    def replan_affected_items() -> tuple[DataFrame, DataFrame]:
        # Rules treat items independently, so only items affected by recent rows are replanned.
        affected_items = materialize(find_affected_items(tables, is_recent))
        filtered_tables = tables.replacing(
            item_master=tables.item_master.join(affected_items, "item", "left_semi")
        )
        return affected_items, compute_new_routes(
            clear_existing_routes(filtered_tables), settings
        )

    _, (affected_items, new_routes) = run_concurrently(
        spark, ensure_baseline_plan, replan_affected_items
    )
    old_routes = store.read("sourcing").join(affected_items, "item", "left_semi")
    changes = materialize(
        diff_plans(old_routes, new_routes.join(affected_items, "item", "left_semi"))
    )
    store.commit(merge_plan_changes(store, changes), progress={"sourcing": cutoff})
    store.compact()
    return changes


def _share_common_views(
    baseline: Tables, current: Tables, is_recent: Column, settings: Settings
) -> tuple[Tables, Tables]:
    """Return the tables without and with the recent rows, computing their common views once."""
    rules = steps.get_rules_by_name(settings.rules)
    used_views = {view for rule in rules for view in rule.views}
    common_views = [view for view in _MASTER_VIEWS if view in used_views]
    if steps.PERMITS in rules:
        common_views.append(PermitHolders(settings))
    with JobPool(current.spark) as pool:
        baseline = baseline.sharing(pool, common_views)
        if demand_pairs in used_views:
            baseline = baseline.sharing(pool, [demand_pairs])
            remaining_demand = current.sku_demand.where(is_recent | isnull("loaded_at"))
            updated_pairs = update_demand_pairs(
                baseline.view(demand_pairs), remaining_demand
            )
            current = current.knowing(demand_pairs, materialize(updated_pairs))
    for view in common_views:
        current = current.knowing(view, baseline.view(view))
    return baseline, current


def find_affected_items(tables: Tables, is_recent: Column) -> DataFrame:
    """Return items with recent demand, or produced or stocked at an endpoint of a recent quote."""
    recent_quotes = tables.lane_rates.where(is_recent)
    postal_codes = recent_quotes.select(
        explode(array(padded("source_pc"), padded("dest_pc"))).alias("code")
    )
    sites = get_locations(tables, PLANT, SERVICE_SITE).select(
        "loc", padded("postalcode").alias("code")
    )
    affected_sites = semi_join(sites, postal_codes, ["code"], hot=True)
    item_locations = tables.sku.unionByName(
        tables.production_yield.selectExpr("outputitem AS item", "loc")
    )
    repriced_items = item_locations.join(affected_sites, "loc", "left_semi").select(
        "item"
    )
    return repriced_items.unionByName(
        tables.sku_demand.where(is_recent).select("item")
    ).distinct()


def diff_plans(old_routes: DataFrame, new_routes: DataFrame) -> DataFrame:
    """Return labelled routes found in only one plan, with the ``action`` that yields the new plan."""
    combined = old_routes.selectExpr(
        *LABELLED_ROUTE_KEY, "false AS is_new"
    ).unionByName(new_routes.selectExpr(*LABELLED_ROUTE_KEY, "true AS is_new"))
    action = when(every("is_new"), "insert").when(~some("is_new"), "delete")
    return (
        combined.groupBy(*LABELLED_ROUTE_KEY)
        .agg(action.alias("action"))
        .where("action IS NOT NULL")
    )


def merge_plan_changes(store: TableStore, changes: DataFrame) -> StagedChange:
    """Stage inserts and deletes as a single idempotent merge into the rebuilt plan."""
    inserts = build_new_records("sourcing", changes.where("action = 'insert'"))
    deletes = changes.where("action = 'delete'")
    return store.merge("sourcing", inserts, LABELLED_ROUTE_KEY, delete=deletes)
