"""The steps of the daily job, their execution order and their dependencies."""

from collections import Counter
from collections.abc import Callable, Iterable, Mapping, Sequence
from concurrent.futures import Future
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from lanewright.concurrency import JobPool, run_concurrently
from lanewright.operators.joins import lookup_join, null_safe_join_condition
from lanewright.rates.lanes import issue_lanes
from lanewright.rules import (
    collections,
    dependents,
    issues,
    lead_times,
    limits,
    relocations,
)
from lanewright.rules.demand import collection_needs, demand_pairs, forecast_needs
from lanewright.rules.lead_times import REPORT_COLUMNS, REPORT_TABLE
from lanewright.rules.offers import has_widely_made_item, producers
from lanewright.session import get_max_group_rows
from lanewright.settings import Settings
from lanewright.sources.records import build_new_records
from lanewright.sources.schemas import SOURCING_SCHEMA
from lanewright.sources.scratch import materialize
from lanewright.sources.store import StagedChange, TableStore
from lanewright.sources.tables import Tables
from lanewright.vocabulary import ROUTE_KEY


@dataclass(frozen=True)
class Step:
    """A pipeline step that modifies one table of the plan.

    Attributes:
        label: for a rule, the value written to the ``sourcing`` column of its routes.
        after: the upstream steps whose rows can affect this step's result.
        views: the views it derives from the inputs, which other steps may share.
        per_lane: whether it needs only the lanes that are in use after all rules have run.
        retimes: whether the computed rows are lead time updates to routes, instead of new records.
    """

    name: str
    target: str
    compute: Callable[[Tables, Settings], DataFrame]
    label: str | None = None
    after: tuple["Step", ...] = ()
    views: tuple[Callable, ...] = ()
    per_lane: bool = False
    retimes: bool = False

    def rows(self, tables: Tables, settings: Settings) -> DataFrame:
        """Compute the step's rows, without the default column values."""
        rows = self.compute(tables, settings)
        return rows.withColumn("sourcing", lit(self.label)) if self.label else rows


SUPPLY_VIEWS = (producers, issue_lanes, has_widely_made_item)
PICKUP_VIEWS = (demand_pairs, collection_needs)

# An item is either ready to issue or to be collected, so the cost-driven issue rules and the
# collection rules are independent of each other.
EXCLUSIVE = Step(
    "exclusive_sources",
    "sourcing",
    issues.exclusive_routes,
    "ISS1EXCL",
    views=(limits.usable_required,),
)
MAX_DISTANCE = Step(
    "max_distance_sources",
    "sourcing",
    issues.max_distance_routes,
    "ISS2MAXDISTSRC",
    after=(EXCLUSIVE,),
    views=(demand_pairs, forecast_needs, *SUPPLY_VIEWS),
)
FALLBACK = Step(
    "cheapest_source_fallback",
    "sourcing",
    issues.fallback_routes,
    "ISS3CLOSEST",
    after=(EXCLUSIVE, MAX_DISTANCE),
    views=(demand_pairs, forecast_needs, *SUPPLY_VIEWS),
)
FIXED = Step(
    "fixed_collections",
    "sourcing",
    collections.fixed_routes,
    "COLL0FIXED",
    after=(EXCLUSIVE,),
    views=(*PICKUP_VIEWS, collections.plant_stock),
)
UNMATCHED = Step(
    "unmatched_collections",
    "sourcing",
    collections.unmatched_routes,
    "COLL1UNMATCHED",
    after=(EXCLUSIVE, FIXED),
    views=PICKUP_VIEWS,
)
ZIP = Step(
    "zip_collections",
    "sourcing",
    collections.zip_routes,
    "COLL3ZIPCODE",
    after=(EXCLUSIVE, FIXED, UNMATCHED),
    views=(*PICKUP_VIEWS, collections.plant_stock),
)
PERMITS = Step("relocation_sources", "sourcing", relocations.permit_routes, "TPM_RELOC")
LISTED = Step("table_relocations", "sourcing", relocations.listed_routes, "TPM_RELOC")

RULES = (EXCLUSIVE, MAX_DISTANCE, FALLBACK, FIXED, UNMATCHED, ZIP, PERMITS, LISTED)

# Dependent records contain no lead times, so their steps need not wait for this one.
LEAD_TIMES = Step(
    "min_lead_time_update",
    "sourcing",
    lead_times.reported_routes,
    after=RULES,
    retimes=True,
)
DRAWS = Step(
    "sourcing_draw_insert", "sourcingdraw", dependents.missing_draws, after=RULES
)
YIELDS = Step(
    "sourcing_yield_insert", "sourcingyield", dependents.missing_yields, after=RULES
)
RESOURCES = Step(
    "transport_resource_insert",
    "res",
    dependents.missing_resources,
    after=RULES,
    per_lane=True,
)
REQUIREMENTS = Step(
    "sourcing_requirement_insert",
    "sourcingrequirement",
    dependents.missing_requirements,
    after=RULES,
)
COSTS = Step(
    "cost_key_insert", "cost", dependents.missing_costs, after=RULES, per_lane=True
)
TIERS = Step(
    "cost_tier_insert",
    "costtier",
    dependents.missing_tiers,
    after=(*RULES, COSTS),
    per_lane=True,
)
RESOURCE_COSTS = Step(
    "resource_cost_insert",
    "rescost",
    dependents.missing_resource_costs,
    after=(*RULES, TIERS),
    per_lane=True,
)

FOLLOW_UPS = (
    LEAD_TIMES,
    DRAWS,
    YIELDS,
    RESOURCES,
    REQUIREMENTS,
    COSTS,
    TIERS,
    RESOURCE_COSTS,
)


def get_rules_by_name(names: Iterable[str]) -> list[Step]:
    """Return the named rules in priority order."""
    requested = set(names)
    unknown = requested - {rule.name for rule in RULES}
    if unknown:
        raise ValueError(f"unknown rules: {', '.join(sorted(unknown))}")
    return [rule for rule in RULES if rule.name in requested]


def find_common_views(steps: Iterable[Step]) -> list[Callable]:
    """Return the views used by more than one step, which are worth computing only once."""
    usage_counts = Counter(view for step in steps for view in step.views)
    return [view for view, count in usage_counts.items() if count > 1]


class StepResult(NamedTuple):
    """A step's staged change to its target, its added or matched row count, and any other changes."""

    change: StagedChange
    rows_changed: int
    also: tuple[StagedChange, ...] = ()


def write_step(
    step: Step, tables: Tables, store: TableStore, settings: Settings
) -> StepResult:
    """Stage a step's full records in the store, without committing them."""
    if step.retimes:
        applied_reports = read_applied_reports(tables, store)
        reported_routes = step.rows(
            with_applied_reports(applied_reports, tables), settings
        )
        return write_lead_times(
            materialize(reported_routes),
            applied_reports,
            tables,
            store,
            may_rewrite=True,
        )
    change = store.append(
        step.target, build_new_records(step.target, step.rows(tables, settings))
    )
    return StepResult(change, change.count)


def read_applied_reports(
    tables: Tables, store: TableStore, route_keys: DataFrame | None = None
) -> DataFrame:
    """Read the transit reports in effect in a stored plan, optionally filtered to ``route_keys``."""
    if REPORT_TABLE not in store:
        return tables.transit_times.select(*REPORT_COLUMNS).limit(0)
    return store.read(REPORT_TABLE, route_keys).select(*REPORT_COLUMNS)


def with_applied_reports(applied_reports: DataFrame, tables: Tables) -> Tables:
    """Union the applied reports into ``transit_times`` so that older reports cannot override them."""
    return tables.replacing(
        transit_times=tables.transit_times.select(*REPORT_COLUMNS).union(
            applied_reports
        )
    )


def write_lead_times(
    reported_routes: DataFrame,
    applied_reports: DataFrame,
    tables: Tables,
    store: TableStore,
    *,
    may_rewrite: bool = False,
) -> StepResult:
    """Stage the changed lead times and reports from ``reported_routes``.

    Merging more routes than the per-task row limit forces every later read to shuffle the whole
    table. With ``may_rewrite`` the table is overwritten in that case, so ``tables.sourcing`` must
    be the complete table.
    """
    updates = reported_routes.where("differs").select(*ROUTE_KEY, "minleadtime")
    totals = reported_routes.selectExpr(
        "nvl(sum(sourcing_rows), 0)", "count_if(differs)"
    )
    matched_count, changed_count = totals.first()

    def write_routes() -> StagedChange:
        if may_rewrite and changed_count > get_max_group_rows(store.spark):
            all_routes = lead_times.with_lead_times(tables.sourcing, updates)
            return store.replace("sourcing", all_routes.select(*SOURCING_SCHEMA))
        updated_routes = lookup_join(
            tables.sourcing.drop("minleadtime"), updates, ROUTE_KEY
        ).select(*SOURCING_SCHEMA)
        return store.merge("sourcing", updated_routes, ROUTE_KEY, expected=True)

    new_reports = reported_routes.alias("new").join(
        applied_reports.alias("old"),
        null_safe_join_condition("new", "old", REPORT_COLUMNS),
        "left_anti",
    )
    routes_change, reports_change = run_concurrently(
        store.spark,
        write_routes,
        lambda: store.merge(
            REPORT_TABLE, new_reports.select(*REPORT_COLUMNS, "minleadtime"), ROUTE_KEY
        ),
    )
    return StepResult(routes_change, matched_count, (reports_change,))


def with_pending_changes(
    tables: Tables, store: TableStore, changes: Sequence[StagedChange]
) -> Tables:
    """Return the tables as they will be once the staged appends are committed."""
    updated_tables = {
        name: tables[name].unionByName(
            store.preview([c for c in changes if c.table == name])
        )
        for name in {change.table for change in changes}
    }
    return tables.replacing(**updated_tables)


def write_steps(
    pool: JobPool,
    steps: Sequence[Step],
    tables: Tables,
    store: TableStore,
    settings: Settings,
    started: Mapping[str, Future[StepResult]] | None = None,
) -> list[Future[StepResult]]:
    """Stage the steps concurrently, starting each as soon as its upstream steps have finished.

    Nothing is committed. The results are the same as running the steps sequentially. Steps already
    ``started`` in the same store are not written again.
    """
    tables = tables.sharing(pool, find_common_views(steps))
    futures = dict(started or {})

    def get_tables_after(upstream_steps: Sequence[Step]) -> Tables:
        changes = [
            futures[step.name].result().change
            for step in upstream_steps
            if step.name in futures
        ]
        return with_pending_changes(tables, store, changes)

    def run_step(
        step: Step, lanes_future: Future | None, gaps_future: Future | None
    ) -> StepResult:
        step_tables = get_tables_after(step.after)
        if step.per_lane:
            step_tables = step_tables.knowing(
                dependents.lanes_in_use, lanes_future.result()
            )
        if gaps_future and step.target in dependents.ROUTE_TARGETS:
            step_tables = step_tables.knowing(
                dependents.record_gaps, gaps_future.result()
            )
        return write_step(step, step_tables, store, settings)

    # A shared scan for missing records is only worthwhile if all per-route tables are being written.
    writes_all_route_targets = set(dependents.ROUTE_TARGETS) <= {
        step.target for step in steps
    }
    lanes_future = gaps_future = None
    for step in steps:
        if step.per_lane and lanes_future is None:
            lanes_future = pool.submit(
                lambda: materialize(dependents.lanes_in_use(get_tables_after(RULES)))
            )
        if (
            writes_all_route_targets
            and step.target in dependents.ROUTE_TARGETS
            and gaps_future is None
        ):
            gaps_future = pool.submit(
                lambda: materialize(dependents.record_gaps(get_tables_after(RULES)))
            )
        if step.name not in futures:
            futures[step.name] = pool.submit(run_step, step, lanes_future, gaps_future)
    return [futures[step.name] for step in steps]
