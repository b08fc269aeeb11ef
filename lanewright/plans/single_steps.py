"""Standalone jobs for each step of the daily job, for repairs between runs.

Each step applies to the plan stored in ``output``; missing tables are initialized from the
inputs. It commits once and returns the rows that it added.
"""

from pyspark.sql import DataFrame, SparkSession

from lanewright.concurrency import run_concurrently
from lanewright.plans import steps
from lanewright.plans.run import apply_step, open_plan
from lanewright.rules.lead_times import find_conflicting_reports, with_lead_times
from lanewright.settings import DEFAULT_SETTINGS, Settings
from lanewright.sources.scratch import materialize
from lanewright.sources.tables import Inputs
from lanewright.vocabulary import LABELLED_ROUTE_KEY


def exclusive_sources(
    spark: SparkSession,
    inputs: Inputs,
    output: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Add the exclusive and mandatory sources that planners set for an item at a customer."""
    return _run_single_step(steps.EXCLUSIVE, spark, inputs, output, settings)


def max_distance_sources(
    spark: SparkSession,
    inputs: Inputs,
    output: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Add each customer's cheapest plants within its limits on distance and number of sources."""
    return _run_single_step(steps.MAX_DISTANCE, spark, inputs, output, settings)


def cheapest_source_fallback(
    spark: SparkSession,
    inputs: Inputs,
    output: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Add the cheapest plant, regardless of distance, for customer demand without a source."""
    return _run_single_step(steps.FALLBACK, spark, inputs, output, settings)


def fixed_collections(
    spark: SparkSession,
    inputs: Inputs,
    output: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Add collection routes to the plants that are fixed for each customer."""
    return _run_single_step(steps.FIXED, spark, inputs, output, settings)


def unmatched_collections(
    spark: SparkSession,
    inputs: Inputs,
    output: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Add a route to each plant from its cheapest customer that has no collection route."""
    return _run_single_step(steps.UNMATCHED, spark, inputs, output, settings)


def zip_collections(
    spark: SparkSession,
    inputs: Inputs,
    output: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Add routes to the postal code's default plants for collections that have no plant."""
    return _run_single_step(steps.ZIP, spark, inputs, output, settings)


def relocation_sources(
    spark: SparkSession,
    inputs: Inputs,
    output: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Add the cheapest permitted nearby sites from which each site may receive stock."""
    return _run_single_step(steps.PERMITS, spark, inputs, output, settings)


def table_relocations(
    spark: SparkSession,
    inputs: Inputs,
    output: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Add relocation routes from the planners' list of site pairs per material."""
    return _run_single_step(steps.LISTED, spark, inputs, output, settings)


def min_lead_time_update(
    spark: SparkSession, inputs: Inputs, output: str | None = None
) -> DataFrame:
    """Update each route's minimum lead time from transit reports and return old and new values.

    Routes with conflicting reports are written to ``transit_time_conflicts`` in the same commit.
    """
    tables, store = open_plan(spark, inputs, output)
    applied_reports = steps.read_applied_reports(tables, store)
    reported_routes, conflicts, _ = run_concurrently(
        spark,
        lambda: materialize(
            steps.LEAD_TIMES.rows(
                steps.with_applied_reports(applied_reports, tables), DEFAULT_SETTINGS
            )
        ),
        lambda: store.replace(
            "transit_time_conflicts", find_conflicting_reports(tables.transit_times)
        ),
        lambda: store.start_with(sourcing=tables.sourcing),
    )
    result = steps.write_lead_times(reported_routes, applied_reports, tables, store)
    store.commit(result.change, *result.also, conflicts)
    updated_routes = with_lead_times(tables.sourcing, reported_routes)
    return updated_routes.select(
        *LABELLED_ROUTE_KEY, "old_minleadtime", "minleadtime", "matched"
    )


def sourcing_draw_insert(
    spark: SparkSession, inputs: Inputs, output: str | None = None
) -> DataFrame:
    """Add each route's missing draw record: the quantity taken at the source."""
    return _run_single_step(steps.DRAWS, spark, inputs, output)


def sourcing_yield_insert(
    spark: SparkSession, inputs: Inputs, output: str | None = None
) -> DataFrame:
    """Add each route's missing yield record: the quantity received at the destination."""
    return _run_single_step(steps.YIELDS, spark, inputs, output)


def transport_resource_insert(
    spark: SparkSession, inputs: Inputs, output: str | None = None
) -> DataFrame:
    """Add a transport resource for each lane that has none."""
    return _run_single_step(steps.RESOURCES, spark, inputs, output)


def sourcing_requirement_insert(
    spark: SparkSession, inputs: Inputs, output: str | None = None
) -> DataFrame:
    """Add the missing requirement that links each route to its lane's transport resource."""
    return _run_single_step(steps.REQUIREMENTS, spark, inputs, output)


def cost_key_insert(
    spark: SparkSession, inputs: Inputs, output: str | None = None
) -> DataFrame:
    """Add a cost record for each lane that has none."""
    return _run_single_step(steps.COSTS, spark, inputs, output)


def cost_tier_insert(
    spark: SparkSession,
    inputs: Inputs,
    output: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Compute each lane's unit price from its freight quotes and add the missing cost tiers."""
    return _run_single_step(steps.TIERS, spark, inputs, output, settings)


def resource_cost_insert(
    spark: SparkSession, inputs: Inputs, output: str | None = None
) -> DataFrame:
    """Link each lane's transport resource to its cost record, once it has a cost tier."""
    return _run_single_step(steps.RESOURCE_COSTS, spark, inputs, output)


def _run_single_step(
    step: steps.Step,
    spark: SparkSession,
    inputs: Inputs,
    output: str | None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    added_rows = apply_step(step, *open_plan(spark, inputs, output), settings)
    return added_rows.select(*LABELLED_ROUTE_KEY) if step.label else added_rows
