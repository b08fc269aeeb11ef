"""Apply the stored models to the plan where the daily job falls back on placeholder values."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, expr, lit, when

from lanewright.functions.measures import PRICE_TYPE, lead_time_minutes
from lanewright.models import lane_costs, transit_times
from lanewright.operators.joins import (
    lookup_join,
    anti_join,
    null_safe_join_condition,
    union_all,
)
from lanewright.operators.ranking import first_row_per_group
from lanewright.plans import steps
from lanewright.plans.daily import open_daily_run
from lanewright.plans.run import open_plan
from lanewright.rates.lanes import issue_lanes
from lanewright.rules import limits
from lanewright.rules.demand import forecast_needs
from lanewright.rules.issues import select_routes_within_distance
from lanewright.rules.lead_times import REPORT_TABLE
from lanewright.rules.masters import estimate_road_miles, with_coordinates
from lanewright.rules.offers import build_candidate_routes, producers
from lanewright.settings import DEFAULT_SETTINGS, Settings
from lanewright.sources.records import build_new_records
from lanewright.sources.schemas import SOURCING_SCHEMA
from lanewright.sources.scratch import materialize, materialize_all
from lanewright.sources.store import TableStore
from lanewright.sources.tables import Inputs, Tables
from lanewright.vocabulary import (
    LABELLED_ROUTE_KEY,
    LANE_KEY,
    NEED_KEY,
    POSTAL_LANE_KEY,
    ROUTE_KEY,
)


def estimated_cost_sourcing(
    spark: SparkSession,
    inputs: Inputs,
    output: str | None = None,
    model: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Apply the issue rules with estimated freight prices instead of the placeholder cost.

    ``model`` is an output folder of ``lane_cost_model``; if omitted, a model is trained and saved
    first. The new routes are committed. Returns every candidate route with the rule that adds it
    under the placeholder cost (``old_label``) and under the estimates (``new_label``).
    """
    if model is None:
        model = output = TableStore(spark, output).folder
        lane_costs.lane_cost_model(spark, inputs, model)
    tables, store = open_plan(spark, inputs, output)
    candidates = lookup_join(
        _candidates_with_road_miles(tables),
        issue_lanes(tables),
        POSTAL_LANE_KEY,
        "left",
    )
    predictions = lane_costs.estimate_route_costs(candidates, TableStore(spark, model))
    estimate = expr("greatest(predicted_cost, 0.01)").cast(PRICE_TYPE).alias("estimate")
    candidate_costs, required_routes = materialize_all(
        predictions.select(
            *ROUTE_KEY, "u_max_dist", "u_max_src", "distance", "cost_pallet", estimate
        ),
        steps.EXCLUSIVE.rows(tables, settings),
    )
    assigned_routes = union_all(
        [tables.sourcing.select(*ROUTE_KEY), required_routes.select(*ROUTE_KEY)]
    )

    def select_routes_by_cost(fallback_cost) -> DataFrame:
        priced_routes = candidate_costs.withColumn(
            "cost", coalesce("cost_pallet", fallback_cost)
        )
        # Anti-join after ranking, when few candidates per need remain to be shuffled.
        top_routes = select_routes_within_distance(
            tables.replacing(sourcing=assigned_routes), priced_routes
        )
        nearby_routes = materialize(
            anti_join(top_routes, limits.mandatory(tables), NEED_KEY)
        )
        cheapest_routes = first_row_per_group(
            priced_routes, NEED_KEY, ["cost", "source"]
        ).select(*ROUTE_KEY)
        cheapest_routes = anti_join(
            cheapest_routes, assigned_routes.unionByName(nearby_routes), NEED_KEY
        )
        return nearby_routes.withColumn(
            "sourcing", lit(steps.MAX_DISTANCE.label)
        ).unionByName(cheapest_routes.withColumn("sourcing", lit(steps.FALLBACK.label)))

    old_routes, new_routes = materialize_all(
        *map(select_routes_by_cost, (lit(settings.stand_in_cost), col("estimate")))
    )
    store.start_with(sourcing=tables.sourcing)
    store.commit(
        store.append(
            "sourcing",
            build_new_records("sourcing", required_routes.unionByName(new_routes)),
        )
    )
    for label_column, routes in {
        "old_label": old_routes,
        "new_label": new_routes,
    }.items():
        candidate_costs = candidate_costs.join(
            routes.withColumnRenamed("sourcing", label_column), ROUTE_KEY, "left"
        )
    return candidate_costs.selectExpr(
        *ROUTE_KEY,
        "distance",
        "cost_pallet AS quoted_cost",
        "estimate",
        "old_label",
        "new_label"
    )


def _candidates_with_road_miles(tables: Tables) -> DataFrame:
    """Return candidate routes with ``road_miles``, adding coordinates before joining the endpoints."""
    needs = with_coordinates(tables, forecast_needs(tables).drop("matcode"), "dest")
    plants = with_coordinates(tables, tables.view(producers), "source")
    return build_candidate_routes(tables.knowing(producers, plants), needs).select(
        *ROUTE_KEY,
        *POSTAL_LANE_KEY,
        "u_max_dist",
        "u_max_src",
        estimate_road_miles().alias("road_miles")
    )


def estimated_lead_time_fill(
    spark: SparkSession,
    inputs: Inputs,
    output: str | None = None,
    model: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
    run_id: str | None = None,
) -> DataFrame:
    """Fill lead times that are still missing after the daily job with model estimates.

    The daily job runs first, unless that run has already finished. ``model`` is an output folder of
    ``transit_time_model``; if omitted, a model is trained and saved. Returns every sourcing row
    with the ``basis`` of its lead time: ``reported``, ``kept`` or ``estimated``.
    """
    tables = Tables.open(spark, inputs)
    run = open_daily_run(tables, output, settings, run_id)
    run.advance()
    if model is None:
        model = run.store.folder
        transit_times.train_and_save_model(
            tables, transit_times.split_reports(tables), run.store
        )
    store = TableStore(spark, run.store.folder)
    reports = store.read(REPORT_TABLE).where("transittime IS NOT NULL")
    routes = store.read("sourcing").select(*LABELLED_ROUTE_KEY, "minleadtime")
    routes = materialize(
        _join_on_store_key(
            routes, reports.selectExpr(*ROUTE_KEY, "true AS is_reported"), "left"
        )
    )
    lanes = routes.select(*LANE_KEY).distinct()
    predictions = transit_times.estimate_days(tables, lanes, TableStore(spark, model))
    basis_expr = """
        CASE WHEN is_reported THEN 'reported'
             WHEN minleadtime > 0 OR predicted_days IS NULL THEN 'kept'
             ELSE 'estimated'
        END AS basis
    """
    estimate = when(
        col("basis") == "estimated", lead_time_minutes(col("predicted_days"))
    )
    filled_routes = materialize(
        lookup_join(routes, predictions, LANE_KEY, "left")
        .selectExpr("*", "minleadtime AS old_minleadtime", basis_expr)
        .withColumn("minleadtime", coalesce(estimate, "minleadtime"))
    )

    # Defer reading full records until here. All estimated rows of a route get the same lead time.
    updates = filled_routes.where("minleadtime IS DISTINCT FROM old_minleadtime")
    updates = updates.selectExpr(*ROUTE_KEY, "minleadtime AS estimate").distinct()
    updated_routes = _join_on_store_key(
        store.read("sourcing"), updates, "inner"
    ).withColumn("minleadtime", expr("if(minleadtime > 0, minleadtime, estimate)"))
    store.commit(
        store.merge("sourcing", updated_routes.select(*SOURCING_SCHEMA), ROUTE_KEY)
    )
    return filled_routes.select(
        *LABELLED_ROUTE_KEY, "old_minleadtime", "basis", "predicted_days", "minleadtime"
    )


def _join_on_store_key(
    stored_routes: DataFrame, values: DataFrame, how: str
) -> DataFrame:
    """Join stored routes to ``values`` on the store's merge key to reuse its shuffle."""
    value_columns = [column for column in values.columns if column not in ROUTE_KEY]
    values = values.dropna(subset=ROUTE_KEY).alias("other")
    joined = stored_routes.alias("stored").join(
        values, null_safe_join_condition("stored", "other", ROUTE_KEY), how
    )
    return joined.select("stored.*", *value_columns)
