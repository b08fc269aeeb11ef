"""Job registry, keyed by name. Each job takes a SparkSession first and returns a DataFrame."""

from lanewright.models import demand as demand_model
from lanewright.models import lane_costs, transit_times
from lanewright.network import allocation, flow_options, flow_plan, geography, structure
from lanewright.plans import (
    corrections,
    daily,
    estimates,
    rebuild,
    single_steps,
    upkeep,
    validation,
)
from lanewright.rates import audits, extracts, lanes, validity
from lanewright.reports import decisions, freight, rule_inputs, sketches, volumes
from lanewright.sources import store
from lanewright.streaming import demand as demand_streams
from lanewright.streaming import lanes as lane_streams
from lanewright.streaming import routes as route_streams

JOBS = {
    job.__name__: job
    for job in (
        daily.daily_sourcing_run,
        daily.daily_run_summary,
        daily.daily_run_records,
        daily.daily_run_resume,
        daily.daily_run_repeat,
        daily.apply_rules,
        daily.collection_cascade,
        single_steps.exclusive_sources,
        single_steps.max_distance_sources,
        single_steps.cheapest_source_fallback,
        single_steps.fixed_collections,
        single_steps.unmatched_collections,
        single_steps.zip_collections,
        single_steps.relocation_sources,
        single_steps.table_relocations,
        single_steps.min_lead_time_update,
        single_steps.sourcing_draw_insert,
        single_steps.sourcing_yield_insert,
        single_steps.transport_resource_insert,
        single_steps.sourcing_requirement_insert,
        single_steps.cost_key_insert,
        single_steps.cost_tier_insert,
        single_steps.resource_cost_insert,
        validation.input_load_validation,
        rebuild.sourcing_rebuild_diff,
        rebuild.rule_change_impact,
        rebuild.sourcing_incremental_refresh,
        upkeep.cost_tier_refresh,
        upkeep.stale_sourcing_purge,
        upkeep.repeated_route_purge,
        upkeep.dependent_integrity,
        corrections.orphan_record_purge,
        corrections.route_code_repair,
        corrections.limit_enforcement,
        estimates.estimated_cost_sourcing,
        estimates.estimated_lead_time_fill,
        store.stored_table,
        extracts.import_quotes,
        lanes.lane_costs,
        validity.lane_rate_upsert,
        validity.lane_rate_history,
        audits.missing_lane_rates,
        audits.postal_match_audit,
        audits.zone_rate_fallback,
        audits.lane_rate_outliers,
        audits.approx_rate_quantiles,
        rule_inputs.issue_demand,
        rule_inputs.producing_plants,
        rule_inputs.forecast_unit_match,
        rule_inputs.issue_candidates,
        rule_inputs.relocation_sites,
        rule_inputs.relocation_lanes_ranked,
        rule_inputs.transit_time_conflicts,
        decisions.unsourced_demand,
        decisions.candidate_decisions,
        decisions.limit_violations,
        decisions.limit_conflicts,
        volumes.sourcing_network_rollup,
        volumes.plant_weekly_load,
        volumes.customer_pool_balance,
        volumes.lane_volume_classes,
        volumes.backhaul_lanes,
        freight.freight_spend_as_of,
        freight.plant_outage_impact,
        freight.resourcing_savings,
        freight.distance_limit_sweep,
        sketches.approx_customer_reach,
        sketches.approx_heavy_demand_keys,
        structure.site_network_components,
        structure.quickest_supply_paths,
        structure.relocation_cycles,
        structure.location_importance,
        structure.approx_site_overlap,
        geography.nearest_plant,
        geography.collection_zones,
        geography.zone_default_plants,
        allocation.plant_cover,
        allocation.capacity_allocation,
        flow_options.flow_plan_options,
        flow_plan.network_flow_plan,
        lane_costs.lane_cost_model,
        transit_times.transit_time_model,
        demand_model.item_demand_forecast,
        demand_streams.stream_demand_intake,
        demand_streams.stream_weekly_demand,
        demand_streams.stream_drop_and_collect,
        lane_streams.stream_lane_costs,
        lane_streams.stream_lane_resources,
        route_streams.stream_lead_time_upsert,
        route_streams.stream_new_demand_sourcing,
        route_streams.stream_zip_collections,
    )
}
