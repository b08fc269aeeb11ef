"""Relocation rules that create routes for stock transfers between sites."""

from dataclasses import dataclass, field
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    array_contains,
    asc_nulls_last,
    coalesce,
    col,
    dense_rank,
    endswith,
    lit,
    posexplode,
    when,
)

from lanewright.functions.codes import grade_prefix, padded
from lanewright.operators.joins import has_hot_key, lookup_join, triangle_join
from lanewright.operators.shortlist import shortlist_sources
from lanewright.rates.lanes import aggregate_country_lanes
from lanewright.rules.masters import (
    items,
    get_locations,
    get_item_materials,
    most_sources,
    get_distinct_stock_pairs,
)
from lanewright.settings import Settings
from lanewright.sources.scratch import materialize
from lanewright.sources.tables import Tables
from lanewright.vocabulary import (
    NEED_KEY,
    PLANT,
    POSTAL_LANE_KEY,
    READY,
    ROUTE_KEY,
    SERVICE_SITE,
    TO_REPAIR,
)

# Two codes match if they share a prefix for any grade. Exploding to one row per grade turns the
# match into an equi-join.
TOKEN_KEY = ["grade", "prefix"]


class RelocationParties(NamedTuple):
    """Permitted sources and destinations per item and ``TOKEN_KEY``, and the lanes between them."""

    sources: DataFrame
    dests: DataFrame
    lanes: DataFrame
    wide: bool


def match_permits(tables: Tables, settings: Settings) -> DataFrame:
    """Match each site's active permits (``res``) to the items stocked there.

    Each row has the site's ``role``, padded ``postalcode`` and ``u_max_src``, and one ``TOKEN_KEY``
    value shared by the item and the permit.
    """
    grades = settings.permit_grades

    def match_role(role: str) -> Column:
        suffix_matches = array(
            *(endswith("res", lit(grade + role)) for grade in grades)
        )
        return when(array_contains(suffix_matches, True), role)

    sites = (
        get_locations(tables, PLANT, SERVICE_SITE)
        .where(col("u_area") == settings.relocation_area)
        .select("loc", padded("postalcode").alias("postalcode"), "u_max_src")
    )
    permits = (
        tables.site_rules.where("kind = 'SITE' AND status = 1")
        .select(
            "loc",
            "res",
            coalesce(match_role("SOURCE"), match_role("DEST")).alias("role"),
        )
        .where("role IS NOT NULL")
        .distinct()
        .select("*", _explode_tokens("res", grades))
    )
    stock = (
        tables.sku.join(sites, "loc")
        .join(items(tables, TO_REPAIR, READY), "item", "left_semi")
        .distinct()
        .select("*", _explode_tokens("item", grades))
    )
    return stock.join(permits, ["loc", *TOKEN_KEY])


@dataclass(frozen=True)
class PermitHolders:
    """A view that computes ``sources``, ``dests`` and ``wide`` for ``RelocationParties``."""

    settings: Settings = field(hash=False)

    def __call__(self, tables: Tables) -> tuple[DataFrame, DataFrame, bool]:
        permit_holders = materialize(
            match_permits(tables, self.settings)
            .select("item", "loc", "role", "postalcode", "u_max_src", "res")
            .select("*", _explode_tokens("res", self.settings.permit_grades))
            .drop("res")
            .distinct()
        )
        sources = permit_holders.where("role = 'SOURCE'").selectExpr(
            "item", *TOKEN_KEY, "loc AS source", "postalcode AS source_pc"
        )
        dests = permit_holders.where("role = 'DEST'").selectExpr(
            "item", *TOKEN_KEY, "loc AS dest", "postalcode AS dest_pc", "u_max_src"
        )
        return sources, dests, has_hot_key(sources, ["item", *TOKEN_KEY])


def get_relocation_parties(tables: Tables, settings: Settings) -> RelocationParties:
    """Return the sites permitted to relocate each item, and the eligible lanes.

    Site postal codes are padded, while lane postal codes stay as quoted. A lane quoted identically
    under several countries has a row per country but counts as one offer.
    """
    sources, dests, has_high_fan_out = tables.view(PermitHolders(settings))
    lanes = (
        aggregate_country_lanes(tables.lane_rates)
        .where(col("distance") < settings.relocation_max_distance)
        .selectExpr(*POSTAL_LANE_KEY, "distance", "cost_pallet AS cost")
    )
    return RelocationParties(sources, dests, lanes, has_high_fan_out)


def offer_sort_order() -> list[Column | str]:
    """Return the sort order for ranking a site's relocation offers. Unpriced lanes sort last."""
    return [asc_nulls_last("cost"), "source", "distance"]


def permit_routes(tables: Tables, settings: Settings) -> DataFrame:
    """Select each site's ``u_max_src`` cheapest offers from other sites with matching permits.

    This rule is not idempotent: existing routes are not excluded, so every run adds them again.
    """
    sources, dests, lanes, has_high_fan_out = get_relocation_parties(tables, settings)
    if has_high_fan_out:
        # This path reads the lanes twice: to search for sources and to price the candidates.
        lanes = materialize(lanes)
    candidates = shortlist_sources(
        dests.where("u_max_src > 0"),
        sources,
        lanes,
        key=["item", *TOKEN_KEY],
        # Request one extra, because a site may be among its own cheapest sources.
        wanted=col("u_max_src").cast("bigint") + 1,
        wide=has_high_fan_out,
    )
    # Duplicate offers matched through several tokens or countries share one rank.
    offer_rank = dense_rank().over(
        Window.partitionBy(*NEED_KEY).orderBy(*offer_sort_order())
    )
    relocation_date = lit(settings.relocation_date)
    return (
        lookup_join(candidates.where("source <> dest"), lanes, POSTAL_LANE_KEY)
        .withColumn("place", offer_rank)
        .where(f"place <= u_max_src AND place <= {tables.view(most_sources)}")
        .select(*ROUTE_KEY)
        .distinct()
        .withColumns(
            {
                "eff": relocation_date,
                "disc": relocation_date,
                "nonewsupplydate": relocation_date,
            }
        )
    )


def listed_routes(tables: Tables, settings: Settings) -> DataFrame:
    """Build routes from the planner-defined site pairs for each material.

    The item must be stocked at both sites and have a production method at the destination.
    """
    relocation_rules = tables.site_rules.where("kind = 'RELOC'").selectExpr(
        "loc AS source", "plant AS dest", "matcode AS material"
    )
    eligible_dests = (
        tables.production_yield.where("productionmethod IS NOT NULL")
        .join(get_locations(tables, PLANT, SERVICE_SITE), "loc", "left_semi")
        .selectExpr("outputitem AS item", "loc AS dest")
        .distinct()
        .join(get_distinct_stock_pairs(tables, "dest"), NEED_KEY)
        .join(get_item_materials(tables), "item")
    )
    return triangle_join(
        eligible_dests,
        relocation_rules.distinct(),
        get_distinct_stock_pairs(tables, "source"),
        key=["dest", "material"],
        left_end=["item"],
        right_end=["source"],
        wide=has_hot_key(relocation_rules, ["dest", "material"]),
    ).select(*ROUTE_KEY)


def _explode_tokens(code_col: str, grades: tuple[str, ...]) -> Column:
    return posexplode(
        array(*(grade_prefix(code_col, grade) for grade in grades))
    ).alias(*TOKEN_KEY)
