"""Graph analyses of the existing route network."""

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lit

from lanewright.operators.components import connected_components
from lanewright.operators.cycles import find_cyclic_components
from lanewright.operators.joins import lookup_join
from lanewright.operators.pagerank import pagerank
from lanewright.operators.paths import shortest_paths
from lanewright.operators.similarity import find_similar_sets
from lanewright.rules.masters import get_locations
from lanewright.session import apply_compression_factor
from lanewright.sources.scratch import materialize
from lanewright.sources.tables import Inputs, Tables
from lanewright.vocabulary import LANE_KEY, PLANT, ROUTE_KEY, SERVICE_SITE


def site_network_components(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Group sites into connected components, which exchange no stock and can be planned separately.

    Each component is identified by its lowest location code.
    """
    tables = Tables.open(spark, inputs)
    sites = get_locations(tables, PLANT, SERVICE_SITE).selectExpr("loc AS node")
    edges = tables.sourcing.select(*LANE_KEY)
    for end in LANE_KEY:
        edges = edges.join(sites.toDF(end), end, "left_semi")
    labelled = materialize(connected_components(sites, edges))
    components = labelled.groupBy("label").agg(
        F.min("node").alias("component"), count(lit(1)).alias("sites")
    )
    return lookup_join(labelled, components, ["label"]).selectExpr(
        "node AS loc", "component", "sites"
    )


def quickest_supply_paths(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Find each item's shortest lead time from a producer to each location, null if unreachable."""
    apply_compression_factor(spark)
    tables = Tables.open(spark, inputs)
    edges = tables.sourcing.selectExpr(*ROUTE_KEY, "greatest(minleadtime, 0) AS length")
    origins = tables.production_yield.selectExpr("outputitem AS item", "loc AS node")
    paths = shortest_paths(edges, origins, "item")
    return paths.selectExpr(
        "item", "node AS loc", "origin", "length AS minutes", "legs"
    )


def relocation_cycles(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Find the groups of locations that form cycles in each item's route graph."""
    apply_compression_factor(spark)
    components = find_cyclic_components(Tables.open(spark, inputs).sourcing, "item")
    return components.selectExpr(
        "item", "node AS loc", "lowest AS cycle_group", "size AS members"
    )


def location_importance(
    spark: SparkSession, inputs: Inputs, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Score how much of the network depends on each location, directly or transitively.

    Runs PageRank on edges from each location to its sources, weighted by distinct item count.
    """
    routes = Tables.open(spark, inputs).sourcing.where("source <> dest")
    by_edge = routes.groupBy(col("dest").alias("node"), col("source").alias("target"))
    edges = by_edge.agg(count_distinct("item").alias("weight"))
    return pagerank(edges, iterations, damping).withColumnRenamed("node", "loc")


def approx_site_overlap(
    spark: SparkSession, inputs: Inputs, threshold: Fraction = Fraction(2, 5)
) -> DataFrame:
    """Find pairs of sites that stock similar item sets and could substitute for each other.

    Pairs that cannot reach the similarity threshold are pruned, with no false negatives.
    """
    tables = Tables.open(spark, inputs)
    stock = tables.sku.join(
        get_locations(tables, PLANT, SERVICE_SITE), "loc", "left_semi"
    )
    pairs = find_similar_sets(
        stock.selectExpr("loc AS owner", "item AS element"), threshold
    )
    return pairs.withColumnsRenamed({"a": "site_a", "b": "site_b"})
