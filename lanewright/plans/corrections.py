"""Jobs that fix orphaned records, mistyped codes and source limit violations in a stored plan."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, lit, struct

from lanewright.concurrency import run_concurrently
from lanewright.functions.codes import tidied
from lanewright.operators.joins import lookup_join, anti_join, semi_join, union_all
from lanewright.operators.ranking import first_row_per_group
from lanewright.plans import steps
from lanewright.plans.run import open_plan
from lanewright.rules import limits
from lanewright.rules.demand import forecast_needs
from lanewright.rules.offers import build_offers
from lanewright.settings import DEFAULT_SETTINGS, Settings
from lanewright.sources.records import (
    KEY_FAMILIES,
    expected_key,
    build_new_records,
    record_key,
    route_fields,
)
from lanewright.sources.schemas import DEPENDENT_SCHEMAS, TARGET_SCHEMAS
from lanewright.sources.scratch import materialize, materialize_all
from lanewright.sources.store import StagedChange
from lanewright.sources.tables import Inputs, Tables
from lanewright.vocabulary import LABELLED_ROUTE_KEY, NEED_KEY, ROUTE_KEY


def orphan_record_purge(
    spark: SparkSession, inputs: Inputs, output: str | None = None
) -> DataFrame:
    """Delete the dependent records of routes and lanes that no longer exist.

    Orphans are identified by record key only. All seven tables are updated in one commit. Returns
    the row count per key before the purge and in the stored table afterwards.
    """
    tables, store = open_plan(spark, inputs, output)
    expected_keys = (
        tables.sourcing.select(expected_key(first).alias("_key"))
        for first, *_ in KEY_FAMILIES
    )
    valid_keys_by_family = materialize_all(*(keys.distinct() for keys in expected_keys))

    def purge_table(target: str, valid_keys: DataFrame) -> StagedChange:
        keyed_rows = tables[target].withColumn("_key", record_key(target))
        return store.replace(
            target,
            lookup_join(keyed_rows, valid_keys, ["_key"], "left_semi").drop("_key"),
        )

    purge_tasks = [
        partial(purge_table, target, valid_keys)
        for family, valid_keys in zip(KEY_FAMILIES, valid_keys_by_family)
        for target in family
    ]
    store.commit(*run_concurrently(spark, *purge_tasks))
    records = [
        rows.select(
            lit(target).alias("target"),
            record_key(target).alias("record_key"),
            lit(is_after_purge).alias("after"),
        )
        for target in DEPENDENT_SCHEMAS
        for is_after_purge, rows in (
            (False, tables[target]),
            (True, store.read(target)),
        )
    ]
    return (
        union_all(records)
        .groupBy("target", "record_key")
        .agg(
            expr("count_if(NOT after) AS rows_before"),
            expr("count_if(after) AS rows_after"),
        )
    )


def route_code_repair(
    spark: SparkSession, inputs: Inputs, output: str | None = None
) -> DataFrame:
    """Correct mistyped route codes and cascade the changes to the keys of all dependent tables.

    A code is corrected if it matches its master table only after trimming and uppercasing. Records
    are ``renamed``, unless the corrected key already exists in their table or a lower old key maps
    to it, in which case they are ``merged`` (deleted). All eight tables are updated in one commit.
    """
    tables, store = open_plan(spark, inputs, output)
    routes = materialize(_corrected_routes(tables))

    def resolve_key_changes(target: str) -> DataFrame:
        key_mappings = materialize(
            routes.select(expected_key(target).alias("old_key"), "new.*")
            .groupBy("old_key", expected_key(target).alias("new_key"))
            .agg(F.min(struct(*route_fields(target))).alias("fields"))
            .where("old_key <> new_key")
        )
        affected_keys = key_mappings.selectExpr(
            "explode(array(old_key, new_key)) AS key"
        )
        existing_keys = tables[target].select(record_key(target).alias("key"))
        matched_keys = existing_keys.join(affected_keys, "key", "left_semi")
        key_counts = matched_keys.groupBy("key").agg(count(lit(1)).alias("records"))
        matched_mappings = key_mappings.join(
            key_counts.withColumnRenamed("key", "old_key"), "old_key"
        )
        # On a key collision, the record that already has the key takes priority, then the lowest old key.
        candidates = union_all(
            [matched_mappings, key_counts.selectExpr("key AS new_key", "'' AS old_key")]
        )
        surviving_keys = candidates.groupBy("new_key").agg(
            F.min("old_key").alias("heir")
        )
        action = expr("if(old_key = heir, 'renamed', 'merged')")
        return materialize(
            matched_mappings.join(surviving_keys, "new_key").withColumns(
                {"action": action, "target": lit(target)}
            )
        )

    def repair_table(target: str) -> tuple[DataFrame, StagedChange]:
        key_changes = resolve_key_changes(target)
        rows = tables[target]
        fields = key_changes.schema["fields"].dataType.names
        repaired = (
            rows.join(key_changes, record_key(target) == col("old_key"), "left")
            .where("action IS DISTINCT FROM 'merged'")
            .withColumns({name: coalesce(f"fields.{name}", name) for name in fields})
        )
        report = key_changes.select("target", "old_key", "new_key", "action", "records")
        return report, store.replace(target, repaired.select(*rows.columns))

    reports, changes = zip(
        *run_concurrently(
            spark, *(partial(repair_table, target) for target in TARGET_SCHEMAS)
        )
    )
    store.commit(*changes)
    return union_all(reports)


def limit_enforcement(
    spark: SparkSession,
    inputs: Inputs,
    output: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Delete routes that violate a customer's source limits, adding replacements if none remain.

    A customer with no remaining route gets its permitted required sources, falling back to its
    cheapest permitted plant, or is reported as ``stranded``. Deletes and inserts share one commit.
    """
    tables, store = open_plan(spark, inputs, output)
    store.start_with(sourcing=tables.sourcing)
    routes = tables.sourcing.groupBy(*ROUTE_KEY).agg(
        count(lit(1)).alias("sourcing_rows")
    )
    deleted = materialize(
        limits.with_violations(tables, routes).where("size(violations) > 0")
    )
    remaining_routes = semi_join(routes, deleted, NEED_KEY, hot=True).join(
        deleted, ROUTE_KEY, "left_anti"
    )
    unsourced_needs = materialize(
        anti_join(deleted.select(*NEED_KEY).distinct(), remaining_routes, NEED_KEY)
    )

    def filter_permitted(candidates: DataFrame) -> DataFrame:
        return limits.with_violations(tables, candidates).where("size(violations) = 0")

    offers = filter_permitted(
        build_offers(
            tables, forecast_needs(tables).join(unsourced_needs, NEED_KEY), settings
        )
    )
    required_routes, cheapest_routes = materialize_all(
        filter_permitted(
            limits.usable_required(tables).join(unsourced_needs, NEED_KEY)
        ).select(*ROUTE_KEY),
        first_row_per_group(offers, NEED_KEY, ["cost", "source"]).select(*ROUTE_KEY),
    )
    added = required_routes.withColumn(
        "sourcing", lit(steps.EXCLUSIVE.label)
    ).unionByName(
        anti_join(cheapest_routes, required_routes, NEED_KEY).withColumn(
            "sourcing", lit(steps.FALLBACK.label)
        )
    )
    store.commit(
        store.merge(
            "sourcing", build_new_records("sourcing", added), ROUTE_KEY, delete=deleted
        )
    )
    stranded = anti_join(unsourced_needs, added, NEED_KEY)
    return union_all(
        [
            added.selectExpr(
                *ROUTE_KEY, "'added' AS action", "sourcing", "1L AS sourcing_rows"
            ),
            deleted.selectExpr(*ROUTE_KEY, "'deleted' AS action", "sourcing_rows"),
            stranded.selectExpr(
                *NEED_KEY, "'stranded' AS action", "0L AS sourcing_rows"
            ),
        ]
    )


def _corrected_routes(tables: Tables) -> DataFrame:
    """Return the labelled routes that need a code correction, with corrected values in ``new``."""
    routes = tables.sourcing.select(*LABELLED_ROUTE_KEY)
    needs_normalization = struct(*ROUTE_KEY) != struct(
        *(tidied(column).alias(column) for column in ROUTE_KEY)
    )
    items = tables.item_master.select("item")
    locations = tables.loc_master.select("loc")
    routes = routes.where(needs_normalization).distinct()
    corrected_cols = []
    for column in ROUTE_KEY:
        master = items if column == "item" else locations
        for name, code in (
            (f"known_{column}", col(column)),
            (f"tidy_{column}", tidied(column)),
        ):
            routes = routes.join(master.toDF(name), code == col(name), "left")
        corrected_cols.append(
            coalesce(f"known_{column}", f"tidy_{column}", column).alias(column)
        )
    routes = routes.select(
        *LABELLED_ROUTE_KEY, struct(*corrected_cols, "sourcing").alias("new")
    )
    return routes.where(col("new") != struct(*LABELLED_ROUTE_KEY))
