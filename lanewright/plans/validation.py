"""Load the input tables and report codes that the rules would silently fail to match."""

from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, to_json

from lanewright.concurrency import run_concurrently
from lanewright.functions.codes import tidied
from lanewright.operators.joins import union_all
from lanewright.sources.schemas import INPUT_SCHEMAS, SchemaError, empty_to_null
from lanewright.sources.scratch import materialize
from lanewright.sources.store import StagedChange, TableStore
from lanewright.sources.tables import Inputs, Tables

REPORT_TABLE = "unknown_codes"

# Primary key column of each master table.
MASTER_KEYS = {"item_master": "item", "loc_master": "loc"}

# Foreign key columns of each table, mapped to the master key they reference.
CODE_COLUMNS = {
    "sku": {"item": "item", "loc": "loc"},
    "sku_demand": {"item": "item", "loc": "loc"},
    "forecast_units": {"dmdunit": "item", "loc": "loc"},
    "production_yield": {"outputitem": "item", "loc": "loc"},
    "source_limits": {
        "item": "item",
        "loc": "loc",
        "exclusive_loc": "loc",
        "mandatory_loc": "loc",
        "forbidden_loc": "loc",
    },
    "transit_times": {"item": "item", "dest": "loc", "source": "loc"},
    "site_rules": {"loc": "loc", "plant": "loc"},
    "sourcing": {"item": "item", "dest": "loc", "source": "loc"},
}

_COLUMN_KEY = ["table_name", "column_name"]


def input_load_validation(
    spark: SparkSession, inputs: Inputs, output: str | None = None
) -> DataFrame:
    """Load all inputs and count the values in each code column that have no master record.

    Fails on a missing column, a type mismatch or an invalid master key. Otherwise writes the twelve
    tables, with empty strings converted to null, and the offending rows to ``unknown_codes``. A
    code is repairable if it matches a master key after trimming and uppercasing.
    """
    tables = Tables.open(spark, inputs).require(INPUT_SCHEMAS)
    store = TableStore(spark, output)
    check_master_keys(tables)

    def stage_table(name: str) -> StagedChange:
        return store.replace(name, empty_to_null(tables[name]))

    code_counts, *staged_changes = run_concurrently(
        spark,
        lambda: materialize(count_codes(tables)),
        *(partial(stage_table, name) for name in INPUT_SCHEMAS),
    )
    store.commit(
        store.replace(REPORT_TABLE, find_rows_with_unknown_codes(tables, code_counts)),
        *staged_changes,
    )

    column_keys = [
        (table, column) for table, columns in CODE_COLUMNS.items() for column in columns
    ]
    all_code_columns = spark.createDataFrame(
        pa.table(list(map(list, zip(*column_keys))), _COLUMN_KEY)
    )
    metric_conditions = {
        "total_rows": "true",
        "missing_rows": "code IS NULL",
        "unknown_rows": "is_unknown",
        "repairable_rows": "is_repairable",
    }
    agg_exprs = (
        expr(f"nvl(sum(if({condition}, count, 0)), 0) AS {name}")
        for name, condition in metric_conditions.items()
    )
    return (
        union_all([code_counts, all_code_columns]).groupBy(*_COLUMN_KEY).agg(*agg_exprs)
    )


def check_master_keys(tables: Tables) -> None:
    """Raise ``SchemaError`` on a null or duplicate master key; duplicates fan out every join."""
    key_counts = _get_master_codes(tables).groupBy("kind", "code").count()
    invalid_key = key_counts.where("code IS NULL OR count > 1").first()
    if invalid_key:
        raise SchemaError(
            f"{invalid_key.kind}_master: key {invalid_key.code!r} occurs {invalid_key['count']} time(s)"
        )


def count_codes(tables: Tables) -> DataFrame:
    """Count occurrences of each ``code`` per column, flagging unknown and repairable codes."""
    master_codes = _get_master_codes(tables)
    codes = union_all(
        [_unpivot_codes(tables, table).drop("record") for table in CODE_COLUMNS]
    )
    return (
        codes.groupBy(*_COLUMN_KEY, "kind", "code")
        .count()
        .join(master_codes.selectExpr("*", "true AS known"), ["kind", "code"], "left")
        .withColumn("tidy", tidied("code"))
        .join(
            master_codes.selectExpr("kind", "code AS tidy", "true AS fits"),
            ["kind", "tidy"],
            "left",
        )
        .withColumn("is_unknown", expr("code IS NOT NULL AND known IS NULL"))
        .withColumn("is_repairable", expr("is_unknown AND fits IS NOT NULL"))
        .select(*_COLUMN_KEY, "code", "count", "is_unknown", "is_repairable")
    )


def find_rows_with_unknown_codes(tables: Tables, code_counts: DataFrame) -> DataFrame:
    """Return one row per occurrence of an unknown code, with the full input ``record`` as JSON."""
    unknown_codes = materialize(
        code_counts.where("is_unknown").select(*_COLUMN_KEY, "code", "is_repairable")
    )
    return union_all(
        [
            _unpivot_codes(tables, table)
            .join(unknown_codes, [*_COLUMN_KEY, "code"])
            .select(*unknown_codes.columns, to_json("record").alias("record"))
            for table in CODE_COLUMNS
        ]
    )


def _get_master_codes(tables: Tables) -> DataFrame:
    return union_all(
        [
            tables[master].selectExpr(f"'{key}' AS kind", f"{key} AS code")
            for master, key in MASTER_KEYS.items()
        ]
    )


def _unpivot_codes(tables: Tables, table: str) -> DataFrame:
    """Unpivot a table's code columns into one row per input row and column."""
    columns = CODE_COLUMNS[table]
    stack_args = ", ".join(
        f"'{column}', '{kind}', {column}" for column, kind in columns.items()
    )
    return tables[table].selectExpr(
        f"'{table}' AS table_name",
        f"stack({len(columns)}, {stack_args}) AS (column_name, kind, code)",
        "struct(*) AS record",
    )
