"""Build complete records for the plan's target tables.

Jobs shuffle only keys and computed values. The default values shared by all new records are
added last, just before the write.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, concat_ws, lit

from lanewright.functions.codes import cost_key, lane_name
from lanewright.sources.schemas import TARGET_SCHEMAS
from lanewright.vocabulary import LABELLED_ROUTE_KEY

_UOM_EACH = 18
_CURRENCY = 11
_MINUTES_IN_A_CENTURY = 52_560_000

# Default SQL values for new records by column type, unless overridden in _COLUMN_DEFAULTS.
_TYPE_DEFAULTS = {"string": "' '", "int": 0, "date": "DATE '1970-01-01'"}

# Default SQL values for columns that do not use their type's default.
_COLUMN_DEFAULTS = {
    "sourcing": {
        "transmode": "'TRUCK'",
        "factor": 1,
        "enabledyndepsw": 1,
        "maxleadtime": _MINUTES_IN_A_CENTURY,
        "priority": 1,
        "enablesw": 1,
        "yieldfactor": 100,
        "costpercentage": 100,
        "ff_trigger_control": "NULL",
        "uselookaheadsw": 1,
    },
    "sourcingdraw": {"drawqty": 1, "qtyuom": _UOM_EACH},
    "sourcingyield": {"yieldqty": 1, "qtyuom": _UOM_EACH},
    "res": {
        "type": 5,
        "levelseqnum": 1,
        "checkmaxcap": 1,
        "adjfactor": 1,
        "enablesw": 1,
        "subtype": 6,
        "qtyuom": _UOM_EACH,
        "currencyuom": _CURRENCY,
    },
    "sourcingrequirement": {
        "stepnum": 1,
        "nextsteptiming": 3,
        "rate": 1,
        "enablesw": 1,
        "qtyuom": _UOM_EACH,
    },
    "cost": {"enablesw": 1, "qtyuom": _UOM_EACH, "currencyuom": _CURRENCY},
    "costtier": {"category": 303},
    "rescost": {"category": 202},
}

_ROUTE_COLUMNS = {column: column for column in LABELLED_ROUTE_KEY}

# Column mapping from plan_records to each dependent table.
_RECORDED_COLUMNS = {
    "sourcingdraw": _ROUTE_COLUMNS,
    "sourcingyield": _ROUTE_COLUMNS,
    "res": {"res": "res", "source": "source", "dest": "loc"},
    "sourcingrequirement": _ROUTE_COLUMNS | {"res": "res"},
    "cost": {"cost": "cost"},
    "costtier": {"cost": "cost", "value": "value"},
    "rescost": {"res": "res", "cost": "localcost"},
}

# Dependent tables grouped by record key: labelled route, lane, or lane cost.
KEY_FAMILIES = (
    ("sourcingdraw", "sourcingyield", "sourcingrequirement"),
    ("res",),
    ("cost", "costtier", "rescost"),
)


def record_key(target: str) -> Column:
    """Build a target table's record key as a string. Nulls become empty strings."""
    single_column_keys = {
        "res": "res",
        "cost": "cost",
        "costtier": "cost",
        "rescost": "localcost",
    }
    key_columns = (
        [single_column_keys[target]]
        if target in single_column_keys
        else LABELLED_ROUTE_KEY
    )
    return concat_ws("|", *(coalesce(column, lit("")) for column in key_columns))


def expected_key(target: str) -> Column:
    """Build the ``record_key`` that a sourcing row should match in the target table."""
    _, lane_tables, cost_tables = KEY_FAMILIES
    return (
        lane_name()
        if target in lane_tables
        else cost_key() if target in cost_tables else record_key(target)
    )


def route_fields(target: str) -> list[Column]:
    """Return the target columns that are derived from a sourcing row's key columns."""
    derived = {"res": lane_name(), "cost": cost_key()}
    mapping = _RECORDED_COLUMNS.get(target, _ROUTE_COLUMNS).items()
    return [
        derived.get(name, col(name)).alias(alias)
        for name, alias in mapping
        if name != "value"
    ]


def build_new_records(target: str, df: DataFrame) -> DataFrame:
    """Cast rows to the target schema, filling missing columns with default values."""
    defaults = {
        column: _TYPE_DEFAULTS.get(dtype, "NULL")
        for column, dtype in TARGET_SCHEMAS[target].items()
    }
    return _cast_to_target_schema(target, df, defaults | _COLUMN_DEFAULTS[target])


def get_existing_records(target: str, plan_records: DataFrame) -> DataFrame:
    """Extract a dependent table's pre-run rows from ``plan_records``. Unmapped columns are null."""
    columns = [
        f"{name} AS {alias}" for name, alias in _RECORDED_COLUMNS[target].items()
    ]
    existing_df = plan_records.where(f"target = '{target}'").selectExpr(*columns)
    return _cast_to_target_schema(
        target, existing_df, dict.fromkeys(TARGET_SCHEMAS[target], "NULL")
    )


def serialize_record(target: str) -> Column:
    """Serialize a record as a ``|``-delimited string. Nulls become empty strings."""
    values = (
        coalesce(col(column).cast("string"), lit(""))
        for column in TARGET_SCHEMAS[target]
    )
    return concat_ws("|", *values)


def _cast_to_target_schema(
    target: str, df: DataFrame, defaults: dict[str, object]
) -> DataFrame:
    expressions = defaults | {column: f"`{column}`" for column in df.columns}
    return df.selectExpr(
        *(
            f"CAST({expressions[column]} AS {dtype}) AS `{column}`"
            for column, dtype in TARGET_SCHEMAS[target].items()
        )
    )
