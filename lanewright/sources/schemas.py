"""Declared schemas for the input tables and the plan's eight target tables."""

from pyspark.sql import DataFrame

Schema = dict[str, str]


class SchemaError(ValueError):
    """An input does not have the columns, types or keys that the jobs rely on."""


def _parse_schema(ddl: str) -> Schema:
    tokens = [token.removesuffix(",") for token in ddl.split()]
    return dict(zip(tokens[::2], tokens[1::2], strict=True))


SOURCING_SCHEMA = _parse_schema("""
    item string, dest string, source string, transmode string, eff date, factor int,
    arrivcal string, majorshipqty int, minorshipqty int, enabledyndepsw int, shrinkagefactor int,
    maxshipqty int, abbr string, sourcing string, disc date, maxleadtime int, minleadtime int,
    priority int, enablesw int, yieldfactor int, supplyleadtime int, costpercentage int,
    supplytransfercost int, nonewsupplydate date, shipcal string, ff_trigger_control string,
    pullforwarddur int, splitqty int, loaddur int, unloaddur int, reviewcal string,
    uselookaheadsw int, convenientshipqty int, convenientadjuppct int,
    convenientoverridethreshold int, roundingfactor int, ordergroup string,
    ordergroupmember string, lotsizesenabledsw int, convenientadjdownpct int
""")

INPUT_SCHEMAS = {
    "item_master": _parse_schema(
        "item string, u_stock string, u_materialcode string, descr string"
    ),
    "loc_master": _parse_schema("""
        loc string, loc_type int, postalcode string, u_area string, u_max_dist int,
        u_max_src int, lat double, lon double, descr string
    """),
    "sku": _parse_schema("item string, loc string"),
    "sku_demand": _parse_schema("""
        demand_id bigint, item string, loc string, category int, qty decimal(12,2), eff date,
        loaded_at timestamp_ntz
    """),
    "forecast_units": _parse_schema(
        "dmdunit string, loc string, dmdgroup string, u_dfu_grp int"
    ),
    "production_yield": _parse_schema("""
        outputitem string, loc string, productionmethod string, capacity decimal(14,2)
    """),
    "source_limits": _parse_schema("""
        item string, loc string, exclusive_loc string, mandatory_loc string,
        forbidden_loc string, de string
    """),
    "lane_rates": _parse_schema("""
        rate_id bigint, source_pc string, dest_pc string, source_co string, dest_co string,
        distance int, cost_pallet decimal(10,2), eff date, loaded_at timestamp_ntz, note string
    """),
    "transit_times": _parse_schema("""
        item string, dest string, source string, transittime decimal(11,6),
        loaded_at timestamp_ntz
    """),
    "site_rules": _parse_schema("""
        kind string, loc string, plant string, postalcode string, matcode string, res string,
        status int
    """),
    "sourcing": SOURCING_SCHEMA,
    "plan_records": _parse_schema("""
        target string, item string, dest string, source string, sourcing string, res string,
        cost string, value decimal(12,3)
    """),
}

# Inputs used only by the weekly flow plan.
SUPPLY_INPUT_SCHEMAS = {
    "site_stock": _parse_schema(
        "lot_id bigint, item string, loc string, qty decimal(12,2)"
    ),
    "repair_options": _parse_schema("""
        loc string, inputitem string, outputitem string, days int, unit_cost decimal(10,2)
    """),
    "purchase_prices": _parse_schema(
        "item string, loc string, days int, unit_cost decimal(10,2)"
    ),
}

ALL_INPUT_SCHEMAS = INPUT_SCHEMAS | SUPPLY_INPUT_SCHEMAS

DEPENDENT_SCHEMAS = {
    "sourcingdraw": _parse_schema("""
        sourcing string, eff date, item string, dest string, source string, drawqty int,
        qtyuom int
    """),
    "sourcingyield": _parse_schema("""
        sourcing string, eff date, item string, dest string, source string, yieldqty int,
        qtyuom int
    """),
    "res": _parse_schema("""
        loc string, type int, res string, cal string, cost int, descr string, avgskuchg int,
        avgfamilychg int, avgskuchgcost int, avgfamilychgcost int, levelloadsw int,
        levelseqnum int, criticalitem string, checkmaxcap int, unitpenalty int, adjfactor int,
        source string, enablesw int, subtype int, qtyuom int, currencyuom int,
        productionfamilychgoveropt int
    """),
    "sourcingrequirement": _parse_schema("""
        stepnum int, nextsteptiming int, rate int, leadtime int, offset int, enablesw int,
        sourcing string, eff date, res string, item string, dest string, source string,
        qtyuom int
    """),
    "cost": _parse_schema("""
        cost string, enablesw int, cumulativesw int, groupedsw int, sharedsw int, qtyuom int,
        currencyuom int, accumcal string, maxqty int, maxutilization int
    """),
    "costtier": _parse_schema(
        "breakqty int, category int, value decimal(12,3), eff date, cost string"
    ),
    "rescost": _parse_schema(
        "category int, res string, localcost string, tieredcost string"
    ),
}

TARGET_SCHEMAS = {"sourcing": SOURCING_SCHEMA, **DEPENDENT_SCHEMAS}
DECLARED_SCHEMAS = ALL_INPUT_SCHEMAS | DEPENDENT_SCHEMAS


def to_ddl(schema: Schema) -> str:
    """Format the schema as a DDL string for Spark readers."""
    return ", ".join(f"`{column}` {dtype}" for column, dtype in schema.items())


def validate_columns(table: str, df: DataFrame, where: str | None = None) -> None:
    """Raise ``SchemaError`` if a declared column is missing or has the wrong type."""
    actual_types = dict(df.dtypes)
    mismatches = [
        f"{column} is {actual_types.get(column, 'missing')}, expected {expected_type}"
        for column, expected_type in DECLARED_SCHEMAS[table].items()
        if actual_types.get(column) != expected_type
    ]
    if mismatches:
        raise SchemaError(f"{where or table}: {'; '.join(mismatches)}")


def empty_to_null(df: DataFrame, except_for: frozenset[str] = frozenset()) -> DataFrame:
    """Convert empty strings to null. A single space is a valid value and is preserved."""
    return df.selectExpr(
        *(
            (
                f"nullif(`{column}`, '') AS `{column}`"
                if dtype == "string" and column not in except_for
                else f"`{column}`"
            )
            for column, dtype in df.dtypes
        )
    )
