"""Builders for small test supply networks. All codes, locations and prices are synthetic."""

import random
import re
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from lanewright.sources.schemas import (
    ALL_INPUT_SCHEMAS,
    DECLARED_SCHEMAS,
    DEPENDENT_SCHEMAS,
)

MONDAY = date(2025, 1, 6)
MIDNIGHT = datetime(2025, 1, 6)

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}


def rows(columns: str, *values: tuple, **constants) -> list[dict]:
    """Build row dicts from space-separated column names, one tuple per row and shared constants."""
    return [dict(zip(columns.split(), row, strict=True)) | constants for row in values]


def make_arrow_table(name: str, records: list[dict]) -> pa.Table:
    """Build an input table. Ids, dates and labels get defaults; other missing values are null."""
    columns = {}
    for column, data_type in DECLARED_SCHEMAS[name].items():
        default = {"eff": MONDAY, "loaded_at": MIDNIGHT}.get(column)
        if name == column == "sourcing":
            default = "MANUAL"
        values = [
            row.get(column, i if column.endswith("_id") else default)
            for i, row in enumerate(records)
        ]
        if data_type in _ARROW_TYPES:
            columns[column] = pa.array(values, _ARROW_TYPES[data_type])
        else:
            decimals = [
                None if value is None else Decimal(str(value)) for value in values
            ]
            columns[column] = pa.array(
                decimals, pa.decimal128(*map(int, re.findall(r"\d+", data_type)))
            )
    return pa.table(columns)


def write_network(data_dir: Path, **tables: list[dict]) -> str:
    """Write the given tables as Parquet, with empty tables for all other inputs."""
    assert set(tables) <= set(DECLARED_SCHEMAS)
    for name in {*ALL_INPUT_SCHEMAS, *tables}:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


# Random data rarely has a closed loop: a plant-fed site that supplies and collects from a customer.
_CLOSED_LOOP = {
    "item_master": rows(
        "item u_stock", ("used", "A"), ("ready", "C"), u_materialcode="M1"
    ),
    "loc_master": rows("loc loc_type postalcode", ("C99", 3, "501")),
    "production_yield": rows("outputitem loc capacity", ("ready", "P1", 520)),
    "sku_demand": rows(
        "demand_id item category qty",
        (-1, "used", 10, 7),
        (-2, "ready", 1, 9),
        loc="C99",
    ),
    "sourcing": rows(
        "item source dest",
        ("ready", "P1", "S1"),
        ("ready", "S1", "C99"),
        ("used", "C99", "S1"),
        ("used", "S1", "P1"),
    ),
}


def make_messy_network(seed: int) -> dict[str, list[dict]]:
    """Build a dense random network with ties, duplicates, nulls, empty strings and malformed codes."""
    rng = random.Random(seed)
    pick = rng.choice
    stock_by_item = {
        **dict.fromkeys(["12RU-1", "12AR-2", "17RU-3", "DRUM-4", "9NW-BARE"], "C"),
        **dict.fromkeys(["12AI-5", "17AI-6", "9é-7"], "A"),
        **{
            "12AR-8": "B",
            "17AR-9": "B",
            "12RU-10": "c",
            "12RU-11": "",
            "12RU-12": None,
        },
    }
    plants = ["P1", "P2", "P3", "P4", "P5", "P10", "p6", "Pé"]
    depots = ["S1", "S2", "S3"]
    customers = [f"C{i}" for i in range(16)]
    loc_types = {
        **dict.fromkeys(plants, 2),
        **dict.fromkeys(depots, 4),
        **dict.fromkeys(customers, 3),
    }
    loc_types |= {"X1": None, "X2": 6}
    sites, all_locs = plants + depots, list(loc_types)
    items = list(stock_by_item) + list(stock_by_item)[:8] * 2
    postal_codes = [
        "00501",
        "501",
        "00502",
        "12345",
        "12345-6789",
        " 1234",
        "12399",
        "K1A0é",
        "77777",
    ]
    materials = ["M12", "M17"]

    def pick_noisy(choices: list[str], allow_missing: bool = True) -> str | None:
        value = pick(choices)
        corrupted = [
            value.lower(),
            f"{value} ",
            " ",
            "NOWHERE",
            *([None, ""] if allow_missing else []),
        ]
        return pick(corrupted) if rng.random() < 0.1 else value

    def pick_sparse(choices: list[str]) -> str | None:
        return pick_noisy(choices) if rng.random() < 0.4 else pick([None, ""])

    def make_dates(num_days: int) -> dict:
        eff = MONDAY + timedelta(days=rng.randrange(num_days))
        delay = timedelta(
            days=pick([-3, 0, 0, 1, 14]), microseconds=pick([0, 0, -1, 1])
        )
        return {"eff": eff, "loaded_at": datetime.combine(eff, MIDNIGHT.time()) + delay}

    def generate_with_duplicates(count: int, make_row) -> list[dict]:
        records = [make_row(i) for i in range(count)]
        return records + rng.choices(records, k=count // 8)

    def make_route(_) -> dict:
        endpoints = pick([(sites, customers), (customers, sites), (sites, sites)])
        return {
            "item": pick_noisy(items + ["12RU-1"] * 12, allow_missing=False),
            "source": pick_noisy(endpoints[0], allow_missing=False),
            "dest": pick_noisy(endpoints[1], allow_missing=False),
            "sourcing": pick(["MANUAL", "CARRYOVER", "TPM_RELOC"]),
            "minleadtime": pick([None, -5, 0, 0, 1440, 2880]),
            "priority": pick([None, 1, 1, 2]),
            "abbr": pick([" ", "x", None]),
        }

    def make_plan_record(_) -> dict:
        route = pick(routes)
        target = pick([*DEPENDENT_SCHEMAS, "elsewhere"])
        lane = f"{route['source']}->{route['dest']}"
        if target.startswith("sourcing"):
            keys = {
                name: pick_noisy([route[name]])
                for name in ("item", "dest", "source", "sourcing")
            }
            return {"target": target, **keys}
        value = pick([None, "0.208", 10]) if target == "costtier" else None
        cost_key = pick_noisy([f"LOCAL:RES:{lane}-202"])
        return {
            "target": target,
            "res": pick_noisy([lane]),
            "cost": cost_key,
            "value": value,
        }

    def make_site_rule(_) -> dict:
        kind = pick(["FIXED", "ZIP", "RELOC", "SITE", "SITE", "SITE"])
        permits = [
            family + grade + role
            for family in ("12", "17", "9", "DRUM")
            for grade in ("AR", "RU")
            for role in ("SOURCE", "DEST")
        ]
        return {
            "kind": kind,
            "loc": pick_noisy(customers if kind == "FIXED" else sites),
            "plant": pick_noisy(sites),
            "postalcode": pick_noisy(postal_codes),
            "matcode": pick_noisy(materials),
            "res": pick_noisy(permits),
            "status": pick([1, 1, 1, 1, 0, None]),
        }

    def make_location(loc: str) -> dict:
        return {
            "loc": loc,
            "loc_type": loc_types[loc],
            "postalcode": pick_noisy(postal_codes),
            "u_area": pick_noisy(["NA"]),
            "u_max_dist": pick([None, 0, 400, 800, 900, 2000, 2000]),
            "u_max_src": pick([None, 0, 1, 2, 3, 3, 4, 5]),
            "lat": pick(
                [None, 0.0, 91.0, 90.0, *(rng.uniform(-90, 90) for _ in range(12))]
            ),
            "lon": pick(
                [None, 0.0, -180.0, *(rng.uniform(-180, 180) for _ in range(12))]
            ),
        }

    def make_demand(demand_id: int) -> dict:
        return {
            "demand_id": demand_id,
            "item": pick_noisy(items),
            "loc": pick_noisy(customers * 3 + all_locs),
            "category": pick([1, 1, 1, 10, 10, 10, 3, None]),
            "qty": pick([None, 0, -20, -5, "0.01", 5, 5, 20, 480]),
            **make_dates(120),
        }

    def make_lane_rate(rate_id: int) -> dict:
        return {
            "rate_id": rate_id,
            "source_pc": pick_noisy(postal_codes),
            "dest_pc": pick_noisy(postal_codes),
            "source_co": pick(["US", "US", "US", "CA", "", None]),
            "dest_co": pick(["US", "US", "US", "MX", None]),
            "distance": pick([None, -1, 0, 100, 100, 399, 400, 799, 800, 1600]),
            "cost_pallet": pick(
                [None, -6, 0, 6, 100, 100, 300, "300.01", 999, 1200, 9000]
            ),
            "note": pick([None, "", ' a, "b"\\\r\n倉 ']),
            **make_dates(120),
        }

    def make_transit_time(_) -> dict:
        route = pick([pick(routes[:40]), make_route(None)])
        return {
            **{name: pick_noisy([route[name]]) for name in ("item", "dest", "source")},
            "transittime": pick([None, -1, "0.99", 1, "1.4", "1.5", "2.5"]),
            "loaded_at": MIDNIGHT + timedelta(days=pick([0, 1, 90])),
        }

    def make_supply_option(*item_columns: str, max_cost: int) -> dict:
        return {
            **{column: pick_noisy(items) for column in item_columns},
            "loc": pick_noisy(sites + customers[:1]),
            "days": pick([None, -1, 0, 7, 8]),
            "unit_cost": pick([None, -1, max_cost - 5, max_cost, max_cost]),
        }

    routes = generate_with_duplicates(130, make_route)
    tables = {
        "item_master": [
            {"item": item, "u_stock": stock, "u_materialcode": pick_noisy(materials)}
            for item, stock in stock_by_item.items()
        ],
        "loc_master": [make_location(loc) for loc in loc_types],
        "sku": generate_with_duplicates(
            500,
            lambda _: {
                "item": pick_noisy(items, False),
                "loc": pick_noisy(all_locs, False),
            },
        ),
        "sku_demand": generate_with_duplicates(700, make_demand),
        "forecast_units": generate_with_duplicates(
            400,
            lambda _: {
                "dmdunit": pick_noisy(items),
                "loc": pick_noisy(customers * 3 + all_locs),
                "dmdgroup": pick_noisy(["ISS", "ISS", "CPU", "COL"]),
                "u_dfu_grp": pick([None, 1, 2]),
            },
        ),
        "production_yield": generate_with_duplicates(
            80,
            lambda _: {
                "outputitem": pick_noisy(items),
                "loc": pick_noisy(plants + sites),
                "productionmethod": pick_noisy(["REPAIR"]),
                "capacity": pick([None, -3, 0, "0.03", 40, 260, 2600]),
            },
        ),
        "source_limits": generate_with_duplicates(
            150,
            lambda _: {
                "item": pick_noisy(items),
                "loc": pick_noisy(customers + plants[:2]),
                "exclusive_loc": pick_sparse(sites + depots * 3),
                "mandatory_loc": pick_sparse(sites) if rng.random() < 0.5 else None,
                "forbidden_loc": pick_noisy(plants),
                "de": pick(["E", "E", "e", "D", "", None]),
            },
        ),
        "lane_rates": generate_with_duplicates(110, make_lane_rate),
        "transit_times": generate_with_duplicates(300, make_transit_time),
        "site_rules": generate_with_duplicates(170, make_site_rule),
        "sourcing": routes,
        "plan_records": generate_with_duplicates(500, make_plan_record),
        "site_stock": generate_with_duplicates(
            50,
            lambda n: {
                "lot_id": n,
                "item": pick_noisy(items),
                "loc": pick_noisy(sites),
                "qty": pick([None, -9, 30, 700]),
            },
        ),
        "repair_options": generate_with_duplicates(
            400, lambda _: make_supply_option("inputitem", "outputitem", max_cost=5)
        ),
        "purchase_prices": generate_with_duplicates(
            60, lambda _: make_supply_option("item", max_cost=45)
        ),
    }
    return {
        name: records + _CLOSED_LOOP.get(name, []) for name, records in tables.items()
    }
