"""Edge-case tests for column expressions."""

from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql.functions import lit

from lanewright.functions import codes, measures
from lanewright.functions.geo import great_circle_miles


def apply_to_values(spark, function, data_type: str, values) -> list:
    columns = [function(lit(value).cast(data_type)) for value in values]
    return list(spark.range(1).select(*columns).first())


def assert_function_outputs(spark, function, data_type: str, cases: dict) -> None:
    assert apply_to_values(spark, function, data_type, cases) == list(cases.values())


def test_padding_restores_leading_zeros_and_truncates_suffixes(spark):
    cases = {
        "501": "00501",
        "12345-6789": "12345",
        " ": "0000 ",
        "é": "0000é",
        None: None,
    }
    assert_function_outputs(spark, codes.padded, "string", cases)


def test_normalization_only_trims_spaces_and_uppercases_ascii(spark):
    assert_function_outputs(
        spark, codes.tidied, "string", {" p 1 ": "P 1", "pé": "Pé", "p1\t": "P1\t"}
    )


def test_grade_prefix_ends_at_first_match_or_defaults_to_first_character(spark):
    cases = {"12AR-BARE": "12AR", "ARX": "AR", "4001RU": "4", "12ar": "1"}
    assert_function_outputs(
        spark, lambda code: codes.grade_prefix(code, "AR"), "string", cases
    )


def test_lane_name_can_be_extracted_from_cost_key(spark):
    key = codes.cost_key(lit("P1"), lit("C-202"))
    row = spark.range(1).select(key, codes.cost_key_to_lane_name(key)).first()
    assert tuple(row) == ("LOCAL:RES:P1->C-202-202", "P1->C-202")


def test_lead_time_is_whole_days_in_minutes(spark):
    cases = {
        None: None,
        "-3": 0,
        "0.99": 0,
        "1": 1440,
        "1.4": 1440,
        "1.5": 2880,
        "2.5": 4320,
    }
    assert_function_outputs(
        spark,
        measures.lead_time_minutes,
        "decimal(11,6)",
        cases | {"99999.9": 144_000_000},
    )


def test_unit_price_is_rounded_half_away_from_zero(spark):
    cases = {"6": "0.013", "-6": "-0.013", "5.99": "0.012", "99999999.99": "208333.333"}
    decimal_cases = {
        load_price: Decimal(unit_price) for load_price, unit_price in cases.items()
    }
    assert_function_outputs(
        spark,
        lambda price: measures.unit_price(price, 480),
        "decimal(10,2)",
        decimal_cases,
    )


def test_weeks_start_on_monday(spark):
    cases = {"2025-01-06": date(2025, 1, 6), "2025-01-05": date(2024, 12, 30)}
    assert_function_outputs(spark, measures.week_of, "date", cases)


def test_distance_handles_date_line_and_antipodal_points(spark):
    coordinates_df = spark.sql(
        "VALUES (0D, 179.5D, 0D, -179.5D), (30D, 0D, -30D, 180D) AS t(a, b, c, d)"
    )
    miles = [
        row[0]
        for row in coordinates_df.select(
            great_circle_miles("a", "b", "c", "d")
        ).collect()
    ]
    assert miles == pytest.approx([69.094, 12436.937], abs=0.001)
