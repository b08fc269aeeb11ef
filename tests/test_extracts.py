"""Tests for CSV export and import of freight quotes, using synthetic edge-case and corrupt data."""

from datetime import date, datetime

import pytest

from lanewright import Tables, TableStore
from lanewright.rates.extracts import (
    QUARANTINE_TABLE,
    RATE_TABLE,
    CsvDialect,
    export_quotes,
    import_quotes,
)
from lanewright.sources.schemas import INPUT_SCHEMAS
from tests.compare import collect_sorted_rows
from tests.networks import rows

HEADER = list(INPUT_SCHEMAS["lane_rates"])

EDGE_CASE_TEXTS = [
    *[
        None,
        "",
        " ",
        "  007 ",
        "\t",
        "null",
        "\\N",
        "#note",
        "﻿mark",
        "倉é🚚",
        "a\x00b",
    ],
    *[",", '"', '""', '"a","b"', "\\", '\\"', "end\\", "'"],
    *["\n", "\r", "a\r\nb", "\n\n", '"\n"', ",".join(HEADER), "long " * 60_000],
]


def test_csv_round_trip_preserves_all_values(spark, network, tmp_path):
    timestamps = [datetime(2025, 3, 9, 2, 30, 0, 1), datetime(1, 1, 1), datetime.max]
    quotes = rows(
        "note source_pc source_co", *((text,) * 3 for text in EDGE_CASE_TEXTS)
    )
    quotes += rows("loaded_at eff", *((ts, ts.date()) for ts in timestamps))
    quotes += rows(
        "rate_id distance cost_pallet", (-(2**63), 2**31 - 1, "-99999999.99")
    )
    original_df = Tables.open(spark, network(lane_rates=quotes)).lane_rates
    export_quotes(original_df, str(tmp_path / "extracts"))
    imported_df = import_quotes(spark, str(tmp_path / "extracts"))
    assert collect_sorted_rows(imported_df.drop("status")) == collect_sorted_rows(
        original_df
    )


@pytest.mark.parametrize(
    "dialect", [CsvDialect(), CsvDialect(";", "\r\n", multiline=False)]
)
def test_invalid_records_are_quarantined_with_reason(spark, tmp_path, output, dialect):
    lines = [
        ",".join(HEADER),
        "1,00501,12345,US,US,,,2025-01-06,2025-01-06 08:00:00,fine",
        "2,,12345,US,US,-1,-1,2025-01-06,2025-01-06T08:00:00,",
        "3,501,12345,US,US,-1,-1,2025-01-06,2025-01-06T08:00:00,",
        "4,501,12345,US,US,0,-0.01,2025-01-06,2025-01-06T08:00:00,",
        "5,501,12345,US,US,far,1,2025-01-06,2025-01-06T08:00:00,",
        "6,501",
        "7,501,12345,US,US,1,1,,2025-01-06T08:00:00,",
    ]
    csv_path = tmp_path / "quotes.csv"
    csv_path.write_bytes(
        dialect.line_end.join(lines).replace(",", dialect.separator).encode()
    )
    import_quotes(spark, str(csv_path), output, dialect)

    store = TableStore(spark, output)
    valid_rows = collect_sorted_rows(store.read(RATE_TABLE), "source_pc", "eff", "note")
    assert valid_rows == [("00501", date(2025, 1, 6), "fine")]
    quarantined_df = store.read(QUARANTINE_TABLE)
    assert collect_sorted_rows(quarantined_df, "rate_id", "status") == [
        (2, "no_postal_code"),
        (3, "bad_distance"),
        (4, "bad_cost"),
        (5, "unparsable"),
        (6, "unparsable"),
        (7, "no_id_or_date"),
    ]
    assert "far" in quarantined_df.where("rate_id = 5").first().unparsed


def test_import_fails_on_swapped_header_columns(spark, tmp_path, output):
    swapped_header = [HEADER[0], HEADER[2], HEADER[1], *HEADER[3:]]
    csv_path = tmp_path / "quotes.csv"
    csv_path.write_text(
        ",".join(swapped_header) + "\n1,1,2,US,US,1,1,2025-01-06,2025-01-06T08:00:00,\n"
    )
    with pytest.raises(Exception, match="header does not conform"):
        import_quotes(spark, str(csv_path), output)
    assert TableStore(spark, output).table_names == []
