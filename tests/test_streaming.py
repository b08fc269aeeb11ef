"""Test that streams converge to the batch result regardless of arrival order or restarts."""

import random
import time
from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from lanewright import TableStore
from lanewright.jobs import JOBS
from lanewright.plain_sql import load_statement
from lanewright.sources.schemas import SchemaError
from lanewright.streaming.feeds import FileFeed
from lanewright.vocabulary import LABELLED_ROUTE_KEY
from tests.compare import assert_matches_sql, collect_sorted_rows, get_shuffle_bytes
from tests.networks import MIDNIGHT, make_arrow_table, rows

FEEDS = {
    "stream_demand_intake": "sku_demand",
    "stream_weekly_demand": "sku_demand",
    "stream_drop_and_collect": "sku_demand",
    "stream_new_demand_sourcing": "sku_demand",
    "stream_zip_collections": "sku_demand",
    "stream_lane_costs": "lane_rates",
    "stream_lane_resources": "sourcing",
    "stream_lead_time_upsert": "transit_times",
}

# For each stream that modifies the plan tables: (table, columns, SQL for the expected rows).
STORED_TABLE_CHECKS = {
    "stream_lead_time_upsert": (
        "sourcing",
        [*LABELLED_ROUTE_KEY, "minleadtime"],
        "SELECT * EXCLUDE (old_minleadtime, matched) FROM (${min_lead_time_update})",
    ),
    "stream_new_demand_sourcing": (
        "sourcing",
        LABELLED_ROUTE_KEY,
        """SELECT item, dest, source, f.sourcing FROM (${final_records}) f
           WHERE target = 'sourcing' AND step <= 3""",
    ),
    "stream_lane_resources": (
        "rescost",
        ["res"],
        """SELECT res FROM (FROM plan_records UNION ALL BY NAME FROM (${added_lane_records}))
           WHERE target = 'rescost'""",
    ),
}


def fail_at_batch(monkeypatch, batch_id: int, *, after_commit: bool) -> None:
    """Inject a failure just before or after a stream commits the given batch to its store."""
    original_commit = TableStore.commit

    def commit_with_failure(store, *changes, progress=None):
        should_fail = batch_id in (progress or {}).values()
        if after_commit or not should_fail:
            original_commit(store, *changes, progress=progress)
        if should_fail:
            raise OSError("made-up failure")

    monkeypatch.setattr(TableStore, "commit", commit_with_failure)


def test_zip_route_tracks_cumulative_demand(spark, network, tmp_path, output):
    input_dir = network(
        item_master=rows("item u_stock", ("X", "A")),
        loc_master=rows("loc loc_type postalcode", ("C", 3, "501")),
        sku=rows("item loc", ("X", "P")),
        site_rules=rows("kind postalcode plant", ("ZIP", "501", "P")),
    )
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()

    def run_stream():
        routes_df = JOBS["stream_zip_collections"](
            spark, input_dir, output, FileFeed(str(landing_dir))
        )
        return collect_sorted_rows(routes_df, "dest", "qty")

    assert run_stream() == []
    for qty, expected in [(5, [("P", 5)]), (2, [("P", 7)]), (-7, []), (1, [("P", 1)])]:
        batch = make_arrow_table(
            "sku_demand", rows("item loc category qty", ("X", "C", 10, qty))
        )
        pq.write_table(batch, landing_dir / f"qty{qty}.parquet")
        assert run_stream() == expected


def test_stream_fails_when_store_has_progress_but_no_checkpoint(
    spark, untidy_tables, output
):
    TableStore(spark, output).commit(progress={"lane_costs": 3})
    with pytest.raises(FileNotFoundError, match="checkpoint"):
        JOBS["stream_lane_costs"](spark, untidy_tables, output)


def test_batch_job_and_stream_share_latest_transit_reports(
    spark, network, tmp_path, output
):
    def make_report(day_offset: int, transittime: int) -> list[dict]:
        loaded_at = MIDNIGHT + timedelta(day_offset)
        return rows(
            "item dest source", "XCP", transittime=transittime, loaded_at=loaded_at
        )

    def read_lead_time() -> int:
        return TableStore(spark, output).read("sourcing").first().minleadtime

    input_dir = network(
        sourcing=rows("item dest source", "XCP"), transit_times=make_report(0, 2)
    )
    JOBS["min_lead_time_update"](spark, input_dir, output)
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    for day_offset, transittime, expected in [(-9, 7, 2880), (1, 3, 4320)]:
        batch = make_arrow_table("transit_times", make_report(day_offset, transittime))
        pq.write_table(batch, landing_dir / f"day{day_offset}.parquet")
        JOBS["stream_lead_time_upsert"](
            spark, input_dir, output, FileFeed(str(landing_dir))
        )
        assert read_lead_time() == expected
    JOBS["min_lead_time_update"](spark, input_dir, output)
    assert read_lead_time() == 4320


def test_schema_mismatch_fails_running_stream_before_commit(
    spark, untidy_tables, tmp_path, output, monkeypatch
):
    reports = pq.read_table(f"{untidy_tables}/transit_times.parquet")
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    pq.write_table(reports[:100], landing_dir / "first.parquet")

    def write_invalid_file(store):
        pq.write_table(reports[100:].drop_columns("transittime"), tmp_path / "draft")
        (tmp_path / "draft").rename(landing_dir / "second.parquet")

    def run_stream(**feed_options):
        return JOBS["stream_lead_time_upsert"](
            spark, untidy_tables, output, FileFeed(str(landing_dir), **feed_options)
        )

    with monkeypatch.context() as patch:
        patch.setattr(TableStore, "compact", write_invalid_file)
        with pytest.raises(StreamingQueryException, match="transittime is missing"):
            run_stream(every="100 milliseconds")
    with pytest.raises(SchemaError, match="transittime is missing"):
        run_stream()
    assert TableStore(spark, output).progress == {"lead_times": 0}
    pq.write_table(reports[100:], landing_dir / "second.parquet")
    assert_matches_sql(
        run_stream(), untidy_tables, load_statement("stream_lead_time_upsert")
    )


@pytest.mark.parametrize("name", [*STORED_TABLE_CHECKS, "stream_zip_collections"])
def test_small_batch_does_not_shuffle_large_tables(
    spark, network, tmp_path, output, name
):
    rng = random.Random(1)
    codes = ["X", *(f"{rng.getrandbits(128):x}" for _ in range(5000))]

    def make_rows(columns: str, **constants) -> list[dict]:
        return rows(
            columns, *([code] * len(columns.split()) for code in codes), **constants
        )

    input_dir = network(
        item_master=make_rows("item", u_stock="A" if "zip" in name else "C"),
        loc_master=make_rows("loc postalcode", loc_type=3, u_max_dist=9, u_max_src=3),
        sku=make_rows("item loc"),
        forecast_units=make_rows("dmdunit loc", dmdgroup="ISS"),
        source_limits=make_rows("item loc forbidden_loc"),
        lane_rates=make_rows("source_pc dest_pc", distance=1),
        site_rules=make_rows("postalcode plant", kind="ZIP"),
        sourcing=make_rows("item dest source"),
        plan_records=[
            row
            for target in ("res", "cost", "costtier", "rescost")
            for row in make_rows("res cost", target=target)
        ],
    )
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    batch = rows(
        "category",
        [1],
        [10],
        item="X",
        loc="X",
        dest="X",
        source="X",
        qty=1,
        transittime=2,
    )
    for part in range(2):
        pq.write_table(
            make_arrow_table(FEEDS[name], batch), landing_dir / f"{part}.parquet"
        )
    batch_timestamps = []
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(
            TableStore, "compact", lambda store: batch_timestamps.append(time.time())
        )
        JOBS[name](
            spark, input_dir, output, FileFeed(str(landing_dir), files_per_batch=1)
        )
    assert 0 < get_shuffle_bytes(spark, since=batch_timestamps[0]) < 5 * len(codes)
