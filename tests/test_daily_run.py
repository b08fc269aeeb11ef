"""End-to-end tests for the daily job: stored output, failure handling and restarts."""

import shutil
from dataclasses import replace
from pathlib import Path

import pytest

from lanewright import Tables, TableStore
from lanewright.cli import main
from lanewright.plans import single_steps, steps
from lanewright.plans.run import Run, RunConflictError
from lanewright.plans.upkeep import dependent_integrity
from lanewright.settings import DEFAULT_SETTINGS
from lanewright.vocabulary import LABELLED_ROUTE_KEY
from tests.compare import assert_same_rows, run_query, collect_sorted_rows
from tests.networks import rows


def test_failed_run_keeps_earlier_commits_and_can_resume(spark, untidy_tables, output):
    def raise_error(tables, settings):
        raise OSError("made-up failure")

    def make_run(middle_step: steps.Step, run_id: str = "monday") -> Run:
        plan_steps = [steps.PERMITS, middle_step, steps.DRAWS]
        tables = Tables.open(spark, untidy_tables)
        store = TableStore(spark, output)
        return Run(tables, store, plan_steps, DEFAULT_SETTINGS, run_id)

    with pytest.raises(OSError, match="made-up"):
        make_run(replace(steps.LEAD_TIMES, compute=raise_error)).advance()
    expected_routes = run_query(
        untidy_tables,
        "SELECT item, dest, source, s.sourcing FROM sourcing s UNION ALL (${relocation_sources})",
    )
    initial_draw_count = len(
        run_query(untidy_tables, "FROM plan_records WHERE target = 'sourcingdraw'")
    )
    failed_store = TableStore(spark, output)
    assert_same_rows(
        collect_sorted_rows(failed_store.read("sourcing"), *LABELLED_ROUTE_KEY),
        expected_routes,
    )
    assert failed_store.read("sourcingdraw").count() == initial_draw_count

    with pytest.raises(RunConflictError, match="monday is unfinished"):
        make_run(steps.LEAD_TIMES, "tuesday")
    with pytest.raises(RunConflictError, match="monday is unfinished"):
        single_steps.cost_key_insert(spark, untidy_tables, output)

    make_run(steps.LEAD_TIMES).advance()
    resumed_store = TableStore(spark, output)
    assert_same_rows(
        collect_sorted_rows(resumed_store.read("sourcing"), *LABELLED_ROUTE_KEY),
        expected_routes,
    )
    assert resumed_store.read("sourcingdraw").count() > initial_draw_count


def test_unknown_rule_raises_error():
    with pytest.raises(ValueError, match="nearest_first"):
        steps.get_rules_by_name(["zip_collections", "nearest_first"])


def test_cli_passes_settings_and_writes_result(spark, untidy_tables, output, tmp_path):
    result_path = str(tmp_path / "result")
    rule_args = ["--rules", "relocation_sources", "--relocation-date", "2025-06-01"]
    main(["apply_rules", "--inputs", untidy_tables, "--output", output, *rule_args])
    main(
        [
            "stored_table",
            "--output",
            output,
            "--table",
            "sourcing",
            "--result",
            result_path,
        ]
    )
    relocations_df = spark.read.parquet(result_path).where("disc = DATE '2025-06-01'")
    assert_same_rows(
        collect_sorted_rows(relocations_df, *LABELLED_ROUTE_KEY),
        run_query(untidy_tables, "${relocation_sources}"),
    )
