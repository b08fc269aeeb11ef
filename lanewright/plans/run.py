"""Apply steps to a stored plan, committing after each so that an interrupted run can resume."""

import logging
from collections.abc import Iterator, Sequence
from contextlib import closing

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from lanewright.concurrency import JobPool, run_concurrently
from lanewright.plans.steps import StepResult, Step, write_step, write_steps
from lanewright.settings import Settings
from lanewright.sources.schemas import TARGET_SCHEMAS
from lanewright.sources.scratch import materialize
from lanewright.sources.store import StagedChange, TableStore
from lanewright.sources.tables import Inputs, Tables

logger = logging.getLogger(__name__)

LOG_TABLE = "run_log"

_LOG_SCHEMA = pa.schema(
    {
        "run_id": pa.string(),
        "step": pa.int32(),
        "name": pa.string(),
        "target": pa.string(),
        "rows_before": pa.int64(),
        "rows_changed": pa.int64(),
        "rows_after": pa.int64(),
    }
)


class RunConflictError(RuntimeError):
    """Raised when the run state in the output folder conflicts with this job."""


def open_plan(
    spark: SparkSession, inputs: Inputs, output: str | None
) -> tuple[Tables, TableStore]:
    """Open the input tables and the store for a job that modifies a plan between runs."""
    store = TableStore(spark, output)
    _check_no_unfinished_run(store)
    return with_stored_tables(Tables.open(spark, inputs), store), store


def with_stored_tables(tables: Tables, store: TableStore) -> Tables:
    """Return the tables with each plan table replaced by its stored version, if one exists."""
    return tables.replacing(
        **{name: store.read(name) for name in TARGET_SCHEMAS if name in store}
    )


def load_stored_plan(spark: SparkSession, inputs: Inputs, plan_path: str) -> Tables:
    """Load the inputs with a stored plan in place of the existing one, for use by any report."""
    store = TableStore(spark, plan_path)
    if not store.version:
        raise FileNotFoundError(f"no plan is stored in {plan_path}")
    return with_stored_tables(Tables.open(spark, inputs), store)


def apply_step(
    step: Step, tables: Tables, store: TableStore, settings: Settings
) -> DataFrame:
    """Stage and commit a single step outside any run, and return its records."""
    result, _ = run_concurrently(
        store.spark,
        lambda: write_step(step, tables, store, settings),
        lambda: store.start_with(**{step.target: tables[step.target]}),
    )
    store.commit(result.change, *result.also)
    return result.change.rows


class Run:
    """A resumable run of a sequence of steps against a stored plan.

    Tables missing from the store are initialized from the inputs. Using the id of the store's
    latest run resumes that run, and a new id starts the next one. The last step's commit also
    appends the run's log to the ``run_log`` table. A run recorded there has no remaining steps,
    regardless of how many runs have followed it.
    """

    def __init__(
        self,
        tables: Tables,
        store: TableStore,
        steps: Sequence[Step],
        settings: Settings,
        run_id: str,
    ) -> None:
        self.store, self.id = store, run_id
        self._tables = tables
        self._steps = steps
        self._settings = settings
        self._definition = {
            "id": run_id,
            "steps": [step.name for step in steps],
            "settings": repr(settings),
        }
        self._log: list[dict] = []
        latest_run = store.progress.get("run")
        if latest_run is None or latest_run["id"] != run_id:
            self._log = _read_finished_run_log(store, run_id)
            if not self._log:
                _check_no_unfinished_run(store)
            elif [entry["name"] for entry in self._log] != self._definition["steps"]:
                raise RunConflictError(f"run {run_id} was finished with other steps")
        elif latest_run == self._definition | {"log": latest_run["log"]}:
            self._log = latest_run["log"]
        else:
            raise RunConflictError(
                f"run {run_id} was started with other steps or settings"
            )

    @property
    def remaining(self) -> Sequence[Step]:
        """The steps that are not committed yet."""
        return self._steps[len(self._log) :]

    def advance(self, last_step: Step | None = None) -> list[StagedChange]:
        """Stage and commit the remaining steps, through ``last_step`` if set. Return the changes."""
        changes = []
        if not self.remaining:
            return changes
        with closing(self.write(last_step)) as results:
            for result in results:
                self._commit(result)
                changes.append(result.change)
        self.store.compact()
        return changes

    def write(self, last_step: Step | None = None) -> Iterator[StepResult]:
        """Stage the remaining steps, through ``last_step`` if set, without committing them."""
        store = self.store
        end = self._steps.index(last_step) + 1 if last_step else None
        steps = self._steps[len(self._log) : end]
        missing_targets = sorted(
            {step.target for step in self.remaining if step.target not in store}
        )
        tables = with_stored_tables(self._tables, store)
        if len(steps) > 1 and store.has_merges("sourcing"):
            # Every step reads the routes, so materialize them to drop superseded rows only once.
            tables = tables.replacing(sourcing=materialize(tables.sourcing))
        with JobPool(store.spark) as pool:
            futures = write_steps(pool, steps, tables, store, self._settings)
            store.start_with(**{name: self._tables[name] for name in missing_targets})
            for future in futures:
                yield future.result()

    def _commit(self, result: StepResult) -> None:
        step, *later_steps = self.remaining
        change = result.change
        row_counts = {logged["target"]: logged["rows_after"] for logged in self._log}
        rows_before = (
            row_counts[step.target]
            if step.target in row_counts
            else self.store.count(step.target)
        )
        entry = {
            "run_id": self.id,
            "step": len(self._log) + 1,
            "name": step.name,
            "target": step.target,
            "rows_before": rows_before,
            "rows_changed": result.rows_changed,
            "rows_after": rows_before if step.retimes else rows_before + change.count,
        }
        log = [*self._log, entry]
        changes = [change, *result.also]
        if not later_steps:
            log_df = self.store.spark.createDataFrame(
                pa.Table.from_pylist(log, _LOG_SCHEMA)
            )
            changes.append(self.store.append(LOG_TABLE, log_df.coalesce(1)))
        self.store.commit(*changes, progress={"run": self._definition | {"log": log}})
        self._log = log
        logger.info("run %(run_id)s committed %(name)s: %(rows_changed)d rows", entry)


def find_unfinished_run(store: TableStore) -> str | None:
    """Return the id of the unfinished run, if there is one."""
    latest_run = store.progress.get("run")
    return (
        latest_run["id"]
        if latest_run and len(latest_run["log"]) < len(latest_run["steps"])
        else None
    )


def _check_no_unfinished_run(store: TableStore) -> None:
    if run_id := find_unfinished_run(store):
        raise RunConflictError(f"run {run_id} is unfinished; restart it first")


def _read_finished_run_log(store: TableStore, run_id: str) -> list[dict]:
    """Return one log entry per step of a finished run, or an empty list for any other run."""
    if LOG_TABLE not in store:
        return []
    entries = store.read(LOG_TABLE).where(col("run_id") == run_id)
    return entries.toArrow().sort_by("step").to_pylist()
