"""A Parquet table store with atomic multi-table commits.

Each change is staged in a new directory that is not yet visible to readers. A commit then adds a
small manifest file that lists the directories of every table::

    <folder>/commits/00000007.json
    <folder>/sourcing/<part>/*.parquet

Nothing is overwritten or deleted, so a job can safely fail at any point and readers keep a
consistent snapshot. Only one job may write to a folder at a time.
"""

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import count
from typing import Any
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit

from lanewright.concurrency import run_concurrently
from lanewright.operators.joins import (
    filter_by_keys,
    null_safe_join_condition,
    enable_skew_split,
    union_all,
)
from lanewright.session import apply_compression_factor
from lanewright.sources.files import HadoopFolder
from lanewright.sources.schemas import to_ddl
from lanewright.sources.scratch import new_scratch_path, write_and_count

# A table that reaches this many part directories is compacted into one.
MAX_PARTS = 256


@dataclass(frozen=True)
class StagedChange:
    """Rows that have been written but are not visible to readers until committed."""

    table: str
    rows: DataFrame
    count: int
    part: str
    replaces: bool = False
    key: Sequence[str] = ()


class TableStore:
    """The tables in an output folder, as of its latest commit.

    Attributes:
        version: the number of commits so far.
        progress: job progress saved with each commit, used to resume after a restart.
    """

    def __init__(self, spark: SparkSession, folder: str | None = None) -> None:
        """Open the store at ``folder``, or create a new one in scratch storage if omitted."""
        apply_compression_factor(spark)
        self.spark = spark
        self.folder = str(folder).rstrip("/") if folder else new_scratch_path(spark)
        self._commits = HadoopFolder(spark, f"{self.folder}/commits")
        self.version = self._commits.count("*.json")
        manifest = {"tables": {}, "progress": {}}
        if self.version:
            manifest = json.loads(
                self._commits.read_text(_commit_file_name(self.version))
            )
        self._tables: dict[str, dict] = manifest["tables"]
        self.progress: dict[str, Any] = manifest["progress"]
        self._stamps = count(manifest.get("stamp", self.version) + 1)

    def __contains__(self, table: str) -> bool:
        return table in self._tables

    @property
    def table_names(self) -> list[str]:
        return sorted(self._tables)

    def has_merges(self, table: str) -> bool:
        """Return whether the table has uncompacted merges, which need a join to resolve on read."""
        return table in self and bool(self._tables[table]["key"])

    def read(self, table: str, only: DataFrame | None = None) -> DataFrame:
        """Read a table's committed rows, optionally filtered to the keys in ``only``."""
        if table not in self:
            raise KeyError(f"{self.folder} holds {self.table_names}, but not {table}")
        entry = self._tables[table]
        key, schema = entry["key"], entry["schema"]

        def scan_parts(parts: Sequence[dict], apply_key_filter: bool) -> DataFrame:
            df = self._scan(schema, parts)
            return filter_by_keys(df, only) if apply_key_filter else df

        if not key:
            return scan_parts(entry["parts"], only is not None)
        schema = schema | {"_version": "int", "_deleted": "boolean"}
        merge_parts = [part for part in entry["parts"] if part["merged"]]
        merges_df = scan_parts(
            merge_parts, only is not None and set(only.columns) <= set(key)
        )
        latest_versions_df = enable_skew_split(
            merges_df.groupBy(*key).agg(F.max("_version").alias("_newest")), key
        )
        is_superseded = null_safe_join_condition("row", "newest", key) & expr(
            "nvl(_version, 0) < _newest"
        )
        return (
            scan_parts(entry["parts"], only is not None)
            .where("_deleted IS NOT TRUE")
            .alias("row")
            .join(latest_versions_df.alias("newest"), is_superseded, "left_anti")
            .drop("_version", "_deleted")
        )

    def preview(self, changes: Sequence[StagedChange]) -> DataFrame:
        """Read several changes to one table in a single scan, whether committed or not."""
        paths = [f"{self.folder}/{change.part}" for change in changes]
        return self.spark.read.schema(changes[0].rows.schema).parquet(*paths)

    def count(self, table: str) -> int:
        """Return a table's row count. Only tables with uncompacted merges require a scan."""
        entry = self._tables[table]
        return self.read(table).count() if entry["key"] else _count_rows(entry["parts"])

    def append(self, table: str, rows: DataFrame) -> StagedChange:
        """Stage rows to append to the table on commit."""
        if table in self and self._tables[table]["key"]:
            rows = self._stamped(rows)
        return self._write(table, rows)

    def replace(self, table: str, rows: DataFrame) -> StagedChange:
        """Stage rows to replace the entire table on commit."""
        return self._write(table, rows, replaces=True)

    def merge(
        self,
        table: str,
        rows: DataFrame,
        key: Sequence[str],
        delete: DataFrame | None = None,
        *,
        expected: bool = False,
    ) -> StagedChange:
        """Stage an upsert that replaces all existing rows with a matching key on commit.

        Existing rows matching the keys in ``delete`` are also removed. This is merge-on-read: write
        cost scales with the size of the change rather than the table, and readers skip superseded
        rows until ``compact`` drops them. If the table does not exist, the rows create it, unless
        ``expected`` indicates that it will exist by the time they are committed.
        """
        if table not in self and not expected:
            return self._write(table, rows)
        if delete is not None:
            rows = union_all([rows, delete.select(*key, lit(True).alias("_deleted"))])
        return self._write(table, self._stamped(rows), key=list(key))

    def commit(
        self, *changes: StagedChange, progress: Mapping[str, Any] | None = None
    ) -> None:
        """Atomically commit the staged changes together with the job's progress."""
        tables = dict(self._tables)
        for change in changes:
            tables[change.table] = _apply_change(tables.get(change.table), change)
        new_progress = {**self.progress, **(progress or {})}
        manifest = {
            "tables": tables,
            "progress": new_progress,
            "stamp": next(self._stamps),
        }
        self._commits.publish_text(
            _commit_file_name(self.version + 1), json.dumps(manifest, indent=1)
        )
        self._tables, self.progress, self.version = (
            tables,
            new_progress,
            self.version + 1,
        )

    def start_with(self, **dfs: DataFrame) -> None:
        """Initialize any of the given tables that do not exist yet, in a single commit."""
        writes = [
            partial(self.replace, name, dfs[name]) for name in dfs if name not in self
        ]
        if writes:
            self.commit(*run_concurrently(self.spark, *writes))

    def compact(self) -> None:
        """Rewrite tables that consist mostly of merged rows or have reached ``MAX_PARTS`` parts."""
        for table, entry in self._tables.items():
            merged_count = _count_rows(
                [part for part in entry["parts"] if part["merged"]]
            )
            if (
                2 * merged_count > _count_rows(entry["parts"])
                or len(entry["parts"]) >= MAX_PARTS
            ):
                self.commit(self.replace(table, self.read(table)))

    def _stamped(self, rows: DataFrame) -> DataFrame:
        """Add the next ``_version`` so a merge supersedes earlier writes, even uncommitted ones."""
        return rows.withColumn("_version", lit(next(self._stamps)))

    def _write(self, table: str, rows: DataFrame, **how) -> StagedChange:
        part = f"{table}/{uuid4().hex}"
        row_count = write_and_count(rows, f"{self.folder}/{part}")
        staged_df = self.spark.read.schema(rows.schema).parquet(f"{self.folder}/{part}")
        return StagedChange(
            table, staged_df.drop("_version", "_deleted"), row_count, part, **how
        )

    def _scan(self, schema: Mapping[str, str], parts: Sequence[dict]) -> DataFrame:
        paths = [f"{self.folder}/{part['path']}" for part in parts]
        return self.spark.read.schema(to_ddl(schema)).parquet(*paths)


def stored_table(spark: SparkSession, output: str, table: str) -> DataFrame:
    """Read a committed table from an output folder for inspection or downstream use."""
    return TableStore(spark, output).read(table)


def _apply_change(entry: dict | None, change: StagedChange) -> dict:
    """Return the table's manifest entry with the change applied."""
    part = {"path": change.part, "rows": change.count, "merged": bool(change.key)}
    schema = dict(change.rows.dtypes)
    if entry is None or change.replaces:
        return {"schema": schema, "key": change.key, "parts": [part]}
    if schema != entry["schema"]:
        raise ValueError(f"{change.table} has columns {entry['schema']}, not {schema}")
    if entry["key"] and change.key and entry["key"] != change.key:
        raise ValueError(
            f"{change.table} is being merged by {entry['key']}, not by {change.key}"
        )
    if not change.count:
        return entry
    return entry | {"key": change.key or entry["key"], "parts": [*entry["parts"], part]}


def _count_rows(parts: Sequence[dict]) -> int:
    return sum(part["rows"] for part in parts)


def _commit_file_name(version: int) -> str:
    return f"{version:08d}.json"
