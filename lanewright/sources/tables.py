"""Lazy, schema-validated access to the tables that a job reads."""

from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import Future
from copy import copy
from functools import cache, partial
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession

from lanewright.concurrency import JobPool, run_concurrently
from lanewright.sources.declared import read_with_schema
from lanewright.sources.files import HadoopFolder
from lanewright.sources.records import get_existing_records
from lanewright.sources.schemas import (
    DECLARED_SCHEMAS,
    DEPENDENT_SCHEMAS,
    validate_columns,
    empty_to_null,
)
from lanewright.sources.scratch import materialize

T = TypeVar("T")

# These columns are only compared with constants, which neither empty strings nor nulls match.
# Skipping null conversion lets filters on them be pushed down to the Parquet scan.
_SWITCHES = frozenset({"u_stock", "dmdgroup", "de", "kind", "target"})


class Tables:
    """Access to the inputs and seven dependent tables by name: ``tables.sku``, ``tables["res"]``.

    Each input is loaded on first use and validated against its declared schema, and empty strings
    become null. A dependent table that is not provided is derived from ``plan_records``.
    """

    def __init__(
        self,
        spark: SparkSession,
        load_table: Callable[[str], DataFrame],
        folder: str | None = None,
        table_exists: Callable[[str], bool] = lambda name: False,
    ) -> None:
        """Use ``load_table`` to load by name and ``table_exists`` to check for dependent tables.

        Pass ``spark.table`` and ``spark.catalog.tableExists`` to read from a catalog.
        """
        self.spark, self.folder = spark, folder
        self._input = cache(lambda name: conform_to_schema(name, load_table(name)))
        self._origin = cache(
            lambda name: (
                "plan_records"
                if name in DEPENDENT_SCHEMAS and not table_exists(name)
                else name
            )
        )
        self._replaced: Mapping[str, DataFrame] = {}
        self._shared: Mapping[Callable, Future] = {}
        self._seen: dict[Callable, object] = {}

    @classmethod
    def open(cls, spark: SparkSession, inputs: "Inputs") -> "Tables":
        """Open a folder with one Parquet file or directory per table, or return ``Tables`` as is."""
        if isinstance(inputs, Tables):
            return inputs
        return cls(
            spark,
            lambda name: read_with_schema(spark, name, f"{inputs}/{name}.parquet"),
            str(inputs),
            lambda name: HadoopFolder(spark, str(inputs)).count(f"{name}.parquet") > 0,
        )

    def __getitem__(self, name: str) -> DataFrame:
        if name in self._replaced:
            return self._replaced[name]
        if self._origin(name) != name:
            return get_existing_records(name, self["plan_records"])
        return self._input(name)

    def __getattr__(self, name: str) -> DataFrame:
        if name in DECLARED_SCHEMAS:
            return self[name]
        raise AttributeError(name)

    def require(self, names: Iterable[str]) -> "Tables":
        """Eagerly load and validate these inputs, so an invalid one fails the job before it writes."""
        source_tables = dict.fromkeys(map(self._origin, names))
        run_concurrently(
            self.spark, *(partial(self._input, name) for name in source_tables)
        )
        return self

    def replacing(self, **overrides: DataFrame) -> "Tables":
        """Return a copy with the named tables overridden by the given DataFrames."""
        return self._copy(_replaced={**self._replaced, **overrides})

    def sharing(self, pool: JobPool, views: Iterable[Callable]) -> "Tables":
        """Return a copy with these views computed once in the background and shared by all readers.

        A shared view is not recomputed if ``replacing`` later overrides its source tables.
        Each view may depend on the views listed before it.
        """

        def compute_view(view: Callable, tables: Tables):
            result = view(tables)
            return materialize(result) if isinstance(result, DataFrame) else result

        tables = self._copy()
        for view in views:
            if view not in tables._shared:
                future = pool.submit(compute_view, view, tables)
                tables = tables._copy(_shared={**tables._shared, view: future})
        return tables

    def knowing(self, view: Callable[["Tables"], T], result: T) -> "Tables":
        """Return a copy that uses the precomputed ``result`` as the view's shared result."""
        future = Future()
        future.set_result(result)
        return self._copy(_shared={**self._shared, view: future})

    def shares(self, view: Callable) -> bool:
        """Return whether the view has a shared result that can be reused without recomputation."""
        return view in self._shared

    def view(self, view: Callable[["Tables"], T]) -> T:
        """Return the view's shared result if there is one, otherwise the memoized ``view(self)``."""
        if view not in self._seen:
            self._seen[view] = (
                self._shared[view].result() if view in self._shared else view(self)
            )
        return self._seen[view]

    def _copy(self, **overrides) -> "Tables":
        clone = copy(self)
        vars(clone).update(overrides, _seen={})
        return clone


# The input argument of every job: an input folder path or an existing Tables instance.
Inputs = str | Tables


def conform_to_schema(name: str, df: DataFrame) -> DataFrame:
    """Validate and select the declared columns. For input tables, convert empty strings to null."""
    validate_columns(name, df)
    if df.columns != list(DECLARED_SCHEMAS[name]):
        df = df.select(*DECLARED_SCHEMAS[name])
    return df if name in DEPENDENT_SCHEMAS else empty_to_null(df, except_for=_SWITCHES)
