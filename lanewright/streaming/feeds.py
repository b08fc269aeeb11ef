"""Stream input files and apply each micro-batch to a table store exactly once.

Planning must include every late-arriving row, so none of these streams use a watermark.
"""

from collections.abc import Callable, Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from lanewright.operators.joins import filter_by_keys
from lanewright.session import STREAM_DEFAULTS, configured
from lanewright.sources.declared import uri_to_reader_path, validate_file_schemas
from lanewright.sources.files import HadoopFolder
from lanewright.sources.schemas import INPUT_SCHEMAS, TARGET_SCHEMAS, to_ddl
from lanewright.sources.scratch import materialize, scratch_scope
from lanewright.sources.store import StagedChange, TableStore
from lanewright.sources.tables import Tables, conform_to_schema

ApplyBatch = Callable[[DataFrame], Iterable[StagedChange]]


@dataclass(frozen=True)
class FileFeed:
    """Configuration for a streaming Parquet file source.

    Attributes:
        folder: the landing directory; defaults to the table's path in the input folder.
        files_per_batch: maximum files per micro-batch; a backlog is split across several batches.
        every: the trigger interval, such as ``"1 minute"``, for polling until the job is stopped.
            By default the job processes the available files and exits, and can be restarted later.
    """

    folder: str | None = None
    files_per_batch: int = 1000
    every: str | None = None

    def open(self, tables: Tables, name: str) -> "Arrivals":
        """Open a file stream for the named input table."""
        return Arrivals(
            self, tables.spark, name, self.folder or _default_feed_path(tables, name)
        )


class Arrivals:
    """A file stream for one input table, exposed as ``rows`` with the declared schema.

    Each file is validated against that schema before any data derived from it is committed. If
    validation fails, replace the file with a corrected one and restart the job.
    """

    def __init__(
        self, feed: FileFeed, spark: SparkSession, name: str, path: str
    ) -> None:
        self._every = feed.every
        self._spark = spark
        self._name = name
        self._path = path
        self._checked: set[str] = set()
        self._check_new_files()
        reader = spark.readStream.option("maxFilesPerTrigger", feed.files_per_batch)
        self.rows = conform_to_schema(
            name, reader.schema(to_ddl(INPUT_SCHEMAS[name])).parquet(path)
        )

    def _check_new_files(self) -> None:
        input_files = (
            self._spark.read.schema(to_ddl(INPUT_SCHEMAS[self._name]))
            .parquet(self._path)
            .inputFiles()
        )
        if new_files := sorted(set(input_files) - self._checked):
            validate_file_schemas(
                self._spark,
                self._name,
                [uri_to_reader_path(file) for file in new_files],
            )
        self._checked = set(input_files)

    def drain(
        self,
        stream_df: DataFrame,
        store: TableStore,
        job_name: str,
        apply_batch: ApplyBatch,
    ) -> None:
        """Run the streaming query, committing the changes ``apply_batch`` stages per micro-batch.

        The batch ID is recorded in the same commit, so a batch that Spark replays after a restart
        is skipped if it has already been applied.
        """
        checkpoint_path = f"{store.folder}/streams/{job_name}"
        if job_name in store.progress and not HadoopFolder(
            store.spark, checkpoint_path
        ).count("*"):
            # Batch IDs would restart from zero, and new batches would be skipped as replays.
            raise FileNotFoundError(
                f"the stream's checkpoint {checkpoint_path} is gone"
            )

        def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
            if batch_id <= store.progress.get(job_name, -1):
                # Spark only updates the streaming state if the batch is evaluated.
                batch_df.write.format("noop").mode("append").save()
                return
            self._check_new_files()
            with scratch_scope(store.spark):
                store.commit(*apply_batch(batch_df), progress={job_name: batch_id})
            store.compact()

        trigger = (
            {"processingTime": self._every} if self._every else {"availableNow": True}
        )
        with configured(store.spark, STREAM_DEFAULTS):
            query = (
                stream_df.writeStream.outputMode("update")
                .option("checkpointLocation", checkpoint_path)
                .foreachBatch(commit_batch)
                .trigger(**trigger)
                .start()
            )
        try:
            query.awaitTermination()
        finally:
            query.stop()
        if job_name not in store.progress:
            # No data has arrived yet; commit an empty batch so the output tables exist for readers.
            store.commit(
                *apply_batch(store.spark.createDataFrame([], stream_df.schema))
            )


DEFAULT_FEED = FileFeed()


def materialize_batch(batch_df: DataFrame, spark: SparkSession) -> DataFrame:
    """Materialize a micro-batch in the main session so it can be joined or read repeatedly.

    This updates the streaming state only once and lets joins use adaptive query execution, which
    Spark disables in stateful streaming queries.
    """
    return materialize(batch_df, into=spark)


def filter_to_batch_keys(
    tables: Tables, store: TableStore, **keys_by_table: DataFrame
) -> Tables:
    """Return ``tables`` with each named input or stored table filtered to a micro-batch's keys.

    The filter is applied at scan time, so a batch's shuffle size does not grow with the tables.
    """

    def read_filtered(name: str, keys_df: DataFrame) -> DataFrame:
        if name in TARGET_SCHEMAS and name in store:
            return store.read(name, keys_df)
        return filter_by_keys(tables[name], keys_df)

    return tables.replacing(
        **{
            name: read_filtered(name, keys_df)
            for name, keys_df in keys_by_table.items()
        }
    )


def _default_feed_path(tables: Tables, name: str) -> str:
    if not tables.folder:
        raise ValueError(f"name the folder in which {name} arrives")
    # Use a glob pattern so the path can be either a single file or a directory.
    return f"{tables.folder}/{{{name}.parquet}}"
