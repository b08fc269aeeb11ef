"""SparkSession creation and the Spark configuration that the jobs rely on."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

_STATE_STORE_PREFIX = "spark.sql.streaming.stateStore"

# Spark estimates scan size from file sizes and the fraction of columns read. Parquet compresses
# codes heavily and constant columns to almost nothing, so millions of routes could be estimated at
# a few megabytes and broadcast. AQE still broadcasts tables that are small at runtime.
_SIZE_ESTIMATE_DEFAULTS = {"spark.sql.sources.fileCompressionFactor": "50"}

ENGINE_DEFAULTS = {
    **_SIZE_ESTIMATE_DEFAULTS,
    # Split skewed join partitions across tasks even if that adds a downstream shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Let identical stages reuse compiled code across steps and iterations.
    "spark.sql.codegen.useIdInClassName": "false",
}

# Streams must detect duplicates however late they arrive, so their state is stored on disk.
STREAM_DEFAULTS = {
    f"{_STATE_STORE_PREFIX}.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    f"{_STATE_STORE_PREFIX}.rocksdb.changelogCheckpointing.enabled": "true",
    f"{_STATE_STORE_PREFIX}.rocksdb.trackTotalNumberOfRows": "false",
}

# Configuration for sessions created by ``build_session``.
_STARTUP_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Above 2000 partitions Spark reports average shuffle block sizes, which would hide skew.
    "spark.shuffle.accurateBlockSkewedFactor": "5",
    # A single daily run compiles more classes than the default codegen cache holds.
    "spark.sql.codegen.cache.maxEntries": "2000",
}

MAX_FAN_OUT = "spark.lanewright.maxFanOut"
MAX_GROUP_ROWS = "spark.lanewright.maxGroupRows"


def build_session(
    master: str | None = None, conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session for the planning jobs. Omit ``master`` under ``spark-submit``."""
    builder = SparkSession.builder.appName("lanewright").config(
        map={**_STARTUP_CONF, **(conf or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    apply_engine_defaults(spark)
    return spark


def apply_engine_defaults(spark: SparkSession) -> None:
    """Apply ``ENGINE_DEFAULTS`` without overriding values already set on the session."""
    _apply_defaults(spark, ENGINE_DEFAULTS)


def apply_compression_factor(spark: SparkSession) -> None:
    """Set the file compression factor, if unset, to avoid broadcasting highly compressed tables.

    The setting is not reverted, because the DataFrame a job returns is planned after the job ends.
    """
    _apply_defaults(spark, _SIZE_ESTIMATE_DEFAULTS)


def _apply_defaults(spark: SparkSession, defaults: Mapping[str, str]) -> None:
    for key, value in defaults.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)


@contextmanager
def configured(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply ``settings`` without overriding values already set on the session."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions, before any coalescing."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def get_max_fan_out(spark: SparkSession) -> int:
    """Return the maximum matches per row allowed before a plain join is restructured."""
    return int(spark.conf.get(MAX_FAN_OUT, "128"))


def get_max_group_rows(spark: SparkSession) -> int:
    """Return the maximum group size, in rows, that a single task may solve in memory."""
    return int(spark.conf.get(MAX_GROUP_ROWS, "100000"))
