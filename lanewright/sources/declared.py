"""Read Parquet with a declared schema after validating every file against it.

By default, Spark inspects only one file and returns null for columns missing from the others.
"""

import re
from collections.abc import Sequence
from functools import lru_cache
from urllib.parse import unquote

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from lanewright.operators.joins import union_all
from lanewright.sources.files import HadoopFolder
from lanewright.sources.schemas import (
    DECLARED_SCHEMAS,
    SchemaError,
    validate_columns,
    to_ddl,
)

# A sentinel SQL literal for each type, chosen to be outside the range of normal data.
_SENTINEL_DEFAULTS = {
    "string": "'\U0010ffff'",
    "int": "-2147483647",
    "bigint": "-9223372036854775807",
    "double": "-1.7E308",
    "decimal": "-98765.43",
    "date": "DATE '9876-05-04'",
    "timestamp_ntz": "TIMESTAMP_NTZ '9876-05-04 00:00:00'",
}


def read_with_schema(spark: SparkSession, table: str, path: str) -> DataFrame:
    """Run ``validate_file_schemas`` on a file or directory, then read its declared columns."""
    if modified_at := HadoopFolder(spark, path).file_modified_at():
        _validate_file_schema_cached(spark, table, path, modified_at)
    else:
        validate_file_schemas(spark, table, [path])
    return spark.read.schema(to_ddl(DECLARED_SCHEMAS[table])).parquet(path)


def validate_file_schemas(
    spark: SparkSession, table: str, paths: Sequence[str]
) -> None:
    """Raise ``SchemaError`` if a declared column is missing or has the wrong type in any file.

    The executors read the footers, so this scales with the number of files.
    """
    try:
        merged_df = spark.read.option("mergeSchema", True).parquet(*paths)
    except Py4JJavaError as error:
        conflicts = [
            line for line in str(error).splitlines() if "[CANNOT_MERGE" in line
        ]
        if not conflicts:
            raise
        raise SchemaError(
            f"{table}: its files differ in a type. {conflicts[-1]}"
        ) from None
    validate_columns(table, merged_df)
    if len(merged_df.inputFiles()) > 1:
        for (file_uri,) in _find_suspect_files(spark, table, paths).toLocalIterator():
            validate_columns(
                table, spark.read.parquet(uri_to_reader_path(file_uri)), where=file_uri
            )


def uri_to_reader_path(uri: str) -> str:
    """Decode a file URI listed by Spark and escape glob characters so it matches only that file."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", unquote(uri))


@lru_cache(maxsize=256)
def _validate_file_schema_cached(
    spark: SparkSession, table: str, path: str, modified_at: int
) -> None:
    validate_file_schemas(spark, table, [path])


def _find_suspect_files(
    spark: SparkSession, table: str, paths: Sequence[str]
) -> DataFrame:
    """Find files that may be missing a column by filtering on sentinel column defaults.

    Parquet statistics let Spark skip the other files. Spark does not use them for timestamps, so
    timestamp columns are checked in a separate scan.
    """
    column_types = DECLARED_SCHEMAS[table]
    schema = StructType.fromDDL(to_ddl(column_types))
    predicates: dict[bool, list[str]] = {}
    for field in schema:
        dtype = column_types[field.name]
        sentinel = f"CAST({_SENTINEL_DEFAULTS[dtype.partition('(')[0]]} AS {dtype})"
        field.metadata = {"EXISTS_DEFAULT": sentinel}
        predicates.setdefault(dtype == "timestamp_ntz", []).append(
            f"`{field.name}` = {sentinel}"
        )
    df = spark.read.schema(schema).parquet(*paths)
    scans = [
        df.where(" OR ".join(group)).select("_metadata.file_path")
        for group in predicates.values()
    ]
    return union_all(scans).distinct().coalesce(1)
