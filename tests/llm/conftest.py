"""Fixtures for building small corpus tables."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Column names that the operators use internally.
CONFLICTING_COLUMNS = "size digest leader words ids score spans names row host vector segment shard".split()


@pytest.fixture(scope="session")
def table(spark, tmp_path_factory):
    """Return a factory for two-file Parquet tables with extra columns to catch name collisions."""

    def build_table(rows, columns: str = "doc_id long, text string"):
        schema = to_arrow_schema(StructType.fromDDL(columns))
        records = [dict(zip(schema.names, row)) for row in rows]
        folder = tmp_path_factory.mktemp("table")
        for part in range(2):
            pq.write_table(
                pa.Table.from_pylist(records[part::2], schema),
                folder / f"{part}.parquet",
            )
        df = spark.read.schema(columns).parquet(str(folder))
        return df.select(
            "*",
            *(
                lit("extra").alias(name)
                for name in CONFLICTING_COLUMNS
                if name not in df.columns
            ),
        )

    return build_table
