"""Import and export freight quotes as CSV, the format exchanged with carriers."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from lanewright.concurrency import run_concurrently
from lanewright.sources.schemas import INPUT_SCHEMAS, to_ddl, empty_to_null
from lanewright.sources.scratch import materialize
from lanewright.sources.store import TableStore

RATE_TABLE = "lane_rates"
QUARANTINE_TABLE = "lane_rates_quarantine"

_COLUMNS = INPUT_SCHEMAS["lane_rates"]


@dataclass(frozen=True)
class CsvDialect:
    """CSV format options for an extract. Quote characters in a quoted value are doubled.

    Attributes:
        multiline: whether a quoted value may contain line breaks. Spark reads each multiline file
            in a single task, so large extracts should be split into many files.
    """

    separator: str = ","
    line_end: str = "\n"
    encoding: str = "UTF-8"
    multiline: bool = True

    def options(self) -> dict[str, str | bool]:
        return {
            "header": True,
            "sep": self.separator,
            "lineSep": self.line_end,
            "encoding": self.encoding,
            "escape": '"',
            "ignoreLeadingWhiteSpace": False,
            "ignoreTrailingWhiteSpace": False,
        }


DEFAULT_DIALECT = CsvDialect()


def export_quotes(
    quotes: DataFrame, path: str, dialect: CsvDialect = DEFAULT_DIALECT
) -> None:
    """Write quotes to a new directory as CSV that ``import_quotes`` reads back losslessly."""
    writer = quotes.select(*_COLUMNS).write.options(**dialect.options())
    writer.options(
        quoteAll=True, timestampNTZFormat="yyyy-MM-dd'T'HH:mm:ss.SSSSSS"
    ).csv(path)


def read_quotes(
    spark: SparkSession, path: str, dialect: CsvDialect = DEFAULT_DIALECT
) -> DataFrame:
    """Read CSV extracts with a validation ``status``, keeping corrupt records in ``unparsed``.

    The job fails if a file's header does not match the schema's column names and order.
    """
    records = (
        spark.read.schema(to_ddl(_COLUMNS | {"unparsed": "string"}))
        .options(**dialect.options())
        .options(multiLine=dialect.multiline, enforceSchema=False)
        .options(mode="PERMISSIVE", columnNameOfCorruptRecord="unparsed")
        .csv(path)
    )
    status = """
        CASE WHEN unparsed IS NOT NULL THEN 'unparsable'
             WHEN rate_id IS NULL OR eff IS NULL OR loaded_at IS NULL THEN 'no_id_or_date'
             WHEN source_pc IS NULL OR dest_pc IS NULL THEN 'no_postal_code'
             WHEN distance < 0 THEN 'bad_distance'
             WHEN cost_pallet < 0 THEN 'bad_cost'
             ELSE 'ok'
        END
    """
    return empty_to_null(records).withColumn("status", expr(status))


def import_quotes(
    spark: SparkSession,
    extracts: str,
    output: str | None = None,
    dialect: CsvDialect = DEFAULT_DIALECT,
) -> DataFrame:
    """Load CSV extracts of freight quotes into a typed table, quarantining invalid records.

    Valid rows are appended to ``lane_rates`` and invalid rows to ``lane_rates_quarantine`` in a
    single commit. Returns every record with its status.
    """
    store = TableStore(spark, output)
    records = materialize(read_quotes(spark, extracts, dialect))
    store.commit(
        *run_concurrently(
            spark,
            lambda: store.append(
                RATE_TABLE, records.where("status = 'ok'").select(*_COLUMNS)
            ),
            lambda: store.append(QUARANTINE_TABLE, records.where("status <> 'ok'")),
        )
    )
    return records.drop("unparsed")
