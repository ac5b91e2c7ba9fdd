"""Read and write Parquet tables and CSV outputs. Table ``name`` is stored at ``<folder>/<name>.parquet``."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from chairside.sources.folders import join_path, exists
from chairside.sources.schemas import TABLE_SCHEMAS, to_ddl
from chairside.sources.stored import PARQUET_OPTIONS, StoredTable

# Escape quotes by doubling them, as spreadsheet programs expect, and preserve leading and trailing whitespace.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def table_path(folder: str, name: str) -> str:
    """Return the path of table ``name`` in ``folder``."""
    return join_path(folder, f"{name}.parquet")


def get_sale_line_store(spark: SparkSession, folder: str) -> StoredTable:
    """Return the table of merged sale lines in ``folder``, upserted by ``transaction_id``."""
    path = join_path(folder, "sale_lines")
    return StoredTable(
        spark,
        path,
        TABLE_SCHEMAS["raw_transactions"],
        ("transaction_id",),
        many_rows_per_key=True,
    )


def has_table(spark: SparkSession, folder: str, name: str) -> bool:
    """Return whether table ``name`` exists in ``folder``."""
    return exists(spark, table_path(folder, name))


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a table with its declared schema. Fall back to the merged sale lines if ``raw_transactions`` is missing."""
    if name == "raw_transactions" and not has_table(spark, folder, name):
        if (sale_line_store := get_sale_line_store(spark, folder)).next_step():
            return sale_line_store.read()
    return spark.read.schema(to_ddl(TABLE_SCHEMAS[name])).parquet(
        table_path(folder, name)
    )


def write_table(rows: DataFrame, folder: str, name: str) -> DataFrame:
    """Overwrite table ``name`` and return a DataFrame backed by the written files."""
    path = table_path(folder, name)
    rows.write.mode("overwrite").options(**PARQUET_OPTIONS).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


class CsvOutput(NamedTuple):
    """The result of a CSV write: the output path, the data row count and the rows read back."""

    path: str
    n_rows: int
    rows: DataFrame


def write_csv(rows: DataFrame, folder: str, name: str) -> CsvOutput:
    """Write ``rows`` as CSV with a header, overwriting any existing output.

    Sort order is preserved across part files, so there is no need to coalesce to a single partition.
    """
    path = join_path(folder, f"{name}.csv")
    rows.write.mode("overwrite").options(**_CSV_OPTIONS).csv(path)
    written_df = read_csv(rows.sparkSession, path, rows.schema)
    return CsvOutput(path, written_df.count(), written_df)


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a CSV output written by :func:`write_csv`."""
    # With a non-empty nullValue, quoted empty strings are preserved and only unquoted empty fields become null.
    return (
        spark.read.schema(schema)
        .options(**_CSV_OPTIONS, multiLine=True, nullValue="\0")
        .csv(path)
    )
