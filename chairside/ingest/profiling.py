"""Profile the structure of unknown exports without exposing their data."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chairside.functions.measures import whole_percent
from chairside.functions.parsing import parse_money, parse_timestamp
from chairside.functions.text import is_filled
from chairside.ingest.headers import find_nearly_full_headers
from chairside.operators.joins import Lookup
from chairside.session import checkpoint

NO_COLUMN = -1

# Infer a type when more than this fraction of non-empty cells parse as it, to tolerate footers and malformed values.
TYPED_SHARE = 0.5


def profile_exports(grid: DataFrame) -> DataFrame:
    """Return one row per file and column with its heading, fill rate and inferred type.

    A file that is unreadable or has no detectable header produces a single status row with ``column_no`` -1.
    """
    headers = checkpoint(find_nearly_full_headers(grid))
    column_stats = _count_cells_per_column(grid, headers).join(headers, "file_name")
    filled_count = F.col("filled")
    inferred_type = (
        F.when(filled_count == 0, "empty")
        .when(F.col("numbers") > filled_count * TYPED_SHARE, "number")
        .when(F.col("timestamps") > filled_count * TYPED_SHARE, "timestamp")
        .when(filled_count > 0, "text")
    )
    status = (
        F.when(~F.col("readable"), "unreadable")
        .when(F.col("header_row").isNull(), "no_header")
        .otherwise("ok")
    )
    files = grid.groupBy("file_name").agg(F.bool_and("readable").alias("readable"))
    return files.join(column_stats, "file_name", "left").select(
        "file_name",
        F.coalesce("column_no", F.lit(NO_COLUMN)).cast("bigint").alias("column_no"),
        status.alias("status"),
        "header_row",
        "n_rows",
        F.get("headings", F.col("column_no")).alias("heading"),
        whole_percent(filled_count, "n_rows").alias("pct_filled"),
        inferred_type.alias("inferred_type"),
    )


def _count_cells_per_column(grid: DataFrame, headers: DataFrame) -> DataFrame:
    """Count data cells per file and column. The header row is included only so that all its columns appear."""
    header_lookup = Lookup(headers.select("file_name", "header_row"), "file_name")
    rows = header_lookup.join(grid, "inner", spread_by=["row_no"])
    cells = rows.filter(F.col("row_no") >= F.col("header_row")).select(
        "file_name",
        (F.col("row_no") > F.col("header_row")).alias("is_data"),
        F.posexplode_outer("cells").alias("column_no", "cell"),
    )
    cell, is_data = F.col("cell"), F.col("is_data")
    counts = cells.groupBy(
        "file_name", F.coalesce("column_no", F.lit(0)).alias("column_no")
    ).agg(
        F.count_if(is_data).alias("rows_reaching"),
        F.count_if(is_data & is_filled(cell)).alias("filled"),
        F.count_if(is_data & parse_money(cell).isNotNull()).alias("numbers"),
        F.count_if(is_data & parse_timestamp(cell).isNotNull()).alias("timestamps"),
    )
    return counts.withColumn(
        "n_rows", F.max("rows_reaching").over(Window.partitionBy("file_name"))
    )
