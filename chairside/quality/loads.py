"""Deduplicate sale lines across overlapping exports and compare consecutive monthly loads.

Lines have no primary key, so rows are matched on every column except ``load_date``. Identical lines within
one load are valid, such as an add-on charged twice; identical lines in a later load are duplicates.

Most lines are unique. With the filter from :func:`build_duplicate_filter`, only duplicate candidates are shuffled and
compared in full. They are pre-aggregated, so a line that occurs millions of times is shuffled as one row per load.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chairside.functions.dates import trunc_to_month
from chairside.functions.measures import ratio
from chairside.operators.reshape import repeat_rows, union_by_name
from chairside.operators.sieve import Sieve
from chairside.sources.schemas import SALE_LINE_SCHEMA

# The hash comes first to speed up sorting; all sale line columns are still compared.
LINE_DEDUP_KEY = ("line_hash", *SALE_LINE_SCHEMA)


def with_line_hash(transactions: DataFrame) -> DataFrame:
    """Return each line with its ``line_hash`` and ``load_date``. A null load date fails the query."""
    load_date = F.coalesce(
        "load_date",
        F.raise_error("a sale line has no load_date, so its repeats cannot be told"),
    )
    return transactions.select(
        _line_hash().alias("line_hash"), *SALE_LINE_SCHEMA, load_date.alias("load_date")
    )


def count_lines_per_load(transactions: DataFrame) -> DataFrame:
    """Count each line's ``copies`` per ``load_date``, keeping its ``line_hash``. A null load date fails the query."""
    return (
        with_line_hash(transactions)
        .groupBy(*LINE_DEDUP_KEY, "load_date")
        .agg(F.count("*").alias("copies"))
    )


def build_duplicate_filter(transactions: DataFrame) -> Sieve:
    """Build a filter for lines duplicated within or across loads. It is also valid for any subset of the input."""
    hash_counts = (
        with_line_hash(transactions)
        .groupBy("line_hash")
        .agg(F.count("load_date").alias("copies"))
    )
    return Sieve.computed(hash_counts.filter("copies > 1").select("line_hash"))


def split_duplicate_candidates(
    transactions: DataFrame, repeated: Sieve | None
) -> tuple[DataFrame, DataFrame]:
    """Split lines into duplicate candidates and known unique lines. Without a filter, all lines are candidates."""
    if repeated is None:
        return transactions, transactions.filter(F.lit(False))
    candidates, unique_lines = repeated.split(
        transactions.withColumn("line_hash", _line_hash())
    )
    return candidates.drop("line_hash"), unique_lines.drop("line_hash")


def deduplicate_exports(
    transactions: DataFrame, repeated: Sieve | None = None
) -> DataFrame:
    """Keep all copies of each line from its earliest load and drop those from later loads.

    Args:
        repeated: The result of :func:`build_duplicate_filter` for ``transactions``. If omitted, all lines are
            compared in full in a single scan.
    """
    candidates, unique_lines = split_duplicate_candidates(transactions, repeated)
    first_load_lines = _mark_resent(candidates).filter(~F.col("is_resent"))
    deduplicated = repeat_rows(
        first_load_lines.select(*SALE_LINE_SCHEMA, "load_date", "copies"), "copies"
    )
    return union_by_name([unique_lines.select(*deduplicated.columns), deduplicated])


def load_deltas(transactions: DataFrame, repeated: Sieve | None = None) -> DataFrame:
    """Compare each load's row count with the previous load's, and count late-arriving and resent lines.

    A load is expected to cover the previous month, so a line checked out before that month is late.

    Args:
        repeated: The result of :func:`build_duplicate_filter` for ``transactions``. If omitted, all lines are
            compared in full in a single scan.
    """
    is_late = F.to_date("checkout_date") < F.add_months(trunc_to_month("load_date"), -1)
    copies = F.col("copies")
    candidates, unique_lines = split_duplicate_candidates(transactions, repeated)
    lines = union_by_name(
        [
            _mark_resent(candidates),
            unique_lines.withColumns({"copies": F.lit(1), "is_resent": F.lit(False)}),
        ]
    )
    loads = lines.groupBy("load_date").agg(
        F.sum(copies).alias("n_rows"),
        F.sum(F.when(is_late, copies).otherwise(0)).alias("late_rows"),
        F.sum(F.when(F.col("is_resent"), copies).otherwise(0)).alias("resent_rows"),
    )
    load_window = Window.partitionBy().orderBy("load_date")
    previous_count = F.lag("n_rows").over(load_window)
    row_change = F.col("n_rows") - previous_count
    deltas = loads.withColumns(
        {"row_change": row_change, "relative_change": ratio(row_change, previous_count)}
    )
    return deltas.select(
        "load_date",
        "n_rows",
        "row_change",
        "relative_change",
        "late_rows",
        "resent_rows",
    )


def _line_hash() -> Column:
    return F.xxhash64(*SALE_LINE_SCHEMA)


def _mark_resent(transactions: DataFrame) -> DataFrame:
    first_load_date = F.min("load_date").over(Window.partitionBy(*LINE_DEDUP_KEY))
    return count_lines_per_load(transactions).withColumn(
        "is_resent", F.col("load_date") > first_load_date
    )
