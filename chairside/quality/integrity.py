"""Uniqueness, accepted-value and referential integrity checks. Each returns one row with a ``violations`` count."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chairside.functions.bookings import BOOKED, CANCELLED, COMPLETED, NO_SHOW
from chairside.functions.measures import zero_if_null
from chairside.identity.pseudonyms import STYLIST
from chairside.operators.reshape import union_by_name
from chairside.operators.sieve import Sieve
from chairside.quality.loads import split_duplicate_candidates
from chairside.session import checkpoint
from chairside.sources.schemas import SALE_LINE_SCHEMA


def find_duplicates(df: DataFrame, key_columns: Sequence[str]) -> DataFrame:
    """Count duplicate rows beyond the first for each key, treating nulls as equal."""
    return (
        df.groupBy(*key_columns)
        .count()
        .agg(zero_if_null(F.sum(F.col("count") - 1)).alias("violations"))
    )


def find_invalid_values(
    df: DataFrame, column: str, allowed: Sequence[str]
) -> DataFrame:
    """Count rows where ``column`` is null or not in ``allowed``."""
    return df.agg(
        F.count_if(F.col(column).isNull() | ~F.col(column).isin(*allowed)).alias(
            "violations"
        )
    )


def find_orphans(
    df: DataFrame, column: str, parent_df: DataFrame, count_column: str | None = None
) -> DataFrame:
    """Count rows whose non-null foreign key has no match in the same column of ``parent_df``.

    Both sides are reduced to distinct keys before the join to avoid skew from frequent keys.
    If ``df`` is pre-aggregated, ``count_column`` names the column holding the original row counts.
    """
    key_counts = (
        df.filter(F.col(column).isNotNull())
        .groupBy(column)
        .agg(F.sum(count_column or F.lit(1)).alias("count"))
    )
    parent_keys = parent_df.select(column, F.lit(True).alias("is_known")).distinct()
    orphan_count = F.when(F.col("is_known").isNull(), F.col("count"))
    return key_counts.join(parent_keys, column, "left").agg(
        zero_if_null(F.sum(orphan_count)).alias("violations")
    )


def integrity_checks(
    transactions: DataFrame,
    customers: DataFrame,
    cancellations: DataFrame,
    services: DataFrame,
    appointments: DataFrame,
    identity_map: DataFrame,
    repeated: Sieve | None = None,
) -> DataFrame:
    """Run the standard integrity checks on the loaded tables and return one row per check.

    Args:
        repeated: The result of ``build_duplicate_filter`` for ``transactions``. If omitted, all lines are
            compared in full in a single scan.
    """
    stylists = identity_map.filter(F.col("entity") == STYLIST).withColumnRenamed(
        "pseudo_id", "stylist_id"
    )
    # Aggregate the sale lines once and reuse the result for all three checks on them.
    candidates, unique_lines = split_duplicate_candidates(transactions, repeated)
    line_counts = union_by_name(
        [
            candidates.groupBy(*SALE_LINE_SCHEMA).count(),
            unique_lines.select(*SALE_LINE_SCHEMA, F.lit(1).alias("count")),
        ]
    )
    grouped = line_counts.groupBy("client_id", "stylist_id")
    sales = checkpoint(
        grouped.agg(
            F.sum("count").alias("n_rows"), F.sum(F.col("count") - 1).alias("n_repeats")
        )
    )
    rules = {
        "duplicate_lines": sales.agg(
            zero_if_null(F.sum("n_repeats")).alias("violations")
        ),
        "duplicate_customers": find_duplicates(
            customers.dropna(subset="client_id"), ["client_id"]
        ),
        "appointment_status": find_invalid_values(
            appointments, "status", (COMPLETED, CANCELLED, NO_SHOW, BOOKED)
        ),
        "cancellation_status": find_invalid_values(
            cancellations, "status", (CANCELLED, NO_SHOW)
        ),
        "transaction_client": find_orphans(sales, "client_id", customers, "n_rows"),
        "transaction_stylist": find_orphans(sales, "stylist_id", stylists, "n_rows"),
        "cancellation_service": find_orphans(cancellations, "service_name", services),
    }
    results = union_by_name(
        rule.select(F.lit(name).alias("check_name"), "violations")
        for name, rule in rules.items()
    )
    return results.withColumn("passed", F.col("violations") == 0)
