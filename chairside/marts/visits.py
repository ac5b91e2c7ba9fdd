"""Aggregate transaction lines to the visit grain used by all downstream tables.

This aggregation also protects downstream steps from skew. Partial aggregation runs before the shuffle, and
even the walk-in placeholder, which can account for a large share of all lines, is reduced to one row per day.
Any window or join on visits by client is therefore bounded by the number of days in the history.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from chairside.functions.dates import days_between
from chairside.functions.measures import money_sum
from chairside.functions.services import (
    ADD_ON,
    CATEGORY_RULES,
    CategoryRules,
    category_name,
    category_rank,
    is_service,
)
from chairside.sources.schemas import TABLE_SCHEMAS
from chairside.sources.tables import read_table

VISIT_KEY = ("visit_date", "client_id")
CLIENT_KEY = ("client_hash", "client_id")

_VISIT_GAP_COLUMNS = ("prev_visit", "gap_days", "days_to_next")


def visit_time() -> Column:
    """Return a transaction line's appointment time, falling back to its checkout time."""
    return F.coalesce("appointment_date", "checkout_date")


def service_lines(transactions: DataFrame) -> DataFrame:
    """Return service and add-on lines with a non-null client ID, adding the visit time as ``visit_date``."""
    return transactions.filter(
        is_service(F.col("transaction_type")) & F.col("client_id").isNotNull()
    ).select(
        "client_id",
        "stylist_id",
        visit_time().alias("visit_date"),
        "checkout_date",
        "item",
        "transaction_type",
        "source",
        "price",
        "tip",
        "discount",
        "amount_paid",
    )


def aggregate_visits(
    lines: DataFrame, rules: CategoryRules = CATEGORY_RULES
) -> DataFrame:
    """Aggregate lines to one row per client and day with all visit attributes. Supports streaming input.

    The visit is attributed to the stylist of its highest-priced line, whose price is stored as ``credit_price``,
    and gets the highest-priority category among its lines. Spark prunes any unused columns.
    """
    top_line = _max_price_with_stylist("price")
    return lines.groupBy(F.to_date("visit_date").alias("visit_date"), "client_id").agg(
        top_line["stylist_id"].alias("stylist_id"),
        top_line["price"].alias("credit_price"),
        F.count("*").alias("n_services"),
        money_sum("price").alias("service_revenue"),
        money_sum("tip").alias("tips"),
        money_sum("amount_paid").alias("total_paid"),
        F.max("source").alias("source"),
        category_name(F.min(category_rank(F.col("item"), rules)), rules).alias(
            "primary_category"
        ),
        F.bool_or(F.col("transaction_type") == ADD_ON).alias("has_addon"),
    )


def load_visit_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the transactions in ``data_dir`` and aggregate them into visits with all attributes."""
    return aggregate_visits(
        service_lines(read_table(spark, data_dir, "raw_transactions"))
    )


def merge_partial_visits(partial_visits: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Merge visit aggregates from separate loads, giving the same result as aggregating all lines at once."""
    top_line = _max_price_with_stylist("credit_price")
    return partial_visits.groupBy(*VISIT_KEY).agg(
        top_line["stylist_id"].alias("stylist_id"),
        top_line["credit_price"].alias("credit_price"),
        F.sum("n_services").alias("n_services"),
        *[
            money_sum(amount_col).alias(amount_col)
            for amount_col in ("service_revenue", "tips", "total_paid")
        ],
        F.max("source").alias("source"),
        *extra_aggs,
    )


def select_visit_facts(visits: DataFrame) -> DataFrame:
    """Select the columns in the published ``fct_visits`` schema."""
    return visits.select(*TABLE_SCHEMAS["fct_visits"])


def visit_categories(visits: DataFrame) -> DataFrame:
    """Return each visit's category and revenue in the published schema."""
    return visits.select(
        "client_id",
        "visit_date",
        "primary_category",
        F.col("service_revenue").alias("revenue"),
    )


def with_client_hash(df: DataFrame) -> DataFrame:
    """Add ``client_hash``, the leading column of ``CLIENT_KEY``, if it is missing.

    Spark speeds up sorting by comparing an eight-byte prefix of the first key, but all pseudonyms share a prefix.
    Putting a hash before the ID produces the same groups and makes the prefix comparison effective again.
    """
    return (
        df
        if "client_hash" in df.columns
        else df.withColumn("client_hash", F.xxhash64("client_id"))
    )


def client_visit_window() -> WindowSpec:
    """Return a window partitioned by client and ordered by visit date."""
    return Window.partitionBy(*CLIENT_KEY).orderBy("visit_date")


def with_visit_gaps(visits: DataFrame) -> DataFrame:
    """Add ``prev_visit``, ``gap_days`` since that visit and ``days_to_next``; null if there is no such visit.

    Input that already has these columns is returned unchanged, so multiple analyses can share one sort.
    """
    if set(_VISIT_GAP_COLUMNS) <= set(visits.columns):
        return visits
    window = client_visit_window()
    prev_visit = F.lag("visit_date").over(window)
    next_visit = F.lead("visit_date").over(window)
    return (
        with_client_hash(visits)
        .withColumns(
            {
                "prev_visit": prev_visit,
                "days_to_next": days_between("visit_date", next_visit),
            }
        )
        .withColumn("gap_days", days_between("prev_visit", "visit_date"))
    )


def filter_visits_as_of(visits: DataFrame, as_of: date) -> DataFrame:
    """Return visits on or before ``as_of``, dropping the gap columns so later visits cannot leak in."""
    return visits.filter(F.col("visit_date") <= F.lit(as_of)).drop(*_VISIT_GAP_COLUMNS)


def get_first_visits(visits: DataFrame) -> DataFrame:
    """Return each client's first visit, with its date as ``first_visit`` and ``days_to_next`` until the second."""
    return (
        with_visit_gaps(visits)
        .filter("prev_visit IS NULL")
        .withColumnRenamed("visit_date", "first_visit")
    )


def _max_price_with_stylist(price_col: str) -> Column:
    """Aggregate to the maximum (price, stylist) struct, skipping nulls in either. The highest ID breaks ties."""
    return F.max(
        F.when(
            F.col(price_col).isNotNull() & F.col("stylist_id").isNotNull(),
            F.struct(price_col, "stylist_id"),
        )
    )
