"""Retention metrics: client rebooking intervals, overdue regular clients and return cycles per service category."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chairside.functions.dates import days_between, window_has_elapsed
from chairside.functions.measures import money_sum, percent, ratio, round_money
from chairside.marts.visits import CLIENT_KEY, with_visit_gaps
from chairside.settings import DEFAULT_RULE, OutreachRule
from chairside.sources.schemas import TABLE_SCHEMAS

DAYS_PER_YEAR = 365


def client_rhythms(visits: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Aggregate visits to one row per client, with metrics that change only when the client has a new sale.

    ``typical_gap_days`` is the exact median of the days between consecutive visits, and ``last_stylist``
    is the most recent non-null stylist. ``extra_aggs`` are computed in the same pass.
    """
    stylist_visit_date = F.when(F.col("stylist_id").isNotNull(), F.col("visit_date"))
    return (
        with_visit_gaps(visits)
        .groupBy(*CLIENT_KEY)
        .agg(
            F.count("*").alias("n_visits"),
            F.min("visit_date").alias("first_visit"),
            F.max("visit_date").alias("last_visit"),
            F.median("gap_days").alias("typical_gap_days"),
            money_sum("service_revenue").alias("lifetime_revenue"),
            F.max_by("stylist_id", stylist_visit_date).alias("last_stylist"),
            *extra_aggs,
        )
        .drop("client_hash")
    )


def with_days_since_last_visit(client_metrics: DataFrame, as_of: date) -> DataFrame:
    """Add ``days_since_last``, which is negative if the client's last visit is after ``as_of``."""
    return client_metrics.withColumn(
        "days_since_last", days_between("last_visit", F.lit(as_of))
    )


def client_retention(visits: DataFrame, as_of: date) -> DataFrame:
    """Return each client's rebooking interval, lifetime revenue and recency. ``as_of`` does not filter visits."""
    return with_days_since_last_visit(client_rhythms(visits), as_of).select(
        *TABLE_SCHEMAS["mart_client_retention"]
    )


def is_regular(rule: OutreachRule = DEFAULT_RULE) -> Column:
    """Check whether a client has enough visits and a typical rebooking interval within the rule's range."""
    gap_in_range = F.col("typical_gap_days").between(
        rule.min_gap_days, rule.max_gap_days
    )
    return (F.col("n_visits") >= rule.min_visits) & gap_in_range


def is_past_cycle(rule: OutreachRule = DEFAULT_RULE) -> Column:
    """Check whether ``days_since_last`` exceeds the typical gap times the overdue factor. Null if the gap is null."""
    return F.col("days_since_last") > rule.overdue_factor * F.col("typical_gap_days")


def is_overdue(rule: OutreachRule = DEFAULT_RULE) -> Column:
    """Check whether a client qualifies for the outreach list. Never null."""
    not_churned = F.col("days_since_last") < rule.gone_after_days
    return F.coalesce(
        is_regular(rule) & is_past_cycle(rule) & not_churned, F.lit(False)
    )


def outreach_columns() -> list[Column]:
    """Return the outreach list columns, derived from the output of :func:`client_retention`."""
    derived = {
        "gap_ratio": F.round(ratio("days_since_last", "typical_gap_days"), 1),
        "lifetime_revenue": round_money("lifetime_revenue"),
    }
    return [
        derived.get(name, F.col(name)).alias(name)
        for name in TABLE_SCHEMAS["mart_outreach"]
    ]


def overdue_regulars(
    retention: DataFrame, rule: OutreachRule = DEFAULT_RULE
) -> DataFrame:
    """Return regular clients who are past their usual rebooking interval, with gap ratio and lifetime revenue."""
    return retention.filter(is_overdue(rule)).select(*outreach_columns())


def sort_by_lifetime_revenue(outreach: DataFrame) -> DataFrame:
    """Sort by outreach priority: lifetime revenue descending, nulls last."""
    return outreach.orderBy(F.desc_nulls_last("lifetime_revenue"), "client_id")


def service_cycles(visits: DataFrame, as_of: date) -> DataFrame:
    """Compute the median days to the next visit (for any service) and the one-year return rate per category.

    The return rate counts only visits at least a year old, since newer ones have an incomplete observation window.
    Visits are pre-aggregated by gap length, so the exact median reads a few thousand rows at any scale.
    """
    gap_counts = (
        with_visit_gaps(visits)
        .groupBy("primary_category", "days_to_next")
        .agg(
            F.count("*").alias("n"),
            F.count_if(window_has_elapsed("visit_date", DAYS_PER_YEAR, as_of)).alias(
                "mature"
            ),
        )
    )
    n_returned = F.sum(
        F.when(F.col("days_to_next") <= DAYS_PER_YEAR, F.col("mature")).otherwise(0)
    )
    return gap_counts.groupBy("primary_category").agg(
        F.sum("n").alias("visits"),
        F.percentile("days_to_next", 0.5, F.col("n")).alias("median_days_to_next"),
        percent(n_returned, F.sum("mature")).alias("pct_returned_within_year"),
    )


def filter_established_cycles(cycles: DataFrame, min_visits: int = 40) -> DataFrame:
    """Filter :func:`service_cycles` to categories with enough visits for a reliable estimate."""
    return cycles.filter(F.col("visits") >= min_visits)
