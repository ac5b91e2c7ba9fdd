"""Client retention by acquisition cohort.

A client is new when first seen in the loaded history. Return rates include only clients whose return window has
fully elapsed; including recent clients who have already returned would bias the latest cohorts upward.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chairside.functions.dates import (
    days_between,
    trunc_to_month,
    window_has_elapsed,
    year_of,
)
from chairside.functions.measures import MONEY, money_total, percent, ratio
from chairside.marts.visits import get_first_visits, filter_visits_as_of
from chairside.operators.ordering import describe_groups
from chairside.settings import RETURN_WINDOW_DAYS

# 2**14 registers give a distinct count with a standard error of 0.8%.
_SKETCH_BITS = 14


def returned_within(days: Column | int = RETURN_WINDOW_DAYS) -> Column:
    """Return whether a visit was followed by another within ``days`` days. Never null."""
    return F.coalesce(F.col("days_to_next") <= days, F.lit(False))


def first_visit_returns(visits: DataFrame) -> DataFrame:
    """Return each client's first visit with a 0/1 flag for a repeat visit within 90 days."""
    returned = returned_within().cast("bigint").alias("returned_90d")
    return get_first_visits(visits).select("client_id", "first_visit", returned)


def quarterly_retention(visits: DataFrame, as_of: date) -> DataFrame:
    """Compute new client counts and 90-day return rates by quarter of first visit."""
    return _retention_by(
        F.trunc("first_visit", "quarter").alias("cohort_quarter"), visits, as_of
    )


def yearly_retention(visits: DataFrame, as_of: date) -> DataFrame:
    """Compute new client counts and 90-day return rates by year of first visit."""
    return _retention_by(year_of("first_visit").alias("cohort_year"), visits, as_of)


def cohort_curves(
    visits: DataFrame, as_of: date, horizons: Sequence[int] = (30, 60, 90)
) -> DataFrame:
    """Compute monthly cohort return rates at each horizon, evaluating client eligibility per horizon."""
    horizon = F.col("horizon_days")
    return (
        get_first_visits(visits)
        .withColumn("horizon_days", F.explode(F.lit(list(horizons))))
        .filter(window_has_elapsed("first_visit", horizon, as_of))
        .groupBy(
            trunc_to_month("first_visit").alias("cohort_month"),
            horizon.cast("bigint").alias("horizon_days"),
        )
        .agg(
            F.count("*").alias("clients"),
            F.count_if(returned_within(horizon)).alias("returned"),
        )
        .withColumn("pct_returned", percent("returned", "clients"))
    )


def return_survival_curve(visits: DataFrame, as_of: date) -> DataFrame:
    """Compute the Kaplan-Meier share of clients yet to return, by first service category and days since first visit.

    Clients who have not returned are right-censored: they count as at risk for as long as they were observed,
    so recent clients still contribute. Window functions run over one row per category and duration.
    """
    clients = get_first_visits(filter_visits_as_of(visits, as_of))
    observed_days = F.coalesce(
        "days_to_next", days_between("first_visit", F.lit(as_of))
    )
    daily_counts = clients.groupBy(
        "primary_category", observed_days.alias("day_no")
    ).agg(F.count("*").alias("leaving"), F.count("days_to_next").alias("returned"))
    category_window = Window.partitionBy("primary_category")
    return (
        daily_counts.withColumn(
            "at_risk", F.sum("leaving").over(category_window.orderBy(F.desc("day_no")))
        )
        .filter(F.col("returned") > 0)
        .withColumn(
            "not_yet_returned",
            F.product(1 - ratio("returned", "at_risk")).over(
                category_window.orderBy("day_no")
            ),
        )
        .select("primary_category", "day_no", "at_risk", "returned", "not_yet_returned")
    )


def cohort_lifetime_value(lines: DataFrame) -> DataFrame:
    """Compute the total, mean and exact median of lifetime service revenue by acquisition month."""
    clients = lines.groupBy("client_id").agg(
        trunc_to_month(F.min("visit_date")).alias("cohort_month"),
        money_total("price").alias("revenue"),
    )
    return describe_groups(clients, ["cohort_month"], "revenue").select(
        "cohort_month",
        F.col("count").alias("clients"),
        F.col("total").cast(MONEY).alias("total_revenue"),
        ratio("total", "count").alias("mean_revenue"),
        F.col("median").alias("median_revenue"),
    )


def new_vs_returning(lines: DataFrame) -> DataFrame:
    """Compute monthly client counts and revenue for new (first-month) and returning clients."""
    month = trunc_to_month("visit_date").alias("month")
    client_months = lines.groupBy("client_id", month).agg(
        F.sum("price").alias("revenue")
    )
    is_new = F.col("is_new")
    revenue = F.col("revenue")
    return (
        client_months.withColumn(
            "is_new",
            F.col("month") == F.min("month").over(Window.partitionBy("client_id")),
        )
        .groupBy("month")
        .agg(
            F.count_if(is_new).alias("new_clients"),
            F.count_if(~is_new).alias("returning_clients"),
            money_total(F.when(is_new, revenue)).alias("new_revenue"),
            money_total(F.when(~is_new, revenue)).alias("returning_revenue"),
        )
    )


def active_clients(lines: DataFrame) -> DataFrame:
    """Estimate distinct clients per month and over the trailing twelve months.

    One HyperLogLog sketch is built per month in a single pass, and the trailing estimate merges twelve
    sketches. Only sketches are shuffled, never client IDs.
    """
    monthly_sketches = lines.groupBy(trunc_to_month("visit_date").alias("month")).agg(
        F.hll_sketch_agg(F.xxhash64("client_id"), _SKETCH_BITS).alias("sketch")
    )
    current_month_estimate = F.when(
        F.col("months_later") == 0, F.hll_sketch_estimate("sketch")
    )
    return (
        monthly_sketches.withColumn(
            "months_later", F.explode(F.sequence(F.lit(0), F.lit(11)))
        )
        .groupBy(F.add_months("month", "months_later").alias("month"))
        .agg(
            F.max(current_month_estimate).alias("active_clients"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias(
                "active_clients_12m"
            ),
        )
        .filter(F.col("active_clients").isNotNull())
    )


def _retention_by(cohort: Column, visits: DataFrame, as_of: date) -> DataFrame:
    return (
        first_visit_returns(visits)
        .filter(window_has_elapsed("first_visit", RETURN_WINDOW_DAYS, as_of))
        .groupBy(cohort)
        .agg(
            F.count("*").alias("new_clients"),
            percent(F.sum("returned_90d"), F.count("*")).alias("pct_returned_90d"),
        )
    )
