"""Revenue breakdowns and growth drivers.

Service revenue is the listed ``price`` of service lines, by visit date. Payments are ``amount_paid``,
by checkout date. The two measure different things and are not expected to reconcile.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from chairside.functions.bookings import is_timed_appointment
from chairside.functions.dates import trunc_to_month, year_of
from chairside.functions.measures import (
    MONEY,
    money_mean,
    money_sum,
    money_total,
    ratio,
    round_money,
)
from chairside.functions.services import is_service
from chairside.marts.retention import (
    client_rhythms,
    is_past_cycle,
    with_days_since_last_visit,
)
from chairside.operators.ordering import with_running_totals
from chairside.settings import DEFAULT_RULE, OutreachRule


def monthly_revenue(visits: DataFrame) -> DataFrame:
    """Aggregate visits, service revenue and tips per month, rounding amounts to whole currency units."""
    return visits.groupBy(trunc_to_month("visit_date").alias("month")).agg(
        F.count("*").alias("visits"),
        round_money(F.sum("service_revenue")).alias("service_revenue"),
        round_money(F.sum("tips")).alias("tips"),
    )


def yearly_revenue(transactions: DataFrame) -> DataFrame:
    """Sum payments per checkout year, for services and in total, including lines without a client."""
    service_payment = F.when(
        is_service(F.col("transaction_type")), F.col("amount_paid")
    )
    return transactions.groupBy(year_of("checkout_date").alias("yr")).agg(
        round_money(F.sum(service_payment)).alias("service_revenue"),
        round_money(F.sum("amount_paid")).alias("total_paid"),
    )


def category_mix_monthly(visits: DataFrame) -> DataFrame:
    """Aggregate visits and revenue per month and category, attributing each visit entirely to its primary category."""
    return visits.groupBy(
        trunc_to_month("visit_date").alias("month"), "primary_category"
    ).agg(
        F.count("*").alias("visits"),
        round_money(F.sum("service_revenue")).alias("revenue"),
    )


def category_spend(visits: DataFrame, baseline: str = "cut") -> DataFrame:
    """Compute each category's mean spend per visit and its ratio to that of the ``baseline`` category."""
    categories = visits.groupBy("primary_category").agg(
        F.count("*").alias("visits"), money_mean("service_revenue").alias("mean_spend")
    )
    global_window = Window.partitionBy()
    baseline_spend = F.max(
        F.when(F.col("primary_category") == baseline, F.col("mean_spend"))
    ).over(global_window)
    return categories.withColumn(
        f"ratio_to_{baseline}", ratio("mean_spend", baseline_spend)
    )


def addon_attachment(visits: DataFrame) -> DataFrame:
    """Compute the monthly share of visits that include an add-on."""
    return (
        visits.groupBy(trunc_to_month("visit_date").alias("month"))
        .agg(
            F.count("*").alias("visits"), F.count_if("has_addon").alias("addon_visits")
        )
        .withColumn("attachment_rate", ratio("addon_visits", "visits"))
    )


def timed_appointment_aggregates() -> list[Column]:
    """Return aggregate expressions for the count, revenue and booked hours of timed appointments."""
    return [
        F.count("*").alias("appointments"),
        money_sum("price").alias("revenue"),
        (F.sum("duration_min") / 60).alias("booked_hours"),
    ]


def revenue_per_service_hour(appointments: DataFrame) -> DataFrame:
    """Compute revenue per booked hour for each service, as a ratio of sums over completed appointments."""
    service_totals = (
        appointments.filter(is_timed_appointment())
        .groupBy("service_name")
        .agg(*timed_appointment_aggregates())
    )
    return service_totals.withColumn(
        "revenue_per_hour", ratio("revenue", "booked_hours")
    )


def growth_decomposition(lines: DataFrame) -> DataFrame:
    """Decompose the year-over-year change in service revenue into additive volume, mix and price effects.

    Volume is the change in line count at the prior year's overall mean price. Mix is the change in item
    mix at the prior year's item prices. Price is the residual. New items have no price effect.
    """
    item_totals = (
        lines.filter(F.col("price").isNotNull())
        .groupBy("item", year_of("visit_date").alias("yr"))
        .agg(F.count("*").alias("units"), F.sum("price").alias("revenue"))
    )
    prior_price = _previous_year_value(
        ratio("revenue", "units"), Window.partitionBy("item")
    )
    revenue_at_prior_prices = F.coalesce(
        F.col("units") * prior_price, F.col("revenue").cast("double")
    )
    yearly_totals = (
        item_totals.withColumn("at_prior_prices", revenue_at_prior_prices)
        .groupBy("yr")
        .agg(
            *[
                F.sum(metric).alias(metric)
                for metric in ("units", "revenue", "at_prior_prices")
            ]
        )
    )
    global_window = Window.partitionBy()
    with_prior_year = yearly_totals.withColumns(
        {
            f"prior_{metric}": _previous_year_value(F.col(metric), global_window)
            for metric in ("units", "revenue")
        }
    )
    prior_mean_price = ratio("prior_revenue", "prior_units")
    return with_prior_year.filter(F.col("prior_units").isNotNull()).select(
        "yr",
        F.col("prior_revenue").cast(MONEY),
        F.col("revenue").cast(MONEY),
        ((F.col("units") - F.col("prior_units")) * prior_mean_price).alias(
            "volume_effect"
        ),
        (F.col("at_prior_prices") - F.col("units") * prior_mean_price).alias(
            "mix_effect"
        ),
        (F.col("revenue").cast("double") - F.col("at_prior_prices")).alias(
            "price_effect"
        ),
    )


def revenue_concentration(lines: DataFrame) -> DataFrame:
    """Compute the Pareto curve: clients ranked by lifetime revenue, with the cumulative share at each rank."""
    client_revenue = lines.groupBy("client_id").agg(
        money_total("price").alias("revenue")
    )
    increments = {"revenue_rank": F.lit(1), "cumulative": F.col("revenue")}
    rank = F.col("revenue_rank")
    return with_running_totals(
        client_revenue, [F.desc("revenue"), "client_id"], increments
    ).select(
        "client_id",
        "revenue",
        rank,
        ratio(rank, "revenue_rank_total").alias("client_share"),
        ratio("cumulative", "cumulative_total").alias("cumulative_share"),
        F.when(rank <= 10, "top_10")
        .when(rank <= 20, "top_20")
        .otherwise("rest")
        .alias("tier"),
    )


def revenue_attrition(
    visits: DataFrame, as_of: date, rule: OutreachRule = DEFAULT_RULE
) -> DataFrame:
    """Split revenue for the twelve months ending on ``as_of`` by churn status, based on each client's visit cadence."""
    visit_date = F.col("visit_date")
    is_recent = (visit_date > F.add_months(F.lit(as_of), -12)) & (
        visit_date <= F.lit(as_of)
    )
    clients = client_rhythms(
        visits, F.sum(F.when(is_recent, F.col("service_revenue"))).alias("recent")
    )
    has_no_cadence = F.col("typical_gap_days").isNull()
    status = (
        F.when(has_no_cadence, "no_rhythm")
        .when(is_past_cycle(rule), "churned")
        .otherwise("active")
    )
    global_window = Window.partitionBy()
    return (
        with_days_since_last_visit(clients, as_of)
        .groupBy(status.alias("status"))
        .agg(
            F.count("*").alias("clients"),
            money_total("recent").alias("trailing_revenue"),
        )
        .withColumn(
            "revenue_share",
            ratio("trailing_revenue", F.sum("trailing_revenue").over(global_window)),
        )
    )


def _previous_year_value(metric: Column, window: WindowSpec) -> Column:
    """Return ``metric`` for the calendar year before ``yr``, or null. Expects one row per year in each partition."""
    return F.max(metric).over(window.orderBy("yr").rangeBetween(-1, -1))
