"""Predict each client's service revenue for the next year, to rank outreach by future rather than past value."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chairside.functions.dates import days_between
from chairside.functions.measures import money_total, zero_if_null, ratio
from chairside.learning.rates import log2_bucket, fit_poisson_regression
from chairside.marts.retention import DAYS_PER_YEAR
from chairside.session import checkpoint

_YEAR = timedelta(days=DAYS_PER_YEAR)

# Added to every client's base spend so that clients with only free visits still get a positive prediction.
_SPEND_FLOOR = 20.0


def predict_client_value(visits: DataFrame, cutoff: date) -> DataFrame:
    """Return prior-year revenue and next-year actual and predicted revenue for each client seen by ``cutoff``.

    The model trains on a snapshot from one year earlier, whose labels are fully observed by ``cutoff``. It
    predicts a multiplier on each client's base spend from their recency, frequency and tenure.
    Both snapshots are computed in a single pass over the visits.
    """
    clients = checkpoint(
        visits.groupBy("client_id").agg(
            _client_snapshot(cutoff - _YEAR).alias("earlier"),
            _client_snapshot(cutoff).alias("current"),
        )
    )
    features = _features()
    train_df, scoring_df = (
        clients.select("client_id", f"{snapshot}.*")
        .filter(F.col("n_visits") > 0)
        .withColumns(features)
        for snapshot in ("earlier", "current")
    )
    base_spend = (
        _clip_at_zero(F.col("past_revenue"))
        + _clip_at_zero(F.col("spend_per_visit"))
        + _SPEND_FLOOR
    )
    model = fit_poisson_regression(
        train_df, list(features), _clip_at_zero(F.col("actual_revenue")), base_spend
    )
    predicted_revenue = (model.factor() * base_spend).alias("predicted_revenue")
    return scoring_df.select(
        "client_id", "past_revenue", "actual_revenue", predicted_revenue
    )


def _client_snapshot(as_of: date) -> Column:
    """Build an aggregate struct of a client's history through ``as_of`` and their next-year ``actual_revenue``."""
    day = F.col("visit_date")
    revenue = F.col("service_revenue")
    is_past = day <= F.lit(as_of)
    in_last_year = is_past & (day > F.lit(as_of - _YEAR))
    in_next_year = ~is_past & (day <= F.lit(as_of + _YEAR))
    return F.struct(
        F.count_if(is_past).alias("n_visits"),
        F.count_if(in_last_year).alias("recent_visits"),
        days_between(F.min(F.when(is_past, day)), F.lit(as_of)).alias("days_known"),
        days_between(F.max(F.when(is_past, day)), F.lit(as_of)).alias("days_away"),
        ratio(zero_if_null(F.sum(F.when(is_past, revenue))), F.count_if(is_past)).alias(
            "spend_per_visit"
        ),
        money_total(F.when(in_last_year, revenue)).alias("past_revenue"),
        money_total(F.when(in_next_year, revenue)).alias("actual_revenue"),
    )


def _features() -> dict[str, Column]:
    mean_interval = ratio(
        F.col("days_known") - F.col("days_away"), F.col("n_visits") - 1
    )
    # Clamp the visit interval to at least a week so that a delay of a day does not count as a missed cycle.
    cycle_days = F.when(mean_interval < 7, 7).otherwise(mean_interval)
    return {
        "away_band": log2_bucket(F.floor(F.col("days_away") / 30), 5),
        "known_band": log2_bucket(F.floor(F.col("days_known") / 45), 3),
        "visits_band": log2_bucket(F.col("n_visits") - 1, 4),
        "recent_band": log2_bucket(F.col("recent_visits"), 6),
        "cycles_missed": log2_bucket(F.floor(ratio("days_away", cycle_days)), 3),
    }


def _clip_at_zero(amount: Column) -> Column:
    return F.greatest(amount.cast("double"), F.lit(0.0))
