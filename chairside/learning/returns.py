"""Predict the probability that a new client returns within 90 days, using only first-visit features."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chairside.analytics.cohorts import returned_within
from chairside.functions.dates import days_between, is_weekend, window_has_elapsed
from chairside.functions.measures import ratio
from chairside.learning.rates import fit_logistic_regression
from chairside.marts.visits import get_first_visits
from chairside.operators.joins import Lookup
from chairside.session import checkpoint
from chairside.settings import HISTORY_START, RETURN_WINDOW_DAYS

# Weight of the prior, in clients, used to shrink each channel's return rate toward the global mean.
_PRIOR_CLIENTS = 30


def predict_returns(
    visits: DataFrame,
    train_before: date,
    as_of: date,
    history_start: date = HISTORY_START,
) -> DataFrame:
    """Score clients whose first visit is on or after ``train_before`` and whose outcome is known by ``as_of``.

    The model trains only on clients whose 90-day return window ends before ``train_before``.
    """
    features = _first_visit_features(history_start)
    clients = checkpoint(
        get_first_visits(visits).select(
            "client_id",
            "first_visit",
            F.struct("source").alias("channel"),
            returned_within().cast("bigint").alias("returned_90d"),
            *[feature.alias(name) for name, feature in features.items()],
        )
    )
    train_df = clients.filter(
        window_has_elapsed(
            "first_visit", RETURN_WINDOW_DAYS, train_before - timedelta(days=1)
        )
    )
    test_df = clients.filter(
        (F.col("first_visit") >= F.lit(train_before))
        & window_has_elapsed("first_visit", RETURN_WINDOW_DAYS, as_of)
    )
    channel_rates = _channel_return_rates(train_df)
    train_df, test_df = (
        channel_rates.join(df, spread_by=["client_id"]) for df in (train_df, test_df)
    )
    model = fit_logistic_regression(
        train_df, [*features, "channel_percent"], "returned_90d"
    )
    return test_df.select(
        "client_id",
        "first_visit",
        "returned_90d",
        model.probability().alias("return_probability"),
    )


def _channel_return_rates(train_df: DataFrame) -> Lookup:
    """Target-encode each free-text channel, including null, as its smoothed return rate in whole percent."""
    global_rate = train_df.agg(F.avg("returned_90d")).first()[0] or 0.0
    rate = (F.sum("returned_90d") + _PRIOR_CLIENTS * global_rate) / (
        F.count("*") + _PRIOR_CLIENTS
    )
    return Lookup.computed(
        train_df.groupBy("channel").agg(F.round(100 * rate).alias("channel_percent")),
        "channel",
    )


def _first_visit_features(history_start: date) -> dict[str, Column]:
    tip_rate = ratio("tips", "service_revenue")
    quarter_index = F.floor(days_between(F.lit(history_start), "first_visit") / 91)
    return {
        "category": F.col("primary_category"),
        # Tip as a fraction of the price, in 5% buckets, is the best available proxy for satisfaction.
        "tip_step": F.when(tip_rate >= 0, F.least(F.round(tip_rate * 20), F.lit(6))),
        "weekend": is_weekend("first_visit"),
        # Control for left censoring: existing regulars look new early in the history and would inflate predictions.
        "opening_quarter": F.least(F.greatest(quarter_index, F.lit(0)), F.lit(2)),
    }
