"""Seasonal forecasts of weekly bookings per stylist, with actuals and a seasonal naive baseline."""

from datetime import date

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chairside.analytics.demand import WEEKS_PER_YEAR
from chairside.functions.dates import (
    days_between,
    monday_on_or_after,
    monday_on_or_before,
)
from chairside.functions.measures import zero_if_null
from chairside.learning import smoothing
from chairside.learning.smoothing import holt_winters

# Pickle the module by value so the package does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(smoothing)


def forecast_bookings(
    appointments: DataFrame, train_start: date, forecast_start: date, horizon: int = 6
) -> DataFrame:
    """Fit Holt-Winters per stylist from ``train_start`` up to ``forecast_start``, then forecast ``horizon`` weeks.

    Appointments are aggregated to one count per stylist and week, so each series has a few hundred values
    regardless of booking volume. Fitting is vectorized across each Arrow batch. ``naive`` is the count from
    a year earlier, and ``actual`` is the observed count, which is held out from the model.
    """
    origin = monday_on_or_after(train_start)
    forecast_start = monday_on_or_before(forecast_start)
    n_train_weeks = (forecast_start - origin).days // 7
    if n_train_weeks < 1:
        raise ValueError(
            f"there is no full week between {train_start} and {forecast_start} to learn from"
        )

    @F.pandas_udf("array<double>")
    def forecast_udf(week_numbers: pd.Series, counts: pd.Series) -> pd.Series:
        series = np.zeros((len(counts), n_train_weeks))
        row_indices = np.repeat(np.arange(len(counts)), counts.map(len))
        series[row_indices, np.concatenate(week_numbers.to_numpy())] = np.concatenate(
            counts.to_numpy()
        )
        return pd.Series(list(holt_winters(series, WEEKS_PER_YEAR, horizon)))

    week = F.col("week")
    weekly_counts = (
        appointments.withColumn(
            "week", F.floor(days_between(F.lit(origin), "start_at") / 7)
        )
        .where(
            F.col("stylist_id").isNotNull()
            & week.between(0, n_train_weeks + horizon - 1)
        )
        .groupBy("stylist_id", "week")
        .agg(F.count("*").alias("n"))
    )
    stylist_forecasts = (
        weekly_counts.groupBy("stylist_id")
        .agg(F.collect_list(F.struct("week", "n")).alias("weeks"))
        .withColumn(
            "known", F.filter("weeks", lambda entry: entry["week"] < n_train_weeks)
        )
        .where(F.size("known") > 0)
        .withColumns(
            {
                "counts": F.map_from_entries("weeks"),
                "ahead": forecast_udf("known.week", "known.n"),
            }
        )
    )
    target_week = (F.col("step") + n_train_weeks).cast("bigint")
    return stylist_forecasts.select(
        "*", F.posexplode_outer("ahead").alias("step", "forecast")
    ).select(
        "stylist_id",
        F.date_add(F.lit(forecast_start), F.col("step") * 7).alias("week_start"),
        zero_if_null(F.try_element_at("counts", target_week)).alias("actual"),
        zero_if_null(F.try_element_at("counts", target_week - WEEKS_PER_YEAR)).alias(
            "naive"
        ),
        "forecast",
    )
