"""Predict an appointment's no-show probability from features available at booking time."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chairside.functions.bookings import COMPLETED, NO_SHOW, has_status, lead_days
from chairside.functions.dates import is_weekend
from chairside.functions.measures import zero_if_null
from chairside.learning.rates import log2_bucket, fit_logistic_regression
from chairside.operators.joins import salted_join
from chairside.session import checkpoint


def predict_no_shows(appointments: DataFrame, train_before: date) -> DataFrame:
    """Train on completed and no-show appointments that start before ``train_before``, then score later ones.

    Scored rows may include open bookings, which have a null ``no_show`` and do not count toward attendance history.
    """
    label = F.when(has_status(NO_SHOW), 1).when(has_status(COMPLETED), 0).cast("bigint")
    labeled_df = appointments.filter(F.col("start_at").isNotNull()).withColumn(
        "no_show", label
    )
    features = _booking_features()
    examples = checkpoint(
        with_attendance_history(labeled_df).select(
            "appointment_id",
            "no_show",
            (F.to_date("start_at") < F.lit(train_before)).alias("is_past"),
            *[feature.alias(name) for name, feature in features.items()],
        )
    )
    model = fit_logistic_regression(
        examples.filter("is_past AND no_show IS NOT NULL"), list(features), "no_show"
    )
    scoring_df = examples.filter(~F.col("is_past"))
    return scoring_df.select(
        "appointment_id", "no_show", model.probability().alias("no_show_probability")
    )


def with_attendance_history(appointments: DataFrame) -> DataFrame:
    """Add ``kept_before`` and ``missed_before``: the client's completed and no-show counts before the booking date.

    Both are null if the client or booking time is missing. Bookings entered after their start use the start date
    as the cutoff instead, to prevent label leakage. The running totals are computed over one pre-aggregated row
    per client and day, regardless of how many appointments a client has.
    """
    keyed_df = appointments.withColumn(
        "day", F.to_date(F.least("booked_at", "start_at"))
    )
    events = F.array(
        F.struct(
            F.to_date("start_at").alias("day"),
            F.col("no_show").alias("outcome"),
            F.lit(False).alias("asks"),
        ),
        F.struct(
            "day",
            F.lit(None).cast("bigint").alias("outcome"),
            F.lit(True).alias("asks"),
        ),
    )
    prior_days_window = (
        Window.partitionBy("client_id")
        .orderBy("day")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    history_df = (
        keyed_df.filter(F.col("client_id").isNotNull())
        .select("client_id", F.inline(events))
        .groupBy("client_id", "day")
        .agg(
            F.count_if(F.col("outcome") == 0).alias("kept"),
            F.count_if(F.col("outcome") == 1).alias("missed"),
            F.bool_or("asks").alias("is_asked_for"),
        )
        .withColumns(
            {
                name: zero_if_null(F.sum(name).over(prior_days_window))
                for name in ("kept", "missed")
            }
        )
        .filter("is_asked_for")
    )
    has_booked_at = F.col("booked_at").isNotNull()
    return salted_join(
        keyed_df, history_df, ["day", "client_id"], spread_by=["appointment_id"]
    ).select(
        *appointments.columns,
        *[
            F.when(has_booked_at, F.col(name)).alias(f"{name}_before")
            for name in ("kept", "missed")
        ],
    )


def _booking_features() -> dict[str, Column]:
    is_new_client = F.col("kept_before") == 0
    return {
        "lead_band": log2_bucket(lead_days(), 6),
        "weekend": is_weekend("start_at"),
        "two_hour_slot": F.floor(F.hour("start_at") / 2),
        "asked_for_stylist": F.col("requested_stylist_id").isNotNull(),
        "kept_band": log2_bucket(F.col("kept_before"), 4),
        "missed_band": log2_bucket(F.col("missed_before"), 2),
        "new_on_weekend": is_new_client & is_weekend("start_at"),
    }
