"""Client retention and productivity metrics per stylist. These metrics are for the owner only."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chairside.analytics.cohorts import returned_within
from chairside.analytics.revenue import timed_appointment_aggregates
from chairside.functions.bookings import (
    COMPLETED,
    has_status,
    is_timed_appointment,
    was_requested,
)
from chairside.functions.dates import days_between, window_has_elapsed
from chairside.functions.measures import zero_if_null, ratio
from chairside.marts.retention import client_retention, overdue_regulars
from chairside.marts.visits import VISIT_KEY, get_first_visits, with_visit_gaps
from chairside.operators.timeline import prefilter_events, with_next_event
from chairside.session import checkpoint
from chairside.settings import RETURN_WINDOW_DAYS


def stylist_retention(visits: DataFrame, as_of: date) -> DataFrame:
    """Compute the 90-day return rate of each stylist's new clients, counting returns to any stylist."""
    return (
        _filter_known_stylist(get_first_visits(visits))
        .filter(window_has_elapsed("first_visit", RETURN_WINDOW_DAYS, as_of))
        .groupBy("stylist_id")
        .agg(
            F.count("*").alias("new_clients"),
            F.count_if(returned_within()).alias("returned"),
        )
        .withColumn("return_rate", ratio("returned", "new_clients"))
    )


def rebook_at_checkout(visits: DataFrame, appointments: DataFrame) -> DataFrame:
    """Compute the share of each stylist's visits where the client rebooked that day for a later date."""
    booking_days = (
        appointments.filter(days_between("booked_at", "start_at") > 0)
        .select(F.to_date("booked_at").alias("visit_date"), "client_id")
        .distinct()
        .withColumn("booked_ahead", F.lit(True))
    )
    return (
        _filter_known_stylist(visits)
        .join(booking_days, list(VISIT_KEY), "left")
        .groupBy("stylist_id")
        .agg(F.count("*").alias("visits"), F.count("booked_ahead").alias("rebooked"))
        .withColumn("rebook_rate", ratio("rebooked", "visits"))
    )


def request_rate(appointments: DataFrame) -> DataFrame:
    """Compute the share of each stylist's appointments where the client requested them by name."""
    return (
        _filter_known_stylist(appointments)
        .groupBy("stylist_id")
        .agg(
            F.count("*").alias("appointments"),
            F.count_if(was_requested()).alias("requested"),
        )
        .withColumn("request_rate", ratio("requested", "appointments"))
    )


def stylist_productivity(appointments: DataFrame) -> DataFrame:
    """Compute each stylist's service mix by revenue, with their overall revenue per booked hour on every row."""
    grouped = (
        _filter_known_stylist(appointments)
        .filter(is_timed_appointment())
        .groupBy("stylist_id", "service_name")
    )
    stylist_window = Window.partitionBy("stylist_id")
    return grouped.agg(*timed_appointment_aggregates()).withColumns(
        {
            "revenue_share": ratio("revenue", F.sum("revenue").over(stylist_window)),
            "stylist_revenue_per_hour": ratio(
                F.sum("revenue").over(stylist_window),
                F.sum("booked_hours").over(stylist_window),
            ),
        }
    )


def redirection(
    appointments: DataFrame, as_of: date, days: int = RETURN_WINDOW_DAYS
) -> DataFrame:
    """Count how often clients waited, saw another stylist or lapsed when their requested stylist was unavailable.

    The outcome is determined by the client's first completed appointment within ``days`` days from the start
    of the redirected appointment, which may be the redirected appointment itself.
    """
    valid_appointments = appointments.dropna(subset=["client_id", "start_at"])
    redirections = (
        valid_appointments.filter(F.col("stylist_id") != F.col("requested_stylist_id"))
        .filter(window_has_elapsed("start_at", days, as_of))
        .groupBy("client_id", "start_at", "requested_stylist_id")
        .agg(F.count("*").alias("n"))
    )
    completed = valid_appointments.filter(has_status(COMPLETED)).select(
        "appointment_id", "client_id", F.col("start_at").alias("seen_at"), "stylist_id"
    )
    candidates = prefilter_events(
        redirections,
        completed,
        "client_id",
        "start_at",
        "seen_at",
        days,
        keep=["stylist_id"],
    )
    seen_at_in_window = F.when(
        days_between("start_at", "seen_at") <= days, F.col("seen_at")
    )
    follow_ups = (
        with_next_event(redirections, candidates, "client_id", "start_at", "seen_at")
        .groupBy(
            "client_id",
            seen_at_in_window.alias("seen_at"),
            F.col("requested_stylist_id").alias("stylist_id"),
        )
        .agg(F.sum("n").alias("n"))
        .join(
            candidates.withColumn("as_requested", F.lit(True)),
            ["seen_at", "client_id", "stylist_id"],
            "left",
        )
    )
    waited = F.col("as_requested").isNotNull()
    lapsed = F.col("seen_at").isNull()
    outcomes = {
        "cases": F.lit(True),
        "waited": waited,
        "saw_another": ~waited & ~lapsed,
        "lapsed": lapsed,
    }
    return follow_ups.groupBy(F.col("stylist_id").alias("requested_stylist_id")).agg(
        *[
            F.sum(F.when(condition, F.col("n")).otherwise(0)).alias(name)
            for name, condition in outcomes.items()
        ]
    )


def stylist_scorecard(
    visits: DataFrame, appointments: DataFrame, as_of: date
) -> DataFrame:
    """Build one row per stylist with their key metrics and count of overdue regulars.

    Three metrics share the visits, so these are aggregated and sorted once, then checkpointed. The metrics
    are joined only after aggregating by stylist.
    """
    visits = checkpoint(
        with_visit_gaps(visits.select(*VISIT_KEY, "stylist_id", "service_revenue"))
    )
    overdue_clients = overdue_regulars(client_retention(visits, as_of))
    overdue_counts = overdue_clients.groupBy(
        F.col("last_stylist").alias("stylist_id")
    ).count()
    productivity = (
        appointments.filter(is_timed_appointment())
        .groupBy("stylist_id")
        .agg(*timed_appointment_aggregates())
        .drop("appointments")
    )
    visit_metrics = (
        rebook_at_checkout(visits, appointments)
        .join(stylist_retention(visits, as_of), "stylist_id", "left")
        .join(overdue_counts, "stylist_id", "left")
    )
    appointment_metrics = request_rate(appointments).join(
        productivity, "stylist_id", "left"
    )
    return appointment_metrics.join(visit_metrics, "stylist_id", "full").select(
        "stylist_id",
        zero_if_null("appointments").alias("appointments"),
        "request_rate",
        "return_rate",
        "rebook_rate",
        ratio("revenue", "booked_hours").alias("revenue_per_hour"),
        zero_if_null("count").alias("overdue_clients"),
    )


def _filter_known_stylist(df: DataFrame) -> DataFrame:
    return df.filter(F.col("stylist_id").isNotNull())
