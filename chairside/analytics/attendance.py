"""Cancellation and no-show analytics: rates, lost revenue and rebooking."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chairside.functions.bookings import (
    CANCELLED,
    COMPLETED,
    NO_SHOW,
    has_status,
    lead_days,
)
from chairside.functions.dates import is_weekend, iso_weekday
from chairside.functions.measures import money_mean, money_total, zero_if_null, ratio
from chairside.marts.star import ESTABLISHED, UNKNOWN, with_tenure
from chairside.operators.timeline import prefilter_events, with_next_event
from chairside.session import checkpoint

REBOOKING_WINDOW_DAYS = 14
MISSED_BOOKING_KEY = ("client_id", "appointment_date", "status_changed_date")


def time_of_day_bucket() -> Column:
    """Bucket the appointment start time into morning, afternoon or evening."""
    hour = F.hour("start_at")
    return (
        F.when(hour < 12, "morning").when(hour < 17, "afternoon").otherwise("evening")
    )


def lead_time_bucket() -> Column:
    """Bucket the booking lead time into ranges of days."""
    lead_time = lead_days()
    bucket = (
        F.when(lead_time <= 1, "0-1")
        .when(lead_time <= 7, "2-7")
        .when(lead_time <= 30, "8-30")
        .when(lead_time > 30, "31+")
    )
    return bucket.otherwise(UNKNOWN)


def no_show_rates(appointments: DataFrame, lines: DataFrame) -> DataFrame:
    """Compute cancellation and no-show rates of closed appointments by weekday, slot, lead time, tenure and overall.

    Appointments are pre-aggregated by all dimensions in a single pass. The resulting few hundred rows are
    then rolled up for each dimension.
    """
    closed = appointments.filter(
        has_status(COMPLETED, CANCELLED, NO_SHOW) & F.col("start_at").isNotNull()
    )
    dimensions = {
        "weekday": iso_weekday("start_at").cast("string"),
        "slot": time_of_day_bucket(),
        "lead": lead_time_bucket(),
        "tenure": F.col("tenure"),
        "all": F.lit("all"),
    }
    counts = {
        "appointments": F.count("*"),
        "cancellations": F.count_if(has_status(CANCELLED)),
        "no_shows": F.count_if(has_status(NO_SHOW)),
    }
    return (
        with_tenure(closed, lines, "start_at", ["appointment_id"])
        .groupBy(*[bucket.alias(name) for name, bucket in dimensions.items()])
        .agg(*[count.alias(name) for name, count in counts.items()])
        .unpivot(list(counts), list(dimensions), "dimension", "bucket")
        .groupBy("dimension", "bucket")
        .agg(*[F.sum(name).alias(name) for name in counts])
        .withColumns(
            {
                "cancel_rate": ratio("cancellations", "appointments"),
                "no_show_rate": ratio("no_shows", "appointments"),
            }
        )
    )


def no_show_revenue_loss(
    cancellations: DataFrame, services: DataFrame, lines: DataFrame
) -> DataFrame:
    """Estimate revenue lost to no-shows from each service's average sale, by ``first_time`` and ``weekend``.

    The row where both flags are true is the loss that a deposit on first-time weekend bookings would cover.
    """
    no_shows = (
        cancellations.filter(
            has_status(NO_SHOW) & F.col("appointment_date").isNotNull()
        )
        .groupBy(
            "client_id", F.to_date("appointment_date").alias("day"), "service_name"
        )
        .count()
    )
    no_shows_by_service = (
        with_tenure(no_shows, lines, "day", ["day"])
        .groupBy(
            (F.col("tenure") != ESTABLISHED).alias("first_time"),
            is_weekend("day").alias("weekend"),
            "service_name",
        )
        .agg(F.sum("count").alias("n"))
    )
    service_prices = services.groupBy("service_name").agg(
        money_mean("avg_sale").alias("worth")
    )
    return (
        no_shows_by_service.join(service_prices, "service_name", "left")
        .groupBy("first_time", "weekend")
        .agg(
            F.sum("n").alias("no_shows"),
            F.sum(F.when(F.col("worth").isNull(), F.col("n")).otherwise(0)).alias(
                "unpriced"
            ),
            zero_if_null(F.sum(F.col("n") * F.col("worth"))).alias("lost_revenue"),
        )
    )


def deposit_policies(appointments: DataFrame, lines: DataFrame) -> DataFrame:
    """Backtest deposit policies, returning the bookings each would have affected and the losses it would have covered.

    An effective policy has a ``loss_share`` (its share of total no-show value) well above its ``booking_share``.
    """
    first_time = F.col("tenure") != ESTABLISHED
    weekend = is_weekend("start_at")
    policies = {
        "first_time_weekend": first_time & weekend,
        "first_time": first_time,
        "weekend": weekend,
        "booked_over_30_days_ahead": lead_days() > 30,
        "everyone": F.lit(True),
    }
    eligible_bookings = appointments.filter(
        has_status(COMPLETED, NO_SHOW) & F.col("start_at").isNotNull()
    )
    is_no_show = has_status(NO_SHOW)
    price = F.col("price")
    policy_metrics = [
        F.struct(
            F.lit(name).alias("policy"),
            F.count_if(applies).alias("bookings"),
            F.count_if(applies & is_no_show).alias("no_shows"),
            money_total(F.when(applies & is_no_show, price)).alias("loss_covered"),
            ratio(F.count_if(applies), F.count("*")).alias("booking_share"),
            ratio(
                money_total(F.when(applies & is_no_show, price)),
                F.sum(F.when(is_no_show, price)),
            ).alias("loss_share"),
        )
        for name, applies in policies.items()
    ]
    bookings_with_tenure = with_tenure(
        eligible_bookings, lines, "start_at", ["appointment_id"]
    )
    return bookings_with_tenure.agg(F.array(*policy_metrics).alias("policies")).select(
        F.inline("policies")
    )


def get_missed_bookings(cancellations: DataFrame) -> DataFrame:
    """Return cancellations and no-shows with no nulls in ``MISSED_BOOKING_KEY``. Supports streaming input."""
    return (
        cancellations.filter(has_status(CANCELLED, NO_SHOW))
        .select(*MISSED_BOOKING_KEY)
        .dropna()
    )


def get_booking_times(appointments: DataFrame) -> DataFrame:
    """Return non-null client IDs and booking times, regardless of appointment status. Supports streaming input."""
    return appointments.select("client_id", "booked_at").dropna()


def with_rebooking(
    missed_bookings: DataFrame,
    bookings: DataFrame,
    window_days: int = REBOOKING_WINDOW_DAYS,
) -> DataFrame:
    """Deduplicate missed bookings and add ``rebooked_at``, the client's next booking within ``window_days``."""
    distinct_missed = checkpoint(missed_bookings.distinct())
    join_cols = ("client_id", "status_changed_date", "booked_at")
    matched = with_next_event(
        distinct_missed,
        prefilter_events(distinct_missed, bookings, *join_cols, window_days),
        *join_cols,
        strictly_after=True
    )
    within_window = F.col("booked_at") <= F.col(
        "status_changed_date"
    ) + F.make_dt_interval(F.lit(window_days))
    return matched.select(
        *MISSED_BOOKING_KEY,
        F.when(within_window, F.col("booked_at")).alias("rebooked_at")
    )
