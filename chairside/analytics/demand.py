"""Demand analytics: chair utilization, seasonality, booking lead time and forecasting."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chairside.functions.bookings import COMPLETED, has_status, lead_days
from chairside.functions.dates import (
    days_between,
    iso_weekday,
    monday_on_or_after,
    trunc_to_month,
    trunc_to_week,
)
from chairside.functions.measures import zero_if_null, ratio

WEEKS_PER_YEAR = 52

_MINUTES_PER_DAY = 24 * 60
_SLOT_KEY = ["stylist_id", "iso_weekday", "hour_of_day"]
_LEAD_QUANTILES = {
    "p25_days": 0.25,
    "median_days": 0.5,
    "p75_days": 0.75,
    "p90_days": 0.9,
}


def utilization_heatmap(appointments: DataFrame, schedule: DataFrame) -> DataFrame:
    """Compute booked versus available minutes per stylist, weekday and scheduled hour.

    Available time is the slot's scheduled minutes times the occurrences of that weekday between the first and
    last completed appointment. Overlapping bookings are summed, so utilization can exceed 1.
    """
    completed = _get_completed_appointments(appointments)
    weekdays_in_period = completed.agg(
        _weekday_counts(F.min("start_at"), F.max("start_at"))
    ).scalar()
    occurrences = zero_if_null(
        F.try_element_at(weekdays_in_period, F.col("iso_weekday"))
    )
    slots = schedule.groupBy(*_SLOT_KEY).agg(
        F.greatest(F.max("available_min"), F.lit(0)).alias("available_min")
    )
    return (
        slots.join(_minutes_per_slot(completed), _SLOT_KEY, "left")
        .select(
            *_SLOT_KEY,
            (F.col("available_min") * occurrences).alias("available_minutes"),
            zero_if_null("booked_minutes").alias("booked_minutes"),
        )
        .withColumn("utilization", ratio("booked_minutes", "available_minutes"))
    )


def double_bookings(appointments: DataFrame) -> DataFrame:
    """Find contiguous intervals in which a stylist had two or more concurrent completed appointments.

    A sweep line over starts and ends aggregated per minute bounds each stylist's partition by the date range and
    avoids pairwise comparisons. ``excess_minutes`` is the booked time beyond one appointment at a time.
    """
    start_minute = F.unix_date(F.to_date("start_at")).cast("bigint") * _MINUTES_PER_DAY
    start_minute += F.hour("start_at") * 60 + F.minute("start_at")
    endpoints = F.stack(
        F.lit(2),
        start_minute,
        F.lit(1),
        start_minute + F.col("duration_min"),
        F.lit(-1),
    ).alias("minute", "change")
    counts = F.sum("change").alias("change"), F.count_if(F.col("change") > 0).alias(
        "starts"
    )
    deltas = (
        _get_completed_appointments(appointments)
        .select("stylist_id", endpoints)
        .groupBy("stylist_id", "minute")
        .agg(*counts)
    )

    stylist_window = Window.partitionBy("stylist_id").orderBy("minute")
    concurrency = F.col("depth")
    intervals = deltas.withColumns(
        {
            "depth": F.sum("change").over(stylist_window),
            "until": F.lead("minute").over(stylist_window),
        }
    )
    is_overlap_start = concurrency - F.col("change") < 2
    duration = F.col("until") - F.col("minute")
    overlaps = intervals.filter(concurrency >= 2).withColumn(
        "stretch", F.count_if(is_overlap_start).over(stylist_window)
    )
    merged_overlaps = overlaps.groupBy("stylist_id", "stretch").agg(
        _epoch_minute_to_timestamp(F.min("minute")).alias("overlap_start"),
        _epoch_minute_to_timestamp(F.max("until")).alias("overlap_end"),
        F.sum(duration).alias("overlap_minutes"),
        F.sum(F.when(is_overlap_start, concurrency).otherwise(F.col("starts"))).alias(
            "appointments"
        ),
        F.max(concurrency).alias("peak"),
        F.sum(duration * (concurrency - 1)).alias("excess_minutes"),
    )
    return merged_overlaps.drop("stretch")


def find_underutilized_periods(
    heatmap: DataFrame, threshold: float = 0.1, min_hours: int = 2
) -> DataFrame:
    """Find consecutive low-utilization hours that could be removed from a stylist's weekly schedule.

    A period runs from ``from_hour`` to ``until_hour`` (exclusive) on one weekday, with utilization below
    ``threshold`` in every hour. Schedules reflect stated rather than recorded hours, so results are only indicative.
    """
    hour = F.col("hour_of_day")
    partition_cols = ["stylist_id", "iso_weekday"]
    # Gaps and islands: hour minus row number is constant across consecutive hours, so it identifies each run.
    island_id = hour - F.row_number().over(
        Window.partitionBy(*partition_cols).orderBy(hour)
    )
    return (
        heatmap.filter(F.col("utilization") < threshold)
        .withColumn("run", island_id)
        .groupBy(*partition_cols, "run")
        .agg(
            F.min(hour).alias("from_hour"),
            (F.max(hour) + 1).alias("until_hour"),
            (F.sum("available_minutes") - F.sum("booked_minutes")).alias(
                "idle_minutes"
            ),
            ratio(F.sum("booked_minutes"), F.sum("available_minutes")).alias(
                "utilization"
            ),
        )
        .filter(F.col("until_hour") - F.col("from_hour") >= min_hours)
        .drop("run")
    )


def seasonality(visits: DataFrame, as_of: date) -> DataFrame:
    """Decompose monthly visits before ``as_of`` into a centred twelve-month trend, seasonal effect and remainder.

    All steps after the monthly aggregation, including window functions, run over one row per month.
    """
    month_window = Window.partitionBy().orderBy("month")
    monthly_counts = (
        visits.filter(F.col("visit_date") < F.lit(as_of))
        .groupBy(trunc_to_month("visit_date").alias("month"))
        .count()
    )
    gap_months = (
        F.months_between(F.lead("month").over(month_window), "month").cast("int") - 1
    )
    zero_filled = (
        monthly_counts.withColumn("gap", zero_if_null(gap_months))
        .withColumn("step", F.explode(F.sequence(F.lit(0), "gap")))
        .select(
            F.add_months("month", "step").alias("month"),
            F.when(F.col("step") == 0, F.col("count")).otherwise(0).alias("visits"),
        )
    )
    inner_sum = F.sum("visits").over(month_window.rowsBetween(-5, 5))
    endpoint_sum = F.lag("visits", 6).over(month_window) + F.lead("visits", 6).over(
        month_window
    )
    detrended = F.col("visits") - F.col("trend")
    decomposed = (
        zero_filled.withColumn("trend", (2 * inner_sum + endpoint_sum) / 24)
        .withColumn(
            "seasonal", F.avg(detrended).over(Window.partitionBy(F.month("month")))
        )
        .withColumn("remainder", detrended - F.col("seasonal"))
    )
    return decomposed.withColumns(
        {
            component: F.round(component, 6)
            for component in ("trend", "seasonal", "remainder")
        }
    )


def booking_lead_time(appointments: DataFrame) -> DataFrame:
    """Compute the monthly mean and exact quantiles of lead time in days, and the share of same-week bookings.

    Appointments are pre-aggregated, so the quantiles read one row per month and distinct lead time.
    """
    is_same_week = F.col("lead") <= F.weekday("start_at")
    lead_time_counts = (
        appointments.withColumn("lead", lead_days())
        .filter(F.col("lead").isNotNull())
        .groupBy(trunc_to_month("start_at").alias("month"), "lead")
        .agg(F.count("*").alias("n"), F.count_if(is_same_week).alias("same_week"))
    )
    quantiles = F.percentile("lead", list(_LEAD_QUANTILES.values()), F.col("n"))
    return lead_time_counts.groupBy("month").agg(
        F.sum("n").alias("appointments"),
        ratio(F.sum(F.col("lead") * F.col("n")), F.sum("n")).alias("mean_days"),
        *[quantiles[index].alias(name) for index, name in enumerate(_LEAD_QUANTILES)],
        ratio(F.sum("same_week"), F.sum("n")).alias("same_week_share"),
    )


def seasonal_naive_forecast(
    visits: DataFrame, as_of: date, horizon_weeks: int = 6
) -> DataFrame:
    """Forecast each stylist's weekly visits using the count from the same week a year earlier."""
    first_monday = monday_on_or_after(as_of)
    forecasts = [
        F.struct(
            F.lit(monday).alias("week_start"),
            F.count_if(
                F.col("week") == F.lit(monday - timedelta(weeks=WEEKS_PER_YEAR))
            ).alias("expected_visits"),
        )
        for monday in (
            first_monday + timedelta(weeks=offset) for offset in range(horizon_weeks)
        )
    ]
    stylist_visits = visits.filter(F.col("stylist_id").isNotNull()).withColumn(
        "week", trunc_to_week("visit_date")
    )
    stylist_forecasts = stylist_visits.groupBy("stylist_id").agg(
        F.array(*forecasts).alias("weeks")
    )
    return stylist_forecasts.select("stylist_id", F.inline("weeks"))


def _minutes_per_slot(completed: DataFrame) -> DataFrame:
    """Split appointments at hour boundaries, including past midnight, and sum minutes per stylist, weekday and hour."""
    start = (
        F.weekday("start_at") * _MINUTES_PER_DAY
        + F.hour("start_at") * 60
        + F.minute("start_at")
    )
    intervals = completed.select(
        "stylist_id", start.alias("begin"), (start + F.col("duration_min")).alias("end")
    )
    start = F.col("begin")
    end = F.col("end")
    hour = F.col("hour_of_week")
    overlap = F.least(end, (hour + 1) * 60) - F.greatest(start, hour * 60)
    return (
        intervals.withColumn(
            "hour_of_week",
            F.explode(F.sequence(F.floor(start / 60), F.floor((end - 1) / 60))),
        )
        .groupBy(
            "stylist_id",
            (F.floor(hour / 24) % 7 + 1).alias("iso_weekday"),
            (hour % 24).alias("hour_of_day"),
        )
        .agg(F.sum(overlap).alias("booked_minutes"))
    )


def _weekday_counts(start: Column, end: Column) -> Column:
    """Map each ISO weekday to its number of occurrences between the dates of ``start`` and ``end``, inclusive."""
    weekdays = F.sequence(F.lit(1), F.lit(7)).cast("array<bigint>")
    counts = F.transform(
        weekdays,
        lambda weekday: F.floor(
            (days_between(start, end) - F.pmod(weekday - iso_weekday(start), 7)) / 7
        )
        + 1,
    )
    return F.map_from_arrays(weekdays, counts)


def _get_completed_appointments(appointments: DataFrame) -> DataFrame:
    """Return completed appointments with a stylist, a start time and a valid duration."""
    is_valid = has_status(COMPLETED) & F.col("duration_min").between(
        1, _MINUTES_PER_DAY
    )
    return appointments.filter(
        is_valid & F.col("stylist_id").isNotNull() & F.col("start_at").isNotNull()
    )


def _epoch_minute_to_timestamp(minute: Column) -> Column:
    return (
        F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
        + F.expr("INTERVAL 1 MINUTE") * minute
    )
