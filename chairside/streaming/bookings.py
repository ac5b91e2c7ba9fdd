"""Streaming jobs that maintain the open booking calendar and track rebookings after cancellations and no-shows."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chairside.analytics.attendance import (
    MISSED_BOOKING_KEY,
    REBOOKING_WINDOW_DAYS,
    get_booking_times,
    get_missed_bookings,
    with_rebooking,
)
from chairside.functions.bookings import BOOKED, has_status
from chairside.functions.measures import MONEY, zero_if_null
from chairside.operators.joins import Lookup
from chairside.operators.reshape import union_by_name
from chairside.plans.merge_appointments import AppointmentStore
from chairside.session import checkpoint
from chairside.sources.folders import join_path
from chairside.sources.schemas import TIMESTAMP
from chairside.sources.stored import TOMBSTONE_COLUMN, StoredTable, get_months_within
from chairside.streaming.job import StreamJob

_CALENDAR_KEY = {"stylist_id": "string", "start_date": "date"}
_CALENDAR_METRICS = {
    "bookings": "bigint",
    "booked_minutes": "bigint",
    "booked_value": MONEY,
}
_BOOKING_SCHEMA = {"client_id": "string", "booked_at": TIMESTAMP}
_REBOOKING_SCHEMA = {
    "client_id": "string",
    "appointment_date": TIMESTAMP,
    "status_changed_date": TIMESTAMP,
    "rebooked_at": TIMESTAMP,
}


class CalendarStream(StreamJob):
    """Maintain open booking totals per stylist and day from ``as_of`` onward, seeded from the loaded appointments.

    Each accepted update retracts the previous version from its day's totals and adds the new version,
    so rescheduled, closed or deleted appointments leave no stale counts.
    """

    def __init__(self, spark: SparkSession, folder: str, as_of: date):
        super().__init__(spark, folder)
        self.as_of = as_of
        self.appointments = AppointmentStore(spark, folder)
        schema = {**_CALENDAR_KEY, **_CALENDAR_METRICS}
        self.calendar = StoredTable(
            spark, join_path(folder, "calendar"), schema, tuple(_CALENDAR_KEY)
        )

    def start_from(self, appointments_df: DataFrame) -> None:
        """Initialize the appointment and calendar state. No-op if already initialized."""
        self.appointments.start_from(appointments_df)
        self.calendar.start_from(
            _aggregate_by_stylist_day(_entries(self.appointments.read(), 1))
        )

    def process(self, batch_df: DataFrame, step: int) -> None:
        updates_df = checkpoint(self.appointments.winners(batch_df, step))
        self.appointments.versions.apply(step, updates_df)
        deltas_df = _entries(updates_df, 1).unionByName(
            _entries(updates_df.select("replaced.*"), -1)
        )
        existing_df = self.calendar.read(
            before=step, matching=deltas_df.select(*_CALENDAR_KEY).distinct()
        )
        self.calendar.apply(
            step,
            _aggregate_by_stylist_day(existing_df.unionByName(deltas_df)).withColumn(
                TOMBSTONE_COLUMN, F.col("bookings") == 0
            ),
        )

    def read(self) -> DataFrame:
        return self.calendar.read().filter(F.col("start_date") >= F.lit(self.as_of))


class RebookingStream(StreamJob):
    """Match each cancellation and no-show to the client's first booking in the following two weeks, if any.

    Spark's stream-stream join would require a watermark and would pair all of a client's rows. Instead, both
    sides are stored partitioned by month. Each micro-batch reads the partitions within two weeks of its rows,
    recomputes the matches for its clients, and upserts only those that are new or have an earlier rebooking time.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.bookings = StoredTable(
            spark, join_path(folder, "bookings"), _BOOKING_SCHEMA, dated_by="booked_at"
        )
        path = join_path(folder, "rebookings")
        self.matches = StoredTable(
            spark,
            path,
            _REBOOKING_SCHEMA,
            MISSED_BOOKING_KEY,
            dated_by="status_changed_date",
        )

    @staticmethod
    def both_sides(
        cancellations_df: DataFrame, appointments_df: DataFrame
    ) -> DataFrame:
        """Union the two streams into the job's source. Only booking rows have a non-null ``booked_at``."""
        return union_by_name(
            [get_missed_bookings(cancellations_df), get_booking_times(appointments_df)]
        )

    def process(self, batch_df: DataFrame, step: int) -> None:
        is_booking = F.col("booked_at").isNotNull()
        self.bookings.apply(step, batch_df.filter(is_booking).distinct())
        months = get_months_within(
            batch_df,
            F.coalesce("booked_at", "status_changed_date"),
            REBOOKING_WINDOW_DAYS,
        )
        client_lookup = Lookup.computed(
            batch_df.select("client_id").distinct(), "client_id"
        )
        existing_df = checkpoint(
            client_lookup.join(
                self.matches.read(step, months=months), "left_semi", MISSED_BOOKING_KEY
            )
        )
        missed_df = union_by_name([existing_df, batch_df.filter(~is_booking)]).select(
            *MISSED_BOOKING_KEY
        )
        stored_matches_df = existing_df.select(
            *MISSED_BOOKING_KEY, F.struct("rebooked_at").alias("stored")
        )
        matched_df = with_rebooking(missed_df, self.bookings.read(months=months))
        is_unchanged = F.least("rebooked_at", "stored.rebooked_at").eqNullSafe(
            F.col("stored.rebooked_at")
        )
        comparison_df = matched_df.join(
            stored_matches_df, list(MISSED_BOOKING_KEY), "left"
        )
        self.matches.apply(
            step, comparison_df.filter(F.col("stored").isNull() | ~is_unchanged)
        )

    def read(self) -> DataFrame:
        return self.matches.read()


def _entries(appointments_df: DataFrame, sign: int) -> DataFrame:
    """Return the calendar metric deltas for each open appointment. A ``sign`` of 1 adds and -1 retracts."""
    open_bookings_df = appointments_df.filter(has_status(BOOKED)).dropna(
        subset=["stylist_id", "start_at"]
    )
    return open_bookings_df.select(
        "stylist_id",
        F.to_date("start_at").alias("start_date"),
        F.lit(sign).alias("bookings"),
        (F.col("duration_min") * sign).alias("booked_minutes"),
        (F.col("price") * sign).alias("booked_value"),
    )


def _aggregate_by_stylist_day(entries_df: DataFrame) -> DataFrame:
    sums = [zero_if_null(F.sum(metric)).alias(metric) for metric in _CALENDAR_METRICS]
    return entries_df.groupBy(*_CALENDAR_KEY).agg(*sums)
