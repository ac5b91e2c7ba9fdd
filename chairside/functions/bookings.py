"""Column expressions for appointments."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from chairside.functions.dates import days_between

# The booking system's statuses. They are compared exactly; other spellings are reported as invalid.
BOOKED = "booked"
COMPLETED = "completed"
CANCELLED = "cancelled"
NO_SHOW = "no-show"
DELETED = "deleted"


def has_status(*statuses: str) -> Column:
    """Return whether the status is one of ``statuses``. Never null."""
    return F.col("status").isNotNull() & F.col("status").isin(*statuses)


def lead_days() -> Column:
    """Return the calendar days from booking to start, or null if unknown or booked after the start date."""
    days = days_between("booked_at", "start_at")
    return F.when(days >= 0, days)


def was_requested() -> Column:
    """Return whether the booked stylist matches the requested stylist. Never null."""
    return F.coalesce(
        F.col("requested_stylist_id") == F.col("stylist_id"), F.lit(False)
    )


def is_upcoming(as_of: date) -> Column:
    """Return whether the appointment is still booked and starts on or after ``as_of``."""
    return has_status(BOOKED) & (F.to_date("start_at") >= F.lit(as_of))


def is_timed_appointment() -> Column:
    """Return whether the appointment is completed, with a non-null service and price and a positive duration."""
    has_service_and_price = (
        F.col("service_name").isNotNull() & F.col("price").isNotNull()
    )
    return has_status(COMPLETED) & has_service_and_price & (F.col("duration_min") > 0)
