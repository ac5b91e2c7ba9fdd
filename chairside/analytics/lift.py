"""Outreach lift: contacted overdue regulars versus a control group of equally overdue, uncontacted ones that week.

Staff choose whom to contact, so this is a matched comparison rather than a randomized experiment.
"""

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chairside.analytics.outreach import (
    RECOVERY_WINDOW_DAYS,
    generate_week_starts,
    get_overdue_periods,
)
from chairside.functions.dates import (
    days_between,
    monday_on_or_after,
    monday_on_or_before,
)
from chairside.functions.measures import zero_if_null, ratio
from chairside.operators.reshape import union_by_name

_COUNT_COLUMNS = (
    "contacted",
    "contacted_returned",
    "left_alone",
    "left_alone_returned",
)
_MATCHED_COLUMNS = ("matched", "matched_returned", "expected_returned")


def weekly_lift(
    visits: DataFrame,
    contacts: DataFrame,
    since: date,
    as_of: date,
    window_days: int = RECOVERY_WINDOW_DAYS,
) -> DataFrame:
    """Compute returns within ``window_days`` and lift for each Monday's outreach list, once that window has elapsed.

    A client is ``contacted`` if the first contact since their last visit falls in that week, ``left_alone`` (control)
    if later or never, and excluded if earlier. Clients are stratified by the number of full visit cycles missed.
    ``matched`` counts contacted clients with controls in their stratum, and ``lift`` is their actual returns divided
    by the returns expected at the control rate.
    """
    first_week = monday_on_or_after(since)
    last_week = monday_on_or_before(as_of - timedelta(days=window_days))
    overdue_weeks = F.explode(
        F.sequence("first_monday", "last_monday", F.expr("INTERVAL 7 DAYS"))
    )
    client_weeks = _with_first_contact(
        get_overdue_periods(visits), contacts
    ).withColumn("week_start", overdue_weeks)
    days_since_visit = days_between("last_visit", "week_start")
    days_to_contact = days_between("week_start", "first_contact")
    is_contacted = days_to_contact.between(0, 6)
    is_control = days_to_contact.isNull() | (days_to_contact > 6)
    has_returned = F.col("days_to_next") - days_since_visit <= window_days
    conditions = (
        is_contacted,
        is_contacted & has_returned,
        is_control,
        is_control & has_returned,
    )
    strata = client_weeks.groupBy(
        "week_start", F.floor(days_since_visit / F.col("typical_gap_days"))
    ).agg(
        *[
            F.count_if(condition).alias(name)
            for name, condition in zip(_COUNT_COLUMNS, conditions, strict=True)
        ]
    )
    has_controls = F.col("left_alone") > 0
    stratum_metrics = strata.withColumns(
        {
            "matched": F.when(has_controls, F.col("contacted")),
            "matched_returned": F.when(has_controls, F.col("contacted_returned")),
            "expected_returned": F.col("contacted")
            * ratio("left_alone_returned", "left_alone"),
        }
    )
    weeks = generate_week_starts(visits.sparkSession, first_week, last_week)
    return total_lift(weeks.join(stratum_metrics, "week_start", "left"), "week_start")


def total_lift(counts: DataFrame, *group_by: str) -> DataFrame:
    """Sum the counts and compute their lift, for example across all weeks of :func:`weekly_lift`."""
    totals = counts.groupBy(*group_by).agg(
        *[
            zero_if_null(F.sum(name)).alias(name)
            for name in (*_COUNT_COLUMNS, *_MATCHED_COLUMNS)
        ]
    )
    return totals.withColumn("lift", ratio("matched_returned", "expected_returned"))


def _with_first_contact(overdue_periods: DataFrame, contacts: DataFrame) -> DataFrame:
    """Add the client's first contact date after ``last_visit``, using a window over the union of both inputs."""
    contact_dates = (
        contacts.select("client_id", F.to_date("contacted_at").alias("contact"))
        .dropna()
        .distinct()
    )
    # Sort by date descending, visits before same-day contacts, so a visit's frame only has contacts from later dates.
    client_window = Window.partitionBy("client_id").orderBy(
        F.coalesce("last_visit", "contact").desc(), "contact"
    )
    timeline = union_by_name([overdue_periods, contact_dates]).withColumn(
        "first_contact", F.min("contact").over(client_window)
    )
    return timeline.filter(F.col("last_visit").isNotNull())
