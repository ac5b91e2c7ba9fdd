"""Outreach targeting, scheduling and effectiveness."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chairside.functions.bookings import is_upcoming
from chairside.functions.dates import (
    days_between,
    monday_on_or_after,
    monday_on_or_before,
    trunc_to_month,
    trunc_to_week,
    window_has_elapsed,
)
from chairside.functions.measures import (
    WHOLE_MONEY_TYPE,
    money_total,
    zero_if_null,
    ratio,
    round_money,
)
from chairside.marts.retention import (
    DAYS_PER_YEAR,
    is_past_cycle,
    is_regular,
    service_cycles,
    with_days_since_last_visit,
)
from chairside.marts.visits import (
    CLIENT_KEY,
    client_visit_window,
    with_visit_gaps,
    filter_visits_as_of,
)
from chairside.settings import DEFAULT_RULE, OutreachRule

RECOVERY_WINDOW_DAYS = 56

# The quantile sketch's relative rank error is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2_000


def value_at_risk(outreach: DataFrame) -> DataFrame:
    """Return one row with the number of overdue regulars and the sum of their rounded lifetime revenue."""
    return outreach.agg(
        F.count("*").alias("clients_overdue"),
        F.sum("lifetime_revenue")
        .cast(WHOLE_MONEY_TYPE)
        .alias("lifetime_value_at_risk"),
    )


def generate_week_starts(
    spark: SparkSession, first_week: date, last_week: date
) -> DataFrame:
    """Generate a date spine with one ``week_start`` per Monday from ``first_week`` to ``last_week``, inclusive."""
    offsets = spark.range(0, (last_week - first_week).days + 1, 7, numPartitions=1)
    return offsets.select(
        F.date_add(F.lit(first_week), F.col("id").cast("int")).alias("week_start")
    )


def get_overdue_periods(
    visits: DataFrame, rule: OutreachRule = DEFAULT_RULE
) -> DataFrame:
    """Return the ranges of Mondays on which each client was on the outreach list, using point-in-time visit history.

    A client's cadence changes only at a visit, so there is at most one contiguous overdue period between two
    visits. The full history therefore needs a single pass over the visits instead of one pass per week.
    """
    cumulative_window = client_visit_window().rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    running_metrics = with_visit_gaps(visits).withColumns(
        {
            "n_visits": F.count("*").over(cumulative_window),
            "typical_gap_days": F.percentile("gap_days", 0.5).over(cumulative_window),
            "lifetime_revenue": zero_if_null(
                round_money(F.sum("service_revenue").over(cumulative_window))
            ),
        }
    )
    overdue_start = F.date_add(
        "visit_date",
        (F.floor(F.col("typical_gap_days") * rule.overdue_factor) + 1).cast("int"),
    )
    overdue_end = F.date_add(
        "visit_date",
        F.least("days_to_next", F.lit(rule.gone_after_days)).cast("int") - 1,
    )
    overdue_periods = running_metrics.filter(is_regular(rule)).select(
        *CLIENT_KEY,
        trunc_to_week(F.date_add(overdue_start, 6)).alias("first_monday"),
        trunc_to_week(overdue_end).alias("last_monday"),
        "lifetime_revenue",
        "typical_gap_days",
        "days_to_next",
        F.col("visit_date").alias("last_visit"),
    )
    return overdue_periods.filter(F.col("first_monday") <= F.col("last_monday"))


def weekly_outreach_history(
    visits: DataFrame, since: date, as_of: date, rule: OutreachRule = DEFAULT_RULE
) -> DataFrame:
    """Compute the size, value and turnover of the outreach list for every Monday from ``since`` to ``as_of``.

    Each overdue period emits a positive delta in its first week and a negative delta the week after it ends.
    The running sums then operate on one row per week.
    """
    first_week = monday_on_or_after(since)
    last_week = monday_on_or_before(as_of)
    overdue_periods = (
        get_overdue_periods(visits, rule)
        .filter(F.col("last_monday") >= F.lit(first_week))
        .withColumns(
            {
                "opens": F.greatest("first_monday", F.lit(first_week)),
                "closes": F.date_add("last_monday", 7),
            }
        )
    )
    # If the rule allows very short gaps, a period can start the week the previous one closes. This is not turnover.
    client_window = Window.partitionBy(*CLIENT_KEY).orderBy("opens")
    flagged_periods = overdue_periods.withColumns(
        {
            "enters": ~F.lag("closes").over(client_window).eqNullSafe(F.col("opens")),
            "exits": ~F.lead("opens").over(client_window).eqNullSafe(F.col("closes")),
        }
    )
    false_lit = F.lit(False)
    deltas = flagged_periods.select(
        F.inline(
            F.array(
                _outreach_list_delta("opens", 1, F.col("enters"), false_lit),
                _outreach_list_delta("closes", -1, false_lit, F.col("exits")),
            )
        )
    )
    weeks = generate_week_starts(visits.sparkSession, first_week, last_week)
    weekly_deltas = (
        weeks.unionByName(deltas, allowMissingColumns=True)
        .filter(F.col("week_start") <= F.lit(last_week))
        .groupBy("week_start")
        .agg(
            *[
                zero_if_null(F.sum(metric)).alias(metric)
                for metric in ("clients", "value", "entered", "exited")
            ]
        )
    )
    cumulative_window = Window.partitionBy().orderBy("week_start")
    return weekly_deltas.select(
        "week_start",
        F.sum("clients").over(cumulative_window).alias("clients_overdue"),
        F.sum("value")
        .over(cumulative_window)
        .cast(WHOLE_MONEY_TYPE)
        .alias("value_at_risk"),
        "entered",
        "exited",
    )


def outreach_recovery(
    contacts: DataFrame,
    visits: DataFrame,
    as_of: date,
    window_days: int = RECOVERY_WINDOW_DAYS,
) -> DataFrame:
    """Compute monthly counts of contacted clients who returned within ``window_days``, and their return visit revenue.

    Contacts are deduplicated to the first per client and month. The next visit is found with a union and a
    window, which avoids joining each contact to all of the client's visits.
    """
    first_contacts = (
        contacts.filter(
            F.col("client_id").isNotNull()
            & window_has_elapsed("contacted_at", window_days, as_of)
        )
        .groupBy("client_id", trunc_to_month("contacted_at").alias("month"))
        .agg(F.to_date(F.min("contacted_at")).alias("day"))
    )
    visit_events = visits.select(
        "client_id",
        F.col("visit_date").alias("day"),
        F.struct("visit_date", "service_revenue").alias("visit"),
    )
    # Sort by date descending, contacts before same-day visits, so a contact's frame only has visits from later dates.
    client_window = Window.partitionBy("client_id").orderBy(
        F.desc("day"), F.asc_nulls_last("month")
    )
    next_visit = F.last("visit", ignorenulls=True).over(
        client_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    is_recovered = days_between("day", "next_visit.visit_date") <= window_days
    return (
        first_contacts.unionByName(visit_events, allowMissingColumns=True)
        .withColumn("next_visit", next_visit)
        .filter(F.col("month").isNotNull())
        .groupBy("month")
        .agg(
            F.count("*").alias("contacted"),
            F.count_if(is_recovered).alias("recovered"),
            ratio(F.count_if(is_recovered), F.count("*")).alias("recovery_rate"),
            money_total(
                F.when(is_recovered, F.col("next_visit.service_revenue"))
            ).alias("recovered_revenue"),
        )
    )


def churn_rule_backtest(
    visits: DataFrame,
    as_of: date,
    threshold_days: int = 90,
    rule: OutreachRule = DEFAULT_RULE,
) -> DataFrame:
    """Compute precision and recall of the personal-cycle and fixed-threshold flags, set a year before ``as_of``.

    Both flags use only visits up to that cutoff. A client has lapsed if they had no visit in the following year.
    """
    cutoff = as_of - timedelta(days=DAYS_PER_YEAR)
    on_or_before_cutoff = F.col("visit_date") <= F.lit(cutoff)
    clients = (
        with_visit_gaps(filter_visits_as_of(visits, as_of))
        .groupBy(*CLIENT_KEY)
        .agg(
            F.count_if(on_or_before_cutoff).alias("n_visits"),
            F.max(F.when(on_or_before_cutoff, F.col("visit_date"))).alias("last_visit"),
            F.median(F.when(on_or_before_cutoff, F.col("gap_days"))).alias(
                "typical_gap_days"
            ),
            F.bool_and(on_or_before_cutoff).alias("has_lapsed"),
        )
        .filter(F.col("n_visits") >= rule.min_visits)
    )
    flags = {
        "personal_cycle": is_past_cycle(rule),
        f"flat_{threshold_days}_days": F.col("days_since_last") > threshold_days,
    }
    rule_metrics = [
        F.struct(
            F.lit(name).alias("rule_name"),
            F.count("*").alias("clients"),
            F.count_if("has_lapsed").alias("lapsed"),
            F.count_if(flag).alias("flagged"),
            F.count_if(flag & F.col("has_lapsed")).alias("flagged_lapsed"),
        )
        for name, flag in flags.items()
    ]
    rule_counts = (
        with_days_since_last_visit(clients, cutoff)
        .agg(F.array(*rule_metrics).alias("rules"))
        .select(F.inline("rules"))
    )
    return rule_counts.withColumns(
        {
            "flag_precision": ratio("flagged_lapsed", "flagged"),
            "flag_recall": ratio("flagged_lapsed", "lapsed"),
        }
    )


def reminder_schedule(
    visits: DataFrame, appointments: DataFrame, as_of: date
) -> DataFrame:
    """Compute each client's next due date from their last service's cycle, excluding those with upcoming bookings."""
    last_visits = (
        with_visit_gaps(visits)
        .filter(F.col("days_to_next").isNull())
        .select(
            "client_id", F.col("visit_date").alias("last_visit"), "primary_category"
        )
    )
    category_cycles = F.broadcast(service_cycles(visits, as_of))
    due_date = F.date_add("last_visit", F.ceil("median_days_to_next").cast("int"))
    visits_with_cycle = last_visits.join(category_cycles, "primary_category")
    reminders = visits_with_cycle.select(
        *last_visits.columns, due_date.alias("due_date")
    )
    booked_clients = (
        appointments.filter(is_upcoming(as_of)).select("client_id").distinct()
    )
    return reminders.filter(F.col("due_date") >= F.lit(as_of)).join(
        booked_clients, "client_id", "left_anti"
    )


def gap_quantiles(
    visits: DataFrame, percentiles: Sequence[int] = (10, 25, 50, 75, 90)
) -> DataFrame:
    """Compute approximate percentiles of days to the next visit per category, using a mergeable sketch."""
    quantiles = F.percentile_approx(
        "days_to_next",
        [percentile / 100 for percentile in percentiles],
        _QUANTILE_ACCURACY,
    )
    category_quantiles = (
        with_visit_gaps(visits)
        .filter(F.col("days_to_next").isNotNull())
        .groupBy("primary_category")
        .agg(F.count("*").alias("n_gaps"), quantiles.alias("gaps"))
    )
    return category_quantiles.select(
        "*", F.posexplode("gaps").alias("position", "gap_days")
    ).select(
        "primary_category",
        F.get(F.lit(list(percentiles)), "position").cast("bigint").alias("percentile"),
        "n_gaps",
        "gap_days",
    )


def _outreach_list_delta(
    week_col: str, sign: int, entered: Column, exited: Column
) -> Column:
    return F.struct(
        F.col(week_col).alias("week_start"),
        F.lit(sign).alias("clients"),
        (F.col("lifetime_revenue") * sign).alias("value"),
        entered.cast("int").alias("entered"),
        exited.cast("int").alias("exited"),
    )
