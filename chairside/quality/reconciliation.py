"""Reconcile metrics computed from sale lines against the booking system's summary reports.

The booking system has its own aggregation rules, so its summaries are only a cross-check, never a source of truth.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chairside.analytics.cohorts import returned_within
from chairside.functions.bookings import CANCELLED, NO_SHOW, has_status
from chairside.functions.dates import days_between, trunc_to_month, window_has_elapsed
from chairside.functions.measures import MONEY, money_total, zero_if_null, ratio
from chairside.functions.services import is_service
from chairside.ingest.conform import Exports
from chairside.ingest.layouts import TRANSACTIONS, ContentType, Field, Layout
from chairside.ingest.records import parse_named_records
from chairside.marts.visits import visit_time
from chairside.operators.reshape import union_by_name
from chairside.settings import RETURN_WINDOW_DAYS

# Layouts of the retention summary reports. Each row covers one chair or period; counts are additive within a branch.
SUMMARY_LAYOUTS = (
    Layout(
        "rebooking",
        "Rebooking",
        (
            Field("Chair", "label"),
            Field("Seen", "visits", ContentType.COUNT),
            Field("Rebooked", "rebooked", ContentType.COUNT),
        ),
    ),
    Layout(
        "retention",
        "Retention",
        (
            Field("Chair", "label"),
            Field("New Clients", "new_clients", ContentType.COUNT),
            Field("Retained", "retained", ContentType.COUNT),
        ),
    ),
    Layout(
        "new_vs_returning",
        "NewVsReturning",
        (
            Field("Chair", "label"),
            Field("New", "new_visits", ContentType.COUNT),
            Field("Returning", "returning_visits", ContentType.COUNT),
        ),
    ),
)
FOOTER_LABEL = "Total"

# File names end with the export date, the branch name and an optional copy number.
_BRANCH_NAME_PATTERN = r"(?s)_\d{4}-\d\d-\d\d_(.+?)(?: \(\d+\))?\.xlsx\z"


def reconcile_services(
    lines: DataFrame, summaries: DataFrame, tolerance_percent: int = 1
) -> DataFrame:
    """Compare revenue from the sale lines with the service summaries and return a verdict per service."""
    computed = lines.groupBy(F.col("item").alias("service_name")).agg(
        money_total("price").alias("computed")
    )
    reported = summaries.groupBy("service_name").agg(
        money_total(zero_if_null("service_sales") + zero_if_null("addon_sales")).alias(
            "reported"
        )
    )
    joined = computed.join(reported, "service_name", "full").filter(
        F.col("service_name").isNotNull()
    )
    return joined.withColumns(
        {
            "difference": (F.col("computed") - F.col("reported")).cast(MONEY),
            "verdict": _verdict(tolerance_percent),
        }
    )


def reconcile_cancellations(
    cancellations: DataFrame, appointments: DataFrame
) -> DataFrame:
    """Count monthly cancellations and no-shows found in the cancellation report, the appointments, or both.

    The sources share no ID, so bookings are matched on client and start time. Rows missing either are dropped.
    """
    reported = cancellations.select(
        "client_id", "status", F.col("appointment_date").alias("start_at")
    )
    sources = [
        reported.withColumn("is_reported", F.lit(True)),
        appointments.withColumn("is_reported", F.lit(False)),
    ]
    bookings = (
        union_by_name(sources)
        .filter(has_status(CANCELLED, NO_SHOW))
        .dropna(subset=["client_id", "start_at"])
        .groupBy("client_id", "start_at")
        .agg(
            F.bool_or("is_reported").alias("in_report"),
            F.bool_or(~F.col("is_reported")).alias("in_calendar"),
        )
    )
    in_report = F.col("in_report")
    in_calendar = F.col("in_calendar")
    return bookings.groupBy(trunc_to_month("start_at").alias("month")).agg(
        F.count_if(in_report & in_calendar).alias("in_both"),
        F.count_if(~in_calendar).alias("report_only"),
        F.count_if(~in_report).alias("appointments_only"),
        ratio(F.count_if(in_report & in_calendar), F.count("*")).alias("agreement"),
    )


def reconcile_retention(
    report_rows: DataFrame, as_of: date, tolerance_percent: int = 5
) -> DataFrame:
    """Reconcile retention, rebooking and new-versus-returning metrics per branch, with a verdict for each.

    ``computed`` comes from the branch's transaction exports and ``reported`` from its latest readable summary of
    that kind. Visits are deduplicated, so overlapping exports do not inflate the counts.

    Sale lines do not record when a booking was made, so the computed ``rebook_rate`` is a proxy, flagged by
    ``is_proxy``: the share of visits followed by another within 90 days, among those whose 90-day window has elapsed.

    If ``reported`` is null, the verdict is ``summary_rejected`` when a summary was received with a missing header,
    and ``no_summary`` otherwise. The other verdicts are ``match``, ``mismatch`` and ``summary_only``.
    """
    exports = Exports(report_rows, (TRANSACTIONS, *SUMMARY_LAYOUTS))
    computed = _unpivot_metrics(
        _compute_branch_counts(exports, as_of),
        SUMMARY_LAYOUTS,
        "computed",
        judged="mature_visits",
    )
    reported = union_by_name(
        _extract_reported_metrics(exports, layout) for layout in SUMMARY_LAYOUTS
    )
    rejected_files = (
        Exports(report_rows, SUMMARY_LAYOUTS).conformance().filter(~F.col("accepted"))
    )
    rejection_counts = rejected_files.groupBy(
        _extract_branch().alias("branch"), F.col("kind").alias("report")
    ).count()
    unreported_verdict = F.when(F.col("count") > 0, "summary_rejected").otherwise(
        "no_summary"
    )
    joined = computed.join(reported, ["branch", "report", "metric"], "full")
    return joined.join(rejection_counts, ["branch", "report"], "left").select(
        *joined.columns,
        (F.col("computed") - F.col("reported")).alias("difference"),
        (F.col("metric") == "rebook_rate").alias("is_proxy"),
        _verdict(tolerance_percent, unreported_verdict).alias("verdict"),
    )


def _compute_branch_counts(exports: Exports, as_of: date) -> DataFrame:
    sales = parse_named_records(exports, TRANSACTIONS).filter(
        is_service(F.col("transaction_type"))
    )
    visit_dates = sales.select(
        _extract_branch().alias("branch"),
        "client_id",
        F.to_date(visit_time()).alias("visit_date"),
    )
    visits = visit_dates.dropna().filter(F.col("visit_date") <= F.lit(as_of)).distinct()
    # Each branch has its own client list, so the same name in two branches counts as two clients.
    client_window = Window.partitionBy("branch", "client_id").orderBy("visit_date")
    window_columns = {
        "is_first": F.row_number().over(client_window) == 1,
        "days_to_next": days_between(
            "visit_date", F.lead("visit_date").over(client_window)
        ),
    }
    is_first = F.col("is_first")
    is_mature = window_has_elapsed("visit_date", RETURN_WINDOW_DAYS, as_of)
    visits_by_branch = visits.withColumns(window_columns).groupBy("branch")
    return visits_by_branch.agg(
        F.count("*").alias("visits"),
        F.count_if(is_mature).alias("mature_visits"),
        F.count_if(is_mature & returned_within()).alias("rebooked"),
        F.count_if(is_mature & is_first).alias("new_clients"),
        F.count_if(is_mature & is_first & returned_within()).alias("retained"),
        F.count_if(is_first).alias("new_visits"),
        F.count_if(~is_first).alias("returning_visits"),
    )


def _extract_reported_metrics(exports: Exports, layout: Layout) -> DataFrame:
    records = parse_named_records(exports, layout).filter(
        ~F.col("label").eqNullSafe(FOOTER_LABEL)
    )
    file_totals = records.groupBy("file_name").agg(
        *[F.sum(column).alias(column) for column in _get_count_columns(layout)]
    )
    latest_counts = [
        F.max_by(column, "file_name").alias(column)
        for column in _get_count_columns(layout)
    ]
    return _unpivot_metrics(
        file_totals.groupBy(_extract_branch().alias("branch")).agg(*latest_counts),
        [layout],
        "reported",
        judged="visits",
    )


def _unpivot_metrics(
    counts: DataFrame, layouts: Sequence[Layout], value_column: str, judged: str
) -> DataFrame:
    """Unpivot to one row per branch, report and non-null metric.

    ``judged`` names the rebook rate's denominator column: the count of visits with a known rebooking outcome.
    """
    rates = {
        "rebooking": {"rebook_rate": ratio("rebooked", judged)},
        "retention": {"retention_rate": ratio("retained", "new_clients")},
        "new_vs_returning": {
            "new_share": ratio(
                "new_visits", F.col("new_visits") + F.col("returning_visits")
            )
        },
    }
    metrics = [
        F.struct(
            F.lit(layout.kind).alias("report"),
            F.lit(name).alias("metric"),
            metric.cast("double").alias(value_column),
        )
        for layout in layouts
        for name, metric in (
            {column: F.col(column) for column in _get_count_columns(layout)}
            | rates[layout.kind]
        ).items()
        # Computed and reported rebooking counts cover different sets of visits, so only the rates are comparable.
        if name != "rebooked"
    ]
    return counts.select("branch", F.inline(F.array(*metrics))).filter(
        F.col(value_column).isNotNull()
    )


def _get_count_columns(layout: Layout) -> list[str]:
    return [field.column for field in layout.fields_of(ContentType.COUNT)]


def _extract_branch() -> Column:
    return F.regexp_extract("file_name", _BRANCH_NAME_PATTERN, 1)


def _verdict(
    tolerance_percent: int, unreported_verdict: Column | str = "lines_only"
) -> Column:
    computed = F.col("computed")
    reported = F.col("reported")
    return (
        F.when(reported.isNull(), unreported_verdict)
        .when(computed.isNull(), "summary_only")
        .when(
            F.abs(computed - reported) * 100 <= F.abs(reported) * tolerance_percent,
            "match",
        )
        .otherwise("mismatch")
    )
