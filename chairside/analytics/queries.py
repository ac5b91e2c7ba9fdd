"""Entry points for the analytics queries, each computed from a directory of raw tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from chairside.analytics import (
    attendance,
    cohorts,
    conversion,
    demand,
    lift,
    outreach,
    revenue,
    stylists,
)
from chairside.marts.queries import client_retention, service_lines
from chairside.marts.retention import overdue_regulars
from chairside.marts.visits import load_visit_details
from chairside.settings import AS_OF, HISTORY_START
from chairside.sources.tables import read_table, write_table
from chairside.sources.warehouse import Warehouse


def first_visit_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each client returned within 90 days of their first visit."""
    return cohorts.first_visit_returns(load_visit_details(spark, data_dir))


def cohort_retention(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Compute the 90-day return rate of new clients by quarter of first visit."""
    return cohorts.quarterly_retention(load_visit_details(spark, data_dir), as_of)


def cohort_retention_yearly(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Compute the 90-day return rate of new clients by year of first visit."""
    return cohorts.yearly_retention(load_visit_details(spark, data_dir), as_of)


def cohort_curves(spark: SparkSession, data_dir: str, as_of: date = AS_OF) -> DataFrame:
    """Compute the 30, 60 and 90-day return rates of monthly cohorts."""
    return cohorts.cohort_curves(load_visit_details(spark, data_dir), as_of)


def return_survival_curve(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Compute the survival curve of time to second visit by first service, including recent clients."""
    return cohorts.return_survival_curve(load_visit_details(spark, data_dir), as_of)


def cohort_lifetime_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute client lifetime value by acquisition month."""
    return cohorts.cohort_lifetime_value(service_lines(spark, data_dir))


def new_vs_returning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split monthly client counts and revenue into new and returning clients."""
    return cohorts.new_vs_returning(service_lines(spark, data_dir))


def approx_active_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct active clients per month and over the trailing twelve months."""
    return cohorts.active_clients(service_lines(spark, data_dir))


def unconverted_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count single-visit clients and the subset with negligible spend."""
    return conversion.unconverted_clients(
        service_lines(spark, data_dir), amount="price"
    )


def consultation_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each consultation client's conversion to a first full service, if any."""
    return conversion.consultation_conversion(service_lines(spark, data_dir))


def cut_to_color_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure cut-to-color conversions, time to convert and the change in spend per visit."""
    return conversion.category_conversion(
        load_visit_details(spark, data_dir), "cut", "color"
    )


def monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate visits, service revenue and tips per month."""
    return revenue.monthly_revenue(load_visit_details(spark, data_dir))


def yearly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum payments per checkout year, for services and in total."""
    return revenue.yearly_revenue(read_table(spark, data_dir, "raw_transactions"))


def category_mix_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate visits and revenue per month and primary service category."""
    return revenue.category_mix_monthly(load_visit_details(spark, data_dir))


def category_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each service category's mean spend per visit with that of cut-only visits."""
    return revenue.category_spend(load_visit_details(spark, data_dir))


def addon_attachment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the monthly share of visits that include an add-on."""
    return revenue.addon_attachment(load_visit_details(spark, data_dir))


def revenue_per_service_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute revenue per booked hour for each service."""
    return revenue.revenue_per_service_hour(_read_appointments(spark, data_dir))


def growth_decomposition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose the year-over-year change in service revenue into volume, mix and price effects."""
    return revenue.growth_decomposition(service_lines(spark, data_dir))


def revenue_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Pareto curve of revenue over all clients, labeling the top 10 and top 20."""
    return revenue.revenue_concentration(service_lines(spark, data_dir))


def revenue_attrition(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Split trailing twelve-month revenue by client status: churned, active or no established visit cadence."""
    return revenue.revenue_attrition(load_visit_details(spark, data_dir), as_of)


def value_at_risk(spark: SparkSession, data_dir: str, as_of: date = AS_OF) -> DataFrame:
    """Count overdue regulars and sum their lifetime revenue."""
    return outreach.value_at_risk(
        overdue_regulars(client_retention(spark, data_dir, as_of))
    )


def weekly_outreach_history(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Compute the size, value and turnover of the outreach list as of each past Monday."""
    return outreach.weekly_outreach_history(
        load_visit_details(spark, data_dir), HISTORY_START, as_of
    )


def outreach_recovery(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Count contacted clients who returned within eight weeks and sum the revenue from those return visits."""
    contacts = read_table(spark, data_dir, "outreach_contacts")
    return outreach.outreach_recovery(
        contacts, load_visit_details(spark, data_dir), as_of
    )


def outreach_lift(spark: SparkSession, data_dir: str, as_of: date = AS_OF) -> DataFrame:
    """Compare weekly returns of contacted overdue regulars with an equally overdue, uncontacted control group."""
    contacts = read_table(spark, data_dir, "outreach_contacts")
    return lift.weekly_lift(
        load_visit_details(spark, data_dir), contacts, HISTORY_START, as_of
    )


def overall_outreach_lift(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Aggregate outreach lift across all weeks into a single row."""
    return lift.total_lift(outreach_lift(spark, data_dir, as_of))


def churn_rule_backtest(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Backtest the cadence-based churn flag against a fixed inactivity cutoff, using outcomes a year later."""
    return outreach.churn_rule_backtest(load_visit_details(spark, data_dir), as_of)


def reminder_schedule(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Compute a reminder date from the cycle of each client's last service, unless they have already booked."""
    return outreach.reminder_schedule(
        load_visit_details(spark, data_dir), _read_appointments(spark, data_dir), as_of
    )


def approx_gap_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of days to the next visit per service category, for timing reminders."""
    return outreach.gap_quantiles(load_visit_details(spark, data_dir))


def utilization_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare booked and available time by stylist, weekday and hour."""
    return demand.utilization_heatmap(
        _read_appointments(spark, data_dir),
        read_table(spark, data_dir, "stylist_schedule"),
    )


def double_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find intervals in which a stylist had overlapping appointments, which inflate utilization."""
    return demand.double_bookings(_read_appointments(spark, data_dir))


def dead_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find underutilized periods of two or more scheduled hours in each stylist's week."""
    return demand.find_underutilized_periods(utilization_heatmap(spark, data_dir))


def seasonality(spark: SparkSession, data_dir: str, as_of: date = AS_OF) -> DataFrame:
    """Decompose monthly visit volume into trend, month-of-year effect and residual."""
    return demand.seasonality(load_visit_details(spark, data_dir), as_of)


def booking_lead_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute booking lead time and the share of same-week bookings per month."""
    return demand.booking_lead_time(_read_appointments(spark, data_dir))


def demand_forecast(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Forecast each stylist's visits for the next six weeks from the same weeks a year earlier."""
    return demand.seasonal_naive_forecast(load_visit_details(spark, data_dir), as_of)


def no_show_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cancellation and no-show rates by weekday, time slot, lead time and client tenure."""
    return attendance.no_show_rates(
        _read_appointments(spark, data_dir), service_lines(spark, data_dir)
    )


def no_show_revenue_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down revenue lost to no-shows to show what a deposit on first-time weekend bookings would cover."""
    sources = [
        read_table(spark, data_dir, name)
        for name in ("raw_cancellations", "raw_services")
    ]
    return attendance.no_show_revenue_loss(*sources, service_lines(spark, data_dir))


def deposit_policies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare deposit policies by the bookings they would affect and the no-show losses they would cover."""
    return attendance.deposit_policies(
        _read_appointments(spark, data_dir), service_lines(spark, data_dir)
    )


def stylist_retention(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Compute the 90-day return rate of each stylist's new clients."""
    return stylists.stylist_retention(load_visit_details(spark, data_dir), as_of)


def rebook_at_checkout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of each stylist's visits where the client rebooked on the day of the visit."""
    return stylists.rebook_at_checkout(
        load_visit_details(spark, data_dir), _read_appointments(spark, data_dir)
    )


def request_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how often each stylist is requested by name."""
    return stylists.request_rate(_read_appointments(spark, data_dir))


def stylist_productivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each stylist's revenue per booked hour and service mix."""
    return stylists.stylist_productivity(_read_appointments(spark, data_dir))


def redirection(spark: SparkSession, data_dir: str, as_of: date = AS_OF) -> DataFrame:
    """Count how often clients saw another stylist, waited or lapsed when their requested stylist was unavailable."""
    return stylists.redirection(_read_appointments(spark, data_dir), as_of)


def stylist_scorecard(
    spark: SparkSession,
    data_dir: str,
    as_of: date = AS_OF,
    output_dir: str | None = None,
) -> DataFrame:
    """Write the stylist scorecard to the owner-only output directory and return it."""
    scorecard = stylists.stylist_scorecard(
        load_visit_details(spark, data_dir), _read_appointments(spark, data_dir), as_of
    )
    return write_table(
        scorecard, Warehouse.at(spark, output_dir).owner_only, "stylist_scorecard"
    )


def _read_appointments(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "appointments")
