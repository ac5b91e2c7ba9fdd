"""Run each model on a directory of raw tables, backtesting just before ``as_of`` or predicting beyond it."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from chairside.functions.bookings import COMPLETED, NO_SHOW, has_status, is_upcoming
from chairside.functions.dates import monday_on_or_before, window_has_elapsed
from chairside.learning import segments
from chairside.learning.forecast import forecast_bookings
from chairside.learning.no_shows import predict_no_shows
from chairside.learning.returns import predict_returns
from chairside.learning.value import predict_client_value
from chairside.marts import retention
from chairside.marts.queries import client_retention
from chairside.marts.visits import VISIT_KEY, load_visit_details
from chairside.session import checkpoint
from chairside.settings import AS_OF, HISTORY_START
from chairside.sources.tables import read_table

HOLDOUT_PERIOD = timedelta(days=365)
FORECAST_WEEKS = 6


def return_model(spark: SparkSession, data_dir: str, as_of: date = AS_OF) -> DataFrame:
    """Return the predicted 90-day return probability and actual outcome for each new client of the past year."""
    return predict_returns(
        load_visit_details(spark, data_dir), as_of - HOLDOUT_PERIOD, as_of
    )


def no_show_model(spark: SparkSession, data_dir: str, as_of: date = AS_OF) -> DataFrame:
    """Return the booking-time no-show probability and actual outcome for each appointment of the past year."""
    resolved_df = read_table(spark, data_dir, "appointments").filter(
        has_status(COMPLETED, NO_SHOW)
    )
    return predict_no_shows(resolved_df, as_of - HOLDOUT_PERIOD)


def upcoming_no_show_risk(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Train on the full history and predict each open booking's no-show probability, to target deposit requests."""
    is_resolved = has_status(COMPLETED, NO_SHOW) & window_has_elapsed(
        "start_at", 1, as_of
    )
    appointments = read_table(spark, data_dir, "appointments").filter(
        is_resolved | is_upcoming(as_of)
    )
    return predict_no_shows(appointments, as_of).drop("no_show")


def client_value_model(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return each client's actual service revenue for the past year and the prediction as of that year's start."""
    return predict_client_value(
        load_visit_details(spark, data_dir), as_of - HOLDOUT_PERIOD
    )


def outreach_by_future_value(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return overdue regular clients, sorted by predicted revenue for the next year in descending order."""
    visits = checkpoint(
        load_visit_details(spark, data_dir).select(
            *VISIT_KEY, "stylist_id", "service_revenue"
        )
    )
    predictions = predict_client_value(visits, as_of).select(
        "client_id", "predicted_revenue"
    )
    outreach_df = retention.overdue_regulars(
        retention.client_retention(visits, as_of)
    ).join(predictions, "client_id")
    return checkpoint(outreach_df).orderBy(
        ["predicted_revenue", "client_id"], ascending=[False, True]
    )


def client_segments(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Cluster clients into five segments by recency, frequency and spend."""
    return segments.client_segments(client_retention(spark, data_dir, as_of))


def holt_winters_forecast(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Backtest each stylist's booking forecast against actuals for the last six full weeks."""
    forecast_start = monday_on_or_before(as_of) - timedelta(weeks=FORECAST_WEEKS)
    return forecast_bookings(
        read_table(spark, data_dir, "appointments"),
        HISTORY_START,
        forecast_start,
        FORECAST_WEEKS,
    )
