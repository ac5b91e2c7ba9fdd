"""Client conversion from first contact to a service, and from lower- to higher-priced services."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chairside.functions.dates import days_between, year_of
from chairside.functions.measures import money_mean
from chairside.functions.services import CATEGORY_RULES, SERVICE
from chairside.functions.text import contains_any
from chairside.marts.visits import client_visit_window, with_client_hash


def unconverted_clients(
    sales: DataFrame, amount: str = "service_revenue", min_purchase: float = 20
) -> DataFrame:
    """Return one row counting clients with a single visit date and the subset who spent less than ``min_purchase``.

    Args:
        sales: Visits, or service lines with ``amount="price"``. Service lines do not need to be pre-aggregated.
    """
    day = F.to_date("visit_date")
    has_single_visit = F.min(day) == F.max(day)
    clients = sales.groupBy("client_id").agg(
        has_single_visit.alias("came_once"), F.sum(amount).alias("spent")
    )
    return clients.filter("came_once").agg(
        F.count("*").alias("one_visit_clients"),
        F.count_if(F.col("spent") < min_purchase).alias("never_bought_service"),
    )


def consultation_conversion(lines: DataFrame) -> DataFrame:
    """Return each consulted client's first consultation and first other service on or after that date, if any."""
    is_consultation = F.coalesce(
        contains_any(F.col("item"), CATEGORY_RULES["consultation"]), F.lit(False)
    )
    client_days = lines.groupBy("client_id", F.to_date("visit_date").alias("day")).agg(
        F.bool_or(is_consultation).alias("consulted"),
        F.bool_or(~is_consultation & (F.col("transaction_type") == SERVICE)).alias(
            "served"
        ),
    )
    day = F.col("day")
    return (
        client_days.withColumn(
            "consulted_on",
            F.min(F.when(F.col("consulted"), day)).over(
                Window.partitionBy("client_id")
            ),
        )
        .filter(day >= F.col("consulted_on"))
        .groupBy("client_id", "consulted_on")
        .agg(F.min(F.when(F.col("served"), day)).alias("converted_on"))
        .withColumn("days_to_convert", days_between("consulted_on", "converted_on"))
    )


def category_conversion(
    visits: DataFrame, source: str = "cut", target: str = "color"
) -> DataFrame:
    """Compute conversions and median days from a first visit in ``source`` to one in ``target``, by cohort year.

    ``spend_before`` and ``spend_after`` are the converted clients' mean revenue per visit before their
    first ``target`` visit and from that visit onward.
    """
    day = F.col("visit_date")
    category = F.col("primary_category")
    converted_on = F.col("converted_on")
    history_window = client_visit_window().rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    cohort_visits = (
        with_client_hash(visits)
        .withColumns(
            {
                "first_visit": F.min(day).over(history_window),
                "first_category": F.first(category).over(history_window),
                "converted_on": F.min(F.when(category == target, day)).over(
                    history_window
                ),
            }
        )
        .filter(F.col("first_category") == source)
    )
    return cohort_visits.groupBy(year_of("first_visit").alias("cohort_year")).agg(
        F.count_if(day == F.col("first_visit")).alias(f"{source}_clients"),
        F.count_if(day == converted_on).alias("converted"),
        # The median keeps one counter per distinct day count, so its state is bounded by the date range.
        F.median(F.when(day == converted_on, days_between("first_visit", day))).alias(
            f"median_days_to_{target}"
        ),
        money_mean(F.when(day < converted_on, F.col("service_revenue"))).alias(
            "spend_before"
        ),
        money_mean(F.when(day >= converted_on, F.col("service_revenue"))).alias(
            "spend_after"
        ),
    )
