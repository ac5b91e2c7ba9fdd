"""Billing reconciliation: find unbilled appointments and match refunds to their original sales."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chairside.functions.bookings import COMPLETED, has_status
from chairside.functions.dates import days_between
from chairside.functions.services import REFUND
from chairside.operators.joins import Lookup, salted_join
from chairside.operators.timeline import with_previous_event
from chairside.session import checkpoint


def unbilled_appointments(appointments: DataFrame, lines: DataFrame) -> DataFrame:
    """Return completed appointments whose client has no service line on the same day.

    ``possible_visit`` suggests a sale recorded under another date: the client's nearest visit with no completed
    appointment, preferring the later one on ties. The search runs over one row per client and day.
    """
    completed = appointments.filter(has_status(COMPLETED)).dropna(
        subset=["client_id", "start_at"]
    )
    columns = ["appointment_id", "client_id", "stylist_id", "service_name", "price"]
    completed = completed.select(*columns, F.to_date("start_at").alias("start_date"))
    appointment_days = completed.select(
        "client_id", "start_date", F.lit(False).alias("is_sale")
    )
    sale_days = lines.select("client_id", F.to_date("visit_date"), F.lit(True))
    flags = F.bool_or("is_sale").alias("is_billed"), F.bool_and("is_sale").alias(
        "is_spare"
    )
    client_days = (
        appointment_days.union(sale_days).groupBy("client_id", "start_date").agg(*flags)
    )

    day = F.col("start_date")
    client_window = Window.partitionBy("client_id")
    unmatched_visit_date = F.when(F.col("is_spare"), day)
    previous_date = F.max(unmatched_visit_date).over(client_window.orderBy(day))
    next_date = F.min(unmatched_visit_date).over(client_window.orderBy(day.desc()))
    is_previous_closer = days_between(previous_date, day) < days_between(day, next_date)
    nearest_date = F.when(is_previous_closer, previous_date).otherwise(
        F.coalesce(next_date, previous_date)
    )
    unbilled_days = client_days.withColumn("possible_visit", nearest_date).filter(
        ~F.col("is_billed")
    )
    unbilled = salted_join(
        completed,
        unbilled_days,
        ["client_id", "start_date"],
        "inner",
        spread_by=["appointment_id"],
    )
    return unbilled.select(*columns, "start_date", "possible_visit")


def match_refunds(transactions: DataFrame) -> DataFrame:
    """Match each refund line to its most likely original sale: the client's latest prior paid sale of that item.

    Ties are broken by highest ticket ID, then highest stylist ID. One sale may match several refunds, and refunds
    with no client, item or matching sale are retained. An as-of join avoids pairing refunds with every earlier sale.
    """
    is_refund = F.col("transaction_type").eqNullSafe(REFUND)
    has_join_key = F.col("client_id").isNotNull() & F.col("item").isNotNull()
    lines = transactions.withColumn("purchase", F.struct("client_id", "item"))
    refunds = lines.filter(is_refund).withColumnsRenamed(
        {"transaction_id": "refund_id", "checkout_date": "refunded_at"}
    )
    refunds = checkpoint(
        refunds.select(
            "refund_id", "refunded_at", "client_id", "item", "amount_paid", "purchase"
        )
    )
    refund_keys = (
        refunds.filter(has_join_key).select("purchase", "refunded_at").distinct()
    )

    paid_sales = lines.filter(~is_refund & has_join_key & (F.col("price") > 0))
    candidate_sales = Lookup(
        refund_keys.select("purchase").distinct(), "purchase"
    ).join(paid_sales, "left_semi", ["transaction_id"])
    grouped_sales = candidate_sales.groupBy(
        "purchase", F.col("checkout_date").alias("sold_at")
    )
    sales = checkpoint(
        grouped_sales.agg(F.max(F.struct("transaction_id", "stylist_id")).alias("sale"))
    )
    keys_with_sale_time = with_previous_event(
        refund_keys, sales, "purchase", "refunded_at", "sold_at"
    )
    matches = keys_with_sale_time.join(sales, ["purchase", "sold_at"])
    return salted_join(
        refunds, matches, ["purchase", "refunded_at"], spread_by=["refund_id"]
    ).select(
        *refunds.drop("purchase").columns,
        F.col("sale.transaction_id").alias("sale_id"),
        "sold_at",
        F.col("sale.stylist_id").alias("sold_by"),
        days_between("sold_at", "refunded_at").alias("days_after_sale"),
    )
