"""Star schema for reporting tools: client and stylist dimensions, appointment and revenue fact tables."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chairside.functions.bookings import lead_days, was_requested
from chairside.functions.measures import money_total, zero_if_null
from chairside.functions.services import ADD_ON, SERVICE, is_service
from chairside.functions.text import letter_label
from chairside.marts.visits import visit_time
from chairside.operators.joins import Lookup
from chairside.operators.ordering import with_rank

FIRST_TIME = "first_time"
ESTABLISHED = "established"
UNKNOWN = "unknown"


def dim_clients(
    customers: DataFrame, transactions: DataFrame, appointments: DataFrame
) -> DataFrame:
    """Build one row per client in any source. Same-name clients share an id, so conflicting attributes become null."""
    customer_profiles = customers.groupBy("client_id").agg(
        F.count("*").alias("customer_rows"),
        F.min("customer_since").alias("customer_since"),
        _unique_value_or_null("gender"),
        _unique_value_or_null("online_booking"),
    )
    # Non-service lines and appointments add a client to the dimension but do not count as visits.
    visit_day = F.when(is_service(F.col("transaction_type")), F.to_date(visit_time()))
    visit_stats = (
        transactions.select("client_id", visit_day.alias("day"))
        .unionByName(appointments.select("client_id"), allowMissingColumns=True)
        .distinct()
        .groupBy("client_id")
        .agg(
            F.count("day").alias("n_visits"),
            F.min("day").alias("first_visit"),
            F.max("day").alias("last_visit"),
        )
    )
    clients = customer_profiles.join(visit_stats, "client_id", "full").filter(
        F.col("client_id").isNotNull()
    )
    return clients.fillna(0, ["customer_rows", "n_visits"])


def dim_stylists(transactions: DataFrame, appointments: DataFrame) -> DataFrame:
    """Build one row per stylist who has a sale, booking or request, with a label such as ``Stylist B``.

    Labels are assigned in id hash order, so they do not reveal who joined first.
    """
    sales = transactions.groupBy("stylist_id").agg(
        F.to_date(F.min("checkout_date")).alias("first_sale"),
        F.to_date(F.max("checkout_date")).alias("last_sale"),
        F.count_distinct("client_id").alias("clients_served"),
    )
    stylist_roles = appointments.select(
        F.posexplode(F.array("stylist_id", "requested_stylist_id")).alias(
            "role", "stylist_id"
        )
    )
    appointment_counts = stylist_roles.groupBy("stylist_id").agg(
        F.count_if(F.col("role") == 0).alias("appointments")
    )
    stylists = sales.join(appointment_counts, "stylist_id", "full").filter(
        F.col("stylist_id").isNotNull()
    )
    ranked = with_rank(stylists, [F.xxhash64("stylist_id"), "stylist_id"], "number")
    return ranked.select(
        "stylist_id",
        "first_sale",
        "last_sale",
        zero_if_null("clients_served").alias("clients_served"),
        zero_if_null("appointments").alias("appointments"),
        F.concat(F.lit("Stylist "), letter_label(F.col("number"))).alias(
            "public_label"
        ),
    )


def with_tenure(
    bookings: DataFrame, lines: DataFrame, start_col: str, salt_cols: Sequence[str]
) -> DataFrame:
    """Add ``tenure``, indicating whether the client had visited before the date in ``start_col``.

    Args:
        lines: Service lines used to find each client's first visit.
        salt_cols: Columns that distinguish a client's bookings, used to salt the join.
    """
    first_visits = lines.groupBy("client_id").agg(
        F.to_date(F.min("visit_date")).alias("first_visit")
    )
    tenure = (
        F.when(F.col("client_id").isNull() | F.col(start_col).isNull(), UNKNOWN)
        .when(F.col("first_visit") < F.to_date(start_col), ESTABLISHED)
        .otherwise(FIRST_TIME)
    )
    joined = Lookup.computed(first_visits, "client_id").join(
        bookings, spread_by=salt_cols
    )
    return joined.withColumn("tenure", tenure).drop("first_visit")


def fct_appointments(appointments: DataFrame, lines: DataFrame) -> DataFrame:
    """Build one row per appointment, with lead time, stylist request flag and client tenure."""
    facts = appointments.select(
        "appointment_id",
        "client_id",
        "stylist_id",
        "service_name",
        "status",
        "duration_min",
        "price",
        F.to_date("start_at").alias("start_date"),
        lead_days().alias("lead_days"),
        was_requested().alias("was_requested"),
    )
    return with_tenure(facts, lines, "start_date", ["appointment_id"]).select(
        *facts.columns, "tenure"
    )


def fct_revenue(transactions: DataFrame) -> DataFrame:
    """Aggregate amounts paid for services, add-ons and other items by transaction, checkout day and client."""
    line_type = F.col("transaction_type")
    paid = F.col("amount_paid")
    return transactions.groupBy(
        "transaction_id", F.to_date("checkout_date").alias("checkout_day"), "client_id"
    ).agg(
        F.count("*").alias("n_lines"),
        money_total(F.when(line_type == SERVICE, paid)).alias("service_paid"),
        money_total(F.when(line_type == ADD_ON, paid)).alias("addon_paid"),
        money_total(F.when(line_type.isNull() | ~is_service(line_type), paid)).alias(
            "other_paid"
        ),
        *[
            money_total(col_name).alias(col_name)
            for col_name in ("tax", "tip", "discount")
        ],
    )


def _unique_value_or_null(col_name: str) -> Column:
    """Aggregate a column to its single distinct non-null value, or null if there are none or several."""
    return F.when(F.min(col_name) == F.max(col_name), F.min(col_name)).alias(col_name)
