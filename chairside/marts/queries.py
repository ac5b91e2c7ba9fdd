"""Queries that build the visit, retention and star schema tables from a folder of raw tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from chairside.marts import retention, star, visits
from chairside.marts.visits import load_visit_details
from chairside.session import checkpoint
from chairside.settings import AS_OF
from chairside.sources.tables import read_table, write_table
from chairside.sources.warehouse import Warehouse


def service_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return service and add-on line items for identified clients, each with its visit timestamp."""
    return visits.service_lines(read_table(spark, data_dir, "raw_transactions"))


def client_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one visit per client and day, attributed to the stylist of the most expensive service line."""
    return visits.select_visit_facts(load_visit_details(spark, data_dir))


def visit_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each visit with the client's previous visit date and the gap in days."""
    visits_with_gaps = visits.with_visit_gaps(load_visit_details(spark, data_dir))
    return visits_with_gaps.select("client_id", "visit_date", "prev_visit", "gap_days")


def visit_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each visit with its primary service category and revenue."""
    return visits.visit_categories(load_visit_details(spark, data_dir))


def client_retention(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return each client's rebooking interval, lifetime revenue and days since the last visit."""
    return retention.client_retention(load_visit_details(spark, data_dir), as_of)


def overdue_regulars(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return regular clients who are past their usual rebooking interval, highest lifetime revenue first."""
    # A global sort reads its input twice, so checkpoint the small filtered result first.
    return retention.sort_by_lifetime_revenue(
        checkpoint(retention.overdue_regulars(client_retention(spark, data_dir, as_of)))
    )


def service_cycles(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Compute the median days to the next visit and the one-year return rate per service category."""
    return retention.service_cycles(load_visit_details(spark, data_dir), as_of)


def top_service_cycles(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return service cycles for categories with at least 40 visits, sorted by visit count descending."""
    cycles = retention.filter_established_cycles(service_cycles(spark, data_dir, as_of))
    return cycles.orderBy(["visits", "primary_category"], ascending=[False, True])


def dim_clients(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write and return the client dimension, built from customers, transactions and appointments."""
    sources = [
        read_table(spark, data_dir, name)
        for name in ("raw_customers", "raw_transactions", "appointments")
    ]
    return write_table(
        star.dim_clients(*sources), Warehouse.at(spark, output_dir).marts, "dim_clients"
    )


def dim_stylists(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write and return the stylist dimension, with an anonymized label for public views."""
    sources = [
        read_table(spark, data_dir, name)
        for name in ("raw_transactions", "appointments")
    ]
    return write_table(
        star.dim_stylists(*sources),
        Warehouse.at(spark, output_dir).marts,
        "dim_stylists",
    )


def fct_appointments(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write and return the appointment fact table, with lead time, stylist request flag and client tenure."""
    facts = star.fct_appointments(
        read_table(spark, data_dir, "appointments"), service_lines(spark, data_dir)
    )
    return write_table(facts, Warehouse.at(spark, output_dir).marts, "fct_appointments")


def fct_revenue(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write and return the revenue fact table: transaction totals split into services, add-ons and other items."""
    facts = star.fct_revenue(read_table(spark, data_dir, "raw_transactions"))
    return write_table(facts, Warehouse.at(spark, output_dir).marts, "fct_revenue")
