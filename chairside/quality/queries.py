"""Entry points for running data quality checks on a directory of raw tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from chairside.identity.pseudonyms import read_identity_map
from chairside.marts.queries import service_lines
from chairside.quality import billing, integrity, loads, profiling, reconciliation
from chairside.quality.validation import Verdict, check_before_building
from chairside.settings import AS_OF, SINGLE_SALON_BOUNDS, CheckBands
from chairside.sources.tables import read_table

RAW_TABLES = ("raw_transactions", "raw_customers", "raw_cancellations", "raw_services")


def validate_build(
    spark: SparkSession,
    data_dir: str,
    as_of: date = AS_OF,
    bands: CheckBands = SINGLE_SALON_BOUNDS,
) -> DataFrame:
    """Run the seven validation checks that determine whether a build from the raw sale lines is usable."""
    return check_before_building(
        read_table(spark, data_dir, "raw_transactions"), as_of, bands
    )


def get_build_verdict(
    spark: SparkSession,
    data_dir: str,
    as_of: date = AS_OF,
    bands: CheckBands = SINGLE_SALON_BOUNDS,
) -> Verdict:
    """Return the overall result of :func:`validate_build`."""
    return Verdict.of(validate_build(spark, data_dir, as_of, bands))


def profile_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the row counts, column counts, data types and completeness of the four raw tables."""
    return profiling.profile_columns(
        {name: read_table(spark, data_dir, name) for name in RAW_TABLES}
    )


def load_summary(
    spark: SparkSession, data_dir: str, identity_dir: str | None = None
) -> DataFrame:
    """Return the size of each raw table and the number of mapped client and stylist names."""
    tables = {name: read_table(spark, data_dir, name) for name in RAW_TABLES}
    return profiling.load_summary(
        tables, read_identity_map(spark, identity_dir or data_dir)
    )


def integrity_checks(
    spark: SparkSession, data_dir: str, identity_dir: str | None = None
) -> DataFrame:
    """Check the loaded tables for duplicates, invalid statuses and orphaned foreign keys."""
    tables = [
        read_table(spark, data_dir, name) for name in (*RAW_TABLES, "appointments")
    ]
    return integrity.integrity_checks(
        *tables, read_identity_map(spark, identity_dir or data_dir)
    )


def load_deltas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each monthly load with the previous one to detect missing, duplicated or late exports."""
    return loads.load_deltas(read_table(spark, data_dir, "raw_transactions"))


def deduplicate_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate sale lines across overlapping exports, keeping identical lines within a single export."""
    return loads.deduplicate_exports(read_table(spark, data_dir, "raw_transactions"))


def reconcile_services(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile revenue per service from the sale lines against the booking system's service summary."""
    summaries = read_table(spark, data_dir, "raw_services")
    return reconciliation.reconcile_services(service_lines(spark, data_dir), summaries)


def reconcile_cancellations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile monthly cancellations and no-shows between the cancellation report and the appointments."""
    sources = [
        read_table(spark, data_dir, name)
        for name in ("raw_cancellations", "appointments")
    ]
    return reconciliation.reconcile_cancellations(*sources)


def reconcile_retention_summaries(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Reconcile each exported branch's retention, rebooking and new-versus-returning metrics with its summaries."""
    return reconciliation.reconcile_retention(
        read_table(spark, data_dir, "report_rows"), as_of
    )


def unbilled_appointments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find completed appointments with no same-day sale, each with a candidate matching visit."""
    return billing.unbilled_appointments(
        read_table(spark, data_dir, "appointments"), service_lines(spark, data_dir)
    )


def match_refunds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each refund to its most likely original sale and stylist."""
    return billing.match_refunds(read_table(spark, data_dir, "raw_transactions"))
