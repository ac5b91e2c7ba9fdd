"""Entry points that run each job on a data directory. ``output_dir`` defaults to a new shared working directory."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from chairside.identity.pseudonyms import read_identity_map
from chairside.ingest.layouts import CUSTOMERS
from chairside.ingest.queries import unpacked_exports, read_pending_exports
from chairside.marts.queries import client_retention
from chairside.marts.retention import overdue_regulars
from chairside.plans import build, erasure, ingest, owner_views, publish
from chairside.plans.findings import findings
from chairside.plans.incremental import IncrementalMarts
from chairside.plans.merge_appointments import AppointmentStore
from chairside.plans.merge_sales import SalesStore
from chairside.plans.monthly import SalonStore
from chairside.plans.refresh import refresh
from chairside.settings import AS_OF, NEXT_LOAD_DATE
from chairside.sources.tables import read_table, table_path
from chairside.sources.warehouse import Warehouse


def ingest_workbooks(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest the exported workbooks into four pseudonymized raw tables and an identity map, and return a summary."""
    with unpacked_exports(spark, data_dir) as export_dir:
        return ingest.ingest_folder(
            spark, export_dir, Warehouse.at(spark, output_dir).root
        ).summary()


def profile_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each workbook's header, size and columns without exposing any data values."""
    with unpacked_exports(spark, data_dir) as export_dir:
        return ingest.profile_folder(spark, export_dir)


def build_marts(
    spark: SparkSession,
    data_dir: str,
    as_of: date = AS_OF,
    output_dir: str | None = None,
) -> DataFrame:
    """Write and validate the visit facts and retention marts, and return a table summary with the validation result."""
    return build.build_marts(
        spark, data_dir, Warehouse.at(spark, output_dir).marts, as_of
    ).summary()


def build_findings_report(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return metrics on revenue, first-visit conversion, service cycles, unconverted clients and value at risk."""
    transactions = read_table(spark, data_dir, "raw_transactions")
    return findings(transactions, build.compute_marts(transactions, as_of), as_of)


def export_dashboard(
    spark: SparkSession,
    data_dir: str,
    as_of: date = AS_OF,
    output_dir: str | None = None,
    identity_dir: str | None = None,
) -> DataFrame:
    """Write the five CSV tabs of the owner's dashboard, and return an overview of the rows written."""
    marts = build.compute_marts(read_table(spark, data_dir, "raw_transactions"), as_of)
    outreach_with_names = publish.with_outreach_names(
        marts.mart_outreach, read_identity_map(spark, identity_dir or data_dir)
    )
    tabs = publish.write_dashboard(
        marts, outreach_with_names, Warehouse.at(spark, output_dir).dashboard, as_of
    )
    return publish.build_dashboard_overview(tabs)


def export_outreach_list(
    spark: SparkSession,
    data_dir: str,
    as_of: date = AS_OF,
    output_dir: str | None = None,
    identity_dir: str | None = None,
) -> DataFrame:
    """Write the owner's dated call list of overdue regulars, with real names, and return the rows written."""
    outreach = overdue_regulars(client_retention(spark, data_dir, as_of))
    outreach_with_names = publish.with_outreach_names(
        outreach, read_identity_map(spark, identity_dir or data_dir)
    )
    output = publish.write_call_list(
        outreach_with_names, Warehouse.at(spark, output_dir).owner_only, as_of
    )
    return output.rows.toDF(*publish.CALL_LIST_HEADINGS)


def refresh_end_to_end(
    spark: SparkSession,
    data_dir: str,
    as_of: date = AS_OF,
    output_dir: str | None = None,
) -> DataFrame:
    """Run the monthly refresh on the decoded exports and return the outreach list, which is empty if validation fails."""
    return refresh(
        spark,
        table_path(data_dir, "report_rows"),
        Warehouse.at(spark, output_dir).root,
        as_of,
    ).outreach


def merge_new_exports(
    spark: SparkSession,
    data_dir: str,
    load_date: date = NEXT_LOAD_DATE,
    output_dir: str | None = None,
    identity_dir: str | None = None,
) -> DataFrame:
    """Upsert the newly exported tickets into a stored copy of the sale lines, and return the merged table."""
    store = SalesStore(spark, Warehouse.at(spark, output_dir).root)
    identity_map = read_identity_map(spark, identity_dir or data_dir)
    store.start_from(read_table(spark, data_dir, "raw_transactions"), identity_map)
    store.merge(read_pending_exports(spark, data_dir), load_date)
    return store.lines.read()


def merge_appointment_updates(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge pending booking updates into a stored copy of the appointments, and return the merged table."""
    store = AppointmentStore(spark, Warehouse.at(spark, output_dir).raw)
    store.start_from(read_table(spark, data_dir, "appointments"))
    store.merge(read_table(spark, data_dir, "appointment_updates"))
    return store.read()


def refresh_marts_incrementally(
    spark: SparkSession,
    data_dir: str,
    as_of: date = AS_OF,
    output_dir: str | None = None,
) -> DataFrame:
    """Incrementally update the stored visits and retention mart through the latest load, and return the mart."""
    marts = IncrementalMarts(spark, Warehouse.at(spark, output_dir).marts)
    marts.catch_up(read_table(spark, data_dir, "raw_transactions"))
    return marts.retention(as_of)


def refresh_warehouse(
    spark: SparkSession,
    data_dir: str,
    load_date: date = NEXT_LOAD_DATE,
    as_of: date = AS_OF,
    output_dir: str | None = None,
    identity_dir: str | None = None,
) -> DataFrame:
    """Merge pending exports and booking updates into a stored copy of the history, then validate, rebuild and publish."""
    store = SalonStore(spark, Warehouse.at(spark, output_dir).root)
    store.start_from(data_dir, identity_dir)
    updates = read_table(spark, data_dir, "appointment_updates")
    return store.refresh(
        table_path(data_dir, "report_rows"), load_date, as_of, updates
    ).summary()


def export_owner_views(
    spark: SparkSession,
    data_dir: str,
    as_of: date = AS_OF,
    output_dir: str | None = None,
) -> DataFrame:
    """Write the utilization and stylist views as owner-only CSV tabs, and return their metrics in long format."""
    warehouse_dir = Warehouse.at(spark, output_dir).root
    return owner_views.unpivot_owner_views(
        owner_views.write_owner_views(spark, data_dir, warehouse_dir, as_of)
    )


def erase_clients(
    spark: SparkSession,
    data_dir: str,
    as_of: date = AS_OF,
    output_dir: str | None = None,
) -> DataFrame:
    """Copy the tables without the clients listed in the pending customer exports, and return deletion counts."""
    names = (
        read_pending_exports(spark, data_dir).data_rows(CUSTOMERS).select("client_id")
    )
    return erasure.erase_clients(
        spark, data_dir, Warehouse.at(spark, output_dir).root, names, as_of
    )
