"""Standalone entry points for each ingest step, run on the pending exports in a data directory.

The ``workbook_files`` table holds raw files, and ``report_rows`` holds the decoded cell grid.
"""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chairside.identity.pseudonyms import (
    IdentityMap,
    extend_stored_map,
    identity_store,
    assign_pseudonyms,
)
from chairside.ingest import headers, records
from chairside.ingest.conform import Exports
from chairside.ingest.layouts import (
    CANCELLATIONS,
    CUSTOMERS,
    SERVICES,
    TRANSACTIONS,
    ContentType,
    Layout,
)
from chairside.sources.folders import scratch_folder, unique_work_path
from chairside.sources.tables import read_table, write_table
from chairside.sources.warehouse import Warehouse
from chairside.sources.workbooks import NO_ROW, read_workbooks, unpack_files


@contextmanager
def unpacked_exports(spark: SparkSession, data_dir: str) -> Iterator[str]:
    """Unpack ``workbook_files`` into a temporary folder, which is deleted on exit because it contains PII."""
    with scratch_folder(spark, "exports") as folder:
        yield unpack_files(read_table(spark, data_dir, "workbook_files"), folder)


def read_pending_exports(spark: SparkSession, data_dir: str) -> Exports:
    """Read the pending exports from the ``report_rows`` table."""
    return Exports(read_table(spark, data_dir, "report_rows"))


def scan_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the first sheet of each workbook as rows of text cells, with one flagged row per unreadable file."""
    folder = unpack_files(
        read_table(spark, data_dir, "workbook_files"),
        unique_work_path(spark, "exports"),
    )
    grid = read_workbooks(spark, folder)
    return grid.filter((F.col("row_no") != NO_ROW) | ~F.col("readable"))


def header_by_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect each export's header row by matching transaction report keywords."""
    return headers.detect_header_by_keywords(read_table(spark, data_dir, "report_rows"))


def header_by_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect each export's header as the first row in which nearly all cells are populated."""
    return headers.detect_header_by_fill(read_table(spark, data_dir, "report_rows"))


def conform_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each export against its layout, reporting accepted files and missing or dropped columns."""
    return read_pending_exports(spark, data_dir).conformance().drop("reason")


def clean_money(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the money cells of accepted exports into amounts and flag parse failures."""
    return records.parse_cells(
        read_pending_exports(spark, data_dir), ContentType.MONEY, "amount"
    )


def clean_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the date cells of accepted exports into timestamps and flag parse failures."""
    return records.parse_cells(
        read_pending_exports(spark, data_dir), ContentType.TIME, "parsed"
    )


def build_identity_map(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Assign pseudonyms to all client and stylist names in first-seen order, then store and return the map.

    Names already mapped in the output directory keep their pseudonyms, since stored rows may reference them.
    """
    store = identity_store(spark, Warehouse.at(spark, output_dir).identities)
    return extend_stored_map(
        store, records.extract_name_occurrences(read_pending_exports(spark, data_dir))
    )


def ingest_transactions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write and return typed, pseudonymized sales line items, dropping rows without a date."""
    return _ingest_report(spark, data_dir, TRANSACTIONS, output_dir)


def ingest_customers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write and return typed, pseudonymized customer records, excluding contact details and notes."""
    return _ingest_report(spark, data_dir, CUSTOMERS, output_dir)


def ingest_cancellations(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write and return typed, pseudonymized cancellations and no-shows, excluding comments."""
    return _ingest_report(spark, data_dir, CANCELLATIONS, output_dir)


def ingest_services(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write and return the booking system's service summaries as a typed table. They contain no personal names."""
    summaries = records.parse_named_records(
        Exports(read_table(spark, data_dir, "report_rows"), [SERVICES]), SERVICES
    )
    return write_table(summaries, Warehouse.at(spark, output_dir).raw, SERVICES.table)


def _ingest_report(
    spark: SparkSession, data_dir: str, layout: Layout, output_dir: str | None
) -> DataFrame:
    exports = read_pending_exports(spark, data_dir)
    warehouse = Warehouse.at(spark, output_dir)
    store = identity_store(spark, warehouse.identities)
    occurrences = records.extract_name_occurrences(exports)
    identities = IdentityMap(
        extend_stored_map(store, occurrences)
        if output_dir
        else assign_pseudonyms(occurrences)
    )
    raw_df = records.with_load_date(
        records.raw_table(exports, layout, identities), layout
    )
    return write_table(raw_df, warehouse.raw, layout.table).drop("load_date")
