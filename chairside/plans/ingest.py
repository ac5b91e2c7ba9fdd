"""Ingest job: load a directory of exports into four raw tables, an identity map and a per-file report.

Each run overwrites the tables, but the identity map is append-only, so a pseudonym always maps to the same name.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chairside.functions.measures import MONEY, money_sum
from chairside.identity.pseudonyms import IdentityMap, extend_stored_map, identity_store
from chairside.ingest import profiling
from chairside.ingest.conform import Exports
from chairside.ingest.layouts import LAYOUTS, Layout
from chairside.ingest.records import extract_name_occurrences, raw_table, with_load_date
from chairside.ingest.reports import REPORT_PREFIXES, read_reports
from chairside.operators.reshape import union_by_name
from chairside.session import cached, checkpoint, run_in_parallel
from chairside.sources.folders import join_path, write_marker
from chairside.sources.tables import write_table
from chairside.sources.warehouse import Warehouse
from chairside.sources.workbooks import list_workbooks, read_workbooks

FILE_REPORT_TABLE = "export_files"

# Marker file next to the raw tables in which callers can record their source. Every run clears it.
INGESTED_MARKER = "_ingested"

# Columns summed as a table's control total; each table has at most one of them.
_CONTROL_TOTALS = ("amount_paid", "lifetime_paid", "service_sales")


@dataclass(frozen=True)
class IngestResult:
    """Outputs of an ingest run: the raw tables keyed by report type, and a report with one row per export file."""

    tables: Mapping[str, DataFrame]
    files: DataFrame

    def summary(self) -> DataFrame:
        """Return per-table counts of loaded and rejected files, rows and distinct pseudonyms, plus a control total."""
        file_counts = self.files.groupBy(F.col("kind").alias("table_name")).agg(
            F.count_if("accepted").alias("files_loaded"),
            F.count_if(~F.col("accepted")).alias("files_rejected"),
        )
        table_stats = union_by_name(
            _summarize_table(kind, table) for kind, table in self.tables.items()
        )
        joined = table_stats.join(file_counts, "table_name", "left").fillna(
            0, ["files_loaded", "files_rejected"]
        )
        return joined.select(
            *file_counts.columns, "n_rows", "n_clients", "n_stylists", "money_total"
        )


def ingest_folder(
    spark: SparkSession, export_dir: str, output_dir: str
) -> IngestResult:
    """Ingest the workbooks in a directory. Each is decoded once, and cell data stays on the executors."""
    with cached(
        read_reports(list_workbooks(spark, export_dir, REPORT_PREFIXES), export_dir)
    ) as report_rows:
        return ingest_grid(report_rows, output_dir)


def ingest_grid(report_rows: DataFrame, output_dir: str) -> IngestResult:
    """Ingest exports that are already decoded."""
    spark = report_rows.sparkSession
    warehouse = Warehouse(output_dir)
    exports = Exports(report_rows)
    write_marker(spark, join_path(warehouse.raw, INGESTED_MARKER))
    identities = IdentityMap(
        extend_stored_map(
            identity_store(spark, warehouse.identities),
            extract_name_occurrences(exports),
        )
    )

    def load_raw_table(layout: Layout) -> DataFrame:
        return write_table(
            with_load_date(raw_table(exports, layout, identities), layout),
            warehouse.raw,
            layout.table,
        )

    write_file_report = partial(
        write_table, exports.conformance(), warehouse.operations, FILE_REPORT_TABLE
    )
    outputs = run_in_parallel(
        spark,
        {
            FILE_REPORT_TABLE: write_file_report,
            **{layout.kind: partial(load_raw_table, layout) for layout in LAYOUTS},
        },
    )
    return IngestResult(files=outputs.pop(FILE_REPORT_TABLE), tables=outputs)


def rejected_files(file_report: DataFrame) -> DataFrame:
    """Return the rejected files in a file report, each with its rejection reason."""
    return (
        file_report.filter(~F.col("accepted"))
        .select("file_name", "reason")
        .orderBy("file_name")
    )


def profile_folder(spark: SparkSession, export_dir: str) -> DataFrame:
    """Profile the header, size and columns of every workbook in a directory, decoding each once."""
    with cached(read_workbooks(spark, export_dir)) as workbook_rows:
        return checkpoint(profiling.profile_exports(workbook_rows))


def _summarize_table(kind: str, table: DataFrame) -> DataFrame:
    def count_distinct_or_zero(column: str) -> Column:
        return (
            F.count_distinct(column)
            if column in table.columns
            else F.lit(0).cast("bigint")
        )

    control_total = next(
        (money_sum(column) for column in _CONTROL_TOTALS if column in table.columns),
        F.lit(None).cast(MONEY),
    )
    return table.agg(
        F.lit(kind).alias("table_name"),
        F.count("*").alias("n_rows"),
        count_distinct_or_zero("client_id").alias("n_clients"),
        count_distinct_or_zero("stylist_id").alias("n_stylists"),
        control_total.alias("money_total"),
    )
