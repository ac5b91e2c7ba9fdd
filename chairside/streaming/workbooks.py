"""Streaming ingestion of transaction workbooks from a landing directory."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chairside.identity.pseudonyms import IdentityMap, extend_stored_map, identity_store
from chairside.ingest.conform import Exports
from chairside.ingest.layouts import TRANSACTIONS
from chairside.ingest.records import extract_name_occurrences, raw_table
from chairside.ingest.reports import read_reports
from chairside.plans.ingest import FILE_REPORT_TABLE, rejected_files
from chairside.session import cached, run_in_parallel
from chairside.sources.folders import join_path
from chairside.sources.schemas import SALE_LINE_SCHEMA, TABLE_SCHEMAS
from chairside.sources.stored import StoredTable
from chairside.sources.tables import table_path, write_table
from chairside.sources.warehouse import Warehouse
from chairside.sources.workbooks import list_workbooks, read_workbook_stream
from chairside.streaming.job import StreamJob

REJECTED_FILES = "rejected_files"

_PREFIXES = (TRANSACTIONS.file_prefix,)


class WorkbookStream(StreamJob):
    """Append the typed, pseudonymized lines of each incoming workbook exactly once.

    New names are stored before the lines that reference them and never renumbered, so pseudonyms are stable
    across files and restarts. Files must appear atomically, for example by being moved into the directory.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._warehouse = Warehouse(folder)
        self._export_dir = None
        self.identities = identity_store(spark, self._warehouse.identities)
        line_schema = {"file_name": "string", "row_no": "bigint", **SALE_LINE_SCHEMA}
        self.lines = StoredTable(
            spark, join_path(self._warehouse.raw, "streamed_sale_lines"), line_schema
        )
        self.files = StoredTable(
            spark,
            join_path(self._warehouse.operations, FILE_REPORT_TABLE),
            TABLE_SCHEMAS[FILE_REPORT_TABLE],
        )

    def watch(
        self, export_dir: str, files_per_batch: int, every: str | None = None
    ) -> DataFrame:
        """Ingest the unprocessed workbooks in ``export_dir`` and return the rejected files."""
        self._export_dir = export_dir
        self.run(
            read_workbook_stream(self.spark, export_dir, _PREFIXES, files_per_batch),
            every,
        )
        return self.spark.read.parquet(
            table_path(self._warehouse.operations, REJECTED_FILES)
        )

    def report(self) -> None:
        # Zero-byte files never appear in a batch, so list the directory to find them.
        empty_files_df = (
            list_workbooks(self.spark, self._export_dir, _PREFIXES)
            .filter("size = 0")
            .select("file_name")
        )
        rejected_df = rejected_files(self.files.read()).unionByName(
            empty_files_df.withColumn("reason", F.lit("unreadable"))
        )
        write_table(rejected_df, self._warehouse.operations, REJECTED_FILES)

    def process(self, batch_df: DataFrame, step: int) -> None:
        with cached(
            read_reports(batch_df, self._export_dir, [TRANSACTIONS])
        ) as grid_df:
            exports = Exports(grid_df, [TRANSACTIONS])
            write_file_report = partial(self.files.apply, step, exports.conformance())
            run_in_parallel(
                self.spark,
                {
                    "files": write_file_report,
                    "lines": partial(self._load, exports, step),
                },
            )

    def _load(self, exports: Exports, step: int) -> None:
        identity_map = IdentityMap(
            extend_stored_map(self.identities, extract_name_occurrences(exports))
        )
        self.lines.apply(step, raw_table(exports, TRANSACTIONS, identity_map))

    def read(self) -> DataFrame:
        return self.lines.read()
