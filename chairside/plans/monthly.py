"""End-to-end monthly job: merge new exports into the stored history, validate it, rebuild the marts and publish.

Incremental tables are upserted on a natural key (ticket, file, appointment or name), and all other tables are
rebuilt from them. Reruns and restarts are therefore idempotent, and each month's run continues from the stored state.
"""

from collections.abc import Mapping
from contextlib import nullcontext
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chairside.functions.measures import MONEY
from chairside.functions.values import typed_literal
from chairside.identity.pseudonyms import merge_identities, read_identity_map
from chairside.ingest.conform import Exports
from chairside.ingest.layouts import CANCELLATIONS, CUSTOMERS, SERVICES, Layout
from chairside.ingest.records import raw_table
from chairside.ingest.reports import REPORT_PREFIXES, read_reports
from chairside.operators.reshape import union_by_name
from chairside.operators.sieve import Sieve
from chairside.plans.build import build_marts, build_star
from chairside.plans.ingest import FILE_REPORT_TABLE, INGESTED_MARKER, rejected_files
from chairside.plans.merge_appointments import AppointmentStore
from chairside.plans.merge_sales import SalesStore
from chairside.plans.publish import (
    with_outreach_names,
    write_call_list,
    write_dashboard,
)
from chairside.plans.refresh import is_decoded
from chairside.quality.integrity import integrity_checks
from chairside.quality.loads import (
    deduplicate_exports,
    load_deltas,
    build_duplicate_filter,
)
from chairside.quality.validation import Verdict
from chairside.session import cached, run_in_parallel
from chairside.settings import NON_EMPTY_BOUNDS, CheckBands
from chairside.sources.folders import join_path, write_marker
from chairside.sources.schemas import TABLE_SCHEMAS, to_ddl
from chairside.sources.stored import StoredTable
from chairside.sources.tables import has_table, read_table, write_table
from chairside.sources.warehouse import Warehouse
from chairside.sources.workbooks import list_workbooks


@dataclass(frozen=True)
class MonthlyRunResult:
    """Outputs and check results of a run. The published ``months`` and ``outreach`` are ``None`` if validation failed."""

    rejected: DataFrame
    tables: Mapping[str, DataFrame]
    loads: DataFrame
    integrity: DataFrame
    verdict: Verdict
    months: DataFrame | None = None
    outreach: DataFrame | None = None

    def summary(self) -> DataFrame:
        """Return one row per ``section`` and ``label``, with ``n``, ``figure`` and, for outreach, ``client_name``."""
        results = [
            {
                "name": name,
                "passed": int(passed),
                "observed": None if observed is None else str(observed),
            }
            for name, observed, passed in self.verdict.results
        ]
        results_array = typed_literal(
            results, "array<struct<name string, passed int, observed string>>"
        )
        checks = self.loads.sparkSession.range(0, 1, numPartitions=1).select(
            F.inline(results_array)
        )
        sections = [
            *[
                _build_report_section("table", table, f"'{name}'", "count(*)")
                for name, table in self.tables.items()
            ],
            _build_report_section(
                "load", self.loads, "load_date", "n_rows", "resent_rows"
            ),
            _build_report_section(
                "integrity", self.integrity, "check_name", "violations"
            ),
            _build_report_section("validation", checks, "name", "passed", "observed"),
        ]
        if self.verdict.usable:
            sections += [
                _build_report_section(
                    "month", self.months, "month", "visits", "service_revenue"
                ),
                _build_report_section(
                    "outreach",
                    self.outreach,
                    "client_id",
                    "n_visits",
                    "lifetime_revenue",
                    "client_name",
                ),
            ]
        return union_by_name(sections)


class SalonStore:
    """Stores the full history in one output directory. After a run, any query can read its ``raw`` subdirectory."""

    def __init__(self, spark: SparkSession, output_dir: str):
        self.spark = spark
        self.warehouse = Warehouse(output_dir)
        self.sales = SalesStore(spark, output_dir)
        self.appointments = AppointmentStore(spark, self.warehouse.raw)
        self.reports = {
            layout: self._report_store(layout)
            for layout in (CUSTOMERS, CANCELLATIONS, SERVICES)
        }

    def start_from(self, data_dir: str, identity_dir: str | None = None) -> None:
        """Bootstrap the store from previously loaded tables, unless it is already initialized."""
        merge_identities(
            self.sales.identities,
            read_identity_map(self.spark, identity_dir or data_dir),
        )
        self._copy_in(data_dir)

    def refresh(
        self,
        export_path: str,
        load_date: date,
        as_of: date,
        appointment_updates: DataFrame | None = None,
        bounds: CheckBands = NON_EMPTY_BOUNDS,
    ) -> MonthlyRunResult:
        """Run all stages. Integrity checks are non-blocking; failed validation leaves published outputs unchanged.

        Args:
            export_path: A directory of workbooks, or a table of decoded report rows whose path ends in ``.parquet``.
        """
        spark, warehouse = self.spark, self.warehouse
        # Bootstrap the history from any tables that a standalone ingest wrote to this directory.
        self._copy_in(warehouse.raw)
        file_report = self._merge(export_path, load_date, appointment_updates)
        identity_map = self.sales.identities.read()
        merged_lines = self.sales.lines.read()
        duplicate_filter = build_duplicate_filter(merged_lines)
        raw_tables = self._write_raw_tables(merged_lines, duplicate_filter)

        def check_integrity() -> DataFrame:
            return write_table(
                integrity_checks(*raw_tables, identity_map, duplicate_filter),
                warehouse.operations,
                "integrity_checks",
            )

        stages = {
            "build": partial(
                build_marts, spark, warehouse.raw, warehouse.marts, as_of, bounds
            ),
            "star": partial(build_star, spark, warehouse.raw, warehouse.marts),
            "loads": partial(
                write_table,
                load_deltas(merged_lines, duplicate_filter),
                warehouse.operations,
                "load_deltas",
            ),
            "integrity": check_integrity,
        }
        build, star_tables, loads, integrity = run_in_parallel(spark, stages).values()
        make_result = partial(
            MonthlyRunResult,
            rejected_files(file_report),
            build.marts._asdict() | star_tables,
            loads,
            integrity,
            build.verdict,
        )
        if not build.verdict.usable:
            return make_result()
        outreach_with_names = with_outreach_names(
            build.marts.mart_outreach, identity_map
        )
        tabs = write_dashboard(
            build.marts, outreach_with_names, warehouse.dashboard, as_of
        )
        write_call_list(outreach_with_names, warehouse.owner_only, as_of)
        return make_result(tabs["monthly_revenue"].rows, outreach_with_names)

    def _report_store(self, layout: Layout) -> StoredTable:
        """Return a store keyed by file name, so reloading a file replaces its rows. Bootstrapped rows have a null key."""
        path = join_path(self.warehouse.raw, layout.kind)
        schema = {"file_name": "string", **TABLE_SCHEMAS[layout.table]}
        return StoredTable(
            self.spark, path, schema, ("file_name",), many_rows_per_key=True
        )

    def _copy_in(self, source_dir: str) -> None:
        stores = {
            "raw_transactions": self.sales.lines,
            "appointments": self.appointments,
        }
        stores |= {layout.table: store for layout, store in self.reports.items()}
        bootstrap_tasks = {
            name: partial(
                store.start_from,
                read_table(self.spark, source_dir, name).withColumn(
                    "file_name", F.lit(None)
                ),
            )
            for name, store in stores.items()
            if has_table(self.spark, source_dir, name)
        }
        run_in_parallel(self.spark, bootstrap_tasks)

    def _merge(
        self, export_path: str, load_date: date, appointment_updates: DataFrame | None
    ) -> DataFrame:
        """Upsert the new exports and appointment updates, and return the export file report."""
        if is_decoded(export_path):
            source = nullcontext(
                self.spark.read.schema(to_ddl(TABLE_SCHEMAS["report_rows"])).parquet(
                    export_path
                )
            )
        else:
            source = cached(
                read_reports(
                    list_workbooks(self.spark, export_path, REPORT_PREFIXES),
                    export_path,
                )
            )
        with source as report_rows:
            exports = Exports(report_rows)
            identities = self.sales.merge(exports, load_date)

            def upsert_report(layout: Layout, store: StoredTable) -> None:
                store.apply(store.next_step(), raw_table(exports, layout, identities))

            tasks = {
                layout.kind: partial(upsert_report, layout, store)
                for layout, store in self.reports.items()
            }
            tasks[FILE_REPORT_TABLE] = partial(
                write_table,
                exports.conformance(),
                self.warehouse.operations,
                FILE_REPORT_TABLE,
            )
            if appointment_updates is not None:
                tasks["appointments"] = partial(
                    self.appointments.merge, appointment_updates
                )
            return run_in_parallel(self.spark, tasks)[FILE_REPORT_TABLE]

    def _write_raw_tables(
        self, merged_lines: DataFrame, duplicate_filter: Sieve
    ) -> list[DataFrame]:
        """Write snapshots of the deduplicated sale lines, the three other reports and the appointments."""
        readers = {
            "raw_transactions": partial(
                deduplicate_exports, merged_lines, duplicate_filter
            ),
            **{layout.table: store.read for layout, store in self.reports.items()},
            "appointments": self.appointments.read,
        }

        def write_snapshot(name: str) -> DataFrame:
            return write_table(
                readers[name]().select(*TABLE_SCHEMAS[name]), self.warehouse.raw, name
            )

        write_marker(self.spark, join_path(self.warehouse.raw, INGESTED_MARKER))
        return list(
            run_in_parallel(
                self.spark, {name: partial(write_snapshot, name) for name in readers}
            ).values()
        )


def _build_report_section(
    section: str,
    df: DataFrame,
    label_expr: str,
    count_expr: str,
    metric_expr: str = "NULL",
    client_name_expr: str = "NULL",
) -> DataFrame:
    return df.selectExpr(
        f"'{section}' AS section",
        f"CAST({label_expr} AS string) AS label",
        f"CAST({count_expr} AS bigint) AS n",
        f"CAST({metric_expr} AS {MONEY}) AS figure",
        f"CAST({client_name_expr} AS string) AS client_name",
    )
