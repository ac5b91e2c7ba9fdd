"""Monthly refresh: ingest, build, validate and, only if every check passes, publish.

Each stage is deterministic and overwrites its outputs, so an interrupted run can safely be retried.
A completed ingest is recorded with a fingerprint of the export files and is skipped while they remain
unchanged. Downstream stages read the much smaller typed tables and always run.
"""

import logging
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chairside import __version__
from chairside.identity.pseudonyms import identity_store
from chairside.ingest.reports import REPORT_PREFIXES
from chairside.plans.build import build_marts
from chairside.plans.ingest import (
    FILE_REPORT_TABLE,
    INGESTED_MARKER,
    ingest_folder,
    ingest_grid,
    rejected_files,
)
from chairside.plans.publish import (
    with_outreach_names,
    write_call_list,
    write_dashboard,
)
from chairside.quality.validation import Verdict
from chairside.session import checkpoint
from chairside.settings import NON_EMPTY_BOUNDS, CheckBands
from chairside.sources.folders import join_path, read_marker, write_marker
from chairside.sources.schemas import TABLE_SCHEMAS, to_ddl
from chairside.sources.tables import read_table
from chairside.sources.warehouse import Warehouse
from chairside.sources.workbooks import list_workbooks

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class RefreshResult:
    """Result of a refresh. ``outreach`` is the published list with real names, and is empty if validation failed."""

    rejected: DataFrame
    verdict: Verdict
    outreach: DataFrame


def refresh(
    spark: SparkSession,
    export_path: str,
    output_dir: str,
    as_of: date,
    bounds: CheckBands = NON_EMPTY_BOUNDS,
) -> RefreshResult:
    """Run all stages. If validation fails, the existing dashboard and call lists are left unchanged.

    Args:
        export_path: A directory of workbooks, or a table of decoded report rows whose path ends in ``.parquet``.
    """
    warehouse = Warehouse(output_dir)
    _ingest_if_needed(spark, export_path, warehouse)
    rejected = rejected_files(
        read_table(spark, warehouse.operations, FILE_REPORT_TABLE)
    )

    build = build_marts(spark, warehouse.raw, warehouse.marts, as_of, bounds)
    outreach = build.marts.mart_outreach.filter(F.lit(build.verdict.usable))
    outreach_with_names = checkpoint(
        with_outreach_names(
            outreach, identity_store(spark, warehouse.identities).read()
        )
    )
    if build.verdict.usable:
        write_dashboard(build.marts, outreach_with_names, warehouse.dashboard, as_of)
        write_call_list(outreach_with_names, warehouse.owner_only, as_of)
    return RefreshResult(rejected, build.verdict, outreach_with_names)


def is_decoded(export_path: str) -> bool:
    """Return whether the path is a Parquet table of report rows rather than a directory of workbooks."""
    return export_path.rstrip("/").endswith(".parquet")


def _ingest_if_needed(
    spark: SparkSession, export_path: str, warehouse: Warehouse
) -> None:
    marker_path = join_path(warehouse.raw, INGESTED_MARKER)
    fingerprint = _compute_fingerprint(spark, export_path)
    if read_marker(spark, marker_path) == fingerprint:
        logger.info("these exports are ingested already")
        return
    if is_decoded(export_path):
        ingest_grid(
            spark.read.schema(to_ddl(TABLE_SCHEMAS["report_rows"])).parquet(
                export_path
            ),
            warehouse.root,
        )
    else:
        ingest_folder(spark, export_path, warehouse.root)
    write_marker(spark, marker_path, fingerprint)


def _compute_fingerprint(spark: SparkSession, export_path: str) -> str:
    """Hash the names, sizes and modification times of the export files without reading their contents."""
    if is_decoded(export_path):
        files = (
            spark.read.format("binaryFile")
            .option("recursiveFileLookup", True)
            .load(export_path)
            .drop("content")
        )
    else:
        files = list_workbooks(spark, export_path, REPORT_PREFIXES)
    n_files, digest = files.agg(
        F.count("*"), F.bit_xor(F.xxhash64(*files.columns))
    ).first()
    return f"{n_files} files with digest {digest}, read by version {__version__}"
