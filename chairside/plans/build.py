"""Build and validate the visit facts and retention marts from raw transaction lines.

A status file next to the tables records whether they are usable. It is reset before the first table is
overwritten and set only after all checks have run, so an interrupted build is never treated as successful.
"""

import json
import logging
from dataclasses import dataclass
from datetime import date
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chairside.functions.measures import money_sum
from chairside.marts import star
from chairside.marts.retention import (
    sort_by_lifetime_revenue,
    client_retention,
    overdue_regulars,
    service_cycles,
)
from chairside.marts.visits import (
    with_visit_gaps,
    aggregate_visits,
    service_lines,
    visit_categories,
)
from chairside.operators.reshape import union_by_name
from chairside.quality.validation import Verdict, check_tables
from chairside.session import checkpoint, run_in_parallel
from chairside.settings import SINGLE_SALON_BOUNDS, CheckBands
from chairside.sources.folders import join_path, read_marker, write_marker
from chairside.sources.schemas import TABLE_SCHEMAS
from chairside.sources.tables import read_table, write_table

logger = logging.getLogger(__name__)

STATUS_FILE = "_build_status.json"

# Revenue columns summed in the build summary. Each table has at most one.
_REVENUE_COLUMNS = ("service_revenue", "lifetime_revenue", "revenue")


class UnusableBuildError(RuntimeError):
    """Raised when the stored marts are incomplete, failed validation or were built for a different date."""


class Marts(NamedTuple):
    """The five output tables of a build. Field names match the stored table names."""

    fct_visits: DataFrame
    mart_client_retention: DataFrame
    mart_outreach: DataFrame
    fct_visit_category: DataFrame
    mart_service_cycles: DataFrame


@dataclass(frozen=True)
class BuildResult:
    """The written tables and their validation result."""

    marts: Marts
    verdict: Verdict

    def summary(self) -> DataFrame:
        """Return one row per table with its row count, client count, revenue and the overall validation result."""
        summaries = union_by_name(
            _summarize_table(name, df) for name, df in self.marts._asdict().items()
        )
        return summaries.withColumns(
            {
                "checks_failed": F.lit(len(self.verdict.failed)).cast("bigint"),
                "usable": F.lit(self.verdict.usable),
            }
        )


def compute_marts(transactions: DataFrame, as_of: date) -> Marts:
    """Compute the five output tables without writing them.

    All five derive from one checkpoint, so transactions are read once and visits are sorted by client once.
    ``fct_visits`` retains the visit gap columns, so downstream reports do not need to sort again.
    """
    aggregated = aggregate_visits(service_lines(transactions)).select(
        *TABLE_SCHEMAS["fct_visits"], "primary_category"
    )
    visits = checkpoint(with_visit_gaps(aggregated))
    retention = client_retention(visits, as_of)
    return Marts(
        fct_visits=visits,
        mart_client_retention=retention,
        mart_outreach=overdue_regulars(retention),
        fct_visit_category=visit_categories(visits),
        mart_service_cycles=service_cycles(visits, as_of),
    )


def build_marts(
    spark: SparkSession,
    raw_dir: str,
    marts_dir: str,
    as_of: date,
    bands: CheckBands = SINGLE_SALON_BOUNDS,
) -> BuildResult:
    """Overwrite the five output tables, run all data quality checks and record the build status."""
    transactions = read_table(spark, raw_dir, "raw_transactions")
    computed = compute_marts(transactions, as_of)
    write_marker(
        spark, join_path(marts_dir, STATUS_FILE), json.dumps({"usable": False})
    )
    marts = _write_marts(computed, marts_dir)

    checks = check_tables(
        transactions,
        marts.fct_visits,
        marts.mart_outreach,
        marts.fct_visit_category,
        bands,
    )
    verdict = Verdict.of(checks)
    logger.log(
        logging.INFO if verdict.usable else logging.WARNING,
        "build checks:\n%s",
        verdict,
    )
    status = {
        "usable": verdict.usable,
        "as_of": as_of,
        "checks": [result._asdict() for result in verdict.results],
    }
    write_marker(
        spark,
        join_path(marts_dir, STATUS_FILE),
        json.dumps(status, default=str, indent=2),
    )
    return BuildResult(marts, verdict)


def build_star(
    spark: SparkSession, raw_dir: str, marts_dir: str
) -> dict[str, DataFrame]:
    """Overwrite the four star schema tables and return them keyed by name."""
    source_names = ("raw_customers", "raw_transactions", "appointments")
    customers, transactions, appointments = (
        read_table(spark, raw_dir, name) for name in source_names
    )
    builders = {
        "dim_clients": partial(star.dim_clients, customers, transactions, appointments),
        "dim_stylists": partial(star.dim_stylists, transactions, appointments),
        "fct_appointments": partial(
            star.fct_appointments, appointments, service_lines(transactions)
        ),
        "fct_revenue": partial(star.fct_revenue, transactions),
    }

    def build_table(name: str) -> DataFrame:
        return write_table(builders[name](), marts_dir, name)

    return run_in_parallel(
        spark, {name: partial(build_table, name) for name in builders}
    )


def read_marts(spark: SparkSession, marts_dir: str, as_of: date) -> Marts:
    """Read the stored marts, raising an error unless they were built for ``as_of`` and passed validation."""
    status = json.loads(read_marker(spark, join_path(marts_dir, STATUS_FILE)) or "{}")
    if not status.get("usable"):
        raise UnusableBuildError(
            f"the build in {marts_dir} is unfinished or failed its checks"
        )
    if status["as_of"] != as_of.isoformat():
        raise UnusableBuildError(
            f"the build in {marts_dir} is as of {status['as_of']}, not {as_of}"
        )
    return Marts(*[read_table(spark, marts_dir, name) for name in Marts._fields])


def _write_marts(marts: Marts, marts_dir: str) -> Marts:
    """Write four tables in parallel, then build the outreach list from the written retention mart."""
    write_tasks = {
        name: partial(write_table, df.select(*TABLE_SCHEMAS[name]), marts_dir, name)
        for name, df in marts._asdict().items()
        if name != "mart_outreach"
    }
    written = run_in_parallel(marts.fct_visits.sparkSession, write_tasks)
    outreach = sort_by_lifetime_revenue(
        overdue_regulars(written["mart_client_retention"])
    )
    return Marts(
        **written, mart_outreach=write_table(outreach, marts_dir, "mart_outreach")
    )


def _summarize_table(name: str, df: DataFrame) -> DataFrame:
    aggs = [F.lit(name).alias("table_name"), F.count("*").alias("n_rows")]
    if "client_id" in df.columns:
        aggs.append(F.count_distinct("client_id").alias("n_clients"))
    aggs += [
        money_sum(column).alias("revenue")
        for column in _REVENUE_COLUMNS
        if column in df.columns
    ]
    return df.agg(*aggs)
