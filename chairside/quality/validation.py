"""The seven validation checks that determine whether a build is usable."""

from dataclasses import dataclass
from datetime import date
from decimal import Decimal
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chairside.functions.measures import MONEY, zero_if_null
from chairside.marts.retention import (
    client_rhythms,
    is_overdue,
    with_days_since_last_visit,
)
from chairside.marts.visits import aggregate_visits, service_lines
from chairside.operators.reshape import combine_single_rows
from chairside.settings import SINGLE_SALON_BOUNDS, Band, CheckBands


class CheckResult(NamedTuple):
    """The result of a single validation check."""

    check_name: str
    observed: Decimal | None
    passed: bool


@dataclass(frozen=True)
class Verdict:
    """The combined result of all validation checks."""

    results: tuple[CheckResult, ...]

    @classmethod
    def of(cls, checks: DataFrame) -> "Verdict":
        """Collect a DataFrame with one row per check into a verdict."""
        return cls(tuple(CheckResult(*row) for row in checks.collect()))

    @property
    def failed(self) -> list[str]:
        """The names of the checks that failed."""
        return [result.check_name for result in self.results if not result.passed]

    @property
    def usable(self) -> bool:
        """Whether every check passed."""
        return not self.failed

    def __str__(self) -> str:
        lines = [
            f"{'ok' if passed else 'FAILED':<7}{name} = {observed}"
            for name, observed, passed in self.results
        ]
        summary = (
            "The build is usable."
            if self.usable
            else f"The build must not be used: {', '.join(self.failed)}."
        )
        return "\n".join([*lines, summary])


def check_tables(
    transactions: DataFrame,
    visits: DataFrame,
    outreach: DataFrame,
    visit_categories: DataFrame,
    bounds: CheckBands = SINGLE_SALON_BOUNDS,
) -> DataFrame:
    """Validate a build's written tables, returning one row per check with ``observed`` and ``passed`` columns.

    All checks are evaluated even if some fail, and each table is aggregated once.
    """
    return _evaluate_checks(
        transactions,
        bounds,
        visits.agg(
            _count_nulls("client_id").alias("null_visit_clients"),
            F.count("*").alias("visits_below_lines"),
        ),
        outreach.agg(F.count("*").alias("outreach_rows")),
        visit_categories.agg(
            _count_nulls("primary_category").alias("uncategorized_visits")
        ),
    )


def check_before_building(
    transactions: DataFrame, as_of: date, bounds: CheckBands = SINGLE_SALON_BOUNDS
) -> DataFrame:
    """Compute the :func:`check_tables` results directly from sale lines, using one rollup and no writes."""
    clients = client_rhythms(
        aggregate_visits(service_lines(transactions)),
        _count_nulls("client_id").alias("nameless"),
        _count_nulls("primary_category").alias("uncategorized"),
    )
    observed = with_days_since_last_visit(clients, as_of).agg(
        zero_if_null(F.sum("nameless")).alias("null_visit_clients"),
        zero_if_null(F.sum("n_visits")).alias("visits_below_lines"),
        F.count_if(is_overdue()).alias("outreach_rows"),
        zero_if_null(F.sum("uncategorized")).alias("uncategorized_visits"),
    )
    return _evaluate_checks(transactions, bounds, observed)


def _evaluate_checks(
    transactions: DataFrame, bounds: CheckBands, *mart_metrics: DataFrame
) -> DataFrame:
    """Evaluate each observed metric against its rule. A null metric fails the check."""
    transaction_metrics = transactions.agg(
        F.count("*").alias("transaction_rows"),
        _count_nulls("checkout_date").alias("null_checkout_dates"),
        F.sum("amount_paid").alias("total_revenue"),
    )
    rules = {
        "transaction_rows": _is_in_range(
            F.col("transaction_rows"), bounds.transaction_rows
        ),
        "null_checkout_dates": F.col("null_checkout_dates") == 0,
        "total_revenue": _is_in_range(F.col("total_revenue"), bounds.total_revenue),
        "null_visit_clients": F.col("null_visit_clients") == 0,
        "visits_below_lines": F.col("visits_below_lines") < F.col("transaction_rows"),
        "outreach_rows": _is_in_range(F.col("outreach_rows"), bounds.outreach_rows),
        "uncategorized_visits": F.col("uncategorized_visits") == 0,
    }
    results = [
        F.struct(
            F.lit(name).alias("check_name"),
            F.col(name).cast(MONEY).alias("observed"),
            F.coalesce(condition, F.lit(False)).alias("passed"),
        )
        for name, condition in rules.items()
    ]
    return combine_single_rows(transaction_metrics, *mart_metrics).select(
        F.inline(F.array(*results))
    )


def _count_nulls(column: str) -> Column:
    return F.count_if(F.col(column).isNull())


def _is_in_range(value: Column, bounds: Band) -> Column:
    return (
        value >= bounds.low
        if bounds.high is None
        else value.between(bounds.low, bounds.high)
    )
