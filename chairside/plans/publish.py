"""Publish the owner's dashboard tabs and dated call list. Pseudonyms are resolved to names only in this module."""

import logging
from collections.abc import Mapping
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chairside.analytics.cohorts import quarterly_retention
from chairside.analytics.revenue import category_mix_monthly, monthly_revenue
from chairside.identity.pseudonyms import CLIENT, STYLIST, IdentityMap
from chairside.marts.retention import sort_by_lifetime_revenue
from chairside.operators.reshape import union_by_name
from chairside.plans.build import Marts
from chairside.session import checkpoint, run_in_parallel
from chairside.sources.tables import CsvOutput, write_csv

logger = logging.getLogger(__name__)

# Column order and display headers for the two outputs that contain real names.
CALL_LIST_HEADINGS = {
    "client_name": "Client",
    "stylist_name": "Their stylist",
    "n_visits": "Total visits",
    "last_visit": "Last visit",
    "days_since_last": "Days since",
    "typical_gap_days": "Usually comes every (days)",
    "lifetime_revenue": "Lifetime spend ($)",
}
OUTREACH_TAB_HEADINGS = {
    "client_name": "client",
    **{
        name: name
        for name in (
            "n_visits",
            "last_visit",
            "days_since_last",
            "typical_gap_days",
            "lifetime_revenue",
        )
    },
    "stylist_name": "stylist",
}

# The overview schema, and each tab's source columns for its period, label, count and primary metric.
_OVERVIEW_TYPES = {
    "period": "date",
    "label": "string",
    "n": "bigint",
    "figure": "double",
}
_OVERVIEW_COLUMNS = {
    "monthly_revenue": ("month", None, "visits", "service_revenue"),
    "cohort_retention": ("cohort_quarter", None, "new_clients", "pct_returned_90d"),
    "service_cycles": (None, "primary_category", "visits", "median_days_to_next"),
    "category_mix_monthly": ("month", "primary_category", "visits", "revenue"),
    "outreach": (None, "client", "n_visits", "lifetime_revenue"),
}


def with_outreach_names(outreach: DataFrame, identity_map: DataFrame) -> DataFrame:
    """Add ``client_name`` and ``stylist_name`` to the outreach list, keeping rows with no matching name."""
    identities = IdentityMap(identity_map)
    with_client_name = identities.with_name(
        checkpoint(outreach), CLIENT, "client_id", "client_name"
    )
    return identities.with_name(
        with_client_name, STYLIST, "last_stylist", "stylist_name"
    )


def write_call_list(
    outreach_with_names: DataFrame, output_dir: str, as_of: date
) -> CsvOutput:
    """Write the output of :func:`with_outreach_names` to a dated CSV, highest lifetime revenue first.

    The file contains real names, so keep ``output_dir`` private.
    """
    output = write_csv(
        _format_outreach_export(outreach_with_names, CALL_LIST_HEADINGS),
        output_dir,
        f"outreach_list_{as_of}",
    )
    logger.info("call list: %d clients, with names, in %s", output.n_rows, output.path)
    return output


def write_dashboard(
    marts: Marts, outreach_with_names: DataFrame, output_dir: str, as_of: date
) -> dict[str, CsvOutput]:
    """Write the five dashboard tabs, overwriting earlier ones. Only the outreach tab contains real names."""
    categorized_visits = marts.fct_visit_category.withColumnRenamed(
        "revenue", "service_revenue"
    )
    tabs = {
        "monthly_revenue": _sort_into_single_partition(
            monthly_revenue(marts.fct_visits), "month"
        ),
        "cohort_retention": _sort_into_single_partition(
            quarterly_retention(marts.fct_visits, as_of), "cohort_quarter"
        ),
        "service_cycles": _sort_into_single_partition(
            marts.mart_service_cycles, "primary_category"
        ),
        "category_mix_monthly": _sort_into_single_partition(
            category_mix_monthly(categorized_visits), "month", "primary_category"
        ),
        "outreach": _format_outreach_export(outreach_with_names, OUTREACH_TAB_HEADINGS),
    }
    write_tasks = {
        tab: partial(write_csv, df, output_dir, tab) for tab, df in tabs.items()
    }
    outputs = run_in_parallel(outreach_with_names.sparkSession, write_tasks)
    for tab, output in outputs.items():
        logger.info("dashboard tab %s: %d rows", tab, output.n_rows)
    return outputs


def build_dashboard_overview(outputs: Mapping[str, CsvOutput]) -> DataFrame:
    """Union the written tabs, projecting each row to its period, label, count and primary metric."""
    return union_by_name(
        output.rows.select(
            F.lit(tab).alias("tab"),
            *[
                (F.col(source) if source else F.lit(None)).cast(data_type).alias(name)
                for source, (name, data_type) in zip(
                    _OVERVIEW_COLUMNS[tab], _OVERVIEW_TYPES.items(), strict=True
                )
            ],
        )
        for tab, output in outputs.items()
    )


def _format_outreach_export(
    outreach_with_names: DataFrame, headings: Mapping[str, str]
) -> DataFrame:
    return sort_by_lifetime_revenue(outreach_with_names).select(
        *[F.col(column).alias(heading) for column, heading in headings.items()]
    )


def _sort_into_single_partition(summary: DataFrame, *sort_columns: str) -> DataFrame:
    """Sort a small summary (at most a few rows per month) into one partition so it is written as a single file."""
    return summary.repartition(1).sortWithinPartitions(*sort_columns)
