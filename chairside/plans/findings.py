"""Compute the metrics for the owner's memo as a single long-format table in report order."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chairside.analytics.cohorts import yearly_retention
from chairside.analytics.conversion import unconverted_clients
from chairside.analytics.outreach import value_at_risk
from chairside.analytics.revenue import yearly_revenue
from chairside.marts.retention import filter_established_cycles
from chairside.operators.reshape import union_by_name
from chairside.plans.build import Marts


def findings(transactions: DataFrame, marts: Marts, as_of: date) -> DataFrame:
    """Return one row per ``section``, ``label`` and ``metric``; years ascending, categories by visits descending."""
    established_cycles = filter_established_cycles(marts.mart_service_cycles)
    overall = F.lit("all"), F.lit(0)
    sections = {
        "revenue": _unpivot_metrics(
            yearly_revenue(transactions), F.col("yr"), F.col("yr")
        ),
        "conversion": _unpivot_metrics(
            yearly_retention(marts.fct_visits, as_of),
            F.col("cohort_year"),
            F.col("cohort_year"),
        ),
        "cycles": _unpivot_metrics(
            established_cycles, F.col("primary_category"), -F.col("visits")
        ),
        "unconverted": _unpivot_metrics(
            unconverted_clients(marts.fct_visits), *overall
        ),
        "overdue": _unpivot_metrics(value_at_risk(marts.mart_outreach), *overall),
    }
    report = union_by_name(
        metrics.withColumns({"section": F.lit(name), "section_no": F.lit(index)})
        for index, (name, metrics) in enumerate(sections.items())
    )
    # There are only a few rows per year and category, so sort in one partition to avoid a global sort's sampling pass.
    ordered = report.repartition(1).sortWithinPartitions(
        "section_no", "place", "label", "metric_no"
    )
    return ordered.select("section", "label", "metric", "value")


def _unpivot_metrics(df: DataFrame, label: Column, sort_key: Column) -> DataFrame:
    """Unpivot all columns of ``df`` except ``label`` into metric rows. ``sort_key`` determines the label order."""
    metrics = [
        F.expr(
            f"struct({index} AS metric_no, '{name}' AS metric, double({name}) AS value)"
        )
        for index, name in enumerate(df.drop(label).columns)
    ]
    return df.select(
        label.cast("string").alias("label"),
        sort_key.alias("place"),
        F.inline(F.array(*metrics)),
    )
