"""Export the utilization and stylist views as CSV tabs, kept apart from shared outputs because they rate staff."""

import logging
from collections.abc import Mapping
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chairside.analytics import demand, stylists
from chairside.marts.visits import load_visit_details
from chairside.operators.reshape import union_by_name
from chairside.session import run_in_parallel
from chairside.sources.tables import CsvOutput, read_table, write_csv
from chairside.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)

# Key columns of each tab, with the stylist column first.
_VIEW_KEYS = {
    "utilization_heatmap": ("stylist_id", "iso_weekday", "hour_of_day"),
    "stylist_scorecard": ("stylist_id",),
    "stylist_productivity": ("stylist_id", "service_name"),
    "redirection": ("requested_stylist_id",),
}


def write_owner_views(
    spark: SparkSession, data_dir: str, output_dir: str, as_of: date
) -> dict[str, CsvOutput]:
    """Write the four tabs to the owner-only directory, overwriting earlier ones. Stylists remain pseudonymized."""
    appointments, schedule = (
        read_table(spark, data_dir, name)
        for name in ("appointments", "stylist_schedule")
    )
    tab_builders = {
        "utilization_heatmap": partial(
            demand.utilization_heatmap, appointments, schedule
        ),
        "stylist_scorecard": partial(
            stylists.stylist_scorecard,
            load_visit_details(spark, data_dir),
            appointments,
            as_of,
        ),
        "stylist_productivity": partial(stylists.stylist_productivity, appointments),
        "redirection": partial(stylists.redirection, appointments, as_of),
    }

    def write_tab(tab: str) -> CsvOutput:
        output = write_csv(tab_builders[tab](), Warehouse(output_dir).owner_only, tab)
        logger.info("owner tab %s: %d rows", tab, output.n_rows)
        return output

    return run_in_parallel(
        spark, {tab: partial(write_tab, tab) for tab in tab_builders}
    )


def unpivot_owner_views(outputs: Mapping[str, CsvOutput]) -> DataFrame:
    """Unpivot the written tabs into rows of ``tab``, ``stylist_id``, ``label``, ``metric`` and ``value``."""

    def unpivot_tab(tab: str, df: DataFrame) -> DataFrame:
        stylist_key, *other_keys = _VIEW_KEYS[tab]
        label = (
            F.concat_ws("-", *[F.col(name).cast("string") for name in other_keys])
            if other_keys
            else F.lit("all")
        )
        metric_columns = [
            F.col(name).cast("double")
            for name in df.columns
            if name not in _VIEW_KEYS[tab]
        ]
        id_columns = (
            F.lit(tab).alias("tab"),
            F.col(stylist_key).alias("stylist_id"),
            label.alias("label"),
        )
        return df.select(*id_columns, *metric_columns).unpivot(
            ["tab", "stylist_id", "label"], None, "metric", "value"
        )

    return union_by_name(
        unpivot_tab(tab, output.rows) for tab, output in outputs.items()
    )
