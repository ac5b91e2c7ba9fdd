"""Incremental updates of the visits and the retention mart, one load at a time, without rescanning earlier sale lines.

Lines can arrive months late, so they may extend a stored visit or fall between two. Visits are stored with
enough detail to be merged, and visit cadence is recomputed only for the clients affected by a load.
Days since the last visit depend on the reporting date, so they are derived at read time and never force a rewrite.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chairside.functions.measures import MONEY
from chairside.marts.retention import client_rhythms, with_days_since_last_visit
from chairside.marts.visits import (
    VISIT_KEY,
    merge_partial_visits,
    aggregate_visits,
    service_lines,
)
from chairside.session import checkpoint
from chairside.sources.folders import join_path
from chairside.sources.schemas import TABLE_SCHEMAS
from chairside.sources.stored import StoredTable

_MERGEABLE_VISIT_SCHEMA = {**TABLE_SCHEMAS["fct_visits"], "credit_price": MONEY}
_CADENCE_SCHEMA = {
    name: data_type
    for name, data_type in TABLE_SCHEMAS["mart_client_retention"].items()
    if name != "days_since_last"
}


def get_visit_store(spark: SparkSession, base_dir: str) -> StoredTable:
    """Return the visits table under ``base_dir``, with a schema that supports merging late-arriving lines."""
    return StoredTable(
        spark,
        join_path(base_dir, "visits"),
        _MERGEABLE_VISIT_SCHEMA,
        VISIT_KEY,
        clustered_by="client_id",
    )


def upsert_visits(store: StoredTable, transactions: DataFrame, step: int) -> DataFrame:
    """Merge sale lines into the stored visits at ``step`` and return all visits of the affected clients.

    The ``is_added`` column flags newly inserted visits. Rerunning an applied step returns the same result.
    """
    incoming = checkpoint(
        aggregate_visits(service_lines(transactions)).select(*_MERGEABLE_VISIT_SCHEMA)
    )
    existing = store.read(before=step, matching=incoming.select("client_id").distinct())
    partial_visits = existing.withColumn("is_new", F.lit(False)).unionByName(
        incoming.withColumn("is_new", F.lit(True))
    )
    flags = F.bool_or("is_new").alias("is_changed"), F.bool_and("is_new").alias(
        "is_added"
    )
    visits = checkpoint(merge_partial_visits(partial_visits, *flags))
    store.apply(step, visits.filter("is_changed"))
    return visits


class IncrementalMarts:
    """Incrementally maintained visit and client cadence tables. Each load is one step, numbered by its date ordinal."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.visits = get_visit_store(spark, base_dir)
        schema = {**_CADENCE_SCHEMA, "visits_added": "bigint", "load_step": "bigint"}
        self.rhythms = StoredTable(
            spark, join_path(base_dir, "client_rhythms"), schema, ("client_id",)
        )

    def catch_up(self, transactions: DataFrame) -> None:
        """Apply every load in ``transactions`` that is newer than the stored tables, oldest first.

        New tables are first bootstrapped in a single batch from all loads except the latest.
        """
        load_dates = {
            row.load_date
            for row in transactions.select("load_date").distinct().collect()
        }
        if None in load_dates:
            raise ValueError(
                "sale lines without a load_date belong to no load; build their marts in full instead"
            )
        if load_dates and not self.rhythms.next_step():
            self._start(transactions, max(load_dates))
        next_step = self.rhythms.next_step()
        for load_date in sorted(
            day for day in load_dates if day.toordinal() >= next_step
        ):
            self.apply_load(
                transactions.filter(F.col("load_date") == F.lit(load_date)), load_date
            )

    def apply_load(self, transactions: DataFrame, load_date: date) -> None:
        """Apply the lines of one load, skipping it if already applied. Loads must be applied in date order."""
        step = load_date.toordinal()
        if self.rhythms.has_step(step):
            return
        affected_client_visits = upsert_visits(self.visits, transactions, step)
        cadences = client_rhythms(
            affected_client_visits, F.count_if("is_added").alias("visits_added")
        )
        self.rhythms.apply(step, cadences.withColumn("load_step", F.lit(step)))

    def retention(self, as_of: date) -> DataFrame:
        """Return the retention mart with each client's ``visits_added`` and ``change`` from the latest load."""
        is_affected = F.col("load_step").eqNullSafe(self.rhythms.next_step() - 1)
        is_new_client = F.col("visits_added") == F.col("n_visits")
        change_type = (
            F.when(~is_affected, "untouched")
            .when(is_new_client, "new")
            .otherwise("touched")
        )
        return with_days_since_last_visit(self.rhythms.read(), as_of).select(
            *TABLE_SCHEMAS["mart_client_retention"],
            F.when(is_affected, F.col("visits_added"))
            .otherwise(0)
            .alias("visits_added"),
            change_type.alias("change"),
        )

    def _start(self, transactions: DataFrame, first_load_date: date) -> None:
        """Bootstrap both tables from the loads before ``first_load_date``, reusing visits from an interrupted run."""
        history = transactions.filter(F.col("load_date") < F.lit(first_load_date))
        self.visits.start_from(
            aggregate_visits(service_lines(history)), first_load_date.toordinal() - 1
        )
        cadences = client_rhythms(self.visits.read()).withColumns(
            {"visits_added": F.lit(0), "load_step": F.lit(None)}
        )
        self.rhythms.start_from(cadences, self.visits.next_step() - 1)
