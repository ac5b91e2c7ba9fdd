"""Streaming jobs that incrementally update the visit table and the outreach list from sale lines."""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from chairside.marts.retention import (
    client_retention,
    is_overdue,
    outreach_columns,
    overdue_regulars,
)
from chairside.marts.visits import aggregate_visits, service_lines, select_visit_facts
from chairside.plans.incremental import upsert_visits, get_visit_store
from chairside.session import SHUFFLE_WIDTH_SETTING
from chairside.settings import DEFAULT_RULE, OutreachRule
from chairside.sources.folders import join_path
from chairside.sources.schemas import TABLE_SCHEMAS
from chairside.sources.stored import TOMBSTONE_COLUMN, StoredTable
from chairside.streaming.job import StreamJob

_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)
_ROCKSDB_STATE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": _ROCKSDB_PROVIDER,
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


class VisitStream(StreamJob):
    """Maintain the visit table. The batch rollup runs as a stateful aggregation, so only new lines are processed.

    The state holds one small row per visit and never expires, because late lines count regardless of age. It would
    outgrow the heap, so it is stored in RocksDB. ``state_partitions`` cannot change after the first run and
    defaults to the session's shuffle partition count.
    """

    def __init__(
        self, spark: SparkSession, folder: str, state_partitions: int | None = None
    ):
        super().__init__(spark, folder)
        self.visits = get_visit_store(spark, folder)
        self.state_partitions = state_partitions or int(
            spark.conf.get(SHUFFLE_WIDTH_SETTING)
        )

    def settings(self) -> Mapping[str, str]:
        return {
            **_ROCKSDB_STATE_CONFIG,
            SHUFFLE_WIDTH_SETTING: str(self.state_partitions),
        }

    def prepare(self, source_df: DataFrame) -> DataFrame:
        return aggregate_visits(service_lines(source_df))

    def process(self, batch_df: DataFrame, step: int) -> None:
        if self.visits.has_step(step):
            # Spark commits the state of a replayed batch only if its rows are consumed.
            batch_df.write.format("noop").mode("append").save()
        else:
            self.visits.apply(step, batch_df)

    def read(self) -> DataFrame:
        return select_visit_facts(self.visits.read())


class OutreachStream(StreamJob):
    """Maintain the list of overdue regulars as of a fixed date. Each batch re-evaluates the clients it contains.

    Each as-of date has its own table. When the job resumes with a new date, its table is backfilled from stored visits.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        as_of: date,
        rule: OutreachRule = DEFAULT_RULE,
    ):
        super().__init__(spark, folder)
        self.as_of, self.rule = as_of, rule
        self.visits = get_visit_store(spark, folder)
        path = join_path(folder, f"outreach_{as_of}")
        self.outreach = StoredTable(
            spark, path, TABLE_SCHEMAS["mart_outreach"], ("client_id",)
        )

    def run(self, source_df: DataFrame, every: str | None = None) -> DataFrame:
        last_step = self.visits.next_step() - 1
        if self.outreach.next_step() <= last_step:
            retention_df = client_retention(self.visits.read(), self.as_of)
            self.outreach.replace(overdue_regulars(retention_df, self.rule), last_step)
        return super().run(source_df, every)

    def process(self, batch_df: DataFrame, step: int) -> None:
        retention_df = client_retention(
            upsert_visits(self.visits, batch_df, step), self.as_of
        )
        updates_df = retention_df.select(
            *outreach_columns(), (~is_overdue(self.rule)).alias(TOMBSTONE_COLUMN)
        )
        existing_df = self.outreach.read(before=step).selectExpr(
            "client_id", "true AS was_listed"
        )
        self.outreach.apply(
            step,
            updates_df.join(existing_df, "client_id", "left").filter(
                f"was_listed OR NOT {TOMBSTONE_COLUMN}"
            ),
        )

    def read(self) -> DataFrame:
        return self.outreach.read()
