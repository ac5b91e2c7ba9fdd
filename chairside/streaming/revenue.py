"""Incremental daily revenue from streamed sale lines, deduplicated across loads."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chairside.functions.measures import MONEY, zero_if_null
from chairside.functions.services import is_service
from chairside.operators.reshape import union_by_name
from chairside.operators.sieve import Sieve
from chairside.quality.loads import LINE_DEDUP_KEY, with_line_hash
from chairside.sources.folders import join_path
from chairside.sources.schemas import TABLE_SCHEMAS
from chairside.sources.stored import StoredTable, get_months_within
from chairside.streaming.job import StreamJob

_REVENUE_METRICS = {
    "n_lines": "bigint",
    "total_paid": MONEY,
    "tips": MONEY,
    "service_paid": MONEY,
}
_LEDGER_SCHEMA = {
    **TABLE_SCHEMAS["raw_transactions"],
    "line_hash": "bigint",
    "copies": "bigint",
}


class DailyRevenueStream(StreamJob):
    """Aggregate revenue by checkout day, counting only the copies of each line from its earliest load.

    Batches can arrive out of load order, so a line that was already counted may later prove to be a duplicate.
    A ledger stores every line with its load date, and each batch reads it only for the batch's checkout months.
    Lines whose hash occurs in a single load are counted directly; only the rest are compared on the full dedup key.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.ledger = StoredTable(
            spark, join_path(folder, "ledger"), _LEDGER_SCHEMA, dated_by="checkout_date"
        )
        self.days = StoredTable(
            spark,
            join_path(folder, "daily_revenue"),
            {"checkout_day": "date", **_REVENUE_METRICS},
        )

    def process(self, batch_df: DataFrame, step: int) -> None:
        self.ledger.apply(step, with_line_hash(batch_df).withColumn("copies", F.lit(1)))
        incoming_df = self.ledger.read_step(step)
        months = get_months_within(batch_df, F.col("checkout_date"))
        hash_matches_df = self.ledger.read(
            before=step,
            matching=incoming_df.select("line_hash").distinct(),
            months=months,
        )
        multi_load_filter = _build_multi_load_filter(
            union_by_name([hash_matches_df, incoming_df])
        )
        existing_df, _ = multi_load_filter.split(
            self.ledger.read(before=step, months=months)
        )
        multi_load_df, single_load_df = multi_load_filter.split(incoming_df)

        counted_df = single_load_df.withColumnRenamed("copies", "n_lines")
        deltas_df = _compute_revenue(
            union_by_name(
                [counted_df, _compute_ledger_deltas(existing_df, multi_load_df)]
            )
        )
        sum_exprs = [
            zero_if_null(F.sum(metric)).alias(metric) for metric in _REVENUE_METRICS
        ]
        self.days.replace(
            self.days.read(before=step)
            .unionByName(deltas_df)
            .groupBy("checkout_day")
            .agg(*sum_exprs),
            step,
        )

    def read(self) -> DataFrame:
        return self.days.read()


def _build_multi_load_filter(lines_df: DataFrame) -> Sieve:
    """Build a filter for lines whose hash occurs in multiple loads. Only hashes and load dates are shuffled."""
    hashes_df = lines_df.groupBy("line_hash").agg(
        (F.min("load_date") < F.max("load_date")).alias("is_resent")
    )
    return Sieve.computed(hashes_df.filter("is_resent").select("line_hash"))


def _compute_ledger_deltas(existing_df: DataFrame, incoming_df: DataFrame) -> DataFrame:
    """Return the rows this batch adds to or retracts from the totals, with the signed copy count as ``n_lines``."""
    load_date = F.col("load_date")
    is_new = F.col("is_new")
    line_window = Window.partitionBy(*LINE_DEDUP_KEY)
    combined_df = union_by_name(
        [
            existing_df.withColumn("is_new", F.lit(False)),
            incoming_df.withColumn("is_new", F.lit(True)),
        ]
    )
    copies_df = combined_df.groupBy(*LINE_DEDUP_KEY, load_date, is_new).agg(
        F.sum("copies").alias("copies")
    )
    is_counted = load_date == F.min(load_date).over(line_window)
    was_counted = ~is_new & (
        load_date == F.min(F.when(~is_new, load_date)).over(line_window)
    )
    delta = F.col("copies") * (is_counted.cast("int") - was_counted.cast("int"))
    return copies_df.withColumn("n_lines", delta).filter("n_lines != 0")


def _compute_revenue(lines_df: DataFrame) -> DataFrame:
    n_lines = F.col("n_lines")
    amount_paid = F.col("amount_paid")
    return lines_df.select(
        F.to_date("checkout_date").alias("checkout_day"),
        n_lines,
        (n_lines * amount_paid).alias("total_paid"),
        (n_lines * F.col("tip")).alias("tips"),
        F.when(is_service(F.col("transaction_type")), n_lines * amount_paid).alias(
            "service_paid"
        ),
    )
