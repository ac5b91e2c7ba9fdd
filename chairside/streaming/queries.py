"""Entry points that backfill each streaming job from the tables in a data folder and return its final result.

Without ``output_dir``, the job runs in a new shared work folder. With it, a subsequent call resumes the job.
"""

import math
from contextlib import nullcontext
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from chairside.ingest.layouts import TRANSACTIONS
from chairside.session import choose_partition_count
from chairside.settings import AS_OF
from chairside.sources.folders import join_path, scratch_folder, unique_work_path
from chairside.sources.tables import read_table
from chairside.sources.workbooks import unpack_files
from chairside.streaming.bookings import CalendarStream, RebookingStream
from chairside.streaming.job import REPLAY_BATCHES, REPLAY_FOLDER, replay_table
from chairside.streaming.revenue import DailyRevenueStream
from chairside.streaming.visits import OutreachStream, VisitStream
from chairside.streaming.workbooks import WorkbookStream


def stream_workbook_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest each transaction workbook once as it arrives, and return the sale lines with stable pseudonyms.

    The unpacked workbooks contain PII. They are retained only in an ``output_dir``, where a resumed job needs them.
    """
    job = WorkbookStream(spark, output_dir or unique_work_path(spark, "stream"))
    files_df = read_table(spark, data_dir, "workbook_files").filter(
        TRANSACTIONS.matches_file()
    )
    files_per_batch = max(1, math.ceil(files_df.count() / REPLAY_BATCHES))
    persistent_folder = nullcontext(
        join_path(job.folder, REPLAY_FOLDER, "workbook_files")
    )
    with (
        persistent_folder if output_dir else scratch_folder(spark, "exports")
    ) as input_dir:
        job.watch(unpack_files(files_df, input_dir), files_per_batch)
    return job.read()


def stream_visits(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the visit table from streamed sale lines, updating visits when late lines arrive."""
    state_partitions = choose_partition_count(
        read_table(spark, data_dir, "raw_transactions")
    )
    job = VisitStream(
        spark, output_dir or unique_work_path(spark, "stream"), state_partitions
    )
    return job.run(replay_table(spark, data_dir, "raw_transactions", job.folder))


def stream_overdue_regulars(
    spark: SparkSession,
    data_dir: str,
    as_of: date = AS_OF,
    output_dir: str | None = None,
) -> DataFrame:
    """Build the outreach list, inserting, updating and deleting clients as sale lines arrive."""
    job = OutreachStream(spark, output_dir or unique_work_path(spark, "stream"), as_of)
    return job.run(replay_table(spark, data_dir, "raw_transactions", job.folder))


def stream_daily_revenue(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Aggregate daily revenue from streamed sale lines, deduplicating lines repeated by overlapping exports."""
    job = DailyRevenueStream(spark, output_dir or unique_work_path(spark, "stream"))
    return job.run(replay_table(spark, data_dir, "raw_transactions", job.folder))


def stream_booking_calendar(
    spark: SparkSession,
    data_dir: str,
    as_of: date = AS_OF,
    output_dir: str | None = None,
) -> DataFrame:
    """Aggregate open bookings per stylist and upcoming day from streamed appointment updates."""
    job = CalendarStream(spark, output_dir or unique_work_path(spark, "stream"), as_of)
    job.start_from(read_table(spark, data_dir, "appointments"))
    return job.run(replay_table(spark, data_dir, "appointment_updates", job.folder))


def stream_cancellation_rebooking(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Match streamed cancellations and no-shows to the client's next streamed booking within two weeks."""
    job = RebookingStream(spark, output_dir or unique_work_path(spark, "stream"))
    streams = [
        replay_table(spark, data_dir, name, job.folder)
        for name in ("raw_cancellations", "appointments")
    ]
    return job.run(job.both_sides(*streams))
