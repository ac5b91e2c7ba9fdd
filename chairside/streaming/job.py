"""Shared infrastructure for streaming jobs: file sources and exactly-once micro-batch processing."""

import math
import uuid
from abc import ABC, abstractmethod
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from chairside.sources.folders import join_path, read_marker, write_marker
from chairside.sources.schemas import TABLE_SCHEMAS, to_ddl
from chairside.sources.tables import read_table, table_path

REPLAY_BATCHES = 3
REPLAY_FOLDER = "replayed"
REPORT_SECONDS = 60


class StreamJob(ABC):
    """Base class for jobs that commit each micro-batch as a numbered step of the stored tables in ``folder``.

    On restart, Spark replays the unfinished batch with the same input and batch ID. Jobs read the table state
    from before that step, and tables skip steps already committed, which gives exactly-once semantics.
    The streaming checkpoint is also stored in ``folder``, because it is only valid together with those tables.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def settings(self) -> Mapping[str, str]:
        """Return the Spark config overrides that apply only to this stream."""
        return {}

    def prepare(self, source_df: DataFrame) -> DataFrame:
        """Apply the transformations that run on the streaming DataFrame, before ``foreachBatch``."""
        return source_df

    def report(self) -> None:
        """Write the job's operational reports. Called once a minute while the stream runs, and on completion."""

    @abstractmethod
    def process(self, batch_df: DataFrame, step: int) -> None:
        """Apply one micro-batch to the stored tables. Steps start at 1; step 0 is reserved for the initial state."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the job's current result."""

    def run(
        self, source_df: DataFrame, trigger_interval: str | None = None
    ) -> DataFrame:
        """Process available input and return the result, or keep polling at ``trigger_interval`` (e.g. "5 minutes")."""
        trigger = (
            {"availableNow": True}
            if trigger_interval is None
            else {"processingTime": trigger_interval}
        )
        writer = (
            self.prepare(source_df)
            .writeStream.outputMode("update")
            .option("checkpointLocation", join_path(self.folder, "_checkpoint"))
            .foreachBatch(
                lambda batch_df, batch_id: self.process(batch_df, batch_id + 1)
            )
            .trigger(**trigger)
        )
        with _override_conf(self.spark, self.settings()):
            query = writer.start()
        try:
            while not query.awaitTermination(REPORT_SECONDS):
                self.report()
        finally:
            query.stop()
        self.report()
        return self.read()


def read_table_stream(
    spark: SparkSession, input_dir: str, name: str, files_per_batch: int
) -> DataFrame:
    """Stream the Parquet files that arrive in ``input_dir``, using the declared schema of table ``name``."""
    # By default Spark ignores files over a week older than the newest, which would skip old files copied in later.
    options = {"maxFilesPerTrigger": files_per_batch, "maxFileAge": "36500d"}
    return (
        spark.readStream.schema(to_ddl(TABLE_SCHEMAS[name]))
        .options(**options)
        .parquet(input_dir)
    )


def replay_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    work_dir: str,
    n_batches: int = REPLAY_BATCHES,
) -> DataFrame:
    """Replay a table as a stream of micro-batches to backfill a streaming job.

    The table is streamed in place if it has enough files. Otherwise it is first split into more files in ``work_dir``.
    """
    df = read_table(spark, data_dir, name)
    input_dir = table_path(data_dir, name)
    if len(df.inputFiles()) < n_batches:
        input_dir = _split_into_files(
            df, n_batches, join_path(work_dir, REPLAY_FOLDER, name)
        )
        df = spark.read.schema(df.schema).parquet(input_dir)
    return read_table_stream(
        spark, input_dir, name, max(1, math.ceil(len(df.inputFiles()) / n_batches))
    )


def _split_into_files(df: DataFrame, n_files: int, folder: str) -> str:
    """Write a multi-file copy and return its path. Written only once, as a resumed stream must see the same files."""
    spark = df.sparkSession
    marker_path = join_path(folder, "finished")
    if not (copy_id := read_marker(spark, marker_path)):
        copy_id = uuid.uuid4().hex
        df.write.option("maxRecordsPerFile", math.ceil(df.count() / n_files)).parquet(
            join_path(folder, copy_id)
        )
        write_marker(spark, marker_path, copy_id)
    return join_path(folder, copy_id)


@contextmanager
def _override_conf(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override the session config. A streaming query retains the config it was started with."""
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
