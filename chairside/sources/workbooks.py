"""Read a folder of exported workbooks into a *grid*: a DataFrame with one array of string cells per sheet row.

Files are read and decoded in parallel on the executors. Workbooks are not splittable, but a sheet
has at most 1,048,576 rows, so each file fits in a single task.
"""

from collections.abc import Callable, Iterator
from functools import partial
from itertools import chain, islice

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chairside.session import checkpoint, register_pickle_by_value
from chairside.sources import xlsx
from chairside.sources.folders import exists, qualify_path
from chairside.sources.task_files import resolve_arrow_path

register_pickle_by_value(__name__)

EXTENSION = ".xlsx"
LOCK_FILE_PREFIX = "~$"

# Sentinel row number for the placeholder row emitted for an unreadable or blank file.
NO_ROW = -1

# Maps a file name and its rows to (row number, cells to keep, is_data) tuples.
RowTransform = Callable[[str, Iterator[xlsx.SheetRow]], Iterator[tuple]]

_GRID_SCHEMA = "file_name string, row_no bigint, cells array<string>, readable boolean, is_data boolean"
_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)
_ROWS_PER_BATCH = 10_000
_FILES_PER_TASK = 64


def list_workbooks(
    spark: SparkSession, folder: str, prefixes: tuple[str, ...] = ("",)
) -> DataFrame:
    """List the ``file_name``, ``size`` and ``modified`` time of workbooks whose names start with one of ``prefixes``.

    File contents are not read. Unlike Spark's file source, this includes empty and hidden files.
    """
    if not exists(spark, folder):
        raise ValueError(f"Path does not exist: {folder}")
    list_files = partial(_list_workbook_batches, qualify_path(spark, folder), prefixes)
    return spark.range(0, 1, numPartitions=1).mapInArrow(
        list_files, "file_name string, size bigint, modified bigint"
    )


def read_workbooks(
    spark: SparkSession, folder: str, prefixes: tuple[str, ...] = ("",)
) -> DataFrame:
    """Read the full grid of the workbooks in ``folder`` whose names start with one of ``prefixes``."""
    return decode_workbooks(
        list_workbooks(spark, folder, prefixes), folder, _passthrough_rows
    ).drop("is_data")


def read_workbook_stream(
    spark: SparkSession, folder: str, prefixes: tuple[str, ...], files_per_batch: int
) -> DataFrame:
    """Stream the ``file_name`` of each matching workbook that arrives in ``folder``."""
    reader = spark.readStream.format("binaryFile").schema(_BINARY_FILE_SCHEMA)
    # By default Spark ignores files over a week older than the newest, which would skip old exports copied in later.
    options = {
        **_scan_options(prefixes),
        "maxFilesPerTrigger": files_per_batch,
        "maxFileAge": "36500d",
    }
    return (
        reader.options(**options)
        .load(folder)
        .select(F.substring_index("path", "/", -1).alias("file_name"))
    )


def decode_workbooks(
    files_df: DataFrame, folder: str, shape: RowTransform
) -> DataFrame:
    """Decode each ``file_name`` in ``folder`` into rows with ``row_no``, ``cells``, ``readable`` and ``is_data``.

    Only file names are shuffled; each task reads its own files. Every file produces at least one row: if it
    cannot be decoded or its first sheet is blank, it produces a placeholder with ``row_no`` -1 and null cells.
    """
    spark = files_df.sparkSession
    file_names_df = checkpoint(files_df.select("file_name"))
    n_tasks = max(
        spark.sparkContext.defaultParallelism, file_names_df.count() // _FILES_PER_TASK
    )
    return file_names_df.repartition(n_tasks).mapInArrow(
        partial(_decode_workbook_batches, qualify_path(spark, folder), shape),
        _GRID_SCHEMA,
    )


def unpack_files(files_df: DataFrame, folder: str) -> str:
    """Write each (``file_name``, ``content``) row to a file in ``folder`` from the executors."""
    location = qualify_path(files_df.sparkSession, folder)
    file_system, path = resolve_arrow_path(location)
    file_system.create_dir(path)
    written_df = files_df.select("file_name", "content").mapInArrow(
        partial(_write_files, location), "file_name string"
    )
    written_df.write.format("noop").mode("append").save()
    return folder


def _scan_options(prefixes: tuple[str, ...]) -> dict[str, str]:
    return {
        "pathGlobFilter": "{"
        + ",".join(f"{prefix}*{EXTENSION}" for prefix in prefixes)
        + "}",
        # On local mounts Hadoop looks for checksum files, which exports lack, and fails on file names with a colon.
        "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
        "fs.file.impl.disable.cache": "true",
    }


def _iter_files(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, bytes]]:
    for batch in batches:
        for name, content in zip(batch["file_name"], batch["content"], strict=True):
            yield name.as_py(), content.as_py()


def _list_workbook_batches(
    location: str, prefixes: tuple[str, ...], batches: Iterator
) -> Iterator[pa.RecordBatch]:
    def is_matching_workbook(name: str) -> bool:
        return (
            name.startswith(prefixes)
            and name.endswith(EXTENSION)
            and not name.startswith(LOCK_FILE_PREFIX)
        )

    file_system, path = resolve_arrow_path(location)
    for _ in batches:
        entries = file_system.get_file_info(fs.FileSelector(path))
        workbooks = (
            entry
            for entry in entries
            if entry.is_file and is_matching_workbook(entry.base_name)
        )
        while chunk := list(islice(workbooks, _ROWS_PER_BATCH)):
            rows = [
                {
                    "file_name": entry.base_name,
                    "size": entry.size,
                    "modified": entry.mtime_ns or 0,
                }
                for entry in chunk
            ]
            yield pa.RecordBatch.from_pylist(rows)


def _passthrough_rows(_: str, rows: Iterator[xlsx.SheetRow]) -> Iterator[tuple]:
    return ((row_no, cells, False) for row_no, cells in rows)


def _decode_workbook_batches(
    location: str, shape: RowTransform, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    file_system, path = resolve_arrow_path(location)
    for name in chain.from_iterable(
        batch["file_name"].to_pylist() for batch in batches
    ):
        with file_system.open_input_file(f"{path}/{name}") as source:
            content = source.read()
        # Decoding can fail partway through, so buffer the whole file before yielding any rows.
        try:
            rows = shape(name, xlsx.iter_first_sheet_rows(content))
            decoded_batches = []
            while chunk := list(islice(rows, _ROWS_PER_BATCH)):
                decoded_batches.append(_build_grid_batch(name, chunk, readable=True))
        except xlsx.DECODING_ERRORS:
            decoded_batches = [
                _build_grid_batch(name, [(NO_ROW, None, False)], readable=False)
            ]
        yield from decoded_batches or [
            _build_grid_batch(name, [(NO_ROW, None, False)], readable=True)
        ]


def _build_grid_batch(name: str, rows: list[tuple], readable: bool) -> pa.RecordBatch:
    row_numbers, cells, is_data = zip(*rows, strict=True)
    return pa.record_batch(
        {
            "file_name": pa.repeat(name, len(rows)),
            "row_no": pa.array(row_numbers, pa.int64()),
            "cells": pa.array(cells, pa.list_(pa.string())),
            "readable": pa.repeat(readable, len(rows)),
            "is_data": pa.array(is_data, pa.bool_()),
        }
    )


def _write_files(
    location: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    file_system, path = resolve_arrow_path(location)
    for name, content in _iter_files(batches):
        if "/" in name or name in ("", ".", ".."):
            raise ValueError(f"{name!r} is not the name of a file within a folder")
        with file_system.open_output_stream(
            f"{path}/{name}", compression=None
        ) as target:
            target.write(content)
        yield pa.record_batch({"file_name": [name]})
