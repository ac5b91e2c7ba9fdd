"""Store a tokenized corpus in compressed shards with random access to each document.

Each shard is a seekable Zstandard file with one checksummed frame per document, plus a catalog that records the token
id dtype and each frame's document id. A Parquet index next to the shards maps each document to its file and frame.

Executors write shards directly to the shared folder. Each task attempt uses a unique file name, and only the attempt
that Spark commits is recorded in the index, so failed or retried tasks cannot corrupt the output.
"""

import io
import uuid
from collections.abc import Iterator
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chairside.llm.batches import iter_slice_bounds, iter_row_slices
from chairside.llm.expressions import to_valid_utf8, text_hash
from chairside.llm.seekable import SeekableReader, SeekableWriter
from chairside.llm.tokenizing import Encoder, Encoding
from chairside.session import checkpoint, register_pickle_by_value
from chairside.sources.folders import qualify_path
from chairside.sources.tables import table_path
from chairside.sources.task_files import resolve_arrow_path

register_pickle_by_value(__name__)

_INDEX_SCHEMA = "doc_id bigint, shard int, file string, frame int, n_tokens bigint"
_TEXT_BYTES_PER_SLICE = 8 << 20
_ID_BYTES_PER_BATCH = 2 << 20
_READ_AHEAD_BYTES = 1 << 20


def sort_by_doc_id(documents: DataFrame, shard_documents: int = 40_000) -> DataFrame:
    """Sort documents by ``doc_id``, nulls last, into range partitions of up to roughly ``shard_documents`` rows.

    Ties are broken by text hash, so even a heavily skewed id is spread across shards. Duplicate rows are split by
    source partition id. The partition count is a multiple of the core count, so tasks run in full waves.
    """
    n_cores = documents.sparkSession.sparkContext.defaultParallelism
    n_shards = n_cores * (documents.count() // (n_cores * shard_documents) + 1)
    keyed = documents.select(
        "doc_id", "text", text_hash(), F.spark_partition_id().alias("origin")
    )
    sort_keys = [F.asc_nulls_last("doc_id"), "text_hash", "origin"]
    return (
        keyed.repartitionByRange(n_shards, *sort_keys)
        .sortWithinPartitions(*sort_keys)
        .select("doc_id", "text")
    )


def write_token_shards(documents: DataFrame, folder: str, encoding: Encoding) -> None:
    """Tokenize each ``text`` without truncation and write one shard per non-empty partition, preserving row order.

    A null or empty text encodes to just the end-of-document id. Duplicate rows and null ids are preserved, and columns
    other than ``doc_id`` and ``text`` are ignored. Empty input produces an empty index. The write fails if the folder
    already contains an index.
    """
    write_partition = partial(
        _write_shard,
        qualify_path(documents.sparkSession, folder),
        encoding,
        encoding.definition(),
    )
    texts = documents.select(
        F.col("doc_id").cast("bigint"), to_valid_utf8("text").alias("text")
    )
    texts.mapInArrow(write_partition, _INDEX_SCHEMA).write.parquet(
        table_path(folder, "index")
    )


def read_token_shards(
    spark: SparkSession,
    folder: str,
    doc_ids: DataFrame | None = None,
    packed: bool = False,
) -> DataFrame:
    """Read each document's ``doc_id``, ``start``, ``n_tokens`` and ``ids`` from its shard.

    ``start`` is the document's token offset within the whole corpus. A corrupt frame fails the read.

    Args:
        doc_ids: The ``doc_id`` values to read; no other frames are fetched or decompressed. Defaults to all documents.
        packed: Return ``ids`` as binary (little-endian uint32) instead of an array.
    """
    index = spark.read.schema(_INDEX_SCHEMA).parquet(table_path(folder, "index"))
    shard_sizes = index.groupBy("shard", "file").agg(
        F.sum("n_tokens").alias("n_tokens")
    )
    token_offset = F.sum("n_tokens").over(Window.orderBy("shard")) - F.col("n_tokens")
    files = checkpoint(shard_sizes.select("file", token_offset.alias("start")))
    n_files = files.count()
    if doc_ids is not None:
        selected = index.join(
            doc_ids.select("doc_id").distinct(), "doc_id", "left_semi"
        )
        files = files.join(
            selected.groupBy("file").agg(
                F.sort_array(F.collect_list("frame")).alias("frames")
            ),
            "file",
        )
    schema = f"doc_id bigint, start bigint, n_tokens bigint, ids {'binary' if packed else 'array<int>'}"
    read_partition = partial(_read_shards, qualify_path(spark, folder), packed)
    return files.repartition(max(n_files, 1)).mapInArrow(read_partition, schema)


def _write_shard(
    location: str,
    encoding: Encoding,
    definition: bytes,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    slices = iter_row_slices(batches, _TEXT_BYTES_PER_SLICE)
    if (first_slice := next(slices, None)) is None:
        return
    encoder = Encoder(encoding, definition)
    shard_id = TaskContext.get().partitionId()
    file_name = f"shard-{shard_id:06d}-{uuid.uuid4().hex[:12]}.zst"
    file_system, path = resolve_arrow_path(location)
    file_system.create_dir(path)
    with file_system.open_output_stream(
        f"{path}/{file_name}", compression=None, buffer_size=1 << 20
    ) as sink:
        writer, doc_ids = SeekableWriter(sink), []
        for batch in chain([first_slice], slices):
            payloads = encoder.encode(batch["text"])
            for payload in payloads:
                writer.add(payload)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "shard": np.full(len(batch), shard_id, np.int32),
                    "file": pa.repeat(file_name, len(batch)),
                    "frame": np.arange(
                        len(doc_ids), len(doc_ids) + len(batch), dtype=np.int32
                    ),
                    "n_tokens": [
                        len(payload) // encoder.id_type.itemsize for payload in payloads
                    ],
                }
            )
            doc_ids += batch["doc_id"].to_pylist()
        writer.finish({"id_type": encoder.id_type.str, "doc_ids": doc_ids})


def _read_shards(
    location: str, packed: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    file_system, path = resolve_arrow_path(location)
    for shard in chain.from_iterable(batch.to_pylist() for batch in batches):
        with file_system.open_input_file(f"{path}/{shard['file']}") as source:
            frames = shard.get("frames")
            reader = SeekableReader(
                io.BufferedReader(source, _READ_AHEAD_BYTES)
                if frames is None
                else source
            )
            yield from _decode_frames(
                reader,
                shard["start"],
                np.array(frames or range(len(reader.sizes))),
                packed,
            )


def _decode_frames(
    reader: SeekableReader, token_offset: int, frames: np.ndarray, packed: bool
) -> Iterator[pa.RecordBatch]:
    id_type = np.dtype(reader.catalog["id_type"])
    doc_ids = pa.array(reader.catalog["doc_ids"], pa.int64())
    lengths = reader.sizes // id_type.itemsize
    starts = token_offset + np.cumsum(lengths) - lengths
    for start, stop in iter_slice_bounds(reader.sizes[frames], _ID_BYTES_PER_BATCH):
        batch_frames = frames[start:stop]
        ids = np.frombuffer(
            b"".join(map(reader.frame, batch_frames.tolist())), id_type
        ).astype("<u4")
        offsets = np.cumsum([0, *lengths[batch_frames]], dtype=np.int32)
        if packed:
            column = pa.Array.from_buffers(
                pa.binary(),
                len(batch_frames),
                [None, *map(pa.py_buffer, (4 * offsets, ids))],
            )
        else:
            column = pa.ListArray.from_arrays(offsets, ids.astype(np.int32))
        columns = {
            "doc_id": doc_ids.take(batch_frames),
            "start": starts[batch_frames],
            "n_tokens": lengths[batch_frames],
            "ids": column,
        }
        yield pa.record_batch(columns)
