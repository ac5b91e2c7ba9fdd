"""Round-trip tests for token shards, using the tokenizer's own output as the reference."""

import io
import os
import zlib
from collections import Counter
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
import xxhash
import zstandard
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from chairside.llm import tokenizing
from chairside.llm.queries import ENCODING, token_output
from chairside.llm.seekable import CorruptFileError, SeekableReader, SeekableWriter
from chairside.llm.token_shards import (
    sort_by_doc_id,
    read_token_shards,
    write_token_shards,
)
from chairside.llm.tokenizing import Encoder, Encoding
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    frame,
    generate_text,
    read_sample_rows,
    with_conflicting_columns,
)
from tests.support import collect_sorted_tuples

FRAME_CONTENTS = [b"first" * 50, b"", bytes(range(200))]
EDGE_CASE_FRAGMENTS = [
    " ",
    "\n",
    "\x01",
    "'s",
    "'",
    "Σ",
    "\u0301",
    "\u00a0",
    "\x1f",
    "<|endoftext|>",
    "ab",
    "7",
    "!",
]


def reference_token_ids(encoding, texts):
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], encoding.vocabulary)
    )
    return [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, encoding.end_id]
        for text in texts
    ]


def signed_hash(text):
    return int.from_bytes(
        xxhash.xxh64_digest(text.encode(), seed=42), "big", signed=True
    )


def make_seekable_file():
    writer = SeekableWriter(buffer := io.BytesIO())
    for content in FRAME_CONTENTS:
        writer.add(content)
    writer.finish({"note": "kept"})
    return buffer.getvalue()


@pytest.fixture(scope="module")
def encoders():
    return [
        Encoder(encoding, encoding.definition())
        for encoding in (ENCODING, Encoding(ENCODING.vocabulary, ENCODING.end_id))
    ]


def test_frames_support_random_access_and_standard_zstd_decoding():
    reader = SeekableReader(io.BytesIO(make_seekable_file()))
    assert [reader.frame(n) for n in (2, 1, 0)] == FRAME_CONTENTS[
        ::-1
    ] and reader.catalog == {"note": "kept"}
    stream = zstandard.ZstdDecompressor().stream_reader(
        make_seekable_file(), read_across_frames=True
    )
    assert stream.read() == b"".join(FRAME_CONTENTS)


def test_corruption_is_detected_and_isolated_to_its_frame():
    # Deliberately corrupt the last frame.
    reader = SeekableReader(
        io.BytesIO(make_seekable_file().replace(bytes(range(100, 110)), bytes(10)))
    )
    assert reader.frame(0) == FRAME_CONTENTS[0]
    with pytest.raises(CorruptFileError):
        reader.frame(2)
    for truncated in (b"", make_seekable_file()[:-1], make_seekable_file()[1:]):
        with pytest.raises(CorruptFileError):
            SeekableReader(io.BytesIO(truncated))


@settings(deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS) | st.text(max_size=3)).map(
            "".join
        ),
        min_size=1,
    )
)
def test_per_word_encoding_matches_full_text_encoding(encoders, texts):
    word_encoder, full_text_encoder = encoders
    assert word_encoder.encode(pa.array(texts)) == full_text_encoder.encode(
        pa.array(texts)
    )


def test_word_cache_eviction_preserves_token_ids(encoders, monkeypatch):
    monkeypatch.setattr(tokenizing, "_REMEMBERED_WORDS", 50)
    texts = pa.array([generate_text(n) for n in range(6)])
    for start in range(5):
        assert encoders[0].encode(texts[start : start + 2]) == encoders[1].encode(
            texts[start : start + 2]
        )


def test_per_word_encoding_rejects_tokenizer_that_encodes_whitespace():
    encoding = Encoding("byte_bpe_50k.json", 50256, by_word=True)
    with pytest.raises(ValueError, match="white space"):
        Encoder(encoding, encoding.definition())


@pytest.mark.parametrize(
    "encoding", [ENCODING, Encoding("byte_bpe_50k.json", end_id=70_000)]
)
def test_edge_case_rows_round_trip_in_order(spark, tmp_path, encoding):
    ties = [(20, text) for text in sorted(["a tie", "a tie", "b tie"], key=signed_hash)]
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        *ties,
        (21, generate_text(1, 30_000)),
        (None, "last"),
    ]
    documents_df = with_conflicting_columns(
        frame(spark, rows[::-1]), "start ids shard file frame"
    )
    write_token_shards(sort_by_doc_id(documents_df), str(tmp_path), encoding)
    token_ids = reference_token_ids(encoding, [text for _, text in rows])
    offsets = accumulate(map(len, token_ids[:-1]), initial=0)
    expected = [
        (row[0], offset, len(ids), ids)
        for row, offset, ids in zip(rows, offsets, token_ids, strict=True)
    ]
    assert [
        tuple(row)
        for row in read_token_shards(spark, str(tmp_path)).orderBy("start").collect()
    ] == expected


@pytest.mark.parametrize("text", ["'the same'", "concat('text ', id)"])
def test_skewed_doc_id_is_spread_across_shards(spark, text):
    documents_df = spark.range(4_000, numPartitions=40).selectExpr(
        "if(id % 4 = 0, id, NULL) AS doc_id", f"{text} AS text"
    )
    shard_assignments = (
        sort_by_doc_id(documents_df, shard_documents=500)
        .select("doc_id", F.spark_partition_id())
        .collect()
    )
    assert [doc_id for doc_id, _ in shard_assignments] == [
        *range(0, 4_000, 4),
        *[None] * 3_000,
    ]
    assert max(Counter(shard for _, shard in shard_assignments).values()) < 800


def test_reads_only_requested_frames_of_indexed_files(spark, tmp_path):
    texts = [generate_text(n) for n in range(5)]
    write_token_shards(
        frame(spark, enumerate(texts)).coalesce(1), str(tmp_path), ENCODING
    )
    # Simulate a corrupt first frame and an orphan file from a failed task.
    (shard,) = tmp_path.glob("*.zst")
    shard.write_bytes(bytes(20) + shard.read_bytes()[20:])
    (tmp_path / "shard-000000-unfinished.zst").write_bytes(b"cut off")
    requested_ids_df = frame(spark, [(3,), (3,), (99,), (None,)], "doc_id bigint")
    token_ids = reference_token_ids(ENCODING, texts)
    result_df = read_token_shards(spark, str(tmp_path), requested_ids_df)
    assert collect_sorted_tuples(result_df, "doc_id", "start", "ids") == [
        (3, sum(map(len, token_ids[:3])), token_ids[3])
    ]


def test_handles_empty_input(spark, tmp_path):
    write_token_shards(sort_by_doc_id(frame(spark, [])), str(tmp_path), ENCODING)
    assert read_token_shards(spark, str(tmp_path)).collect() == []


def test_query_returns_offset_length_and_checksum_per_document(spark, small_data):
    rows = sorted(
        (row["doc_id"], row["text"])
        for row in read_sample_rows(small_data, "documents")
    )
    token_ids = reference_token_ids(ENCODING, [text for _, text in rows])
    offsets = accumulate(map(len, token_ids[:-1]), initial=0)
    assert collect_sorted_tuples(token_output(spark, small_data)) == [
        (row[0], offset, len(ids), zlib.crc32(np.array(ids, "<u4")))
        for row, offset, ids in zip(rows, offsets, token_ids, strict=True)
    ]
