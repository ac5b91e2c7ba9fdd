"""Detect benchmark items in documents, allowing for word substitutions, insertions and deletions.

An item that allows k word edits is split into k + 1 segments, so any match contains at least one intact segment.
Segments are looked up exactly, and only the span around each hit is verified, using the bit-parallel edit distance
of Myers, "A Fast Bit-Vector Algorithm for Approximate String Matching" (JACM 1999). Words are runs of letters and
digits; case, punctuation and whitespace are ignored. Documents are searched within their partitions, with no shuffle.
"""

import math
from collections import defaultdict
from collections.abc import Hashable, Iterator, Sequence
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chairside.llm.batches import (
    HASH_MULTIPLIER,
    tokenize_words,
    index_in,
    iter_text_slices,
)
from chairside.llm.expressions import to_valid_utf8
from chairside.operators.joins import Lookup
from chairside.operators.reshape import union_by_name
from chairside.session import checkpoint, register_pickle_by_value

register_pickle_by_value(__name__)

MAX_ERROR_PERCENT = 20
BLOCK_BYTES = 16 << 20

_MATCHES_TYPE = "array<struct<distance: int, item_id: bigint>>"
_MATCHES_ARROW_TYPE = pa.list_(
    pa.struct({"distance": pa.int32(), "item_id": pa.int64()})
)


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    error_percent: int = MAX_ERROR_PERCENT,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Report contamination for each row of ``documents``, including duplicates and null ids. Ignores other columns.

    Null texts, empty texts and items with no words never match. Duplicate items are counted once.

    Args:
        benchmark: Items with ``item_id`` and ``text``. There is no minimum item length, so exclude phrases that
            are too common to indicate contamination.
        error_percent: Maximum edit distance as a percentage of the item's word count, rounded down. Must be below 100.
        block_bytes: Approximate size of each benchmark block sent to the tasks. Each block scans the documents once.

    Returns:
        ``doc_id``; ``contaminated``; ``n_items``, the number of matched items; and the word-level edit ``distance``
        and ``item_id`` of the closest match, with ties broken by the smallest id.
    """
    matches_df = _with_matches(
        documents.select("doc_id", "text"), benchmark, error_percent, block_bytes
    )
    n_items = F.size("matches")
    closest = F.array_min("matches")
    return matches_df.select(
        "row.doc_id",
        (n_items > 0).alias("contaminated"),
        n_items.alias("n_items"),
        closest["distance"].alias("distance"),
        closest["item_id"].alias("item_id"),
    )


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    error_percent: int = MAX_ERROR_PERCENT,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Drop the rows that :func:`find_contamination` flags, preserving all columns."""
    return (
        _with_matches(documents, benchmark, error_percent, block_bytes)
        .filter(F.size("matches") == 0)
        .select("row.*")
    )


def substring_distance(pattern: Sequence[Hashable], text: Sequence[Hashable]) -> int:
    """Return the minimum Levenshtein distance between a non-empty ``pattern`` and any substring of ``text``."""
    symbol_masks: dict[Hashable, int] = defaultdict(int)
    for position, symbol in enumerate(pattern):
        symbol_masks[symbol] |= 1 << position
    all_rows = (1 << len(pattern)) - 1
    last_row = 1 << (len(pattern) - 1)
    # Bit vectors of the positive and negative vertical deltas in the current column of the distance matrix.
    vertical_pos, vertical_neg = all_rows, 0
    distance = min_distance = len(pattern)
    for symbol in text:
        match_or_neg = symbol_masks.get(symbol, 0) | vertical_neg
        diagonal_zero = (
            ((match_or_neg & vertical_pos) + vertical_pos) ^ vertical_pos
        ) | match_or_neg
        horizontal_pos = vertical_neg | ~(diagonal_zero | vertical_pos)
        horizontal_neg = vertical_pos & diagonal_zero
        distance += bool(horizontal_pos & last_row) - bool(horizontal_neg & last_row)
        min_distance = min(min_distance, distance)
        vertical_neg = (horizontal_pos << 1) & diagonal_zero & all_rows
        vertical_pos = (
            (horizontal_neg << 1) | ~((horizontal_pos << 1) | diagonal_zero)
        ) & all_rows
    return min_distance


def _with_matches(
    documents: DataFrame, benchmark: DataFrame, error_percent: int, block_bytes: int
) -> DataFrame:
    """Return each document as a ``row`` struct along with its ``matches``.

    The first benchmark block is searched lazily. The remaining blocks are searched eagerly and checkpoint only their
    matches, keyed by text digest, so the corpus is never rewritten.
    """
    if not 0 <= error_percent < 100:
        raise ValueError("error_percent must be at least 0 and below 100")
    items = benchmark.select(
        F.col("item_id").cast("bigint"), to_valid_utf8("text").alias("text")
    ).distinct()
    n_blocks = math.ceil(
        (items.agg(F.sum(F.octet_length("text") + 8)).first()[0] or 1) / block_bytes
    )
    df, text = documents.select(F.struct("*").alias("row")), to_valid_utf8("row.text")

    def match_block(block: int) -> Column:
        index = _BenchmarkIndex(
            items.filter(F.pmod(F.xxhash64("*"), n_blocks) == block).toArrow(),
            error_percent,
        )
        return _find_matches(index, text)

    matches = match_block(0)
    if n_blocks > 1:
        df = df.withColumn("digest", F.unhex(F.sha2(text, 256)))
        block_dfs = (
            df.select("digest", match_block(block).alias("found"))
            for block in range(1, n_blocks)
        )
        matches_df = union_by_name(
            [
                checkpoint(block_df.filter(F.size("found") > 0).distinct())
                for block_df in block_dfs
            ]
        )
        matches_by_digest = matches_df.groupBy("digest").agg(
            F.flatten(F.collect_list("found")).alias("found")
        )
        df = Lookup.computed(matches_by_digest, "digest").join(df)
        matches = F.concat(matches, F.coalesce("found", F.array()))
    return df.select("row", matches.alias("matches"))


class _BenchmarkIndex:
    """Index of one benchmark block: its items as word ids, plus each segment's hash, item index and offset."""

    def __init__(self, items: pa.Table, error_percent: int):
        words, item_indices = tokenize_words(items["text"].combine_chunks())
        encoded = words.dictionary_encode()
        self.item_ids = items["item_id"].to_pylist()
        self.vocabulary = encoded.dictionary
        self.words = encoded.indices.to_numpy()
        self.bounds = np.searchsorted(item_indices, np.arange(len(items) + 1))
        self.budgets = np.diff(self.bounds) * error_percent // 100

        segments = [
            (item, start, stop - start)
            for item, (n_words, max_edits) in enumerate(
                zip(np.diff(self.bounds), self.budgets, strict=True)
            )
            for start, stop in pairwise(
                np.arange(max_edits + 2) * n_words // (max_edits + 1)
            )
            if n_words
        ]
        self.owners, self.offsets, lengths = (
            np.array(segments, np.int64).reshape(-1, 3).T
        )
        self.piece_lengths = set(lengths.tolist())
        self.hashes = np.zeros(len(segments), np.uint64)
        for length, ngram_hashes in self._run_hashes(self.words):
            self.hashes[lengths == length] = ngram_hashes[
                (self.bounds[self.owners] + self.offsets)[lengths == length]
            ]

    def matches(self, texts: pa.Array) -> pa.Array:
        """Return the edit distance and id of every item matched in each text."""
        words, text_indices = tokenize_words(texts)
        word_ids = index_in(self.vocabulary, words)
        text_bounds = np.searchsorted(text_indices, np.arange(len(texts) + 1))
        distances_by_text = [{} for _ in range(len(texts))]
        for item, positions, offsets in self._hits(word_ids):
            pattern = self.words[self.bounds[item] : self.bounds[item + 1]]
            max_edits = self.budgets[item]
            rows = text_indices[positions]
            aligned_starts = positions - offsets
            starts = np.maximum(aligned_starts - max_edits, text_bounds[rows])
            stops = np.minimum(
                aligned_starts + len(pattern) + max_edits, text_bounds[rows + 1]
            )
            for start, stop in _filter_spans_by_word_overlap(
                _merge_overlapping_spans(starts, stops),
                word_ids,
                pattern,
                len(pattern) - max_edits,
            ):
                distance = substring_distance(
                    pattern.tolist(), word_ids[start:stop].tolist()
                )
                min_distances = distances_by_text[text_indices[start]]
                if distance <= min_distances.get(item, max_edits):
                    min_distances[item] = distance
        results = [
            [
                (distance, self.item_ids[item])
                for item, distance in min_distances.items()
            ]
            for min_distances in distances_by_text
        ]
        return pa.array(results, _MATCHES_ARROW_TYPE)

    def _hits(
        self, word_ids: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield each candidate item, the start positions of its segment hits, and those segments' offsets in the item.

        Positions are stored once per distinct segment and yielded one item at a time, so a segment shared by many
        items uses no extra memory.
        """
        positions_by_hash: dict[int, list[np.ndarray]] = defaultdict(list)
        for _, ngram_hashes in self._run_hashes(word_ids):
            positions = np.flatnonzero(index_in(self.hashes, ngram_hashes) >= 0)
            positions = positions[np.argsort(ngram_hashes[positions])]
            hashes, group_starts = np.unique(ngram_hashes[positions], return_index=True)
            for segment_hash, group in zip(
                hashes.tolist(), np.split(positions, group_starts)[1:], strict=True
            ):
                positions_by_hash[segment_hash].append(group)
        matched_segments = np.flatnonzero(
            np.isin(self.hashes, np.fromiter(positions_by_hash, np.uint64))
        )
        for item, segments in groupby(matched_segments, self.owners.__getitem__):
            hits = [
                (group, self.offsets[segment])
                for segment in segments
                for group in positions_by_hash[int(self.hashes[segment])]
            ]
            positions, offsets = zip(*hits, strict=True)
            yield item, np.concatenate(positions), np.repeat(
                offsets, [len(group) for group in positions]
            )

    def _run_hashes(self, word_ids: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each distinct segment length n with the hashes of the word n-grams at every position."""
        nonzero_ids = (word_ids + 2).astype(np.uint64)
        hashes = np.zeros(len(word_ids) + 1, np.uint64)
        for length in range(1, max(self.piece_lengths, default=0) + 1):
            hashes = (hashes[:-1] + nonzero_ids[length - 1 :]) * HASH_MULTIPLIER
            if length in self.piece_lengths:
                yield length, hashes


def _find_matches(index: _BenchmarkIndex, text: Column) -> Column:
    @F.arrow_udf(_MATCHES_TYPE)
    def benchmark_matches(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return map(index.matches, iter_text_slices(columns))

    return benchmark_matches(text)


def _merge_overlapping_spans(starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """Merge overlapping spans into (start, stop) rows so that no word is verified twice for the same item."""
    order = np.argsort(starts)
    starts = starts[order]
    max_stops = np.maximum.accumulate(stops[order])
    is_new_span = starts[1:] >= max_stops[:-1]
    return np.column_stack(
        [starts[np.append(True, is_new_span)], max_stops[np.append(is_new_span, True)]]
    )


def _filter_spans_by_word_overlap(
    spans: np.ndarray, word_ids: np.ndarray, pattern: np.ndarray, min_overlap: int
) -> np.ndarray:
    """Keep spans containing at least ``min_overlap`` of the pattern's words in any order; others cannot match."""
    spans = spans[spans[:, 1] - spans[:, 0] >= min_overlap]
    lengths = spans[:, 1] - spans[:, 0]
    span_indices = np.repeat(np.arange(len(spans)), lengths)
    span_words = word_ids[
        np.arange(len(span_indices)) + (spans[:, 1] - np.cumsum(lengths))[span_indices]
    ]
    pattern_words, pattern_counts = np.unique(pattern, return_counts=True)
    word_indices = np.searchsorted(pattern_words, span_words) % len(pattern_words)
    flat_indices = (span_indices * len(pattern_words) + word_indices)[
        pattern_words[word_indices] == span_words
    ]
    counts = np.bincount(
        flat_indices, minlength=len(spans) * len(pattern_words)
    ).reshape(-1, len(pattern_words))
    return spans[np.minimum(counts, pattern_counts).sum(axis=1) >= min_overlap]
