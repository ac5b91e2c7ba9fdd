"""Near-duplicate detection with SimHash: group documents whose fingerprints are within a small Hamming distance.

To compute a fingerprint, the text is ASCII-lowercased and split into shingles of ``shingle_words`` words, each hashed
with XXH64 (seed 42). A bit is set if it is set in over half of the hashes. A shorter text forms a single shingle.
Null texts and texts with no words get fingerprint zero and are matched like any other.

Fingerprints are deduplicated before the search, so a group of exact duplicates costs the same as one document.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chairside.llm.expressions import ascii_lower, text_hash, split_words
from chairside.llm.hamming import HOT_BUCKET_THRESHOLD, find_hamming_links
from chairside.operators.components import connected_components
from chairside.operators.joins import salted_join, with_group_minimum
from chairside.session import checkpoint

SHINGLE_WORDS = 3
MAX_DISTANCE = 2


def find_near_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    crowd: int = HOT_BUCKET_THRESHOLD,
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id`` (the minimum id in its connected component).

    Fingerprints are signed 64-bit integers, linked when their Hamming distance is at most ``max_distance``. Duplicate
    rows and null ids are preserved; a group with only null ids has a null ``component_id``. Other columns are ignored.
    ``crowd`` is the hot bucket threshold and does not affect the result; see
    :func:`~chairside.llm.hamming.find_hamming_links`.
    """
    fingerprints = _compute_fingerprints(documents, shingle_words)
    representatives = _find_group_representatives(
        fingerprints, max_distance, crowd
    ).select("fingerprint", F.col("leader.doc_id").alias("component_id"))
    labelled = salted_join(
        fingerprints, representatives, ["fingerprint"], spread_by=["doc_id"]
    )
    exploded = labelled.withColumn("copy", F.explode(F.sequence(F.lit(1), "copies")))
    return exploded.select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    crowd: int = HOT_BUCKET_THRESHOLD,
) -> DataFrame:
    """Keep exactly one row, with all its columns, per group from :func:`find_near_duplicate_groups`.

    The row with the smallest ``doc_id`` is kept, nulls last. Ties on both id and text are broken arbitrarily.
    """
    representatives = _find_group_representatives(
        _compute_fingerprints(documents, shingle_words), max_distance, crowd
    )
    keys_to_keep = representatives.filter("identity = leader").select("identity")
    rows = documents.select("doc_id", text_hash(), F.struct("*").alias("row"))
    rows = rows.select(_document_sort_key().alias("identity"), "row")
    row_number = F.row_number().over(
        Window.partitionBy("identity").orderBy("identity.doc_id")
    )
    return (
        rows.withColumn("copy", row_number)
        .filter("copy = 1")
        .join(keys_to_keep, "identity", "left_semi")
        .select("row.*")
    )


def _document_sort_key() -> Column:
    """Build a key that sorts rows by deduplication priority and distinguishes them despite null or duplicate ids."""
    return F.struct(F.col("doc_id").isNull().alias("unknown"), "doc_id", "text_hash")


def _compute_fingerprints(documents: DataFrame, shingle_words: int) -> DataFrame:
    """Compute and checkpoint the ``fingerprint`` and row count (``copies``) per ``doc_id`` and ``text_hash``.

    Bit counts are aggregated map-side. Each sum packs two counters, one in each 32-bit half of a long.
    """
    lowercased = documents.select(
        "doc_id", text_hash(), ascii_lower("text").alias("text")
    )
    tokenized = lowercased.select(
        "doc_id", "text_hash", split_words("text").alias("words")
    )
    last_start = F.greatest(F.size("words") - shingle_words, F.lit(0))
    shingle = F.concat_ws(
        " ",
        *[F.get("words", F.col("start") + offset) for offset in range(shingle_words)],
    )
    hashes = tokenized.withColumn(
        "start", F.explode(F.sequence(F.lit(0), last_start))
    ).select(
        "doc_id",
        "text_hash",
        "start",
        F.when(F.size("words") > 0, F.xxhash64(shingle)).otherwise(0).alias("hash"),
    )
    bit_sums = [
        F.expr(f"sum(shiftright(hash, {bit}) & {1 << 32 | 1})").alias(f"votes_{bit}")
        for bit in range(32)
    ]
    bit_counts = hashes.groupBy("doc_id", "text_hash").agg(
        F.count("*").alias("n"),
        F.count_if(F.col("start") == 0).alias("copies"),
        *bit_sums,
    )
    majority_bits = [
        f"if(2 * (shiftright(votes_{bit}, {shift}) & {0xFFFFFFFF}) > n, shiftleft(1L, {shift + bit}), 0L)"
        for shift in (0, 32)
        for bit in range(32)
    ]
    fingerprint = F.expr(" | ".join(majority_bits)).alias("fingerprint")
    return checkpoint(bit_counts.select("doc_id", "text_hash", "copies", fingerprint))


def _find_group_representatives(
    fingerprints: DataFrame, max_distance: int, crowd: int
) -> DataFrame:
    """Return the minimum sort key of each distinct ``fingerprint`` (``identity``) and of its group (``leader``)."""
    distinct = checkpoint(
        fingerprints.groupBy("fingerprint").agg(
            F.min(_document_sort_key()).alias("identity")
        )
    )
    components = connected_components(
        find_hamming_links(distinct, max_distance, crowd)
    ).toDF("fingerprint", "component")
    linked = with_group_minimum(
        distinct.join(components, "fingerprint"), "component", "identity", "leader"
    )
    joined = distinct.join(
        linked.select("fingerprint", "leader"), "fingerprint", "left"
    )
    return joined.withColumn("leader", F.coalesce("leader", "identity"))
