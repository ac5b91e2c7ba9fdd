"""Link 64-bit fingerprints within a small Hamming distance using the generalised pigeonhole principle.

Based on Qin et al., "GPH: Similarity Search in Hamming Space" (ICDE 2018). The bits are split into m partitions,
whose thresholds (-1 is allowed) sum to d - m + 1. Any two fingerprints within distance d are then within the
threshold in at least one partition. For each fingerprint, thresholds are chosen to minimize the expected number of
candidates, the buckets within those thresholds are probed, and the candidates are verified.

Near-duplicates of the same text create hot buckets regardless of the thresholds. Hot buckets are never compared
pairwise: their members and probes use a meet-in-the-middle search instead, at a fixed cost per fingerprint.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chairside.functions.values import typed_literal
from chairside.llm.batches import index_in
from chairside.operators.joins import Lookup
from chairside.session import checkpoint, register_pickle_by_value

register_pickle_by_value(__name__)

FINGERPRINT_BITS = 64
HOT_BUCKET_THRESHOLD = 64

# Number of largest buckets whose sizes the cost estimator tracks. Affects performance only, never the result.
_MAX_TRACKED_BUCKETS = 1 << 16


def find_hamming_links(
    fingerprints: DataFrame,
    max_distance: int,
    hot_bucket_threshold: int = HOT_BUCKET_THRESHOLD,
) -> DataFrame:
    """Return edges (``one``, ``other``) within ``max_distance``, with the same connected components as all such pairs.

    Args:
        fingerprints: Distinct, non-null ``fingerprint`` values. Should be cheap to scan several times.
        max_distance: Maximum Hamming distance. The meet-in-the-middle search generates 65 rows per fingerprint up to
            distance 2, and 2,081 up to distance 4.
        hot_bucket_threshold: Maximum bucket size for pairwise verification.
    """
    df = fingerprints.select("fingerprint")
    count, correlations = _bit_correlations(df)
    partitions = group_correlated_bits(
        correlations, _choose_partition_count(count, max_distance)
    )
    bucket_keys = F.array(
        *[F.col("fingerprint").bitwiseAND(_bit_mask(bits)) for bits in partitions]
    )
    members = df.select("fingerprint", F.explode(bucket_keys).alias("bucket"))

    large_buckets = checkpoint(
        members.groupBy("bucket")
        .agg(F.count("*").alias("size"))
        .filter(F.col("size") > hot_bucket_threshold // 16)
    )
    tracked_buckets = (
        large_buckets.orderBy(F.desc("size"), "bucket")
        .limit(_MAX_TRACKED_BUCKETS)
        .toArrow()
    )
    estimator = _ProbeCostEstimator(
        count, tracked_buckets["bucket"].to_numpy(), tracked_buckets["size"].to_numpy()
    )
    probes = df.mapInArrow(
        partial(_generate_probes, partitions, max_distance, estimator),
        members.schema.toNullable(),
    )

    entries = members.withColumn("probes", F.lit(False)).union(
        probes.withColumn("probes", F.lit(True))
    )
    flagged_entries = checkpoint(
        Lookup(
            large_buckets.filter(F.col("size") > hot_bucket_threshold), "bucket"
        ).join(entries, spread_by=["fingerprint"])
    )
    hot_fingerprints = (
        flagged_entries.filter("size IS NOT NULL").select("fingerprint").distinct()
    )
    return _verify_candidate_pairs(
        flagged_entries.filter("size IS NULL"), max_distance
    ).union(_meet_in_the_middle_links(hot_fingerprints, max_distance))


def group_correlated_bits(
    correlations: np.ndarray, n_partitions: int
) -> list[list[int]]:
    """Build partitions of nearly equal width by greedily adding the most correlated unassigned bit to each.

    Grouping correlated bits confines their skew to a few partitions, which threshold allocation can then avoid.
    """
    abs_correlations = np.abs(correlations) * (1 - np.eye(len(correlations)))
    unassigned = list(range(len(abs_correlations)))
    partitions = []
    for remaining in range(n_partitions, 0, -1):
        width, bits = len(unassigned) // remaining, []
        while len(bits) < width:
            bits.append(
                unassigned.pop(
                    abs_correlations[np.ix_(unassigned, bits or unassigned)]
                    .sum(axis=1)
                    .argmax()
                )
            )
        partitions.append(sorted(bits))
    return partitions


def allocate_thresholds(costs: np.ndarray, max_distance: int) -> np.ndarray:
    """Return the minimum-cost thresholds, by partition and fingerprint, that find every pair within ``max_distance``.

    Args:
        costs: Probe costs indexed by partition, threshold plus one, and fingerprint.
    """
    n_partitions, n_choices, n = costs.shape
    total = max_distance + 1
    # min_costs[s] is the minimum cost of the partitions processed so far when sum(threshold + 1) equals s.
    min_costs = np.full((total + 1, n), np.inf)
    min_costs[0] = 0
    choices = []
    for cost in costs:
        candidate_costs = np.full((n_choices, total + 1, n), np.inf)
        for allocation in range(min(n_choices, total + 1)):
            candidate_costs[allocation, allocation:] = (
                min_costs[: total + 1 - allocation] + cost[allocation]
            )
        choices.append(candidate_costs.argmin(axis=0))
        min_costs = candidate_costs.min(axis=0)

    allocations = np.empty((n_partitions, n), np.int64)
    remaining = np.full(n, total)
    for partition in reversed(range(n_partitions)):
        allocations[partition] = choices[partition][remaining, np.arange(n)]
        remaining -= allocations[partition]
    return allocations - 1


def to_bit_matrix(values: np.ndarray) -> np.ndarray:
    """Unpack each value into a row of 64 bits, least significant bit first."""
    return np.unpackbits(
        values.astype("<i8").view(np.uint8), bitorder="little"
    ).reshape(-1, FINGERPRINT_BITS)


@dataclass(frozen=True, eq=False)
class _ProbeCostEstimator:
    """Estimates a probe's cost as one plus its bucket's size, using the average size for untracked buckets."""

    count: int
    buckets: np.ndarray
    sizes: np.ndarray

    def work(self, probed_buckets: np.ndarray, width: int) -> np.ndarray:
        sizes = np.append(self.sizes, self.count / 2**width)
        return 1 + sizes[index_in(self.buckets, probed_buckets.ravel())].reshape(
            probed_buckets.shape
        )


def _bit_correlations(fingerprints: DataFrame) -> tuple[int, np.ndarray]:
    """Return the fingerprint count and the bit correlation matrix over all fingerprints."""
    cells = (
        fingerprints.mapInArrow(_count_bit_cooccurrences, "cell bigint, ones bigint")
        .groupBy("cell")
        .agg(F.sum("ones"))
        .toArrow()
    )
    cooccurrences = np.zeros((FINGERPRINT_BITS + 1, FINGERPRINT_BITS + 1))
    cooccurrences.flat[cells[0].to_numpy()] = cells[1].to_numpy()
    count = int(cooccurrences[FINGERPRINT_BITS, FINGERPRINT_BITS])
    joint_probs = cooccurrences[:FINGERPRINT_BITS, :FINGERPRINT_BITS] / max(count, 1)
    covariances = joint_probs - np.outer(joint_probs.diagonal(), joint_probs.diagonal())
    stddevs = np.sqrt(covariances.diagonal().clip(1e-12))
    return count, covariances / np.outer(stddevs, stddevs)


def _count_bit_cooccurrences(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Count how often each pair of bits is set together. An extra, always-set bit provides the row count."""
    cooccurrences = np.zeros((FINGERPRINT_BITS + 1, FINGERPRINT_BITS + 1), np.int64)
    for batch in batches:
        bits = np.column_stack(
            [to_bit_matrix(batch["fingerprint"].to_numpy()), np.ones(len(batch))]
        )
        cooccurrences += (bits.T @ bits).astype(np.int64)
    yield pa.record_batch(
        {"cell": np.arange(cooccurrences.size), "ones": cooccurrences.ravel()}
    )


def _choose_partition_count(count: int, max_distance: int) -> int:
    """Choose the partition count with the lowest expected cost.

    Narrow partitions need fewer probes, while wide ones have fewer false positives per bucket.
    """

    def estimate_cost(m: int) -> float:
        allocations = [(max_distance + 1 + partition) // m for partition in range(m)]
        n_probes = sum(
            math.comb(FINGERPRINT_BITS // m, radius)
            for allocation in allocations
            for radius in range(allocation)
        )
        return n_probes * (1 + count / 2 ** (FINGERPRINT_BITS / m))

    return min(range(1, max_distance + 2), key=estimate_cost)


def _bit_mask(bits: Sequence[int]) -> int:
    """Return a signed 64-bit mask with only the given bits set."""
    return sum(-(1 << bit) if bit == FINGERPRINT_BITS - 1 else 1 << bit for bit in bits)


def _flip_masks(bits: Sequence[int], radius: int) -> list[int]:
    return [_bit_mask(flipped_bits) for flipped_bits in combinations(bits, radius)]


def _generate_probes(
    partitions: list[list[int]],
    max_distance: int,
    estimate: _ProbeCostEstimator,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Pair each fingerprint with every bucket within its thresholds, which are capped at one above an even split."""
    n_radii = min(max_distance + 1, math.ceil((max_distance + 1) / len(partitions)) + 1)
    flip_masks = [
        [np.array(_flip_masks(bits, radius), np.int64) for radius in range(n_radii)]
        for bits in partitions
    ]
    for batch in batches:
        fingerprints = batch["fingerprint"].to_numpy()
        bucket_keys = [(fingerprints & _bit_mask(bits))[:, None] for bits in partitions]
        costs = np.zeros((len(partitions), n_radii + 1, len(fingerprints)))
        for p, bits in enumerate(partitions):
            costs[p, 1:] = np.cumsum(
                [
                    estimate.work(bucket_keys[p] ^ masks, len(bits)).sum(axis=1)
                    for masks in flip_masks[p]
                ],
                axis=0,
            )
        for p, thresholds in enumerate(allocate_thresholds(costs, max_distance)):
            for radius, masks in enumerate(flip_masks[p]):
                should_probe = thresholds >= radius
                buckets = (bucket_keys[p][should_probe] ^ masks).ravel()
                yield pa.record_batch(
                    {
                        "fingerprint": fingerprints[should_probe].repeat(len(masks)),
                        "bucket": buckets,
                    }
                )


def _verify_candidate_pairs(entries: DataFrame, max_distance: int) -> DataFrame:
    """Join probes to bucket members and keep pairs of distinct fingerprints within ``max_distance``.

    Both directions are kept, since a pair may be found through a non-hot bucket in only one of them.
    """
    probes = entries.filter("probes").select(
        "bucket", F.col("fingerprint").alias("one")
    )
    members = entries.filter("NOT probes").select(
        "bucket", F.col("fingerprint").alias("other")
    )
    distance = F.bit_count(F.col("one").bitwiseXOR(F.col("other")))
    return (
        probes.join(members, "bucket")
        .filter(distance.between(1, max_distance))
        .select("one", "other")
    )


def _meet_in_the_middle_links(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Link each fingerprint to one representative per midpoint, a value within half of ``max_distance``, rounded up.

    The representative is within half the distance of the midpoint, rounded down, so it is within ``max_distance``
    of every other fingerprint that shares the midpoint.
    """
    flip_masks = [
        mask
        for radius in range(math.ceil(max_distance / 2) + 1)
        for mask in _flip_masks(range(FINGERPRINT_BITS), radius)
    ]
    exploded = fingerprints.select(
        "fingerprint",
        F.explode(typed_literal(flip_masks, "array<bigint>")).alias("step"),
    )
    midpoint_window = Window.partitionBy(F.col("fingerprint").bitwiseXOR(F.col("step")))
    representative = F.min(
        F.when(F.bit_count("step") <= max_distance // 2, F.col("fingerprint"))
    ).over(midpoint_window)
    return exploded.select(
        F.col("fingerprint").alias("one"), representative.alias("other")
    ).filter("one != other")
