"""Mix sources to target weights, producing shards that are each a representative sample of the mix.

Each source's documents are permuted and concatenated across epochs until the word count is closest to the source's
target. This stream is split into blocks, which determines the source's exact quota. A tree of hypergeometric
samples assigns each shard a range of every source's blocks, and each shard is then shuffled locally.
Planning uses only ids, hashes and sizes, and only built-in Spark functions.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction
from itertools import cycle
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chairside.functions.values import typed_literal
from chairside.llm.expressions import text_hash, split_words
from chairside.llm.hypergeometric import assign_blocks_to_shards
from chairside.operators.joins import salted_join
from chairside.operators.ordering import with_running_totals
from chairside.session import checkpoint

Source = str | None
Weights = Mapping[Source, float]

# Sources are named, individually weighted collections. Exceeding this limit raises an error instead of truncating.
MAX_SOURCES = 100_000

# Composite key that identifies a document even when ids are null or duplicated.
_DOCUMENT_KEY_COLUMNS = ("doc_id", "source", "text_hash")


@dataclass(frozen=True)
class MixConfig:
    """Configuration for a source mix. Sizes are in words.

    Attributes:
        weights: Weights by source, or a function that computes them from the corpus's sources, passed in code point
            order with null last. Sources without a weight are excluded.
        budget: Size of the mix as a multiple of the corpus size.
        max_epochs: Maximum number of passes over a source. Any shortfall is redistributed to the other sources.
        shard_words: Target shard size, unless it would produce fewer than ``min_shards`` shards.
    """

    weights: Weights | Callable[[Sequence[Source]], Weights]
    budget: float = 1.0
    max_epochs: int = 3
    block_documents: int = 8
    shard_words: int = 8_000_000
    min_shards: int = 8
    seed: int = 0


class MixPlan(NamedTuple):
    """Assignment of sampled documents to shards.

    Attributes:
        documents: Every row's ``doc_id``, ``source``, ``text_hash`` and ``size``, and the ``source_size`` and
            ``target`` of its source.
        draws: One row per sampled copy of a document: its ``doc_id``, ``source``, ``text_hash``, ``epoch``,
            ``shard``, and ``place``, the sort key within the shard.
    """

    documents: DataFrame
    draws: DataFrame
    n_shards: int


def cyclic_weights(*pattern: float) -> Callable[[Sequence[Source]], Weights]:
    """Return a function that assigns weights to sources in order, cycling through ``pattern``."""
    return lambda sources: dict(zip(sources, cycle(pattern)))


def allocate_capped_targets(
    sizes: Mapping[Source, int], weights: Weights, budget: Fraction, cap: int
) -> dict[Source, Fraction]:
    """Allocate ``budget`` by weight, up to ``cap`` times each source's size. Falls short if all sources are capped."""
    if any(weight < 0 for weight in weights.values()):
        raise ValueError("weights cannot be negative")
    active_weights = {
        source: Fraction(weights[source]) for source in sizes if weights.get(source)
    }
    targets = dict.fromkeys(sizes, Fraction(0))
    remaining_weight = sum(active_weights.values())
    # Process sources in the order they hit their cap, so any excess is redistributed to the remaining sources.
    for source in sorted(
        active_weights, key=lambda source: sizes[source] / active_weights[source]
    ):
        targets[source] = min(
            budget * active_weights[source] / remaining_weight,
            Fraction(cap * sizes[source]),
        )
        budget -= targets[source]
        remaining_weight -= active_weights[source]
    return targets


def plan_mix(documents: DataFrame, config: MixConfig) -> MixPlan:
    """Build a deterministic plan of how often each document is sampled and which shard each copy goes to.

    Each source's sampled word count is within half a document of its target. Null text has size 0, and null is a valid
    source. Distinct texts are sampled separately even if their ids are null or equal. Rows with the same ``doc_id``,
    ``source`` and ``text`` are sampled together, as one document of their combined size. Other columns are ignored.
    """
    size = F.size(split_words("text")).cast("bigint").alias("size")
    doc_sizes = checkpoint(documents.select("doc_id", "source", text_hash(), size))
    source_targets, total_words = _compute_source_targets(doc_sizes, config)
    enriched = doc_sizes.join(
        F.broadcast(source_targets), F.col("source").eqNullSafe(F.col("name"))
    )
    n_shards = max(config.min_shards, math.ceil(total_words / config.shard_words))

    deduped = enriched.groupBy(
        *_DOCUMENT_KEY_COLUMNS, "source_no", "epochs", "remainder"
    ).agg(F.sum("size").alias("size"))
    stream = _build_source_streams(deduped, config)
    quotas = stream.groupBy("source_no").agg((F.max("block") + 1).alias("blocks"))
    sort_key = F.xxhash64(F.lit(config.seed), "source_no", "lot", "epoch").alias(
        "place"
    )
    # Force a shuffle hash join: the tree expands from one row, so Spark would underestimate its size and broadcast it.
    sharded = stream.join(
        assign_blocks_to_shards(quotas, n_shards, config.seed).hint("shuffle_hash"),
        ["source_no", "block"],
    )
    return MixPlan(
        enriched.select(*_DOCUMENT_KEY_COLUMNS, "size", "source_size", "target"),
        sharded.select(*_DOCUMENT_KEY_COLUMNS, "epoch", "shard", sort_key),
        n_shards,
    )


def mix_report(plan: MixPlan) -> DataFrame:
    """Return the plan's documents, including duplicates, with the words sampled across all epochs as ``taken``."""
    epoch_counts = plan.draws.groupBy(_document_key()).agg(F.count("*").alias("epochs"))
    joined = salted_join(
        plan.documents.select("*", _document_key()), epoch_counts, ["key"]
    )
    return joined.withColumn("taken", F.col("size") * F.zeroifnull("epochs")).drop(
        "key", "text_hash", "epochs"
    )


def mix_sources(documents: DataFrame, config: MixConfig) -> DataFrame:
    """Return the rows sampled by :func:`plan_mix`, including repeats, in one randomly ordered partition per shard."""
    plan = plan_mix(documents, config)
    rows = documents.select(
        "doc_id", "source", text_hash(), F.struct("*").alias("row")
    ).select(_document_key(), "row")
    sampled = rows.join(
        plan.draws.select(_document_key(), "shard", "place").hint("shuffle_hash"), "key"
    )
    return (
        sampled.repartitionById(plan.n_shards, "shard")
        .sortWithinPartitions("place")
        .select("row.*")
    )


def _document_key() -> Column:
    """Build a null-safe join key. Unlike plain columns, null struct fields compare equal."""
    return F.struct(*_DOCUMENT_KEY_COLUMNS).alias("key")


def _compute_source_targets(
    sizes: DataFrame, config: MixConfig
) -> tuple[DataFrame, Fraction]:
    """Return per-source targets, also split into full ``epochs`` and a ``remainder`` in words, and their total."""
    totals = (
        sizes.groupBy("source").agg(F.sum("size")).orderBy(F.asc_nulls_last("source"))
    )
    word_counts = dict(totals.take(MAX_SOURCES + 1))
    if len(word_counts) > MAX_SOURCES:
        raise ValueError(
            f"a recipe weighs at most {MAX_SOURCES} sources; group them first"
        )
    weights = (
        config.weights(list(word_counts))
        if callable(config.weights)
        else config.weights
    )
    targets = allocate_capped_targets(
        word_counts,
        weights,
        Fraction(config.budget) * sum(word_counts.values()),
        config.max_epochs,
    )
    rows = [
        {
            "name": name,
            "source_no": source_no,
            "source_size": size,
            "target": float(targets[name]),
            "epochs": targets[name] // max(size, 1),
            "remainder": float(targets[name] % max(size, 1)),
        }
        for source_no, (name, size) in enumerate(word_counts.items())
    ]
    schema = "name string, source_no int, source_size bigint, target double, epochs int, remainder double"
    targets_df = sizes.sparkSession.range(0, 1, numPartitions=1).select(
        F.inline(typed_literal(rows, f"array<struct<{schema}>>"))
    )
    return targets_df, sum(targets.values())


def _build_source_streams(documents: DataFrame, config: MixConfig) -> DataFrame:
    """Return one row per document and sampled ``epoch``, with its ``block`` index in the source's stream.

    Running totals are computed over range partitions, so a large source is spread across many tasks.
    """
    permuted = documents.withColumn(
        "lot", F.xxhash64(F.lit(config.seed), "doc_id", "text_hash")
    )
    increments = {"words": F.col("size"), "rank": F.lit(1)}
    ranked = with_running_totals(
        permuted, ["lot", "doc_id", "text_hash"], increments, group_by=["source_no"]
    )
    in_partial_epoch = F.col("words") - F.col("size") / 2 < F.col("remainder")
    n_copies = F.col("epochs") + in_partial_epoch.cast("int")
    sampled = ranked.filter(n_copies > 0).withColumn(
        "epoch", F.explode(F.sequence(F.lit(0), n_copies - 1))
    )
    return sampled.withColumn(
        "block", F.expr(f"(epoch * rank_total + rank - 1) div {config.block_documents}")
    )
