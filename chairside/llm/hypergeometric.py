"""Hypergeometric sampling as column expressions, and a binary tree that uses it to split quotas across shards.

Sampling depends only on a seed, not on RNG state, so task retries produce the same results.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chairside.llm.expressions import bind

# Number of tree levels to expand between repartitions.
_LEVELS_PER_STAGE = 6


def sample_hypergeometric(
    population: Column, successes: Column, draws: Column, seed: Column
) -> Column:
    """Sample how many of the ``successes`` in ``population`` appear in ``draws`` draws without replacement.

    Computes each outcome's log probability from the previous one, then takes an exact sample with the Gumbel-max
    trick. Tail outcomes with a combined probability below 1e-12 are skipped.
    """
    mean = successes * (draws / F.greatest(population, F.lit(1)))
    max_deviation = 8 * F.sqrt(mean) + 30
    lower_bound = F.greatest(
        F.lit(0), draws + successes - population, F.floor(mean - max_deviation)
    )
    upper_bound = F.least(successes, draws, F.ceil(mean + max_deviation))

    def make_state(
        log_probability: Column, noisy_score: Column, outcome: Column
    ) -> Column:
        best = F.struct(noisy_score.alias("noisy"), outcome.alias("outcome"))
        return F.struct(log_probability.alias("log_probability"), best.alias("leader"))

    def update_state(acc: Column, k: Column) -> Column:
        uniform = (F.shiftrightunsigned(F.xxhash64(seed, k), 12) + 0.5) / float(1 << 52)
        log_pmf_ratio = F.log(
            (successes - k)
            / (k + 1)
            * (draws - k)
            / (population - successes - draws + k + 1)
        )
        state = make_state(
            acc["log_probability"] + log_pmf_ratio,
            acc["log_probability"] - F.log(-F.log(uniform)),
            k,
        )
        return state.withField("leader", F.greatest(state["leader"], acc["leader"]))

    initial_state = make_state(F.lit(0.0), F.lit(float("-inf")), lower_bound)
    return F.aggregate(
        F.sequence(lower_bound, upper_bound), initial_state, update_state
    )["leader"]["outcome"]


def sample_multivariate_hypergeometric(
    counts: Column, draws: Column, seed: Column
) -> Column:
    """Sample ``draws`` items without replacement from categories of size ``counts``; return the count per category."""

    def make_state(population: Column, draws_left: Column, samples: Column) -> Column:
        return F.struct(
            population.alias("population"),
            draws_left.alias("wanted"),
            samples.alias("taken"),
        )

    def sample_next(acc: Column, count: Column) -> Column:
        population = acc["population"]
        draws_left = acc["wanted"]
        samples = acc["taken"]
        sample = sample_hypergeometric(
            population, count, draws_left, F.xxhash64(seed, F.size(samples))
        )
        return bind(
            sample,
            lambda k: make_state(
                population - count, draws_left - k, F.concat(samples, F.array(k))
            ),
        )

    return F.aggregate(
        counts,
        make_state(_total(counts), draws, F.array().cast("array<bigint>")),
        sample_next,
    )["taken"]


def assign_blocks_to_shards(quotas: DataFrame, n_shards: int, seed: int) -> DataFrame:
    """Assign a ``shard`` to every zero-based ``block`` of each ``source_no``.

    Each tree node covers a range of shards and a range of each source's blocks. One multivariate sample allocates
    blocks to the left half of its shards, and the rest go to the right half. Shard sizes differ by at most one block
    and their composition matches a global shuffle of the blocks, with no coordination between nodes.

    Args:
        quotas: ``source_no`` and a bigint ``blocks`` count. The number of sources must be bounded to fit in one node.
    """
    quota = F.struct("source_no", F.lit(0).cast("bigint").alias("first"), "blocks")
    nodes = quotas.agg(
        F.lit(0).alias("shard"),
        F.lit(n_shards).alias("n_shards"),
        F.sort_array(F.collect_list(quota)).alias("quotas"),
    )
    children = F.inline(_split_node(seed))
    for level in range((n_shards - 1).bit_length()):
        if level and level % _LEVELS_PER_STAGE == 0:
            nodes = nodes.repartition(
                min(1 << level, quotas.sparkSession.sparkContext.defaultParallelism),
                "shard",
            )
        nodes = nodes.select(children).filter("n_shards > 0")
    leaves = nodes.select("shard", F.inline("quotas")).filter("blocks > 0")
    blocks = F.sequence("first", F.col("first") + F.col("blocks") - 1)
    return leaves.select("source_no", F.explode(blocks).alias("block"), "shard")


def _total(counts: Column) -> Column:
    return F.aggregate(counts, F.lit(0).cast("bigint"), lambda acc, count: acc + count)


def _split_node(seed: int) -> Column:
    """Split a node into two children. The left child of a single-shard node is empty."""
    shard = F.col("shard")
    n_shards = F.col("n_shards")
    counts = F.col("quotas.blocks")
    half = F.shiftright(n_shards, 1)

    def make_node(first_shard: Column, shard_count: Column, quotas: Column) -> Column:
        nonempty_quotas = F.filter(quotas, lambda quota: quota["blocks"] > 0)
        return F.struct(
            first_shard.alias("shard"),
            shard_count.alias("n_shards"),
            nonempty_quotas.alias("quotas"),
        )

    def deduct(quota: Column, n_blocks: Column) -> Column:
        return quota.withField("first", quota["first"] + n_blocks).withField(
            "blocks", quota["blocks"] - n_blocks
        )

    def split(sample: Column) -> Column:
        left = F.zip_with(
            "quotas",
            sample,
            lambda quota, n_blocks: quota.withField("blocks", n_blocks),
        )
        return F.array(
            make_node(shard, half, left),
            make_node(
                shard + half, n_shards - half, F.zip_with("quotas", sample, deduct)
            ),
        )

    draws = F.call_function("div", _total(counts) * half, n_shards)
    return bind(
        sample_multivariate_hypergeometric(
            counts, draws, F.xxhash64(F.lit(seed), shard, n_shards)
        ),
        split,
    )
