"""Tests for target allocation, hypergeometric sampling and source mixing."""

import math
from collections import Counter, defaultdict
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from chairside.llm.hypergeometric import assign_blocks_to_shards, sample_hypergeometric
from chairside.llm.mixing import (
    MixConfig,
    allocate_capped_targets,
    mix_report,
    mix_sources,
    plan_mix,
    cyclic_weights,
)
from chairside.llm.queries import source_mix
from tests.llm.corpus import (
    frame,
    uses_python_udf,
    read_sample_rows,
    with_conflicting_columns,
    words,
)
from tests.support import collect_sorted_tuples

DOCUMENTS_SCHEMA = "doc_id bigint, text string, source string"


def test_redistributes_excess_from_capped_sources_iteratively():
    sizes = {"a": 1000, "b": 100, "c": 10, None: 0, "unwanted": 90}
    weights = {"a": 1, "b": 2, "c": 3, None: 1}
    assert allocate_capped_targets(sizes, weights, Fraction(1200), 3) == {
        "a": 870,
        "b": 300,
        "c": 30,
        None: 0,
        "unwanted": 0,
    }
    assert allocate_capped_targets(
        {"a": 10, "b": 20}, {"a": 1, "b": 3}, Fraction(10), 3
    ) == {"a": 2.5, "b": 7.5}
    assert allocate_capped_targets({"a": 10}, {"a": 1}, Fraction(99), 3) == {"a": 30}


def test_samples_follow_hypergeometric_distribution(spark):
    def draw_samples(n_samples, *params):
        sample = sample_hypergeometric(
            *[F.lit(param).cast("bigint") for param in params], F.col("id")
        )
        return spark.range(n_samples).select(sample.alias("k"))

    counts = dict(draw_samples(20_000, 20, 12, 11).groupBy("k").count().collect())
    expected = {
        k: 20_000 * math.comb(12, k) * math.comb(8, 11 - k) / math.comb(20, 11)
        for k in range(3, 12)
    }
    assert set(counts) <= set(expected)
    assert (
        sum((counts.get(k, 0) - mean) ** 2 / mean for k, mean in expected.items()) < 26
    )
    mean, variance = (
        draw_samples(400, 100_000, 20_000, 50_000)
        .agg(F.avg("k"), F.variance("k"))
        .first()
    )
    assert mean == pytest.approx(10_000, abs=12) and variance == pytest.approx(
        4_000, rel=0.25
    )


@pytest.mark.parametrize("n_shards", [1, 7, 70])
def test_assigns_each_block_once_and_balances_shards(spark, n_shards):
    quotas = [(0, 700), (1, 290), (2, 3), (5, 1)]
    assignments = collect_sorted_tuples(
        assign_blocks_to_shards(
            frame(spark, quotas, "source_no int, blocks bigint"), n_shards, seed=1
        )
    )
    assert [row[:2] for row in assignments] == [
        (source, block) for source, n in quotas for block in range(n)
    ]
    shard_sizes = Counter(shard for *_, shard in assignments)
    assert (
        set(shard_sizes) == set(range(n_shards))
        and max(shard_sizes.values()) - min(shard_sizes.values()) <= 1
    )
    assert (
        len({shard for source, _, shard in assignments if source == 1}) > 0.9 * n_shards
    )


def test_mix_matches_plan_regardless_of_partitioning(spark, as_if_large):
    rows = [(n, "word " * (5 + n % 7), "hot" if n % 10 else None) for n in range(400)]
    documents_df = with_conflicting_columns(
        frame(spark, rows, DOCUMENTS_SCHEMA), "key row shard place size name text_hash"
    )
    config = MixConfig({"hot": 3, None: 1}, block_documents=2, min_shards=4)
    mixed_df = mix_sources(documents_df, config)
    assert mixed_df.columns == documents_df.columns
    mixed_rows = mixed_df.select(F.spark_partition_id(), "doc_id").collect()
    assert (
        mixed_rows
        == mix_sources(documents_df.repartition(3), config)
        .select(F.spark_partition_id(), "doc_id")
        .collect()
    )

    planned_copies = {
        row.doc_id: row.taken // row.size
        for row in mix_report(plan_mix(documents_df, config)).collect()
    }
    assert Counter(doc_id for _, doc_id in mixed_rows) == Counter(planned_copies)
    assert {planned_copies[n] for n in range(0, 400, 10)} == {2, 3}
    for shard in range(4):
        doc_ids = [
            doc_id for partition_id, doc_id in mixed_rows if partition_id == shard
        ]
        assert (
            doc_ids != sorted(doc_ids)
            and 0.1 < sum(doc_id % 10 == 0 for doc_id in doc_ids) / len(doc_ids) < 0.45
        )


def test_handles_nulls_duplicates_and_empty_sources(spark):
    rows = [
        (1, "a b", "B"),
        (1, "a b", "B"),
        (None, "c " * 100_000, "a"),
        (2, None, "é"),
        (3, "x", None),
    ]
    report_df = mix_report(
        plan_mix(
            frame(spark, rows, DOCUMENTS_SCHEMA), MixConfig(cyclic_weights(1, 2, 3))
        )
    )
    assert collect_sorted_tuples(report_df, "doc_id", "size", "target", "taken") == [
        (None, 100_000, 99_990.0, 100_000),
        (1, 2, 12.0, 6),
        (1, 2, 12.0, 6),
        (2, 0, 0.0, 0),
        (3, 1, 3.0, 3),
    ]
    assert (
        mix_sources(
            frame(spark, [], DOCUMENTS_SCHEMA), MixConfig(cyclic_weights(1))
        ).count()
        == 0
    )


def test_samples_texts_with_same_id_separately(spark):
    rows = [
        (doc_id, f"text {n}", source)
        for doc_id, source in [(None, "a"), (7, "b")]
        for n in range(100)
    ]
    mixed_df = mix_sources(
        frame(spark, rows, DOCUMENTS_SCHEMA),
        MixConfig({"a": 1, "b": 3}, block_documents=1, min_shards=4),
    )
    mixed_rows = mixed_df.select(
        "source", F.spark_partition_id().alias("shard")
    ).collect()
    assert Counter(row.source for row in mixed_rows) == {"a": 50, "b": 150}
    assert Counter(row.shard for row in mixed_rows) == dict.fromkeys(range(4), 50)


def test_query_meets_all_targets_without_python_udfs(spark, medium_data):
    result_df = source_mix(spark, medium_data)
    word_counts = {
        row["doc_id"]: len(words(row["text"]))
        for row in read_sample_rows(medium_data, "documents")
    }
    rows_by_source = defaultdict(list)
    for row in result_df.collect():
        assert row.size == word_counts.pop(row.doc_id) and row.taken in [
            copies * row.size for copies in range(4)
        ]
        rows_by_source[row.source].append(row)
    assert not word_counts and not uses_python_udf(result_df)
    total_words = sum(rows[0].source_size for rows in rows_by_source.values())
    weights = [n % 3 + 1 for n in range(len(rows_by_source))]
    for weight, (_, rows) in zip(weights, sorted(rows_by_source.items()), strict=True):
        assert rows[0].target == pytest.approx(total_words * weight / sum(weights))
        assert (
            abs(sum(row.taken for row in rows) - rows[0].target)
            <= max(row.size for row in rows) / 2
        )
