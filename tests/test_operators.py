"""Generic operator tests: correctness against brute-force results and partition balance under key skew."""

import random
import statistics
from collections import Counter
from datetime import datetime, timedelta
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from chairside.operators.components import connected_components
from chairside.operators.joins import Lookup
from chairside.operators.ordering import describe_groups, with_rank, with_running_totals
from chairside.operators.reshape import repeat_rows, combine_single_rows
from chairside.operators.timeline import prefilter_events, with_next_event
from tests.support import settings, collect_sorted_tuples


def max_partition_share(df) -> float:
    partition_sizes = [
        size for _, size in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


@pytest.fixture
def skewed(spark):
    """Return a DataFrame where a third of the rows share one key and another third have a null key."""
    return spark.range(30_000).selectExpr(
        "id", "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id END AS key"
    )


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salted_lookup_matches_plain_join(spark, as_if_large, skewed, how):
    lookup_df = spark.range(0, 20_000, 2).selectExpr("id AS key", "-id AS value")
    joined_df = Lookup.computed(lookup_df, "key").join(skewed, how, spread_by=["id"])
    assert collect_sorted_tuples(joined_df) == collect_sorted_tuples(
        skewed.join(lookup_df, "key", how)
    )


def test_salted_lookup_distributes_hot_and_null_keys(spark, as_if_large, skewed):
    lookup_df = spark.range(30_000).selectExpr("id AS key", "-id AS value")
    assert max_partition_share(skewed.join(lookup_df, "key", "left")) > 1 / 3
    assert (
        max_partition_share(Lookup(lookup_df, "key").join(skewed, spread_by=["id"]))
        < 1 / 6
    )


def test_lookup_keeps_exact_duplicates_distributed_across_partitions(
    spark, as_if_large
):
    duplicates_df = spark.range(0, 6_400, numPartitions=64).selectExpr("id * 0 AS key")
    assert (
        max_partition_share(
            Lookup(spark.range(10).toDF("key"), "key").join(duplicates_df)
        )
        < 1 / 4
    )


def test_lookup_broadcasts_only_below_size_threshold(spark):
    def make_lookup_df(n_rows):
        return spark.range(n_rows).selectExpr("id AS key", "repeat('x', 100) AS value")

    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "10k"}):
        for factory in (Lookup, Lookup.computed):
            assert [
                factory(make_lookup_df(n_rows), "key").is_small
                for n_rows in (0, 50, 200)
            ] == [True, True, False]


def test_ranks_continue_across_range_partitions_and_restart_per_group(
    spark, as_if_large
):
    df = spark.range(5_000).selectExpr(
        "IF(id % 50 = 0, 'few', 'many') AS kind", "hash(id) % 7 AS score", "id"
    )
    ranked_df = with_rank(df, [F.desc("score"), "id"], "rank", within="kind")
    for kind in ("few", "many"):
        sorted_rows = sorted(
            (row for row in ranked_df.collect() if row.kind == kind),
            key=lambda row: (-row.score, row.id),
        )
        assert [row.rank for row in sorted_rows] == list(range(1, len(sorted_rows) + 1))
    assert max_partition_share(ranked_df) < 1 / 4


def test_running_totals_continue_across_range_partitions(spark, as_if_large):
    df = spark.range(3_000).selectExpr("id", "hash(id) % 100 AS amount")
    result = collect_sorted_tuples(
        with_running_totals(df, ["id"], {"sum": F.col("amount")}),
        "id",
        "amount",
        "sum",
        "sum_total",
    )
    expected = list(accumulate(row[1] for row in result))
    assert [row[2:] for row in result] == [(total, expected[-1]) for total in expected]


def test_medians_are_exact_for_odd_even_and_tied_groups(spark, as_if_large):
    rng = random.Random(1)
    groups = {
        size: [rng.choice([0, 0, rng.randrange(1000)]) for _ in range(size)]
        for size in (1, 2, 3, 4, 999)
    }
    groups[0] = list(range(500))
    df = spark.createDataFrame(
        [(key, value) for key, values in groups.items() for value in values],
        "key int, v int",
    )
    expected = [
        (key, len(values), sum(values), statistics.median(values))
        for key, values in sorted(groups.items())
    ]
    assert collect_sorted_tuples(describe_groups(df, ["key"], "v")) == expected


@pytest.mark.parametrize("strictly_after", [False, True])
def test_finds_next_event_within_and_across_days(spark, strictly_after):
    rng = random.Random(2)

    def make_keyed_timestamps(count):
        return {
            (
                rng.choice("aaabcdef"),
                datetime(2026, 1, 1) + timedelta(hours=8 * rng.randrange(60)),
            )
            for _ in range(count)
        }

    probes = make_keyed_timestamps(200)
    events = make_keyed_timestamps(120)
    result_df = with_next_event(
        spark.createDataFrame(list(probes), "key string, asked timestamp_ntz"),
        spark.createDataFrame(list(events), "key string, happened timestamp_ntz"),
        *("key", "asked", "happened"),
        strictly_after=strictly_after,
    )
    min_gap = timedelta(seconds=1 if strictly_after else 0)
    expected = [
        (
            key,
            probe_ts,
            min(
                (t for k, t in events if k == key and t >= probe_ts + min_gap),
                default=None,
            ),
        )
        for key, probe_ts in probes
    ]
    assert collect_sorted_tuples(result_df) == sorted(expected)


def test_prefilter_keeps_all_events_within_time_window(spark):
    events_df = spark.range(-200, 200).selectExpr(
        "'a' AS key", "date_add(DATE '2026-01-01', int(id)) AS day", "id"
    )
    filtered_df = prefilter_events(
        events_df.filter("id = 0"), events_df, "key", "day", "day", 40, keep=["id"]
    )
    retained_ids = {row.id for row in filtered_df.collect()}
    assert set(range(41)) <= retained_ids <= set(range(-16, 57))


def test_repeat_rows_distributes_large_counts_across_partitions(spark, as_if_large):
    repeated_df = repeat_rows(
        spark.createDataFrame(
            [("a", 1), ("b", 100), (None, 101), ("d", 9_950)], ["v", "n"]
        ),
        "n",
        100,
    )
    assert Counter(row.v for row in repeated_df.collect()) == {
        "a": 1,
        "b": 100,
        None: 101,
        "d": 9_950,
    }
    assert max_partition_share(repeated_df) < 1 / 3


def test_combine_single_rows_concatenates_columns(spark):
    assert collect_sorted_tuples(
        combine_single_rows(
            spark.sql("SELECT 1 AS a, int(NULL) AS b"), spark.sql("SELECT 'x' AS c")
        )
    ) == [(1, None, "x")]


def test_connected_components_on_long_chain_star_and_cycle(spark, as_if_large):
    chain = random.Random(3).sample(range(1_000, 1_200), 200)
    edges = [
        *zip(chain, chain[1:], strict=False),
        *((500, leaf) for leaf in range(300, 700)),
        (1, 2),
        (2, 3),
        (3, 1),
        (9, 9),
    ]
    components_df = connected_components(
        spark.createDataFrame(edges * 2, "a int, b int"), hub_degree=50
    )
    expected = (
        dict.fromkeys(chain, 1_000)
        | dict.fromkeys(range(300, 700), 300)
        | dict.fromkeys((1, 2, 3), 1)
    )
    assert collect_sorted_tuples(components_df) == sorted(expected.items())
