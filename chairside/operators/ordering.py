"""Exact global ranks, running totals and medians without a single-partition sort.

Rows are range-partitioned by the sort order, each partition is counted or summed independently, and the totals
of preceding partitions are added as an offset. Spark samples the data to choose range boundaries, so the
partitions are checkpointed before use to keep ranks stable if an executor is lost.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chairside.functions.measures import zero_if_null
from chairside.functions.values import typed_literal
from chairside.session import checkpoint

_RANGE, _POSITION = "_range", "_position"


def with_rank(
    df: DataFrame,
    order_by: Sequence[Column | str],
    output_col: str,
    within: str | None = None,
) -> DataFrame:
    """Add a 1-based row number as ``output_col`` using one shuffle. The result is cheap to re-read.

    Args:
        order_by: Sort columns, which must not produce ties.
        within: A non-null, low-cardinality string column. Numbering restarts for each of its values.
    """
    group, sort_cols = (
        (F.col(within), [within, *order_by]) if within else (F.lit(""), order_by)
    )
    sorted_df = df.repartitionByRange(*sort_cols).sortWithinPartitions(*sort_cols)
    # These IDs have gaps between partitions but are consecutive within each sorted partition.
    position_cols = {
        _RANGE: F.spark_partition_id(),
        _POSITION: F.monotonically_increasing_id(),
    }
    partitioned = checkpoint(sorted_df.withColumns(position_cols))
    partition_stats = sorted(
        partitioned.groupBy(_RANGE, group).agg(F.min(_POSITION), F.count("*")).collect()
    )

    offsets: dict[str, list[int]] = {}
    running_counts: dict[str, int] = {}
    for partition_id, group_key, first_position, n_rows in partition_stats:
        group_offsets = offsets.setdefault(group_key, [])
        group_offsets += [0] * (partition_id - len(group_offsets)) + [
            running_counts.get(group_key, 0) + 1 - first_position
        ]
        running_counts[group_key] = running_counts.get(group_key, 0) + n_rows
    offset = typed_literal(offsets, "map<string,array<bigint>>")[group][F.col(_RANGE)]
    return partitioned.withColumn(output_col, F.col(_POSITION) + offset).drop(
        _RANGE, _POSITION
    )


def with_running_totals(
    df: DataFrame,
    order_by: Sequence[Column | str],
    amounts: Mapping[str, Column],
    group_by: Sequence[str] = (),
) -> DataFrame:
    """Add a running total ``<name>`` and a group total ``<name>_total`` for each non-null amount.

    Args:
        order_by: Sort columns, which must not produce ties within a group.
        group_by: Non-null, low-cardinality columns, such as a month. The offsets are broadcast and have at
            most one row per shuffle partition plus one per group.
    """
    partitioned = checkpoint(
        df.repartitionByRange(*group_by, *order_by).withColumn(
            _RANGE, F.spark_partition_id()
        )
    )
    partition_keys = [*group_by, _RANGE]

    group_window = Window.partitionBy(*group_by)
    preceding_window = group_window.orderBy(_RANGE).rowsBetween(
        Window.unboundedPreceding, -1
    )
    subtotals = partitioned.groupBy(*partition_keys).agg(
        *[F.sum(amount).alias(name) for name, amount in amounts.items()]
    )
    offsets = subtotals.select(
        *partition_keys,
        *[
            zero_if_null(F.sum(name).over(preceding_window)).alias(f"_{name}_offset")
            for name in amounts
        ],
        *[F.sum(name).over(group_window).alias(f"{name}_total") for name in amounts],
    )

    running_window = (
        Window.partitionBy(*partition_keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    totals = {
        name: F.col(f"_{name}_offset") + F.sum(amount).over(running_window)
        for name, amount in amounts.items()
    }
    temp_cols = [_RANGE, *[f"_{name}_offset" for name in amounts]]
    return (
        partitioned.join(F.broadcast(offsets), partition_keys)
        .withColumns(totals)
        .drop(*temp_cols)
    )


def describe_groups(
    df: DataFrame, group_by: Sequence[str], value_col: str
) -> DataFrame:
    """Return the ``count``, ``total`` and exact ``median`` of a non-null column for a small number of groups.

    Spark's built-in ``median`` collects a group's distinct values in one task. That works for day counts
    but not for high-cardinality monetary amounts, so this builds a histogram and ranks it across tasks.
    """
    histogram = df.groupBy(*group_by, value_col).agg(F.count("*").alias("copies"))
    ranked = with_running_totals(
        histogram, [value_col], {"rank": F.col("copies")}, group_by
    )
    midpoint = F.col("rank_total") / 2
    middle_value = F.when(
        (F.col("rank") >= midpoint) & (F.col("rank") - F.col("copies") <= midpoint),
        F.col(value_col),
    )
    return ranked.groupBy(*group_by).agg(
        F.sum("copies").alias("count"),
        F.sum(F.col(value_col) * F.col("copies")).alias("total"),
        ((F.min(middle_value) + F.max(middle_value)).cast("double") / 2).alias(
            "median"
        ),
    )
