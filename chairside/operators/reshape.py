"""Union DataFrames and expand counts into repeated rows."""

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ROWS_PER_CHUNK = 10_000


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def combine_single_rows(*dfs: DataFrame) -> DataFrame:
    """Combine the columns of single-row DataFrames into one row. Spark computes the inputs concurrently."""
    combined = union_by_name(dfs)
    return combined.agg(*[F.max(column).alias(column) for column in combined.columns])


def repeat_rows(
    df: DataFrame, count_col: str, rows_per_chunk: int = ROWS_PER_CHUNK
) -> DataFrame:
    """Repeat each row ``count_col`` times and drop that column. Counts must be positive.

    Large counts are first split into chunks and repartitioned, so no single task writes all the copies.
    Rows with small counts, nearly all in practice, are not shuffled.
    """
    n_copies = F.col(count_col)
    chunks = (
        df.filter(n_copies > rows_per_chunk)
        .withColumn(
            "_start",
            F.explode(F.sequence(F.lit(0), n_copies - 1, F.lit(rows_per_chunk))),
        )
        .repartition("_start", *df.columns)
        .withColumn(
            count_col, F.least(n_copies - F.col("_start"), F.lit(rows_per_chunk))
        )
        .drop("_start")
    )
    bounded = df.filter(n_copies <= rows_per_chunk).unionByName(chunks)
    return bounded.withColumn("_copy", F.explode(F.sequence(F.lit(1), n_copies))).drop(
        "_copy", count_col
    )
