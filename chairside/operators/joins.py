"""Many-to-one joins for data with skewed join keys."""

import re
from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chairside.operators.reshape import union_by_name
from chairside.operators.sieve import Sieve
from chairside.session import SHUFFLE_WIDTH_SETTING, checkpoint

# Fraction of rows at which a key counts as hot. Milder skew is left to adaptive query execution.
HOT_KEY_SHARE = 0.005
MAX_SALTS = 2048

_SALT = "_salt"


class Lookup:
    """A lookup table, unique on ``key``, that supports skew-resistant joins.

    Its size is measured once up front, so it should be cheap to re-read, like a materialized table. It is broadcast
    if it fits within the session's ``spark.sql.autoBroadcastJoinThreshold``; otherwise each join salts its hot keys.
    """

    def __init__(self, table: DataFrame, key: str):
        self.table = table
        self.key = key
        self.is_small = _fits_broadcast(table)

    @classmethod
    def computed(cls, table: DataFrame, key: str) -> "Lookup":
        """Checkpoint a table that is expensive to compute and create a lookup from it."""
        return cls(checkpoint(table), key)

    def join(
        self,
        df: DataFrame,
        how: str = "left",
        spread_by: Sequence[str] = (),
        hot: Sequence[int] | None = None,
    ) -> DataFrame:
        """Join ``df`` to the lookup table. See :func:`salted_join` for the arguments."""
        if self.is_small:
            return df.join(F.broadcast(self.table), self.key, how)
        return salted_join(df, self.table, [self.key], how, spread_by, hot)

    def sparse_join(
        self, df: DataFrame, how: str = "left", spread_by: Sequence[str] = ()
    ) -> DataFrame:
        """Like :meth:`join`, but rows rejected by a Bloom filter skip the shuffle. Join key types must match."""
        if self.is_small:
            return self.join(df, how)
        candidates, unmatched = self._sieve.split(df)
        joined = self.join(candidates, how, spread_by)
        return (
            union_by_name([joined, unmatched])
            if how in ("left", "left_anti")
            else joined
        )

    @cached_property
    def _sieve(self) -> Sieve:
        return Sieve.computed(self.table.select(self.key))


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    spread_by: Sequence[str] = (),
    hot: Sequence[int] | None = None,
) -> DataFrame:
    """Run a shuffle join that salts hot keys and replicates only those keys' rows in ``lookup_df``.

    The salt is a hash of the input partition ID, so even exact duplicates stay as distributed as they were on read.
    Unlike a random salt, it does not depend on row order, so a retried task sends each row to the same partition.

    Args:
        how: ``left``, ``inner``, ``left_semi`` or ``left_anti``.
        spread_by: Columns of ``df`` to include in the salt, to also distribute rows from the same input partition.
        hot: The ``xxhash64`` of each hot key. If omitted, hot keys are detected with an extra scan of ``df``.
    """
    hot = find_hot_keys(df, keys) if hot is None else hot
    if not hot:
        return df.join(lookup_df, list(keys), how)
    is_hot = F.expr(
        f"xxhash64({', '.join(keys)}) IN ({', '.join(f'{key_hash}L' for key_hash in hot)})"
    )
    n_salts = _salt_count(df)
    salt = F.when(
        is_hot, F.pmod(F.hash(F.spark_partition_id(), *spread_by), n_salts)
    ).otherwise(0)
    all_salts = F.explode(
        F.sequence(F.lit(0), F.when(is_hot, n_salts - 1).otherwise(0))
    )
    return (
        df.withColumn(_SALT, salt)
        .join(lookup_df.withColumn(_SALT, all_salts), [*keys, _SALT], how)
        .drop(_SALT)
    )


def with_group_minimum(
    df: DataFrame, key: str, value_col: str, output_col: str
) -> DataFrame:
    """Add the minimum ``value_col`` per non-null ``key`` as ``output_col``, handling any number of hot keys.

    Rows are salted by value, and only the partial minima are shuffled by the unsalted key.
    """
    salted = df.withColumn(_SALT, F.pmod(F.hash(value_col), _salt_count(df)))
    partial_minima = salted.groupBy(key, _SALT).agg(F.min(value_col).alias(output_col))
    minima = partial_minima.withColumn(
        output_col, F.min(output_col).over(Window.partitionBy(key))
    )
    return salted.join(minima, [key, _SALT]).drop(_SALT)


def find_hot_keys(df: DataFrame, keys: Sequence[str]) -> list[int]:
    """Return up to ``1 / HOT_KEY_SHARE`` key hashes covering every hot key, including null keys.

    Uses a frequent-items sketch: one pass over the key columns with no row shuffle. False positives are possible.
    """
    return (
        df.select(F.xxhash64(*keys).alias("key_hash"))
        .freqItems(["key_hash"], HOT_KEY_SHARE)
        .first()[0]
    )


def _salt_count(df: DataFrame) -> int:
    return min(4 * int(df.sparkSession.conf.get(SHUFFLE_WIDTH_SETTING)), MAX_SALTS)


def _fits_broadcast(df: DataFrame) -> bool:
    """Return whether ``df`` fits the broadcast threshold, using its JSON size as a conservative estimate."""
    threshold = df.sparkSession.conf.get("spark.sql.autoBroadcastJoinThreshold")
    number, unit = re.fullmatch(
        r"(-?\d+)\s*([kmgtp]?)b?", threshold.strip().lower()
    ).groups()
    max_bytes = int(number) * 1024 ** ["", "k", "m", "g", "t", "p"].index(unit)
    # Each row needs eight bytes per column plus eight of overhead, so a count rejects large tables without serializing.
    if max_bytes <= 0 or df.count() * 8 * (len(df.columns) + 1) > max_bytes:
        return False
    return (
        df.selectExpr("sum(octet_length(to_json(struct(*))))").first()[0] or 0
    ) <= max_bytes
