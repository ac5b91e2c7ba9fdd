"""Prefilter rows with a Bloom filter so that only the few candidate matches need a shuffle."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chairside.session import checkpoint

MAX_WORDS = 2**20

_HASH = "_sieve_hash"
_WORD = "_sieve_word"
_BITS = "_sieve_bits"


@dataclass(frozen=True)
class Sieve:
    """A Bloom filter stored as a broadcast table of at most ``MAX_WORDS`` 64-bit words, regardless of key count.

    It has no false negatives, but candidates need an exact check. More keys only raise the false positive rate.
    """

    keys: tuple[str, ...]
    words: DataFrame

    @classmethod
    def of(cls, keys_df: DataFrame) -> "Sieve":
        """Build a filter from ``keys_df`` (duplicates allowed). Probed rows must have the same key names and types."""
        words = (
            _with_hash_and_word_index(keys_df, tuple(keys_df.columns))
            .groupBy(_WORD)
            .agg(F.bit_or(_bit_mask()).alias(_BITS))
        )
        return cls(tuple(keys_df.columns), words)

    @classmethod
    def computed(cls, keys_df: DataFrame) -> "Sieve":
        """Build and checkpoint a filter that is expensive to compute or reused across actions."""
        return cls(tuple(keys_df.columns), checkpoint(cls.of(keys_df).words))

    def split(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split ``df`` into candidate matches and definite non-matches. Equal keys go to the same output."""
        joined = _with_hash_and_word_index(df, self.keys).join(
            F.broadcast(self.words), _WORD, "left"
        )
        might_match = F.col(_BITS).bitwiseAND(_bit_mask()).eqNullSafe(_bit_mask())
        return joined.filter(might_match).select(*df.columns), joined.filter(
            ~might_match
        ).select(*df.columns)


def _with_hash_and_word_index(df: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    return df.withColumn(_HASH, F.xxhash64(*keys)).withColumn(
        _WORD, F.pmod(_HASH, F.lit(MAX_WORDS))
    )


def _bit_mask() -> Column:
    """Return a 64-bit mask with up to four bits set, chosen by hash bits that the word index does not use."""
    return F.expr(
        " | ".join(
            f"shiftleft(1L, int(shiftright({_HASH}, {shift}) & 63))"
            for shift in (40, 46, 52, 58)
        )
    )
