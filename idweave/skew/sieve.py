"""Bloom filter pre-filtering, to avoid shuffling non-matching rows when a join's table is too large to broadcast."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from idweave.sources.scratch import materialize

MAX_WORDS = 1 << 20
_KEYS_PER_WORD = 4
# Each key sets one bit in its word per offset, chosen by the 6 hash bits at that offset.
_BIT_OFFSETS = (46, 52, 58)


class BloomFilter:
    """A Bloom filter on one column of a materialized table, broadcast as at most ``MAX_WORDS`` 64-bit words.

    It has no false negatives. False positives increase as it fills up, so an exact join must follow.
    """

    def __init__(self, table: DataFrame, key: str):
        self._size = min(table.count() // _KEYS_PER_WORD + 1, MAX_WORDS)
        words = table.groupBy(self._word(key).alias("sieve_word")).agg(
            F.bit_or(_bit_mask(key)).alias("sieve_bits")
        )
        self._words = materialize(words, "sieve")

    def split(self, df: DataFrame, *keys: str) -> tuple[DataFrame, DataFrame]:
        """Split into rows where any of ``keys`` may match, and the rest. Keys must have the table's key type."""
        joined, may_match = df, F.lit(False)
        for key in keys:
            word = f"{key}_sieve_word"
            bits = f"{key}_sieve_bits"
            joined = joined.join(
                F.broadcast(self._words.toDF(word, bits)),
                self._word(key) == F.col(word),
                "left",
            )
            may_match |= (
                F.col(bits).bitwiseAND(_bit_mask(key)).eqNullSafe(_bit_mask(key))
            )
        helper_columns = joined.columns[len(df.columns) :]
        return joined.filter(may_match).drop(*helper_columns), joined.filter(
            ~may_match
        ).drop(*helper_columns)

    def passing(self, df: DataFrame, key: str) -> DataFrame:
        """Return the rows whose ``key`` may be in the table."""
        return self.split(df, key)[0]

    def _word(self, key: str) -> Column:
        return F.pmod(F.xxhash64(key), F.lit(self._size))


def _bit_mask(key: str) -> Column:
    positions = (
        F.shiftrightunsigned(F.xxhash64(key), offset).bitwiseAND(63).cast("int")
        for offset in _BIT_OFFSETS
    )
    bits = (
        F.call_function("shiftleft", F.lit(1).cast("bigint"), position)
        for position in positions
    )
    return reduce(lambda acc, bit: acc.bitwiseOR(bit), bits)
