"""Prefiltering for selective joins on a wide table, to avoid shuffling unmatched rows."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    shiftright,
    shiftrightunsigned,
    xxhash64,
)

from tillhouse.sources.files import materialize

_KEYS_PER_WORD = 4


class BloomFilter:
    """A Bloom filter over a materialized table's `key` column, broadcast to every executor.

    It is capped at `max_words` 64-bit words. More keys only raise the false positive rate.
    """

    def __init__(self, keys: DataFrame, key: str, max_words: int = 1 << 21) -> None:
        num_words = min(keys.count() // _KEYS_PER_WORD + 1, max_words)
        key_hash = xxhash64(key)
        bits = (_bit_mask(shiftright(key_hash, shift)) for shift in (0, 6, 12))
        self._mask = reduce(lambda mask, bit: mask.bitwiseOR(bit), bits)
        self._word = shiftrightunsigned(key_hash, 18) % num_words
        self._words = materialize(
            keys.groupBy(self._word.alias("_word")).agg(
                bit_or(self._mask).alias("_bits")
            )
        )

    def split(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split `df` into possible key matches and definite non-matches."""
        joined = df.join(broadcast(self._words), self._word == col("_word"), "left")
        may_match = col("_bits").bitwiseAND(self._mask).eqNullSafe(self._mask)
        return tuple(
            joined.filter(cond).drop("_word", "_bits")
            for cond in (may_match, ~may_match)
        )

    def candidates(self, df: DataFrame) -> DataFrame:
        """Return the rows that may match one of the keys."""
        return self.split(df)[0]


def _bit_mask(position: Column) -> Column:
    return call_function(
        "shiftleft", lit(1).cast("long"), position.bitwiseAND(63).cast("int")
    )
