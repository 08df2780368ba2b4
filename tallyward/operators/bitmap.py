"""Pre-filter rows before a shuffle using a broadcast bitmap of join keys."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

# Maximum broadcast size, in rows of two longs. This gives a bitmap of about a quarter of a billion bits.
MAX_WORDS = 1 << 22
_KEYS_PER_WORD = 4


class KeyBitmap:
    """A single-hash Bloom filter over `keys`, sized for about `count` rows. Null is treated as a valid key.

    The false positive rate is about 6%, and rises once the bitmap is capped at `MAX_WORDS`.
    """

    def __init__(self, keys: DataFrame, count: int):
        key_hash = xxhash64(*keys.columns)
        self._word = pmod(
            shiftright(key_hash, 6), lit(min(MAX_WORDS, count // _KEYS_PER_WORD + 1))
        )
        self._bit = call_function(
            "shiftleft", lit(1).cast("long"), key_hash.bitwiseAND(63).cast("int")
        )
        self._words = keys.groupBy(self._word).agg(bit_or(self._bit))

    def likely(self, df: DataFrame) -> DataFrame:
        """Return all rows with a matching key, plus some false positives. Key columns are resolved by name."""
        return self._join(df, "semi")

    def ruled_out(self, df: DataFrame) -> DataFrame:
        """Return the rows whose key is definitely absent (the complement of `likely`)."""
        return self._join(df, "anti")

    def _join(self, df: DataFrame, how: str) -> DataFrame:
        word_column, bits_column = (
            name.ljust(max(map(len, df.columns)) + 1, "_") for name in ("word", "bits")
        )
        is_bit_set = (self._word == col(word_column)) & (
            col(bits_column).bitwiseAND(self._bit) != 0
        )
        return df.join(
            broadcast(self._words.toDF(word_column, bits_column)), is_bit_set, how
        )
