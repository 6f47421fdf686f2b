"""A Bloom filter over 64-bit hashes, built with Spark and probed with NumPy or a join."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KEYS_PER_WORD = 4
# The filter's words are broadcast as a hash table, which takes about six times as much memory.
MAX_FILTER_BYTES = 16 << 20

_BIT_MASK_SQL = (
    "(shiftleft(1L, int(digest & 63)) | shiftleft(1L, int(digest >> 6 & 63)))"
)


@dataclass(frozen=True)
class BloomFilter:
    """A blocked Bloom filter with no false negatives and a 1-2% false positive rate, or higher if over capacity.

    The high bits of a hash select one of the `words`, and its lowest 12 bits select two bits within that word.
    """

    words: np.ndarray

    @classmethod
    def sized_for(cls, n_keys: int, max_bytes: int) -> "BloomFilter":
        return cls(np.zeros(_n_words(n_keys, max_bytes), np.uint64))

    def adding(self, keys: DataFrame) -> "BloomFilter":
        """Return a copy with each `digest` added. Executors merge the bits and return at most one row per word."""
        new_words = _build_filter_words(keys, len(self.words)).toArrow()
        words = self.words.copy()
        words[new_words["place"].to_numpy()] |= (
            new_words["bits"].to_numpy().view(np.uint64)
        )
        return BloomFilter(words)

    def holds(self, digests: np.ndarray) -> np.ndarray:
        words = self.words.take(
            ((digests >> 32) * len(self.words) >> 32).view(np.int64)
        )
        return (words >> (digests & 63) & words >> (digests >> 6 & 63) & 1).astype(bool)


def apply_bloom_filter(
    df: DataFrame, keys: DataFrame, max_bytes: int = MAX_FILTER_BYTES
) -> DataFrame:
    """Return the rows whose `digest` is in the materialised `keys`, plus some false positives, without shuffling `df`.

    Use as a prefilter before an exact join of wide rows. At the default size, the false positive rate is about 10% at
    25 million keys and nearly 100% at a billion.
    """
    n_words = _n_words(keys.count(), max_bytes)
    words = _build_filter_words(keys, n_words).toDF("sieve_place", "sieve_bits")
    might_contain = (_word_index(n_words) == F.col("sieve_place")) & F.expr(
        f"{_BIT_MASK_SQL} & ~sieve_bits = 0"
    )
    return df.join(F.broadcast(words), might_contain, "left_semi")


def _n_words(n_keys: int, max_bytes: int) -> int:
    return max(min(n_keys // KEYS_PER_WORD + 64, max_bytes // 8), 1)


def _word_index(n_words: int) -> Column:
    return F.expr(
        f"int(shiftrightunsigned(shiftrightunsigned(digest, 32) * {n_words}, 32))"
    )


def _build_filter_words(keys: DataFrame, n_words: int) -> DataFrame:
    return keys.groupBy(_word_index(n_words).alias("place")).agg(
        F.expr(f"bit_or({_BIT_MASK_SQL}) AS bits")
    )
