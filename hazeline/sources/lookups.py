"""Semi- and anti-joins against a key set that avoid shuffling most of a large table.

Small key sets are broadcast. For larger ones, a Bloom filter is broadcast as a table of 64-bit words, and only
candidate matches are shuffled for the exact join. The filter size is capped: as it saturates, more false
positives reach the exact join, but the result is unchanged.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FEW_KEYS = 50_000
KEYS_PER_WORD = 6
MAX_WORDS = 2_000_000

# The low 18 bits of the key hash select three bit positions within a word; the remaining bits select the word.
_KEY_BITS = " | ".join(
    f"shiftleft(1L, int(shiftright(_hash, {offset}) & 63))" for offset in (0, 6, 12)
)


def semi_join_keys(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Left semi-join `df` with `keys` on all columns of `keys`. `keys` is evaluated multiple times."""
    if (n_keys := keys.count()) <= FEW_KEYS:
        return df.join(F.broadcast(keys), keys.columns, "left_semi")
    candidates_df, _ = _split_by_bloom_filter(df, keys, n_keys)
    return candidates_df.join(keys, keys.columns, "left_semi")


def anti_join_keys(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the rows that `semi_join_keys` excludes. `df` may be evaluated twice."""
    if (n_keys := keys.count()) <= FEW_KEYS:
        return df.join(F.broadcast(keys), keys.columns, "left_anti")
    candidates_df, unmatched_df = _split_by_bloom_filter(df, keys, n_keys)
    return candidates_df.join(keys, keys.columns, "left_anti").unionByName(unmatched_df)


def _split_by_bloom_filter(
    df: DataFrame, keys: DataFrame, n_keys: int
) -> tuple[DataFrame, DataFrame]:
    """Split `df` into candidate matches for `keys` and definite non-matches."""
    word_index = F.pmod(
        F.shiftright("_hash", 18), min(n_keys // KEYS_PER_WORD + 1, MAX_WORDS)
    )
    # Cast to matching types, because the same value hashes differently as int and as bigint.
    key_hash = F.xxhash64(
        *(F.col(name).try_cast(df.schema[name].dataType) for name in keys.columns)
    )
    hashed_df, hashed_keys_df = (
        side.withColumn("_hash", key_hash).withColumn("_word", word_index)
        for side in (df, keys)
    )

    bloom_filter_df = hashed_keys_df.groupBy("_word").agg(
        F.expr(f"bit_or({_KEY_BITS}) AS _bits")
    )
    probed_df = hashed_df.join(F.broadcast(bloom_filter_df), "_word", "left")
    is_candidate = F.expr(f"(({_KEY_BITS}) & ~_bits) <=> 0")
    return probed_df.filter(is_candidate).select(*df.columns), probed_df.filter(
        ~is_candidate
    ).select(*df.columns)
