"""Bloom filter pre-filtering that avoids shuffling wide rows in a highly selective join."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Maximum rows in the filter table, which caps the broadcast size. False positives stay rare up to ten million keys.
_BLOOM_FILTER_WORDS = 1 << 20
_BITS_PER_KEY = 3


def split_by_bloom_filter(
    df: DataFrame, keys: DataFrame, key_col: str
) -> tuple[DataFrame, DataFrame]:
    """Split `df`, without shuffling it, into rows whose `key_col` may be in `keys` and rows where it is definitely not.

    The Bloom filter is stored as a table of 64-bit words. The false positive rate grows with the number of keys,
    so the first DataFrame still requires an exact join.
    """
    bloom = keys.groupBy(_word_index(keys[key_col]).alias("word")).agg(
        F.bit_or(_bit_mask(keys[key_col])).alias("bits")
    )
    joined_df = df.join(
        F.broadcast(bloom), _word_index(df[key_col]) == bloom["word"], "left"
    )
    might_match = (
        bloom["bits"]
        .bitwiseAND(_bit_mask(df[key_col]))
        .eqNullSafe(_bit_mask(df[key_col]))
    )
    return joined_df.where(might_match).select(df["*"]), joined_df.where(
        ~might_match
    ).select(df["*"])


def _word_index(key: Column) -> Column:
    return F.pmod(F.xxhash64(key), _BLOOM_FILTER_WORDS)


def _bit_mask(key: Column) -> Column:
    mask = F.lit(0)
    for seed in range(_BITS_PER_KEY):
        mask = F.call_function(
            "shiftleft", F.lit(1).cast("long"), F.hash(key, F.lit(seed))
        ).bitwiseOR(mask)
    return mask
