"""A Bloom filter stored as a DataFrame of 64-bit words, so it can be built and probed with native Spark expressions."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seamline.functions.names import quoted

# Cap the filter size because it is broadcast.
MAX_WORDS = 1 << 20

# The false positive rate is about 1 in 200 at this load, and 1 in 6 at four times this load.
KEYS_PER_WORD = 4
MAX_KEYS = 4 * KEYS_PER_WORD * MAX_WORDS

BITS_PER_KEY = 4


def with_bloom_test(
    rows: DataFrame, keys_df: DataFrame, key: str, n_keys: int
) -> DataFrame:
    """Add ``may_be_listed``: true if ``key`` is among the ``n_keys`` keys in ``keys_df``, with few false positives."""
    n_words = min(math.ceil(max(n_keys, 1) / KEYS_PER_WORD), MAX_WORDS)
    return probe_bloom_filter(
        rows, build_bloom_filter(keys_df, key, n_words), key, n_words
    )


def build_bloom_filter(keys_df: DataFrame, key: str, n_words: int) -> DataFrame:
    """Build a Bloom filter of ``n_words`` words over the ``key`` column, returning only the non-zero words."""
    word_index, bitmask = _hash_to_word_and_mask(key, n_words)
    return keys_df.groupBy(word_index.alias("_word")).agg(
        F.bit_or(bitmask).alias("_set")
    )


def probe_bloom_filter(
    rows: DataFrame, bloom_filter: DataFrame, key: str, n_words: int
) -> DataFrame:
    """Add ``may_be_listed`` like ``with_bloom_test``, reusing a filter from ``build_bloom_filter``."""
    word_index, bitmask = _hash_to_word_and_mask(key, n_words)
    joined = rows.withColumns({"_word": word_index, "_bits": bitmask}).join(
        F.broadcast(bloom_filter), "_word", "left"
    )
    return joined.selectExpr(
        *map(quoted, rows.columns), "nvl(_set & _bits = _bits, false) AS may_be_listed"
    )


def _hash_to_word_and_mask(key: str, n_words: int) -> tuple[Column, Column]:
    word_index = F.expr(f"pmod(xxhash64({quoted(key)}), {n_words})")
    bitmask = F.expr(
        " | ".join(
            f"shiftleft(1L, hash({quoted(key)}) >> {6 * i} & 63)"
            for i in range(BITS_PER_KEY)
        )
    )
    return word_index, bitmask
