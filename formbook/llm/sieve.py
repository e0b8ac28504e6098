"""A size-capped Bloom filter over 64-bit hashes, with no false negatives and few false positives.

It filters out rows that can't match before a join, without shuffling them. Once the filter reaches its maximum size,
adding more hashes only raises the false positive rate.
"""

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, expr

BITS_PER_HASH = 16

MAX_BLOOM_FILTER_WORDS = 1 << 23
"""Maximum filter size in 64-bit words (64 MB). With 100 million hashes, the false positive rate is about 1 in 6."""


def build_bloom_filter(df: DataFrame, hash_col: Column) -> Broadcast:
    """Build and broadcast a Bloom filter of ``hash_col``. ``df`` is scanned twice, so it should be cheap to read."""
    num_words = min(
        1 << (df.count() * BITS_PER_HASH // 64).bit_length(), MAX_BLOOM_FILTER_WORDS
    )
    by_word = df.select(hash_col.alias("hash")).groupBy(
        expr(f"shiftright(hash, 6) & {num_words - 1} AS word")
    )
    nonzero_words = by_word.agg(
        expr("bit_or(shiftleft(1L, int(hash & 63))) AS bits")
    ).toArrow()
    bloom_filter = np.zeros(num_words, np.int64)
    bloom_filter[nonzero_words["word"].to_numpy()] = nonzero_words["bits"].to_numpy()
    return df.sparkSession.sparkContext.broadcast(bloom_filter)


def probe_bloom_filter(bloom_filter: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Return whether each signed hash might be in the filter."""
    return (
        bloom_filter.take((hashes >> 6) & (len(bloom_filter) - 1)) >> (hashes & 63) & 1
        == 1
    )


def might_contain(bloom_filter: Broadcast, hash_col: Column) -> Column:
    """Apply ``probe_bloom_filter`` to a hash column, which must not contain nulls."""

    @arrow_udf("boolean")
    def probe_udf(hashes: pa.Array) -> pa.Array:
        return pa.array(probe_bloom_filter(bloom_filter.value, hashes.to_numpy()))

    return probe_udf(hash_col)
