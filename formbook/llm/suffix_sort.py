"""Distributed sort of byte strings that computes each string's longest common prefix (LCP) with its two neighbours.

The strings are range-partitioned into buckets using sampled splitters. Each task sorts its bucket with multikey
quicksort (Bentley and Sedgewick, 1997) and compares adjacent strings. The first and last string of each bucket are
then compared across bucket boundaries. The result is equivalent to a global suffix array with its LCP array.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    coalesce,
    col,
    least,
    lit,
    sequence,
    spark_partition_id,
    substring,
    xxhash64,
)
from pyspark.sql.types import StructType

from formbook.llm.arrays import lengths_to_offsets, to_bytes
from formbook.llm.frames import Batches, map_batches
from formbook.sources.scratch import materialize

_DIGIT_BYTES = 7
_LEADING_BYTE_MASKS = np.array(
    [((1 << 8 * count) - 1) << 8 * (8 - count) for count in range(_DIGIT_BYTES + 1)],
    np.uint64,
)
_BYTE_PLACE_VALUES = np.array([1 << 8 * position for position in range(8)], np.uint64)


class ByteStrings:
    """Byte strings read as 64-bit digits: up to seven data bytes, with the number of valid bytes in the eighth."""

    def __init__(self, strings: pa.Array) -> None:
        data, offsets = to_bytes(strings)
        self._starts = offsets[:-1]
        self._lengths = np.diff(offsets)
        self._eight_from = np.ndarray(
            len(data) + 1,
            ">u8",
            np.concatenate([data, np.zeros(8, np.uint8)]),
            strides=(1,),
        )

    def _digits(self, rows: np.ndarray, depth: np.ndarray | int) -> np.ndarray:
        num_bytes = np.minimum(self._lengths[rows] - depth, _DIGIT_BYTES)
        return self._eight_from[self._starts[rows] + depth] & _LEADING_BYTE_MASKS[
            num_bytes
        ] | num_bytes.view(np.uint64)

    def sorted_rows(self) -> np.ndarray:
        """Return the row indices that sort the strings, using multikey quicksort.

        Each segment is three-way partitioned on a random pivot's digit. Only the equal partition advances to the next
        digit, so common prefixes are never rescanned. Each step is vectorized over all unfinished segments.
        """
        order = np.arange(len(self._starts))
        rng = np.random.default_rng(0)
        positions = order.copy()
        sizes = np.array([len(order)])
        depths = np.array([0])
        while len(positions):
            rows = order[positions]
            segment_ids = np.repeat(np.arange(len(sizes)), sizes)
            digits = self._digits(rows, depths[segment_ids])
            pivots = digits[lengths_to_offsets(sizes)[:-1] + rng.integers(sizes)]
            subsegment_ids = (
                3 * segment_ids
                + (digits >= pivots[segment_ids])
                + (digits > pivots[segment_ids])
            )
            order[positions] = rows[np.argsort(subsegment_ids, kind="stable")]

            sizes = np.bincount(subsegment_ids, minlength=3 * len(sizes))
            depths = np.repeat(depths, 3)
            depths[1::3] += _DIGIT_BYTES
            unfinished = sizes > 1
            unfinished[1::3] &= pivots.astype(np.uint8) == _DIGIT_BYTES
            positions = positions[np.repeat(unfinished, sizes)]
            sizes = sizes[unfinished]
            depths = depths[unfinished]
        return order

    def common_prefixes(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the LCP length in bytes for each pair of row indices."""
        lcp = np.minimum(self._lengths[left], self._lengths[right])
        active_pairs = np.arange(len(left))
        depth = 0
        while len(active_pairs):
            diff_bits = self._digits(left[active_pairs], depth) ^ self._digits(
                right[active_pairs], depth
            )
            differs = diff_bits != 0
            equal_bytes = 8 - np.searchsorted(
                _BYTE_PLACE_VALUES, diff_bits[differs], "right"
            )
            lcp[active_pairs[differs]] = np.minimum(
                lcp[active_pairs[differs]], depth + equal_bytes
            )
            depth += _DIGIT_BYTES
            active_pairs = active_pairs[~differs & (lcp[active_pairs] > depth)]
        return lcp


def _sort_bucket(batches: Batches) -> Batches:
    """Replace ``suffix`` with the LCP lengths ``before`` and ``after``, computed within the bucket.

    The bucket's smallest and largest strings are retained in ``first`` and ``last``.
    """
    non_empty_batches = [batch for batch in batches if len(batch)]
    if non_empty_batches:
        bucket = pa.concat_batches(non_empty_batches)
        strings = ByteStrings(bucket["suffix"])
        order = strings.sorted_rows()
        before, after = np.zeros((2, len(order)), np.int32)
        before[order[1:]] = after[order[:-1]] = strings.common_prefixes(
            order[:-1], order[1:]
        )
        first, last = (
            pc.if_else(np.arange(len(order)) == row, bucket["suffix"], None)
            for row in order[[0, -1]]
        )
        passthrough_columns = {
            name: bucket[name] for name in bucket.schema.names if name != "suffix"
        }
        yield pa.record_batch(
            {
                **passthrough_columns,
                "before": before,
                "after": after,
                "first": first,
                "last": last,
            }
        )


def _common_prefix_length(left: Column, right: Column) -> Column:
    lengths = sequence(lit(0), least(F.length(left), F.length(right)))
    return array_max(
        F.filter(
            lengths,
            lambda length: substring(left, 1, length) == substring(right, 1, length),
        )
    )


def with_common_prefix_lengths(df: DataFrame, num_buckets: int) -> DataFrame:
    """Replace the binary column ``suffix`` with its LCP lengths to the suffixes sorted ``before`` and ``after`` it.

    The remaining columns must form a unique key. Their hash salts the range partitioning, so duplicate suffixes are
    spread over as many buckets as needed instead of causing skew. Every splitter is an actual row, so there are no
    empty buckets between non-empty ones.
    """
    key_columns = [name for name in df.columns if name != "suffix"]
    bucketed_df = df.repartitionByRange(
        num_buckets, "suffix", xxhash64(*key_columns)
    ).withColumn("bucket", spark_partition_id())
    lcp_schema = StructType.fromDDL("before int, after int, first binary, last binary")
    lcp_df = materialize(
        map_batches(
            bucketed_df,
            _sort_bucket,
            StructType([*bucketed_df.drop("suffix").schema, *lcp_schema]),
        ),
        "suffixes",
    )

    at_boundary = col("first").isNotNull() | col("last").isNotNull()
    boundary_df = lcp_df.filter(at_boundary)
    bucket = col("bucket")
    lower_df = boundary_df.select(
        (bucket + 1).alias("bucket"), col("last").alias("lower")
    ).dropna()
    upper_df = boundary_df.select(
        (bucket - 1).alias("bucket"), col("first").alias("upper")
    ).dropna()
    lcp_columns = {
        "before": coalesce(_common_prefix_length(col("first"), col("lower")), "before"),
        "after": coalesce(_common_prefix_length(col("last"), col("upper")), "after"),
    }
    boundary_lcp_df = (
        boundary_df.join(lower_df, "bucket", "left")
        .join(upper_df, "bucket", "left")
        .withColumns(lcp_columns)
    )
    return (
        lcp_df.filter(~at_boundary)
        .select(*key_columns, *lcp_columns)
        .union(boundary_lcp_df.select(*key_columns, *lcp_columns))
    )
