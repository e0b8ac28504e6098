"""Sharding by jump consistent hashing (Lamping and Veach, 2014).

A key's shard depends only on the key and the number of shards, so no lookup table is needed. Going from n to n + 1
shards moves about 1 / (n + 1) of the keys, all of them into the new shard.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, xxhash64

from formbook.llm.frames import with_row_index

# The multiplier of the published algorithm's linear congruential generator.
_MULTIPLIER = np.uint64(2862933555777941757)


def jump_hash(keys: np.ndarray, num_shards: int) -> np.ndarray:
    """Return the shard of each 64-bit key: its last in-range jump target, after about ln(num_shards) jumps."""
    result = np.zeros(len(keys), np.int32)
    active = np.arange(len(keys))
    state = keys.astype(np.uint64)
    while len(active):
        state = state * _MULTIPLIER + np.uint64(1)
        target = ((result[active] + 1.0) * (2.0**31 / ((state >> 33) + 1.0))).astype(
            np.int64
        )
        in_range = target < num_shards
        active, state = active[in_range], state[in_range]
        result[active] = target[in_range]
    return result


def get_shard_id(key: Column, num_shards: int) -> Column:
    """Return the key's 0-based shard id.

    Keys are hashed as strings, so widening their type doesn't change the assignment. Null is a valid key.
    """
    if not 0 < num_shards < 2**31:
        raise ValueError("the number of shards must be a positive 32-bit integer")

    @arrow_udf("int")
    def jump_hash_udf(hashes: pa.Array) -> pa.Array:
        return pa.array(jump_hash(hashes.to_numpy(), num_shards))

    return jump_hash_udf(xxhash64(key.cast("string")))


def assign_shards(df: DataFrame, num_shards: int, key: str = "doc_id") -> DataFrame:
    """Add ``shard`` and ``slot``, the row's 0-based index within its shard in key order.

    Rows with equal keys, including null, share a shard and get consecutive slots in arbitrary order. Only the key
    column is used; existing ``shard`` and ``slot`` columns are replaced. Empty input gives empty output.
    """
    return with_row_index(
        df.withColumn("shard", get_shard_id(col(key), num_shards)),
        "slot",
        ["shard"],
        [key],
    )


def find_reassigned_rows(
    df: DataFrame, num_shards: int, new_num_shards: int, key: str = "doc_id"
) -> DataFrame:
    """Return the rows that move when shards are added, with their old ``shard`` and new ``grown_shard``."""
    shard_columns = {
        "shard": get_shard_id(col(key), num_shards),
        "grown_shard": get_shard_id(col(key), new_num_shards),
    }
    return df.withColumns(shard_columns).filter(col("shard") != col("grown_shard"))


def write_shards(
    df: DataFrame, path: str, num_shards: int, key: str = "doc_id"
) -> None:
    """Write a new Parquet table partitioned by shard, with files sorted by key. Large shards are split across tasks."""
    rebalanced = df.withColumn("shard", get_shard_id(col(key), num_shards)).hint(
        "rebalance", "shard"
    )
    rebalanced.sortWithinPartitions("shard", key).write.partitionBy("shard").parquet(
        path
    )
