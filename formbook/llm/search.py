"""Exact top-k inner-product search over quantized vectors, with a bit-sliced index.

Both the index and the queries are hash-partitioned into blocks. Each query block is searched against one index block
at a time, so neither side is ever broadcast or collected in full.
"""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    floor,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
    transform,
    xxhash64,
)

from formbook.llm.arrays import expand_row_indices
from formbook.llm.bit_slices import BitSlices
from formbook.sources.scratch import checkpoint

_MAX_SEARCH_TASKS = 100_000


def quantize(
    rows: DataFrame,
    scale: int = 256,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """Return ``vec_id`` and ``vector``, with each component x quantized to floor(scale * x).

    Rows are dropped if their id or vector is null, or if any component is null, NaN or infinite.
    """
    vectors = rows.select(
        col(id_column).cast("long").alias("vec_id"),
        col(vector_column).cast("array<double>").alias("vector"),
    )
    valid_df = vectors.filter(
        col("vec_id").isNotNull() & forall("vector", lambda x: F.abs(x) < math.inf)
    )
    return valid_df.withColumn(
        "vector", transform("vector", lambda x: floor(x * scale))
    )


def _assign_blocks(
    vectors: DataFrame, block_column: str, block_rows: int
) -> tuple[DataFrame, int]:
    """Deduplicate the vectors and assign each a block id by hash. Return the result and the number of blocks."""
    num_blocks = max(math.ceil(vectors.count() / block_rows), 1)
    distinct = vectors.select("vec_id", "vector").distinct()
    return (
        distinct.withColumn(
            block_column, pmod(xxhash64("vec_id", "vector"), lit(num_blocks))
        ),
        num_blocks,
    )


def _explode_block_ids(num_blocks: int) -> Column:
    return explode(sequence(lit(0).cast("long"), lit(num_blocks - 1)))


def _to_padded_matrix(vectors: pa.ChunkedArray, width: int | None = None) -> np.ndarray:
    """Stack the vectors into a matrix, zero-padded or truncated to ``width`` (by default, the longest vector)."""
    row_indices, col_indices = expand_row_indices(
        pc.list_value_length(vectors).to_numpy()
    )
    max_length = col_indices.max(initial=0) + 1
    matrix = np.zeros((len(vectors), max(max_length, width or 0)), np.int64)
    matrix[row_indices, col_indices] = pc.list_flatten(vectors).to_numpy()
    if max(matrix.max(), -float(matrix.min())) >= 2**62:
        raise OverflowError(
            "a component does not fit 62 bits; quantize with a smaller scale"
        )
    return matrix[:, : width or max_length]


def _build_index_block(rows: pa.Table) -> pa.Table:
    index = BitSlices.build(
        rows["vec_id"].to_numpy(), _to_padded_matrix(rows["vector"])
    )
    arrays = {
        "ids": [index.ids],
        "lowest": [index.lowest],
        "slices": [index.slices.tobytes()],
    }
    return pa.table({"block": rows["block"][:1], **arrays})


def build_index(vectors: DataFrame, block_rows: int = 8192) -> DataFrame:
    """Index the output of ``quantize``, one row per block. The index can be stored as Parquet and searched later."""
    blocked_vectors, _ = _assign_blocks(vectors, "block", block_rows)
    schema = "block long, ids array<long>, lowest array<long>, slices binary"
    return checkpoint(
        blocked_vectors.groupBy("block").applyInArrow(_build_index_block, schema)
    )


def top_inner_products(
    index: DataFrame, queries: DataFrame, k: int, block_queries: int = 1024
) -> DataFrame:
    """Return ``query_id``, 1-based ``rank``, ``vec_id`` and ``score`` of the top ``k`` matches per quantized query.

    Vectors with the query's own id are excluded, and ties go to the smaller id. If there are fewer than ``k``
    candidates, all are returned; an empty index or query set gives an empty result. Duplicate rows count once, and
    queries with the same id share one ranking. Shorter vectors are zero-padded. A component that exceeds 62 bits is
    an error regardless of its scores, as is a score that exceeds 64 bits. Other query columns are ignored.
    """
    if k < 1:
        raise ValueError("k must be at least 1")

    def search_block(block: pa.Table, query_batch: pa.Table) -> pa.Table:
        results = np.zeros((3, 0), np.int64)
        if len(block) and len(query_batch):
            ids, lowest = (
                block[name][0].values.to_numpy() for name in ("ids", "lowest")
            )
            slices = np.frombuffer(block["slices"][0].as_py(), "<u8").reshape(
                -1, len(lowest), math.ceil(len(ids) / 64)
            )
            weights = _to_padded_matrix(query_batch["vector"], len(lowest))
            results = BitSlices(ids, lowest, slices).top(
                query_batch["vec_id"].to_numpy(), weights, k
            )
        return pa.table(list(results), ["query_id", "vec_id", "score"])

    num_index_blocks = (index.agg(F.max("block")).first()[0] or 0) + 1
    blocked_queries, num_query_blocks = _assign_blocks(
        queries, "query_block", block_queries
    )
    tile_keys = ["block", "query_block"]
    num_tasks = min(2 * num_index_blocks * num_query_blocks, _MAX_SEARCH_TASKS)
    index_tiles = (
        index.withColumn("query_block", _explode_block_ids(num_query_blocks))
        .repartition(num_tasks, *tile_keys)
        .groupBy(*tile_keys)
    )
    query_tiles = (
        blocked_queries.withColumn("block", _explode_block_ids(num_index_blocks))
        .repartition(num_tasks, *tile_keys)
        .groupBy(*tile_keys)
    )
    candidates = index_tiles.cogroup(query_tiles).applyInArrow(
        search_block, "query_id long, vec_id long, score long"
    )

    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return candidates.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        col("rank") <= k
    )
