"""DataFrame helpers shared by the corpus operators."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from itertools import chain
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    broadcast,
    coalesce,
    col,
    count,
    lit,
    monotonically_increasing_id,
    sha2,
    spark_partition_id,
    struct,
    substring,
    transform,
    unhex,
)
from pyspark.sql.types import StructType

from formbook.llm.arrays import to_binary
from formbook.llm.words import LARGE_SLICE_BYTES, iter_text_slices
from formbook.sources.scratch import checkpoint, materialize

BROADCAST_ROWS = 500_000
"""Maximum number of rows to broadcast. With a few numeric columns per row, this is tens of megabytes."""

_ARRAY_CHUNKS = 1024
_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

Batches = Iterator[pa.RecordBatch]
TextKernel = Callable[[pa.Array], pa.Array]


def make_temp_column_names(*prefixes: str) -> list[str]:
    """Generate temporary column names that won't collide with input columns."""
    return [f"{prefix}_{uuid4().hex[:12]}" for prefix in prefixes]


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. Spark has no subexpression elimination in array functions."""
    return transform(array(value), lambda bound: body(bound))[0]


def text_hash_key(text: Column) -> Column:
    """Return a collision-resistant 16-byte hash of the text. Null is treated as an empty string."""
    return substring(unhex(sha2(coalesce(text, lit("")), 256)), 1, 16)


def broadcast_if_small(narrow_df: DataFrame) -> DataFrame:
    """Materialize one side of a join and add a broadcast hint if its row count is small; otherwise let it shuffle."""
    df = materialize(narrow_df, "side")
    return broadcast(df) if df.count() <= BROADCAST_ROWS else df


def _limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap Arrow batches at one text slice unless the session already sets a limit. Executors buffer them off-heap."""
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, LARGE_SLICE_BYTES)


def _release_memory() -> None:
    """Return unused memory to the OS. Workers are reused across tasks and would otherwise stay at peak usage."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def map_batches(
    rows: DataFrame, func: Callable[[Batches], Batches], schema: StructType | str
) -> DataFrame:
    """Apply a memory-intensive function with ``mapInArrow``, releasing unused memory after each partition."""

    def run_and_release(batches: Batches) -> Batches:
        yield from func(batches)
        _release_memory()

    _limit_arrow_batch_size(rows.sparkSession)
    return rows.mapInArrow(run_and_release, schema)


def map_texts(
    text: Column,
    make_kernel: Callable[[], TextKernel],
    result_type: str,
    slice_bytes: int,
) -> Column:
    """Compute one value per text with a kernel that is built once per task and fed slices of about ``slice_bytes``."""

    def apply_kernel(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        kernel = None
        for texts in batches:
            kernel = kernel or make_kernel()
            for row_slice in iter_text_slices(texts, slice_bytes):
                yield kernel(texts[row_slice])

    @arrow_udf(result_type)
    def text_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from apply_kernel(batches)
        _release_memory()

    _limit_arrow_batch_size(SparkSession.active())
    # Marking the UDF nondeterministic stops the optimizer from duplicating it into every filter that uses its result.
    return text_udf.asNondeterministic()(text.cast("string"))


@contextmanager
def _eager_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Make Spark delete a query's shuffle files when it finishes, instead of waiting for garbage collection."""
    previous = spark.conf.get(_SHUFFLE_CLEANUP_SETTING, "false")
    spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_SETTING, previous)


def sum_over_partitions(
    rows: DataFrame,
    compute_array: Callable[[Batches], np.ndarray],
    shape: tuple[int, ...],
    shuffle_dtype: type = np.float64,
) -> np.ndarray:
    """Compute one array per partition and return their element-wise sum.

    The arrays are split into chunks and reduced through a shuffle, so the driver collects only one array. Sums are
    accumulated in double precision. The result has ``shuffle_dtype``, promoted to at least single precision.
    """
    result_dtype = np.promote_types(shuffle_dtype, np.float32)

    def emit_chunks(batches: Batches) -> Batches:
        if (first := next(batches, None)) is not None:
            values = (
                compute_array(chain([first], batches)).astype(shuffle_dtype).ravel()
            )
            chunks = np.arange(_ARRAY_CHUNKS + 1)
            bounds = chunks * len(values) // _ARRAY_CHUNKS
            yield pa.record_batch(
                {"chunk": chunks[:-1], "values": to_binary(values, bounds)}
            )

    def sum_chunks(batches: Batches) -> Batches:
        sums = {}
        for batch in batches:
            for chunk, values in zip(batch["chunk"].to_pylist(), batch["values"]):
                sums[chunk] = sums.get(chunk, 0.0) + np.frombuffer(
                    values.as_py(), shuffle_dtype
                ).astype(float)
        if sums:
            totals = [total.astype(result_dtype).tobytes() for total in sums.values()]
            yield pa.record_batch({"chunk": list(sums), "values": totals})

    schema = "chunk long, values binary"
    by_chunk = map_batches(rows, emit_chunks, schema).repartition("chunk")
    with _eager_shuffle_cleanup(rows.sparkSession):
        summed = by_chunk.mapInArrow(sum_chunks, schema).toArrow()
    arrays = [
        np.frombuffer(summed["values"][row].as_buffer(), result_dtype)
        for row in np.argsort(summed["chunk"])
    ]
    return (
        np.concatenate(arrays).reshape(shape)
        if arrays
        else np.zeros(shape, result_dtype)
    )


def with_row_index(
    rows: DataFrame, name: str, group_cols: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Add a zero-based row index ``name`` within each group, sorted by ``order`` with nulls first.

    Works like ``row_number`` but scales to groups of any size: rows are range-partitioned, numbered within each
    partition, and offset by their group's row count in earlier partitions. Ties are ordered arbitrarily and can also
    span partitions. Both steps are checkpointed, so task retries can't change the numbering.
    """
    group_col, id_col, partition_col, offset_col = make_temp_column_names(
        "group", "serial", "run", "shift"
    )
    sort_keys = [*group_cols, *order, id_col]
    with_ids = checkpoint(rows.withColumn(id_col, monotonically_increasing_id()))
    sorted_df = with_ids.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    partitioned = checkpoint(
        sorted_df.withColumns(
            {id_col: monotonically_increasing_id(), partition_col: spark_partition_id()}
        )
    )
    # Wrapping the keys in a struct makes the join null-safe. The literal keeps the struct from being empty.
    partitioned = partitioned.withColumn(group_col, struct(lit(0), *group_cols))

    partition_stats = partitioned.groupBy(group_col, partition_col).agg(
        F.min(id_col).alias("first"), count("*").alias("size")
    )
    preceding_count = F.sum("size").over(
        Window.partitionBy(group_col).orderBy(partition_col)
    ) - col("size")
    offsets = broadcast_if_small(
        partition_stats.select(
            group_col, partition_col, (preceding_count - col("first")).alias(offset_col)
        )
    )
    indexed = partitioned.join(offsets, [group_col, partition_col]).withColumn(
        name, col(id_col) + col(offset_col)
    )
    return indexed.drop(group_col, id_col, partition_col, offset_col)
