"""Sequence packing by power-of-two decomposition (Pouransari et al., 2024).

Each document is split into chunks of the maximum length, and the remainder is split by the binary representation of
its length. Each chunk is its own training sequence, and chunks of equal length form a bucket that can be batched
without padding. No sequence crosses a document boundary and no tokens are dropped.
"""

from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from formbook.llm.arrays import lengths_to_offsets, to_binary
from formbook.llm.frames import map_batches, with_row_index
from formbook.llm.tokens import TextEncoder
from formbook.llm.words import LARGE_SLICE_BYTES, iter_text_slices


def split_power_of_two_lengths(
    token_counts: np.ndarray, max_length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the document index and length of every chunk, ordered longest first within each document."""
    lengths = max_length >> np.arange(max_length.bit_length())
    chunk_counts = token_counts[:, None] // lengths
    chunk_counts[:, 1:] &= 1
    doc_indices = np.repeat(np.arange(len(token_counts)), chunk_counts.sum(axis=1))
    return doc_indices, np.repeat(
        np.tile(lengths, len(token_counts)), chunk_counts.ravel()
    )


def decompose_documents(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    max_length: int = 4096,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return one row per chunk, with ``doc_id``, ``start``, ``length``, ``doc_tokens`` and ``ids``, without a shuffle.

    Each document is tokenized and terminated with ``end_id``. ``ids`` holds the chunk's token ids as little-endian
    unsigned 32-bit integers.

    A null or empty text produces one chunk containing only ``end_id``. Texts are never truncated. Every row is a
    document, even if its id is null or duplicated. Other columns are ignored, and empty input produces empty output.
    """
    if max_length < 1 or max_length.bit_count() != 1:
        raise ValueError("max_length must be a power of two")
    tokenizer_broadcast = docs.sparkSession.sparkContext.broadcast(
        Path(tokenizer_path).read_text(encoding="utf-8")
    )

    def tokenize_and_chunk(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        encoder = None
        for batch in batches:
            encoder = encoder or TextEncoder(tokenizer_broadcast.value)
            for row_slice in iter_text_slices(batch["text"], LARGE_SLICE_BYTES):
                token_ids, offsets = encoder.encode(batch["text"][row_slice])
                token_counts = np.diff(offsets) + 1
                doc_indices, lengths = split_power_of_two_lengths(
                    token_counts, max_length
                )
                chunk_offsets = lengths_to_offsets(lengths)
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"][row_slice].take(doc_indices),
                        "start": chunk_offsets[:-1]
                        - lengths_to_offsets(token_counts)[doc_indices],
                        "length": lengths,
                        "doc_tokens": token_counts[doc_indices],
                        "ids": to_binary(
                            np.insert(token_ids, offsets[1:], end_id).astype(
                                "<u4", copy=False
                            ),
                            chunk_offsets,
                        ),
                    }
                )

    texts = docs.select(
        col(id_column).cast("long").alias("doc_id"),
        col(text_column).cast("string").alias("text"),
    )
    return map_batches(
        texts,
        tokenize_and_chunk,
        "doc_id long, start long, length long, doc_tokens long, ids binary",
    )


def assign_sequence_ids(chunks: DataFrame) -> DataFrame:
    """Give each chunk its own zero-based ``sequence_id`` and an ``offset`` of 0. Ids are contiguous within a bucket."""
    indexed = with_row_index(chunks, "sequence_id", [], ["length", "doc_id", "start"])
    return indexed.withColumn("offset", lit(0).cast("long"))


def write_buckets(chunks: DataFrame, path: str) -> None:
    """Write a new Parquet table partitioned by ``length``, so a data loader can read equal-length batches."""
    chunks.write.partitionBy("length").parquet(path)
