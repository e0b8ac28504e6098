"""Tests for jump consistent hashing against the published algorithm, and for slot assignment within shards."""

import zlib

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col

from formbook.llm.queries import document_shards
from formbook.llm.sharding import (
    assign_shards,
    jump_hash,
    find_reassigned_rows,
    get_shard_id,
    write_shards,
)
from tests.llm.helpers import documents


def reference_jump_hash(key, num_shards):
    shard, next_shard = -1, 0
    while next_shard < num_shards:
        shard = next_shard
        key = (key * 2862933555777941757 + 1) % 2**64
        next_shard = int((shard + 1) * (2**31 / ((key >> 33) + 1)))
    return shard


@given(st.lists(st.integers(0, 2**64 - 1)), st.integers(1, 2**31 - 1))
def test_vectorized_jump_hash_matches_scalar_reference(keys, num_shards):
    assert jump_hash(np.array(keys, np.uint64), num_shards).tolist() == [
        reference_jump_hash(key, num_shards) for key in keys
    ]


def test_shards_are_balanced_and_adding_a_shard_moves_minimal_rows(spark):
    df = spark.range(34_000).toDF("doc_id")
    shard_sizes = (
        df.groupBy(get_shard_id(col("doc_id"), 17)).count().toPandas()["count"]
    )
    reassigned = find_reassigned_rows(df, 16, 17).toPandas()
    assert len(shard_sizes) == 17 and shard_sizes.between(1800, 2200).all()
    assert set(reassigned.grown_shard) == {16} and 1800 < len(reassigned) < 2200


def test_null_and_duplicate_keys_are_colocated_and_conflicting_columns_are_replaced(
    spark,
):
    texts = [None, "", "x" * 500_000, "a", "a", "b"]
    keys = [None, None, 1, 2, 2, -(2**63)]
    assigned = assign_shards(
        documents(spark, texts, keys, shard=list("abcdef"), size=list("abcdef")), 3
    ).toPandas()
    assert (
        sorted(assigned["size"]) == list("abcdef")
        and assigned.shard.between(0, 2).all()
    )
    assert (assigned.groupby("doc_id", dropna=False).shard.nunique() == 1).all()
    assert all(
        sorted(group.slot) == list(range(len(group)))
        for _, group in assigned.groupby("shard")
    )


def test_empty_input_returns_no_rows_and_zero_shards_is_rejected(spark):
    assert assign_shards(documents(spark, []), 4).collect() == []
    with pytest.raises(ValueError, match="number of shards"):
        assign_shards(documents(spark, []), 0)


def test_every_row_is_written_to_the_shard_for_its_key(spark, tmp_path):
    write_shards(documents(spark, map(str, range(50))), str(tmp_path / "shards"), 4)
    written_df = spark.read.parquet(str(tmp_path / "shards"))
    assert written_df.where(col("shard") == get_shard_id(col("text"), 4)).count() == 50


def test_manifest_describes_every_document(spark, small_dir):
    texts = (
        pq.read_table(f"{small_dir}/documents.parquet")
        .sort_by("doc_id")["text"]
        .to_pylist()
    )
    manifest = document_shards(spark, small_dir).toPandas().sort_values("doc_id")
    assert manifest["size"].tolist() == [len(text.encode()) + 1 for text in texts]
    assert manifest.text_crc32.tolist() == [zlib.crc32(text.encode()) for text in texts]
    assert (manifest.groupby("shard").cumcount() == manifest.slot).all()
    assert (
        (manifest.grown_shard == manifest.shard) | (manifest.grown_shard == 16)
    ).all()
