"""Tests for the text, array and DataFrame helpers shared by the operators."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import spark_partition_id

from formbook.llm import frames
from formbook.llm.arrays import slice_by_size
from formbook.llm.frames import broadcast_if_small, sum_over_partitions, with_row_index
from formbook.llm.words import hash_words, build_shingle_sets, split_words
from tests.llm.helpers import plain_shingles, reference_tokenize, capture_physical_plan

TEXTS = st.lists(
    st.none() | st.text("aAbÉé\x00\x1c\x85\xa0 \t\n\x0b\x0c\r", max_size=60),
    min_size=1,
    max_size=6,
)


@given(TEXTS)
@settings(deadline=None)
def test_words_and_shingles_match_python_reference(texts):
    sliced = pa.array(["left out", *texts], pa.string())[1:]
    assert np.diff(split_words(sliced)[1]).tolist() == [
        len(reference_tokenize(text)) for text in texts
    ]
    hashes, offsets = build_shingle_sets(sliced, 3)
    actual = [set(text_hashes) for text_hashes in np.split(hashes, offsets[1:-1])]
    expected = [plain_shingles(text, 3) for text in texts]
    assert [len(a & b) for a in actual for b in actual] == [
        len(a & b) for a in expected for b in expected
    ]


def test_word_hash_depends_on_every_byte_and_its_position():
    words = ["x" * position + "y" + "x" * (40 - position) for position in range(41)] + [
        "\0" * length for length in range(1, 20)
    ]
    words += [
        "12345678abcdefghABCDEFGH",
        "12345678ABCDEFGHabcdefgh",
        "z" * 300_000,
        "z" * 300_001,
    ]
    assert len(set(hash_words(pa.array(words + words)))) == len(words)


@given(st.lists(st.integers(0, 30)))
def test_slices_cover_all_rows_within_size_limit(sizes):
    batches = [
        sizes[row_slice] for row_slice in slice_by_size(np.array(sizes, int), 10)
    ]
    assert sum(batches, []) == sizes and all(sum(batch[:-1]) < 10 for batch in batches)


def test_row_index_is_contiguous_across_partitions_and_hot_key_is_distributed(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    df = session.range(3000).selectExpr(
        "nullif(id % 3 div 2, 0) AS kind", "if(id < 2500, 7, -id) AS value"
    )
    indexed = (
        with_row_index(df, "place", ["kind"], ["value"])
        .withColumn("task", spark_partition_id())
        .toPandas()
    )
    for _, group in indexed.sort_values("place").groupby("kind", dropna=False):
        assert (
            group.place.tolist() == list(range(len(group)))
            and group.value.is_monotonic_increasing
        )
    assert indexed.task.value_counts().max() < 750


def test_broadcasts_only_when_row_count_is_within_threshold(spark, monkeypatch, capsys):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    monkeypatch.setattr(frames, "BROADCAST_ROWS", 5)
    plans = [
        capture_physical_plan(
            session.range(9).join(broadcast_if_small(session.range(num_rows)), "id"),
            capsys,
        )
        for num_rows in (5, 6)
    ]
    assert ["Broadcast" in plan for plan in plans] == [True, False]


def test_sums_arrays_across_partitions(spark):
    def compute_histogram(batches):
        return sum(
            np.bincount(batch["id"].to_numpy() % 6, minlength=6) for batch in batches
        )

    assert (
        sum_over_partitions(
            spark.range(600, numPartitions=5), compute_histogram, (2, 3)
        ).tolist()
        == [[100] * 3] * 2
    )
