"""Tests for the rank, median, deduplication and category operators against plain Python references."""

import numpy as np
import pyarrow as pa
import pytest
from formbook.operators.merge import (
    keep_earliest_by_key,
    keep_latest_by_key,
    upsert_by_key,
)
from formbook.operators.ranking import exact_medians, with_tolerant_rank
from tests.helpers import column


def test_medians_are_exact_and_interpolated(spark):
    rng = np.random.default_rng(1)
    groups = [
        [1, 2, 4, 9],
        [5],
        [3, 3, 3, 8],
        [-1.5, -1.4],
        rng.normal(0, 3, 100),
        rng.normal(0, 3, 101),
    ]
    rows = [
        {"group": group_id, "x": float(value), "y": None}
        for group_id, values in enumerate(groups)
        for value in values
    ]
    rows.append({"group": 0, "x": None, "y": 7.0})
    medians_df = exact_medians(
        spark.createDataFrame(pa.Table.from_pylist(rows)),
        ["group"],
        ["x", "y"],
        band_width=1.0,
    )
    actual = medians_df.orderBy("group").collect()
    assert [row.median_x for row in actual] == pytest.approx(
        [np.median(values) for values in groups]
    )
    assert [row.median_y for row in actual] == [7, *[None] * 5]


def test_values_within_tolerance_share_rank_across_band_boundaries(spark):
    values = [
        1.0,
        1.0 - 1e-12,
        1.0 + 1e-12,
        0.5,
        2.0,
        2.0 + 6e-10,
        2.0 + 12e-10,
        None,
        -3.0,
        0.5,
    ]
    df = spark.createDataFrame(
        pa.table({"id": range(len(values)), "key": [0] * len(values), "x": values})
    )
    non_null_values = [value for value in values if value is not None]
    expected = [
        (
            None
            if value is None
            else 1 + sum(other < value - 1e-9 for other in non_null_values)
        )
        for value in values
    ]
    assert (
        column(
            with_tolerant_rank(df, ["key"], "x", "rank", 1e-9, band_width=1.0),
            "rank",
            by="id",
        )
        == expected
    )


def test_deduplication_keeps_entire_row_including_nulls(spark):
    columns = {"key": ["k"] * 3, "at": [2, None, 1], "value": [None, "stored", "first"]}
    versions_df = spark.createDataFrame(pa.table(columns))
    assert [
        tuple(row) for row in keep_latest_by_key(versions_df, ["key"], ["at"]).collect()
    ] == [("k", 2, None)]
    assert [
        tuple(row)
        for row in keep_earliest_by_key(versions_df, ["key"], ["at"]).collect()
    ] == [("k", None, "stored")]


def test_upsert_matches_null_keys_and_aligns_columns_by_name(spark):
    existing_df = spark.createDataFrame(pa.table({"key": ["a", None], "old": [1, 2]}))
    incoming_df = spark.createDataFrame(pa.table({"new": [3, 4], "key": [None, "b"]}))
    merged_rows = (
        upsert_by_key(existing_df, incoming_df, ["key"]).orderBy("key").collect()
    )
    assert [tuple(row) for row in merged_rows] == [
        (None, None, 3),
        ("a", 1, None),
        ("b", None, 4),
    ]
