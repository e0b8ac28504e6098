"""Tests for window operators, checking rolling means against a brute-force reference."""

from statistics import fmean

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from formbook.operators import windows
from formbook.operators.windows import (
    RollingMeanSpec,
    latest_rolling_means,
    lagged_means,
    lagged_means_of_any_length,
    asof_join,
)
from tests.helpers import column

FORM = RollingMeanSpec(("value",), "{metric}_{window}", (3, 8))
SCHEMA = pa.schema(
    {"id": pa.int32(), "key": pa.string(), "day": pa.int32(), "value": pa.float64()}
)

series_keys = st.sampled_from(["hot", "hot", "hot", "a", "b", None])
days = st.none() | st.integers(0, 3)
amounts = st.none() | st.integers(-9, 9)
series_rows = st.lists(st.tuples(series_keys, days, amounts), min_size=30, max_size=60)


def table(spark, rows):
    return spark.createDataFrame(
        pa.table([range(len(rows)), *zip(*rows)], schema=SCHEMA)
    )


def reference_rolling_means(rows, window):
    means = {}
    for key in {key for key, _, _ in rows}:
        sort_keys = sorted(
            (day is None, day, row_id)
            for row_id, (row_key, day, _) in enumerate(rows)
            if row_key == key
        )
        row_ids = [row_id for *_, row_id in sort_keys]
        for position, row_id in enumerate(row_ids):
            window_values = [
                rows[prior_id][2]
                for prior_id in row_ids[max(0, position - window) : position]
            ]
            non_null_values = [value for value in window_values if value is not None]
            means[row_id] = (
                fmean(non_null_values) if non_null_values and key is not None else 0
            )
    return [means[row_id] for row_id in range(len(rows))]


def test_null_counts_toward_window_size_but_is_excluded_from_mean(spark):
    df = table(
        spark, [("a", day, value) for day, value in enumerate([10, None, 20, 30, 40])]
    )
    assert column(lagged_means(df, ["key"], ["day"], FORM), "value_3", by="id") == [
        0,
        10,
        10,
        15,
        25,
    ]


@settings(max_examples=8, deadline=None, derandomize=True, database=None)
@given(rows=series_rows, max_series_rows=st.sampled_from([1, 3, 10, 1000]))
def test_lagged_means_match_reference_for_any_block_size(spark, rows, max_series_rows):
    result_df = lagged_means_of_any_length(
        table(spark, rows), ["key"], ["day", "id"], FORM, max_series_rows
    )
    assert result_df.columns == [*SCHEMA.names, *FORM.columns]
    actual_rows = result_df.orderBy("id").collect()
    for window in FORM.windows:
        assert [row[f"value_{window}"] for row in actual_rows] == pytest.approx(
            reference_rolling_means(rows, window)
        )


def test_skewed_series_on_single_day_is_split_into_blocks(spark, monkeypatch):
    df = spark.range(20_000).selectExpr(
        "id", "'hot' AS key", "0 AS day", "double(id) AS value"
    )
    group_sizes = []

    def spy_lagged_means(padded_df, keys, order, spec):
        group_sizes.extend(
            row["count"] for row in padded_df.groupBy(*keys).count().collect()
        )
        return lagged_means(padded_df, keys, order, spec)

    monkeypatch.setattr(windows, "lagged_means", spy_lagged_means)
    result_df = lagged_means_of_any_length(
        df, ["key"], ["day", "id"], FORM, max_series_rows=1000
    )
    assert max(group_sizes) < 2000
    assert result_df.filter("id >= 8 AND value_8 = id - 4.5").count() == 20_000 - 8


def test_latest_rolling_means_include_last_row_and_sort_nulls_last(spark):
    df = table(spark, [("a", None, 9), ("a", 1, 1), ("a", 2, 2), ("a", 3, 4)])
    (latest,) = latest_rolling_means(df, ["key"], ["day", "id"], FORM).collect()
    assert (latest.length, latest.last_id, latest.value_3, latest.value_8) == (
        4,
        0,
        5,
        4,
    )


def test_asof_join_matches_latest_strictly_earlier_row(spark):
    history_df = table(spark, [("a", 2, 20), ("a", 5, 50), ("b", 1, 7)]).drop("id")
    query_df = table(
        spark, [("a", day, None) for day in (1, 2, 3, 3, 5, 9)] + [("c", 9, None)]
    ).drop("value")
    joined_df = asof_join(query_df, history_df, ["key"], ["day"])
    assert column(joined_df, "value", by="id") == [None, None, 20, 20, 20, 50, None]
