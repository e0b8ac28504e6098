"""Tests that each query with a reference SQL implementation matches it on tables with nulls, NaNs and duplicates."""

import inspect
from functools import partial
from importlib import import_module

import pytest

from formbook.cli import QUERIES
from formbook.features import teams
from formbook.operators.windows import lagged_means_of_any_length
from tests.helpers import TABLES, assert_same_rows, copy_tables, run_sql


def get_reference_sql(name: str) -> str | None:
    return getattr(
        import_module(f"{inspect.getmodule(QUERIES[name]).__name__}_sql"),
        name.upper(),
        None,
    )


@pytest.mark.parametrize("name", [name for name in QUERIES if get_reference_sql(name)])
def test_query_matches_reference_sql(spark, damaged_dir, name):
    expected = run_sql(get_reference_sql(name), damaged_dir)
    assert len(expected) > 0
    assert_same_rows(QUERIES[name](spark, damaged_dir), expected)


@pytest.mark.parametrize("name", ["matchup_table", "incremental_team_form"])
def test_query_matches_reference_sql_when_every_team_is_a_hot_key(
    spark, damaged_dir, monkeypatch, name
):
    monkeypatch.setattr(
        teams,
        "lagged_means_of_any_length",
        partial(lagged_means_of_any_length, max_series_rows=6),
    )
    assert_same_rows(
        QUERIES[name](spark, damaged_dir), run_sql(get_reference_sql(name), damaged_dir)
    )


@pytest.mark.parametrize(
    "name", ["team_game_features", "matchup_table", "model_feature_matrix"]
)
@pytest.mark.parametrize(
    "change",
    [
        {"skip": ["pbp", "advanced_games"]},
        {
            "without": [
                "drive_id",
                "defense_coverage_type",
                "spread_line",
                "home_moneyline",
                "roof",
                "temp",
                "position",
            ]
        },
    ],
    ids=["tables", "columns"],
)
def test_feature_query_preserves_columns_and_row_count_without_optional_inputs(
    spark, small_dir, tmp_path, name, change
):
    expected = run_sql(get_reference_sql(name), small_dir)
    actual = QUERIES[name](spark, copy_tables(small_dir, tmp_path, **change)).toArrow()
    assert (actual.column_names, len(actual)) == (expected.column_names, len(expected))


@pytest.fixture(scope="module")
def empty_dir(small_dir, tmp_path_factory):
    return copy_tables(small_dir, tmp_path_factory.mktemp("empty"), empty=TABLES)


@pytest.mark.parametrize(
    "name",
    [
        "incremental_team_form",
        "fold_standardized_features",
        "available_targets",
        "backtest_summary",
        "vote_weight_sweep",
        "stream_upsert_schedules",
        "stream_feed_volume",
    ],
)
def test_query_matches_reference_sql_on_empty_tables(spark, empty_dir, name):
    assert_same_rows(
        QUERIES[name](spark, empty_dir), run_sql(get_reference_sql(name), empty_dir)
    )
