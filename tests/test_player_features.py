"""Tests for player features and for consistency between the wide and long coverage formats."""

import pytest
from formbook.operators.columns import MissingColumnsError
from formbook.plans.features import build_player_features
from formbook.queries.coverage import coverage_history_wide, coverage_shares_wide
from tests.helpers import column, copy_tables


def test_empty_weekly_stats_write_no_output(spark, small_dir, tmp_path):
    input_dir = copy_tables(
        small_dir, tmp_path / "in", empty=["weekly_stats"], skip=["pbp"]
    )
    assert build_player_features(spark, input_dir, str(tmp_path / "out")).isEmpty()
    assert not (tmp_path / "out").exists()


def test_missing_team_column_raises(spark, small_dir, tmp_path):
    with pytest.raises(MissingColumnsError, match="recent_team"):
        build_player_features(
            spark,
            copy_tables(small_dir, tmp_path, without=["recent_team"]),
            str(tmp_path),
        )
