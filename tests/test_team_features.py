"""Tests for team features against hand-computed cases, and for their output tables."""

from datetime import UTC, datetime

import pytest

from formbook.features.cleaning import clean_schedules
from formbook.features.games import build_team_perspective
from formbook.features.plays import PlayRules, compute_team_efficiency, with_play_flags
from formbook.features.teams import build_form_table
from formbook.operators.columns import MissingColumnsError
from formbook.plans.features import build_team_features
from formbook.plans.team_form import TEAM_FORM, update_team_form, write_team_form
from formbook.sources.schemas import PLAYS, SCHEDULE_DATA, SCHEDULES
from formbook.sources.store import Store
from tests.helpers import (
    assert_files_sorted,
    assert_same_rows,
    column,
    copy_tables,
    data_files,
    make_df,
    make_game,
    make_play,
)


def test_margin_and_spread_are_team_relative_and_tie_counts_as_away_win(spark):
    games = [
        make_game("1", home_score=24, away_score=17, spread_line=-3),
        make_game("2", home_score=20, away_score=20),
        make_game("3"),
    ]
    team_rows = (
        build_team_perspective(make_df(spark, SCHEDULES, games))
        .orderBy("game_id", "team")
        .collect()
    )
    assert [row.team_score_differential for row in team_rows] == [
        7,
        -7,
        0,
        0,
        None,
        None,
    ]
    assert [row.team_win for row in team_rows] == [1, 0, 0, 1, None, None]
    assert [
        (row.team_spread_line, row.opponent_spread_line) for row in team_rows[:2]
    ] == [(-3, 3), (3, -3)]


def test_explosive_play_flag_uses_integer_yards_and_exact_play_type(spark):
    cases = [
        ("run", 9.5),
        ("run", 10),
        ("pass", 19),
        ("pass", 20),
        ("Pass", 50),
        (None, 50),
        ("run", None),
    ]
    rows = [
        make_play(play_id, play_type=play_type, yards_gained=yards)
        for play_id, (play_type, yards) in enumerate(cases)
    ]
    plays_df = make_df(spark, PLAYS, rows)
    assert column(
        with_play_flags(plays_df).filter("is_explosive_play"), "yards", by="play_id"
    ) == [10, 20]
    assert with_play_flags(plays_df).filter("NOT is_explosive_play").count() == 5
    assert (
        with_play_flags(plays_df, PlayRules(explosive_pass=15))
        .filter("is_explosive_play")
        .count()
        == 3
    )


def test_success_flag_depends_on_down(spark):
    cases = [(1, 4, 0), (2, 5, 0), (2, 6, 0), (3, 50, 0), (4, 0, 1), (None, 50, 1)]
    plays = [
        make_play(
            play_id, down=down, ydstogo=10, yards_gained=yards, first_down=first_down
        )
        for play_id, (down, yards, first_down) in enumerate(cases)
    ]
    flagged_df = with_play_flags(make_df(spark, PLAYS, plays))
    assert column(flagged_df, "is_success", by="play_id") == [
        True,
        False,
        True,
        False,
        True,
        False,
    ]


def test_team_efficiency_includes_team_with_no_offensive_plays(spark):
    plays = [
        make_play(1, drive_id=1, yards_gained=10),
        make_play(2, drive_id=1, yardline_100=75),
        make_play(3, drive_id=1, yardline_100=60, field_goal_result="made"),
        make_play(
            4, drive_id=2, yardline_100=55, interception=1, fumble_lost=1, epa=-2
        ),
    ]
    offense, defense = (
        compute_team_efficiency(make_df(spark, PLAYS, plays)).orderBy("team").collect()
    )
    assert (
        offense.avg_starting_field_position,
        offense.offensive_drive_success_rate,
    ) == (65, 0.5)
    assert (offense.turnover_differential, offense.net_yards_per_play) == (-1, 2.5)
    assert (
        defense.avg_starting_field_position,
        defense.offensive_drive_success_rate,
    ) == (0, 0)
    assert (defense.turnover_differential, defense.net_yards_per_play) == (1, -2.5)
    assert (defense.offensive_epa_per_play, defense.defensive_epa_per_play_allowed) == (
        None,
        -2,
    )


@pytest.mark.parametrize(
    ("change", "width"),
    [
        ({}, 76),
        ({"without": ["drive_id"]}, 68),
        ({"skip": ["pbp"]}, 28),
        ({"empty": ["pbp"]}, 28),
    ],
)
def test_output_columns_depend_on_available_inputs_and_files_are_sorted(
    spark, damaged_dir, tmp_path, change, width
):
    features_df = build_team_features(
        spark,
        copy_tables(damaged_dir, tmp_path / "in", **change),
        str(tmp_path / "out"),
    )
    assert len(features_df.columns) == width
    assert_files_sorted(tmp_path / "out", "team", "gameday")


def test_empty_schedule_writes_no_output(spark, small_dir, tmp_path):
    inputs = copy_tables(small_dir, tmp_path / "in", empty=["schedules"])
    features_df = build_team_features(spark, inputs, str(tmp_path / "out"))
    assert features_df.isEmpty() and not (tmp_path / "out").exists()


@pytest.mark.parametrize("missing", ["home_rest", "epa"])
def test_missing_required_column_raises(spark, small_dir, tmp_path, missing):
    with pytest.raises(MissingColumnsError, match=missing):
        build_team_features(
            spark,
            copy_tables(small_dir, tmp_path / "in", without=[missing]),
            str(tmp_path / "out"),
        )


def cleaned(spark, games):
    return clean_schedules(make_df(spark, SCHEDULES, games).drop("temp", "wind"))


def make_schedule_feed_df(spark, games):
    fetched_at = datetime(2020, 10, 1, tzinfo=UTC)
    rows = [
        {"feed_id": feed_id, "fetched_at": fetched_at, **row}
        for feed_id, row in enumerate(games)
    ]
    return make_df(spark, SCHEDULE_DATA.feed, rows)


@pytest.mark.parametrize("new_day", ["2020-09-20", "2020-09-29", "TBD"])
def test_incremental_update_of_rescheduled_game_matches_full_rebuild(
    spark, tmp_path, new_day
):
    games = [
        make_game(
            f"g{day}", gameday=f"2020-09-{day}", home_score=day**2 % 41, away_score=7
        )
        for day in range(10, 28)
    ]
    games.append(make_game("undated", gameday=None, home_score=3, away_score=0))
    store = Store(spark, str(tmp_path))
    write_team_form(store, cleaned(spark, games))
    games[14] = {**games[14], "gameday": new_day}
    update_team_form(store, make_schedule_feed_df(spark, [games[14]]))
    expected_df = build_form_table(cleaned(spark, games))
    assert_same_rows(store.load(TEAM_FORM, expected_df.schema), expected_df)


def test_update_reports_each_change_type_and_is_idempotent(spark, tmp_path):
    games = [
        make_game(
            f"g{day}", gameday=f"2020-09-0{day}", home_score=10 * day, away_score=day
        )
        for day in (1, 2, 3)
    ]
    games.append(make_game("other", season=2019, home_team="X", away_team="Y"))
    corrected_game = {**games[0], "away_team": "C", "home_score": 40}
    feed_df = make_schedule_feed_df(spark, [corrected_game])
    store = Store(spark, str(tmp_path))
    snapshot_df = write_team_form(store, cleaned(spark, games))
    other_season_files = data_files(f"{store.path(TEAM_FORM)}/season=2019")

    def list_current_files():
        return set().union(*map(data_files, store.paths(TEAM_FORM)))

    changes = {
        (row.game_id, row.team): row.change_type
        for row in update_team_form(store, feed_df).collect()
    }
    later_game_changes = {
        (game_id, team): "updated" for game_id in ("g2", "g3") for team in "AB"
    }
    assert changes == {
        ("g1", "A"): "restated",
        ("g1", "B"): "removed",
        ("g1", "C"): "inserted",
        **later_game_changes,
    }
    expected_df = build_form_table(cleaned(spark, [corrected_game, *games[1:]]))
    assert_same_rows(store.load(TEAM_FORM).select(*expected_df.columns), expected_df)
    assert_same_rows(snapshot_df, build_form_table(cleaned(spark, games)))

    files_before_rerun = list_current_files()
    assert update_team_form(store, feed_df).isEmpty()
    assert other_season_files <= files_before_rerun == list_current_files()
