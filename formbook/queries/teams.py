"""Queries on games and team form."""

from pyspark.sql import DataFrame, SparkSession

from formbook.features import games, ratings, teams
from formbook.features.plays import PLAY_METRICS
from formbook.operators.columns import ensure_columns
from formbook.plans.features import build_matchups, build_team_features
from formbook.plans.inputs import RawInputs
from formbook.plans.team_form import update_team_form, write_team_form
from formbook.queries.packing import array_of, packed_matchups, with_zero_means
from formbook.sources.schemas import SCHEDULE_DATA, SCHEDULES, WEEKLY_STATS
from formbook.sources.scratch import new_scratch_path
from formbook.sources.store import Store


def _games(spark: SparkSession, data_dir: str) -> DataFrame:
    return RawInputs(spark, data_dir).cleaned(SCHEDULES, games.REQUIRED_GAME_COLUMNS)


def game_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each game's score margin, winner, and total and spread labels."""
    results_df = RawInputs(spark, data_dir).cleaned(
        SCHEDULES, ["season", "week", *games.RESULT_INPUTS]
    )
    return games.with_outcomes(results_df).drop(*games.RESULT_INPUTS)


def team_perspective(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per team and game, from that team's perspective."""
    return games.build_team_perspective(
        RawInputs(spark, data_dir).cleaned(SCHEDULES, games.PERSPECTIVE_INPUTS)
    )


def team_score_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each team's pregame rolling averages of points scored and allowed over its previous 3, 5 and 8 games."""
    team_games_df = games.build_team_perspective(_games(spark, data_dir))
    scores_df = team_games_df.select(
        *teams.TEAM_GAME, "season", "week", "is_home", "gameday", *teams.SCORE_METRICS
    )
    return teams.with_team_form(scores_df).drop("gameday", *teams.SCORE_METRICS)


def current_team_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each team's rolling scoring averages going into its next game."""
    return teams.compute_current_form(_games(spark, data_dir))


def incremental_team_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the schedule feed to a stored team form table and return the inserted and updated rows."""
    store = Store.scratch(spark, "team_form")
    write_team_form(store, _games(spark, data_dir))
    changes_df = update_team_form(
        store, Store(spark, data_dir).read(SCHEDULE_DATA.feed)
    )
    upserted_df = changes_df.filter("change_type IN ('inserted', 'updated')")
    return upserted_df.selectExpr(
        *teams.TEAM_GAME, "change_type", *teams.SCORE_FORM.columns
    )


def team_fantasy_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each team's pregame rolling averages of total fantasy points."""
    team_games_df = games.build_team_perspective(_games(spark, data_dir))
    player_weeks_df = RawInputs(spark, data_dir).cleaned(
        WEEKLY_STATS, teams.FANTASY_FORM_INPUTS
    )
    form_df = teams.with_fantasy_form(team_games_df, player_weeks_df)
    return form_df.selectExpr(
        *teams.TEAM_GAME, "season", "week", *teams.FANTASY_FORM.columns
    )


def team_strength_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return opponent-adjusted ratings per team and season, based on score margins."""
    return ratings.compute_strength_ratings(
        RawInputs(spark, data_dir).cleaned(SCHEDULES, ratings.RATING_INPUTS)
    )


def team_game_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the team feature table and return it with one array of 15 rolling means per window."""
    features_df = build_team_features(
        spark, data_dir, new_scratch_path(spark, "features")
    )
    form_spec = teams.TEAM_FORM
    features_df = ensure_columns(
        ensure_columns(features_df, games.PERSPECTIVE_COLUMNS),
        {"turnover_differential": "bigint"},
        "0",
    )
    return with_zero_means(features_df, [*form_spec.columns, *PLAY_METRICS]).selectExpr(
        *games.PERSPECTIVE_COLUMNS,
        *(
            f"{array_of(form_spec.columns_of(window))} AS rolling_{window}_games"
            for window in form_spec.windows
        ),
        *PLAY_METRICS,
    )


def matchup_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the model input table, with both teams' form, odds, weather and extra features per game."""
    return packed_matchups(
        build_matchups(spark, data_dir, new_scratch_path(spark, "features"))
    )
