"""Queries on plays, drives and the team statistics aggregated from them."""

from pyspark.sql import DataFrame, SparkSession

from formbook.features import plays, ratings
from formbook.plans.inputs import RawInputs
from formbook.sources.schemas import PLAYS


def play_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each play with its red-zone, third-down, explosive, turnover, success and scoring flags."""
    plays_df = RawInputs(spark, data_dir).cleaned(
        PLAYS, [*plays.FLAG_INPUTS, "field_goal_result"]
    )
    return plays.with_play_flags(plays_df).selectExpr(
        *PLAYS.key, "yards", *plays.PLAY_FLAGS
    )


def offense_game_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return offensive totals per team and game."""
    return plays.compute_offense_stats(
        RawInputs(spark, data_dir).cleaned(PLAYS, plays.OFFENSE_INPUTS)
    )


def defense_game_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return defensive totals, both allowed and forced, per team and game."""
    return plays.compute_defense_stats(
        RawInputs(spark, data_dir).cleaned(PLAYS, plays.DEFENSE_INPUTS)
    )


def drive_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each drive with its starting yard line and whether it scored."""
    drives_df = plays.compute_drive_outcomes(
        RawInputs(spark, data_dir).cleaned(PLAYS, plays.DRIVE_INPUTS)
    )
    return drives_df.drop("first_play_id", "last_play_id")


def team_drive_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the drive success rate and mean starting field position per team and game."""
    return plays.compute_drive_stats(
        RawInputs(spark, data_dir).cleaned(PLAYS, plays.DRIVE_INPUTS)
    )


def team_game_efficiency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return efficiency rates and differentials per team and game, combining offensive and defensive stats."""
    return plays.compute_team_efficiency(
        RawInputs(spark, data_dir).cleaned(PLAYS, plays.EFFICIENCY_INPUTS)
    )


def team_pace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the play count and run/pass ratio per team and week."""
    return plays.compute_team_pace(
        RawInputs(spark, data_dir).cleaned(PLAYS, plays.PACE_INPUTS)
    )


def opponent_adjusted_epa(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return opponent-adjusted offensive and defensive EPA effects per team and season."""
    return ratings.compute_adjusted_epa(
        RawInputs(spark, data_dir).cleaned(PLAYS, ratings.ADJUSTED_EPA_INPUTS)
    )
