"""Queries that replay a table through a streaming job in several micro-batches and return the final output."""

from pyspark.sql import DataFrame, SparkSession

from formbook.sources.scratch import new_scratch_path
from formbook.streaming import jobs


def stream_ingest_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deduplicated plays from the streamed feed that are not already in the store."""
    return jobs.new_plays(spark, data_dir, new_scratch_path(spark, "stream")).replay(
        data_dir
    )


def stream_upsert_schedules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the schedule after upserting the latest streamed version of each game."""
    return jobs.current_schedule(
        spark, data_dir, new_scratch_path(spark, "stream")
    ).replay(data_dir)


def stream_offense_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return offensive totals per team and game after streaming all plays and their corrections."""
    totals_df = jobs.offense_totals(
        spark, data_dir, new_scratch_path(spark, "stream")
    ).replay(data_dir)
    return totals_df.select(
        "game_id",
        "team",
        "total_offensive_plays",
        "total_offensive_yards",
        "turnovers_committed",
        "third_down_attempts",
        "third_down_conversions",
        "offensive_epa_per_play",
    )


def stream_drive_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return drive outcomes aggregated from plays that arrive out of order."""
    return (
        jobs.drives(spark, data_dir, new_scratch_path(spark, "stream"))
        .replay(data_dir)
        .drop("season")
    )


def stream_player_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each player's latest rolling fantasy point averages after streaming new and backfilled weeks."""
    return (
        jobs.player_points_form(spark, data_dir, new_scratch_path(spark, "stream"))
        .replay(data_dir)
        .drop("bucket")
    )


def stream_bet_settlement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Settle the open value bets against streamed game results and return each bet with its status."""
    return (
        jobs.bet_settlement(spark, data_dir, new_scratch_path(spark, "stream"))
        .replay(data_dir)
        .drop("season")
    )


def stream_feed_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the feed's fetched rows, distinct games and new plays per fetch day and season."""
    return jobs.feed_volume(spark, data_dir, new_scratch_path(spark, "stream")).replay(
        data_dir
    )
