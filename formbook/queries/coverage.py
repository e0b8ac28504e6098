"""Queries on pass coverage."""

from pyspark.sql import DataFrame, SparkSession

from formbook.features import coverage
from formbook.plans.inputs import RawInputs
from formbook.sources.schemas import PLAYS, WEEKLY_STATS


def _compute_role_vs_coverage(
    spark: SparkSession, data_dir: str, role: coverage.Role
) -> DataFrame:
    return coverage.role_vs_coverage(
        RawInputs(spark, data_dir).cleaned(PLAYS, role.inputs), role
    )


def receiver_vs_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each receiver's weekly targets, yards per target and catch rate by coverage."""
    return _compute_role_vs_coverage(spark, data_dir, coverage.RECEIVER)


def passer_vs_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each passer's weekly attempts, yards, completion rate, touchdowns and interceptions by coverage."""
    return _compute_role_vs_coverage(spark, data_dir, coverage.PASSER)


def rusher_vs_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each rusher's weekly carries, yards per carry and touchdowns by coverage."""
    return _compute_role_vs_coverage(spark, data_dir, coverage.RUSHER)


def coverage_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each defence's weekly coverage shares, one row per coverage."""
    return coverage.coverage_shares(
        RawInputs(spark, data_dir).cleaned(PLAYS, coverage.SHARE_INPUTS)
    )


def coverage_shares_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each player week with the opponent's coverage shares, one column per coverage."""
    inputs = RawInputs(spark, data_dir)
    plays = inputs.cleaned(PLAYS, coverage.SHARE_INPUTS)
    player_weeks = inputs.cleaned(WEEKLY_STATS, ["opponent_team"])
    return coverage.with_opponent_coverage(
        player_weeks, plays, coverage.coverage_pairs(plays)
    )


def coverage_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each player's last-three and season-to-date averages by coverage, one row per metric."""
    return coverage.coverage_history(
        RawInputs(spark, data_dir).cleaned(PLAYS, coverage.HISTORY_INPUTS)
    )


def coverage_history_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per player week, with the history for all roles pivoted to columns per metric and coverage."""
    inputs = RawInputs(spark, data_dir)
    plays = inputs.cleaned(PLAYS, coverage.HISTORY_INPUTS)
    return coverage.with_coverage_history(
        inputs.cleaned(WEEKLY_STATS, []), plays, coverage.coverage_pairs(plays)
    )


def receiver_coverage_matchup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each receiver's yards per target from their history and the opponent's prior coverage shares."""
    inputs = RawInputs(spark, data_dir)
    plays = inputs.cleaned(PLAYS, [*coverage.SHARE_INPUTS, *coverage.RECEIVER.inputs])
    return coverage.receiver_matchups(
        inputs.cleaned(WEEKLY_STATS, ["opponent_team"]), plays
    )
