"""Data quality queries on the raw tables."""

from pyspark.sql import DataFrame, SparkSession

from formbook.features.cleaning import WEATHER_COLUMNS, find_malformed_gamedays
from formbook.plans.align import align_spreads
from formbook.plans.inputs import RawInputs
from formbook.quality import estimates
from formbook.quality.integrity import find_ignored_corrections, build_integrity_report
from formbook.quality.profile import profile_play_columns
from formbook.sources.schemas import PLAYS, SCHEDULES, WEEKLY_DATA, WEEKLY_STATS
from formbook.sources.scratch import new_scratch_path


def play_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the play columns per season, reporting which are all null, hold unparsable numbers or could be integers."""
    return profile_play_columns(RawInputs(spark, data_dir).raw(PLAYS))


def input_integrity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicates, invalid values and referential integrity violations in the raw tables per season."""
    inputs = RawInputs(spark, data_dir)
    return build_integrity_report(
        inputs.raw(SCHEDULES), inputs.raw(PLAYS), inputs.raw(WEEKLY_STATS)
    )


def align_spread_signs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which seasons have reversed spread signs in the store or feed. The job also writes aligned copies of both."""
    return align_spreads(spark, data_dir, new_scratch_path(spark, "aligned"))


def schedule_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return games with an unparsable date. These sort last when computing team form."""
    return find_malformed_gamedays(RawInputs(spark, data_dir).raw(SCHEDULES))


def discarded_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return feed corrections to player statistics that ingestion ignores because stored rows take precedence."""
    inputs = RawInputs(spark, data_dir)
    return find_ignored_corrections(
        inputs.raw(WEEKLY_STATS), inputs.raw(WEEKLY_DATA.feed), WEEKLY_STATS.key
    )


def approx_weather_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate median temperature and wind for outdoor games per season."""
    return estimates.estimate_weather_medians(
        RawInputs(spark, data_dir).distinct(
            SCHEDULES, ["season", "roof", *WEATHER_COLUMNS]
        )
    )


def approx_play_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate quantiles of yards and EPA by season, play type and down."""
    return estimates.estimate_play_quantiles(
        RawInputs(spark, data_dir).cleaned(PLAYS, estimates.QUANTILE_INPUTS)
    )


def approx_season_cardinalities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate distinct counts of games, drives, players and player weeks in the plays, per season and overall."""
    return estimates.estimate_season_cardinalities(
        RawInputs(spark, data_dir).raw(PLAYS)
    )
