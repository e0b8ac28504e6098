"""Cleaning rules for the three raw datasets.

Each function expects input deduplicated by key with NaN converted to null, and skips rules whose columns are missing.
"""

import sys
from collections.abc import Collection, Sequence
from dataclasses import dataclass
from itertools import compress

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, coalesce, col, lit, when

from formbook.functions.dates import parse_date
from formbook.functions.numbers import DECIMAL_NUMBER_PATTERN, parse_number
from formbook.operators.columns import (
    fill_nulls_with_zero,
    existing_columns,
    quoted,
    select_by_name,
    with_sql_columns,
)
from formbook.operators.ranking import exact_medians

# Game IDs from other data providers, which are nearly always null.
EXTERNAL_ID_COLUMNS = ("nfl_detail_id", "pff", "ftn")
# Roof types treated as indoor, where weather does not apply.
INDOOR_ROOFS = ("Dome", "Retr. Roof-Closed")
WEATHER_COLUMNS = ("temp", "wind")
# SQL expressions that fill nulls in schedule columns with default values.
SCHEDULE_DEFAULTS = {
    "overtime": "CAST(coalesce(overtime, 0) AS INT)",
    "surface": "coalesce(surface, 'Unknown')",
}

# Weekly metrics that the source leaves null when they don't apply to the player's role.
ADVANCED_METRICS = (
    "target_share",
    "passing_epa",
    "rushing_epa",
    "receiving_epa",
    "pacr",
    "racr",
    "dakota",
    "wopr",
    "air_yards_share",
)

# Event count columns, where null means the event did not occur.
PLAY_EVENTS = tuple("""
    assist_tackle complete_pass extra_point_attempt extra_point_blocked field_goal_attempt field_goal_blocked
    first_down_pass first_down_penalty first_down_rush fourth_down_converted fourth_down_failed fumble_forced
    fumble_lost fumble_recovery_2pt fumble_recovery_defense fumble_recovery_fumble fumble_recovery_opponent
    interception interception_defense pass_attempt passing_2pt_conversions penalty_yards punt_blocked qb_hit
    qb_hit_defense qb_scramble receiving_2pt_conversions rush_attempt rushing_2pt_conversions sack sack_defense
    safety solo_tackle special_teams_tds tackles_for_loss third_down_converted third_down_failed touchdown
    two_point_attempt was_pressure
    """.split())
# Counts of players on the field, which are zero-filled and always cast to integers.
PLAYER_COUNTS = ("n_offense", "n_defense")
# The remaining numeric play columns, where nulls are preserved.
PLAY_MEASURES = tuple("""
    air_epa air_wpa air_yards away_wp away_wp_post comp_air_epa comp_air_wpa comp_yac_epa comp_yac_wpa cp cpoe
    down dropback ep epa fg_make_prob home_wp home_wp_post kick_distance kickoff_distance
    lateral_fumble_recovery_yards lateral_interception_yards lateral_kickoff_return_yards
    lateral_punt_return_yards lateral_rec_yards lateral_return_yards lateral_rush_yards lateral_yards
    ngs_air_yards no_huddle pass_block_att pass_net_epa pass_rush_att punt_distance qb_epa qb_hit_att qtr
    return_yards rpo_snap run_block_att rush_net_epa shotgun special_teams_fg_attempt
    special_teams_kickoff_attempt special_teams_misc_attempt special_teams_play special_teams_punt_attempt
    td_prob time_to_throw vegas_wp vegas_wpa wpa xpass yac_epa yac_wpa yards_after_catch yards_gained ydstogo
    yrdln
    """.split())
ZERO_FILLED_PLAY_COLUMNS = (*PLAY_EVENTS, *PLAYER_COUNTS)
NUMERIC_PLAY_COLUMNS = (*ZERO_FILLED_PLAY_COLUMNS, *PLAY_MEASURES)


def is_indoor(games: DataFrame) -> Column:
    """Return whether a game is played under a closed roof. Unknown roof types are treated as outdoor."""
    if "roof" not in games.columns:
        return lit(False)
    return coalesce(col("roof").isin(*INDOOR_ROOFS), lit(False))


def clean_schedules(games: DataFrame) -> DataFrame:
    """Drop external IDs, parse ``gameday`` (null if malformed), fill defaults and impute missing weather."""
    games = games.drop(*EXTERNAL_ID_COLUMNS)
    games = with_sql_columns(
        games,
        {
            name: SCHEDULE_DEFAULTS[name]
            for name in existing_columns(games, SCHEDULE_DEFAULTS)
        },
    )
    if "gameday" in games.columns:
        games = games.withColumn("gameday", parse_date(col("gameday")))
    return _impute_weather(games)


def _impute_weather(games: DataFrame) -> DataFrame:
    """Fill null weather values with 0 for indoor games, otherwise with the season's outdoor median if available."""
    weather_cols = existing_columns(games, WEATHER_COLUMNS)
    if not weather_cols:
        return games
    indoor = is_indoor(games)
    outdoor_weather = games.withColumns(
        {name: when(~indoor, col(name)) for name in weather_cols}
    )
    season_medians = broadcast(
        exact_medians(outdoor_weather, ["season"], weather_cols, band_width=0.25)
    )
    imputed_cols = {
        name: coalesce(name, when(indoor, 0.0).otherwise(col(f"median_{name}")))
        for name in weather_cols
    }
    return select_by_name(
        games.join(season_medians, "season", "left").withColumns(imputed_cols),
        games.columns,
    )


def flip_spread(games: DataFrame, condition: Column | bool = True) -> DataFrame:
    """Negate ``spread_line`` for rows matching ``condition``.

    Use this for sources where a positive line favours the home team; in Formbook a negative line does.
    """
    if "spread_line" not in games.columns:
        return games
    spread_line = col("spread_line")
    return games.withColumn(
        "spread_line", when(lit(condition), 0 - spread_line).otherwise(spread_line)
    )


def find_malformed_gamedays(games: DataFrame) -> DataFrame:
    """Return one error row per raw game whose ``gameday`` is non-null but not a valid date."""
    raw_gameday = col("gameday")
    return (
        games.filter(raw_gameday.isNotNull() & parse_date(raw_gameday).isNull())
        .select("game_id", "season", "week", "gameday")
        .distinct()
        .withColumn("error", lit("gameday is not a valid yyyy-MM-dd date"))
    )


def clean_weekly_stats(player_weeks: DataFrame) -> DataFrame:
    """Zero-fill the advanced metrics."""
    return fill_nulls_with_zero(player_weeks, ADVANCED_METRICS)


def get_string_typed_numeric_columns(plays: DataFrame) -> list[str]:
    """Return the numeric play columns that are typed as strings in ``plays``."""
    return [
        name
        for name, dtype in plays.dtypes
        if dtype == "string" and name in NUMERIC_PLAY_COLUMNS
    ]


def parse_play_numbers(plays: DataFrame) -> DataFrame:
    """Parse string-typed numeric columns as doubles; invalid values become null."""
    parsed_cols = {
        name: parse_number(col(name))
        for name in get_string_typed_numeric_columns(plays)
    }
    return plays.withColumns(parsed_cols) if parsed_cols else plays


def clean_plays(plays: DataFrame) -> DataFrame:
    """Parse numeric strings, zero-fill event and player counts, and truncate player counts to integers."""
    filled_plays = fill_nulls_with_zero(
        parse_play_numbers(plays), ZERO_FILLED_PLAY_COLUMNS
    )
    return _cast_to_bigint(filled_plays, existing_columns(filled_plays, PLAYER_COUNTS))


def _cast_to_bigint(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    return with_sql_columns(df, {name: f"CAST({name} AS BIGINT)" for name in columns})


@dataclass(frozen=True)
class PlayLayout:
    """Compact storage layout for cleaned plays: ``empty`` columns are dropped and ``whole`` columns cast to integers."""

    empty: tuple[str, ...]
    whole: tuple[str, ...]

    def apply(self, cleaned_plays: DataFrame) -> DataFrame:
        """Cast the integer-valued columns to bigint and drop the all-null columns."""
        return _cast_to_bigint(cleaned_plays, self.whole).drop(*self.empty)


def build_layout_conditions(raw_plays: DataFrame) -> dict[str, str]:
    """Build the SQL predicates used to infer the layout.

    ``filled`` predicates match non-null values, and ``fractional`` predicates match event values that can't
    safely be cast to bigint.
    """
    string_cols = get_string_typed_numeric_columns(raw_plays)

    def build_fractional_condition(name: str) -> str:
        if name not in string_cols:
            return f"{name} != rint({name}) OR abs({name}) >= 1e18"
        abs_value_sql = f"if({name} RLIKE r'{DECIMAL_NUMBER_PATTERN}', abs(try_cast({name} AS double)), NULL)"
        return f"{abs_value_sql} != rint({abs_value_sql}) OR {abs_value_sql} BETWEEN 1e18 AND {sys.float_info.max}D"

    not_null_conditions = {
        f"filled:{name}": f"{quoted(name)} IS NOT NULL" for name in raw_plays.columns
    }
    return not_null_conditions | {
        f"fractional:{name}": build_fractional_condition(name)
        for name in existing_columns(raw_plays, PLAY_EVENTS)
    }


def infer_play_layout(
    raw_plays: DataFrame, matched_conditions: Collection[str] | None = None
) -> PlayLayout:
    """Infer the layout from the ``build_layout_conditions`` predicates that match at least one play.

    If ``matched_conditions`` is omitted, it is computed with a single scan of ``raw_plays``.
    """
    if matched_conditions is None:
        conditions = build_layout_conditions(raw_plays)
        (flags,) = raw_plays.selectExpr(
            f"array({', '.join(f'bool_or({sql})' for sql in conditions.values())})"
        ).first()
        matched_conditions = set(compress(conditions, flags))
    return PlayLayout(
        empty=tuple(
            name
            for name in raw_plays.columns
            if f"filled:{name}" not in matched_conditions
        ),
        whole=tuple(
            name
            for name in existing_columns(raw_plays, PLAY_EVENTS)
            if f"fractional:{name}" not in matched_conditions
        ),
    )
