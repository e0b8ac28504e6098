"""Aggregate cleaned plays into per-team game statistics."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from formbook.operators.columns import (
    ensure_columns,
    fill_nulls_with_zero,
    to_aliased_columns,
    filter_not_null,
    require_columns,
    with_sql_columns,
)

FLAG_INPUTS = (
    "play_type",
    "down",
    "ydstogo",
    "yardline_100",
    "yards_gained",
    "touchdown",
    "first_down",
    "interception",
    "fumble_lost",
)
OFFENSE_INPUTS = ("posteam", *FLAG_INPUTS, "epa", "penalty_yards")
DEFENSE_INPUTS = ("defteam", *FLAG_INPUTS, "epa", "penalty_yards")
EFFICIENCY_INPUTS = (*OFFENSE_INPUTS, "defteam")
DRIVE_INPUTS = ("drive_id", "posteam", "yardline_100", "touchdown", "field_goal_result")
PACE_INPUTS = ("season", "week", "posteam", "play_type")


@dataclass(frozen=True)
class PlayRules:
    """Thresholds for explosive plays and the red zone (yards), and early-down success (fraction of yards to go)."""

    explosive_run: int = 10
    explosive_pass: int = 20
    red_zone: int = 20
    first_down_success: float = 0.4
    second_down_success: float = 0.6


# Every touchdown is credited to the team in possession, regardless of who scored it.
_SCORING_PLAY = "touchdown = 1 OR field_goal_result = 'made'"

# Aggregations over flagged plays. All penalty yards are charged to the team in possession.
_PLAY_AGGREGATES = {
    "plays": "count(*)",
    "yards": "sum(yards)",
    "redzone_attempts": "count_if(is_redzone_attempt)",
    "redzone_tds": "count_if(is_redzone_td)",
    "third_down_attempts": "count_if(is_third_down_attempt)",
    "third_down_conversions": "count_if(is_third_down_conversion)",
    "turnovers": "count_if(turnover_committed)",
    "explosive_plays": "count_if(is_explosive_play)",
    "successes": "count_if(is_success)",
    "penalty_yards": "sum(coalesce(double(penalty_yards), 0))",
}
# Offensive and defensive output columns, each mapped to its source aggregate.
_OFFENSE_COLUMNS = {
    "total_offensive_plays": "plays",
    "total_offensive_yards": "yards",
    "redzone_attempts": "redzone_attempts",
    "redzone_tds": "redzone_tds",
    "third_down_attempts": "third_down_attempts",
    "third_down_conversions": "third_down_conversions",
    "turnovers_committed": "turnovers",
    "offensive_explosive_plays": "explosive_plays",
    "offensive_successes": "successes",
    "penalty_yards_committed": "penalty_yards",
}
_DEFENSE_COLUMNS = {
    "total_defensive_plays_faced": "plays",
    "total_defensive_yards_allowed": "yards",
    "turnovers_forced": "turnovers",
    "explosive_plays_allowed": "explosive_plays",
    "penalty_yards_forced": "penalty_yards",
}

# Per-drive aggregations over plays. The first play may have a null yard line, as kickoffs do.
_DRIVE_AGGREGATES = {
    "start_yardline": "min_by(yardline_100, play_id) FILTER (WHERE yardline_100 IS NOT NULL)",
    "is_drive_successful": f"max(if({_SCORING_PLAY}, 1, 0))",
}
# Metrics per game and team, aggregated over drives.
_DRIVE_METRICS = {
    "offensive_drive_success_rate": "coalesce(avg(is_drive_successful) FILTER (WHERE drive_id IS NOT NULL), 0)",
    "avg_starting_field_position": "coalesce(avg(start_yardline) FILTER (WHERE drive_id IS NOT NULL), 0)",
}


def _safe_ratio_sql(numerator: str, denominator: str) -> str:
    return f"coalesce(try_divide({numerator}, {denominator}), 0)"


# Metrics per game and team, derived from offensive and defensive totals. Only the two EPA means are nullable.
_EFFICIENCY_METRICS = {
    "redzone_td_pct": _safe_ratio_sql("redzone_tds", "redzone_attempts"),
    "third_down_conv_pct": _safe_ratio_sql(
        "third_down_conversions", "third_down_attempts"
    ),
    "turnover_differential": "turnovers_forced - turnovers_committed",
    "offensive_epa_per_play": "offensive_epa_per_play",
    "defensive_epa_per_play_allowed": "defensive_epa_per_play_allowed",
    "net_yards_per_play": _safe_ratio_sql(
        "total_offensive_yards - total_defensive_yards_allowed",
        "total_offensive_plays + total_defensive_plays_faced",
    ),
    "penalty_differential": "penalty_yards_forced - penalty_yards_committed",
    "offensive_explosive_play_rate": _safe_ratio_sql(
        "offensive_explosive_plays", "total_offensive_plays"
    ),
    "defensive_explosive_play_rate_allowed": _safe_ratio_sql(
        "explosive_plays_allowed", "total_defensive_plays_faced"
    ),
    "offensive_success_rate": _safe_ratio_sql(
        "offensive_successes", "total_offensive_plays"
    ),
}

PLAY_METRICS = (*_EFFICIENCY_METRICS, *_DRIVE_METRICS)
"""The twelve metrics of a team's performance in a game."""


def _build_flag_conditions(rules: PlayRules) -> dict[str, str]:
    red_zone_condition = (
        f"yardline_100 <= {rules.red_zone} AND play_type IN ('pass', 'run')"
    )
    return {
        "is_redzone_attempt": red_zone_condition,
        "is_redzone_td": f"{red_zone_condition} AND touchdown = 1",
        "is_third_down_attempt": "down = 3",
        "is_third_down_conversion": "down = 3 AND first_down = 1",
        "is_explosive_play": (
            f"yards >= CASE play_type WHEN 'run' THEN {rules.explosive_run} WHEN 'pass' THEN {rules.explosive_pass} END"
        ),
        "turnover_committed": "interception = 1 OR fumble_lost = 1",
        "is_success": f"""CASE WHEN down = 1 THEN yards >= {rules.first_down_success}D * ydstogo
                               WHEN down = 2 THEN yards >= {rules.second_down_success}D * ydstogo
                               WHEN down IN (3, 4) THEN first_down = 1 END""",
        "is_scoring_play": _SCORING_PLAY,
    }


PLAY_FLAGS = tuple(_build_flag_conditions(PlayRules()))


def with_play_flags(plays: DataFrame, rules: PlayRules = PlayRules()) -> DataFrame:
    """Add ``yards`` (yards gained as an integer) and ``PLAY_FLAGS``. Flags that evaluate to null become false."""
    require_columns(plays, FLAG_INPUTS, "pbp")
    plays = ensure_columns(plays, {"field_goal_result": "string"})
    plays = with_sql_columns(plays, {"yards": "bigint(coalesce(yards_gained, 0))"})
    return with_sql_columns(
        plays,
        {
            name: f"coalesce({sql}, false)"
            for name, sql in _build_flag_conditions(rules).items()
        },
    )


def compute_offense_stats(
    plays: DataFrame,
    game_keys: Sequence[str] = ("game_id",),
    rules: PlayRules = PlayRules(),
) -> DataFrame:
    """Compute offensive totals and mean EPA, grouped by ``game_keys`` and team in possession."""
    return _aggregate_side_stats(
        with_play_flags(plays, rules),
        game_keys,
        "posteam",
        _OFFENSE_COLUMNS,
        "offensive_epa_per_play",
    )


def compute_defense_stats(
    plays: DataFrame,
    game_keys: Sequence[str] = ("game_id",),
    rules: PlayRules = PlayRules(),
) -> DataFrame:
    """Compute defensive totals and mean EPA allowed, grouped by ``game_keys`` and defending team."""
    return _aggregate_side_stats(
        with_play_flags(plays, rules),
        game_keys,
        "defteam",
        _DEFENSE_COLUMNS,
        "defensive_epa_per_play_allowed",
    )


def _aggregate_side_stats(
    flagged_plays: DataFrame,
    game_keys: Sequence[str],
    team_col: str,
    column_mapping: Mapping[str, str],
    epa_alias: str,
) -> DataFrame:
    agg_exprs = {
        name: _PLAY_AGGREGATES[agg_name] for name, agg_name in column_mapping.items()
    }
    by_team = filter_not_null(flagged_plays, [team_col]).groupBy(
        *game_keys, col(team_col).alias("team")
    )
    return by_team.agg(*to_aliased_columns({**agg_exprs, epa_alias: "avg(epa)"}))


def compute_drive_outcomes(
    plays: DataFrame, game_keys: Sequence[str] = ("game_id",)
) -> DataFrame:
    """Compute play count, play ID range, starting yard line and scoring flag per game, drive and team in possession."""
    require_columns(plays, DRIVE_INPUTS, "pbp")
    play_range_exprs = {
        "plays": "count(*)",
        "first_play_id": "min(play_id)",
        "last_play_id": "max(play_id)",
    }
    by_drive = filter_not_null(plays, ["drive_id", "posteam"]).groupBy(
        *game_keys, "drive_id", col("posteam").alias("team")
    )
    return by_drive.agg(*to_aliased_columns({**play_range_exprs, **_DRIVE_AGGREGATES}))


def compute_drive_stats(plays: DataFrame) -> DataFrame:
    """Compute drive count, scoring rate and mean starting field position per game and team."""
    return (
        compute_drive_outcomes(plays)
        .groupBy("game_id", "team")
        .agg(*to_aliased_columns({"drives": "count(*)", **_DRIVE_METRICS}))
    )


def compute_team_efficiency(
    plays: DataFrame,
    rules: PlayRules = PlayRules(),
    game_keys: Sequence[str] = ("game_id",),
) -> DataFrame:
    """Compute ``PLAY_METRICS`` by ``game_keys`` and team, omitting the drive metrics if there is no ``drive_id`` column.

    Offence, defence and drive metrics are computed in a single pass with no joins: each play is unpivoted into
    one row per team, then aggregated first by drive and then by game.
    """
    has_drives = "drive_id" in plays.columns
    require_columns(
        plays, (*EFFICIENCY_INPUTS, *(DRIVE_INPUTS if has_drives else ())), "pbp"
    )
    flagged_plays = with_play_flags(
        ensure_columns(plays, {"drive_id": "bigint"}), rules
    )
    team_plays = flagged_plays.selectExpr(
        "*", "stack(2, posteam, true, defteam, false) AS (team, has_ball)"
    )
    partial_totals = (
        team_plays.filter("team IS NOT NULL")
        .groupBy(
            *game_keys,
            "team",
            "has_ball",
            expr("if(has_ball, drive_id, NULL) AS drive_id"),
        )
        .agg(
            *to_aliased_columns(
                {
                    **_PLAY_AGGREGATES,
                    **_DRIVE_AGGREGATES,
                    "epa": "sum(epa)",
                    "epa_plays": "count(epa)",
                }
            )
        )
    )

    def build_side_aggregates(
        column_mapping: Mapping[str, str], epa_alias: str, condition: str
    ) -> dict[str, str]:
        agg_exprs = {
            name: f"sum({agg_name}) FILTER (WHERE {condition})"
            for name, agg_name in column_mapping.items()
        }
        return {
            **agg_exprs,
            epa_alias: f"try_divide(sum(epa) FILTER (WHERE {condition}), sum(epa_plays) FILTER (WHERE {condition}))",
        }

    drive_metrics = _DRIVE_METRICS if has_drives else {}
    game_totals = partial_totals.groupBy(*game_keys, "team").agg(
        *to_aliased_columns(
            build_side_aggregates(
                _OFFENSE_COLUMNS, "offensive_epa_per_play", "has_ball"
            )
        ),
        *to_aliased_columns(
            build_side_aggregates(
                _DEFENSE_COLUMNS, "defensive_epa_per_play_allowed", "NOT has_ball"
            )
        ),
        *to_aliased_columns(drive_metrics),
    )
    return fill_nulls_with_zero(
        game_totals, [*_OFFENSE_COLUMNS, *_DEFENSE_COLUMNS]
    ).select(
        *game_keys, "team", *to_aliased_columns(_EFFICIENCY_METRICS), *drive_metrics
    )


def compute_team_pace(plays: DataFrame) -> DataFrame:
    """Compute total, run and pass play counts and the run/pass ratio per season, week and team.

    The ratio uses a denominator of 1 when there are no pass plays.
    """
    count_exprs = {
        "pace": "count(*)",
        "run_plays": "count_if(play_type = 'run')",
        "pass_plays": "count_if(play_type = 'pass')",
    }
    by_week = plays.filter("posteam IS NOT NULL").groupBy(
        "season", "week", col("posteam").alias("team")
    )
    return by_week.agg(*to_aliased_columns(count_exprs)).selectExpr(
        "*", "run_plays / greatest(pass_plays, 1) AS run_pass_ratio"
    )
