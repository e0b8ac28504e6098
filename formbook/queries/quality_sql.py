"""DuckDB SQL for the exact (non-approximate) data quality reports on the raw tables."""

from formbook.queries.betting_sql import implied_probability_sql
from formbook.queries.inputs_sql import (
    GAME_FEED,
    GAMES,
    PLAY_DOUBLE_COLUMNS,
    PLAYER_WEEKS,
    PLAYS,
    WEEKLY_DOUBLE_COLUMNS,
    WEEKLY_FEED,
    parse_date_sql,
    expand_template,
    latest_by_key_sql,
    latest_by_key_sql,
    parse_number_sql,
)

_PLAY_STRING_COLUMNS = """game_id posteam defteam play_type field_goal_result passer_player_id receiver_player_id
    rusher_player_id defense_coverage_type defense_man_zone_type play_desc"""
_NUMERIC_STRING_COLUMNS = "air_yards time_to_throw was_pressure"


def _column_profiles_sql(
    columns: str, unparsable_count_expr: str, all_integers_expr: str
) -> str:
    profile_template = f"""
        SELECT season, '@' AS column_name, count(*) AS plays, count(@) AS filled,
            (SELECT count(@) = 0 FROM distinct_plays) AS empty_everywhere,
            ({unparsable_count_expr})::BIGINT AS unparsable, ({all_integers_expr})::BOOLEAN AS all_whole
        FROM distinct_plays GROUP BY season"""
    return expand_template(profile_template, columns, " UNION ALL ")


def _all_integers_sql(numeric_expr: str) -> str:
    return f"count(*) FILTER ({numeric_expr} != floor({numeric_expr})) = 0"


PLAY_COLUMN_PROFILE = f"""
    WITH distinct_plays AS MATERIALIZED {PLAYS}
    {_column_profiles_sql(_PLAY_STRING_COLUMNS, "0", "NULL")}
    UNION ALL {_column_profiles_sql(f"play_id week drive_id pff_grade {PLAY_DOUBLE_COLUMNS}", "0", _all_integers_sql("@"))}
    UNION ALL {_column_profiles_sql(_NUMERIC_STRING_COLUMNS, f"count(@) - count({parse_number_sql('@')})", _all_integers_sql(parse_number_sql("@")))}"""

_DUPLICATE_CHECK_TEMPLATE = "SELECT '{check}', season, count(*) - count(DISTINCT ({key})) FROM {table} GROUP BY season"
_VIOLATION_CHECK_TEMPLATE = (
    "SELECT '{check}', season, count(*) FROM {table} t WHERE {fault} GROUP BY season"
)
_ODDS_COLUMNS = "home_moneyline away_moneyline home_spread_odds away_spread_odds total_over_odds total_under_odds"
_PLAYER_GAME_COUNT = f"""(SELECT count(*) FROM {GAMES} g
    WHERE g.season = t.season AND g.week = t.week AND (g.home_team = t.recent_team OR g.away_team = t.recent_team))"""
_CHECKS = [
    _DUPLICATE_CHECK_TEMPLATE.format(
        check="repeated_games", table="schedules", key="game_id"
    ),
    _DUPLICATE_CHECK_TEMPLATE.format(
        check="repeated_plays", table="pbp", key="game_id, play_id"
    ),
    _DUPLICATE_CHECK_TEMPLATE.format(
        check="repeated_player_weeks", table="weekly_stats", key="player_id, week"
    ),
    _VIOLATION_CHECK_TEMPLATE.format(
        check="bad_gameday", table=GAMES, fault=f"{parse_date_sql('gameday')} IS NULL"
    ),
    _VIOLATION_CHECK_TEMPLATE.format(
        check="zero_odds",
        table=GAMES,
        fault=expand_template("@ = 0", _ODDS_COLUMNS, " OR "),
    ),
    _VIOLATION_CHECK_TEMPLATE.format(
        check="total_mismatch", table=GAMES, fault="total != home_score + away_score"
    ),
    _VIOLATION_CHECK_TEMPLATE.format(
        check="played_without_plays",
        table=GAMES,
        fault="home_score + away_score IS NOT NULL AND game_id NOT IN (SELECT game_id FROM pbp)",
    ),
    _VIOLATION_CHECK_TEMPLATE.format(
        check="play_without_game",
        table=PLAYS,
        fault="game_id NOT IN (SELECT game_id FROM schedules)",
    ),
    _VIOLATION_CHECK_TEMPLATE.format(
        check="play_of_wrong_team",
        table=PLAYS,
        fault=f"""EXISTS (SELECT 1 FROM schedules g WHERE g.game_id = t.game_id
            AND ({expand_template("t.@ != g.home_team AND t.@ != g.away_team", "posteam defteam", " OR ")}))""",
    ),
    _VIOLATION_CHECK_TEMPLATE.format(
        check="player_week_without_game",
        table=PLAYER_WEEKS,
        fault=f"{_PLAYER_GAME_COUNT} = 0",
    ),
    _VIOLATION_CHECK_TEMPLATE.format(
        check="player_week_with_several_games",
        table=PLAYER_WEEKS,
        fault=f"{_PLAYER_GAME_COUNT} > 1",
    ),
]
INPUT_INTEGRITY_REPORT = f"""
    SELECT * FROM ({" UNION ALL ".join(_CHECKS)}) checks(check_name, season, violations) WHERE violations > 0"""

SCHEDULE_ERRORS = f"""
    SELECT game_id, season, week, gameday, 'gameday is not a valid yyyy-MM-dd date' AS error
    FROM {GAMES} WHERE gameday IS NOT NULL AND {parse_date_sql("gameday")} IS NULL"""

_CORRECTION_TEMPLATE = """
    SELECT player_id, season, week, '@' AS column_name, s.@::DOUBLE AS stored_value, f.@::DOUBLE AS feed_value
    FROM kept s JOIN fetched f USING (player_id, season, week) WHERE s.@ IS DISTINCT FROM f.@"""
DISCARDED_CORRECTIONS = f"""
    WITH kept AS MATERIALIZED {PLAYER_WEEKS}, fetched AS MATERIALIZED {latest_by_key_sql(WEEKLY_FEED, "player_id, season, week")}
    {expand_template(_CORRECTION_TEMPLATE, WEEKLY_DOUBLE_COLUMNS, " UNION ALL ")}"""

ALIGN_SPREAD_SIGNS = f"""
    WITH games AS (
        SELECT 'store' AS source, * FROM {GAMES}
        UNION ALL BY NAME SELECT 'feed' AS source, * FROM {latest_by_key_sql(GAME_FEED, "game_id")}),
    compared AS (
        SELECT source, season, {implied_probability_sql("home_moneyline")} AS home, {implied_probability_sql("away_moneyline")} AS away,
            CASE WHEN spread_line != 0 AND home != away THEN (spread_line < 0) = (home > away) END AS agrees,
            nullif(sign(home_score - away_score + spread_line), 0) AS given,
            nullif(sign(home_score - away_score - spread_line), 0) AS flipped
        FROM games)
    SELECT source, season, count(*) AS games, count(*) FILTER (agrees) AS agreeing,
        count(*) FILTER (NOT agrees) AS disagreeing, disagreeing > agreeing AS is_reversed,
        count(*) FILTER (given = 1) AS covers_as_given, count(*) FILTER (flipped = 1) AS covers_flipped,
        count(*) FILTER (given IS DISTINCT FROM flipped) AS labels_at_stake
    FROM compared GROUP BY source, season"""
