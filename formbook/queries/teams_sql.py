"""DuckDB SQL for the game and team form queries."""

from formbook.queries.inputs_sql import (
    CLEANED_GAMES,
    EXTRAS,
    GAME_FEED,
    GAMES,
    PLAYER_WEEKS,
    WINDOWS,
    parse_date_sql,
    expand_template,
    lagged_mean_sql,
    lagged_means,
    latest_by_key_sql,
)
from formbook.queries.plays_sql import TEAM_DRIVE_STATS, TEAM_GAME_EFFICIENCY

SCORE_METRICS = "team_score opponent_score team_score_differential"
PLAY_METRICS = """redzone_td_pct third_down_conv_pct turnover_differential offensive_epa_per_play
    defensive_epa_per_play_allowed net_yards_per_play penalty_differential offensive_explosive_play_rate
    defensive_explosive_play_rate_allowed offensive_success_rate offensive_drive_success_rate
    avg_starting_field_position"""
_TEAM_WINDOW_SPEC = "PARTITION BY team ORDER BY gameday NULLS LAST, game_id"


def _team_perspective_sql(games_table: str) -> str:
    def build_side_sql(
        side: str, opponent_side: str, is_home: int, win_operator: str, spread_sign: str
    ) -> str:
        return f"""
        SELECT game_id, {side}_team AS team, {opponent_side}_team AS opponent, season, week, {parse_date_sql("gameday")} AS gameday,
            {is_home} AS is_home, {side}_score AS team_score, {opponent_side}_score AS opponent_score,
            {side}_score - {opponent_side}_score AS team_score_differential, ({side}_score {win_operator} {opponent_side}_score)::INT AS team_win,
            {side}_rest AS team_rest, total, total_line,
            CASE WHEN total > total_line THEN 1 WHEN total < total_line THEN 0 ELSE 0.5e0 END AS total_over,
            {side}_moneyline AS team_moneyline, {spread_sign}spread_line AS team_spread_line,
            -team_spread_line AS opponent_spread_line, {side}_spread_odds AS team_spread_odds
        FROM {games_table}"""

    return f"{build_side_sql('home', 'away', 1, '>', '')} UNION ALL {build_side_sql('away', 'home', 0, '>=', '-')}"


def _score_form_sql(games_table: str) -> str:
    return f"""
    SELECT game_id, team, season, week, is_home, {lagged_means(SCORE_METRICS, _TEAM_WINDOW_SPEC, "#_games")}
    FROM ({_team_perspective_sql(games_table)})"""


GAME_OUTCOMES = f"""
    SELECT game_id, season, week, home_score - away_score AS score_differential,
        abs(home_score - away_score) AS abs_score_differential, (home_score > away_score)::INT AS home_win,
        CASE WHEN total > total_line THEN 1 WHEN total < total_line THEN 0 ELSE 0.5e0 END AS total_over,
        CASE WHEN total != total_line THEN (total > total_line)::INT END AS total_over_label,
        (nullif(home_score - away_score + spread_line, 0) > 0)::INT AS home_cover_spread
    FROM {GAMES}"""

TEAM_PERSPECTIVE = _team_perspective_sql(GAMES)

TEAM_SCORE_FORM = _score_form_sql(GAMES)

_LATEST_ROLLING_MEANS = ", ".join(
    f"avg(@) FILTER (age <= {window}) AS rolling_@_{window}_games" for window in WINDOWS
)
CURRENT_TEAM_FORM = f"""
    SELECT team, count(*) AS games_played, max(game_id) FILTER (age = 1) AS last_game_id, {expand_template(_LATEST_ROLLING_MEANS, SCORE_METRICS)}
    FROM (
        SELECT *, count(*) OVER (PARTITION BY team) + 1 - row_number() OVER ({_TEAM_WINDOW_SPEC}) AS age
        FROM ({TEAM_PERSPECTIVE}) WHERE team_score_differential IS NOT NULL)
    GROUP BY team"""

_UPDATED_GAMES = f"""(
    SELECT * FROM {GAMES} WHERE game_id NOT IN (SELECT game_id FROM schedules_feed)
    UNION ALL BY NAME SELECT * FROM {latest_by_key_sql(GAME_FEED, "game_id")})"""
_FORM_COLUMNS = " ".join(
    f"rolling_{metric}_{window}_games"
    for metric in SCORE_METRICS.split()
    for window in WINDOWS
)
INCREMENTAL_TEAM_FORM = f"""
    SELECT game_id, team, if(earlier.season IS NULL, 'inserted', 'updated') AS change_type,
        {expand_template("later.@", _FORM_COLUMNS)}
    FROM ({_score_form_sql(_UPDATED_GAMES)}) later LEFT JOIN ({TEAM_SCORE_FORM}) earlier USING (game_id, team)
    WHERE earlier.season IS NULL OR {expand_template("abs(later.@ - earlier.@) > 1e-9", _FORM_COLUMNS, " OR ")}"""

TEAM_FANTASY_FORM = f"""
    WITH team_weeks AS (
        SELECT recent_team, season, week, sum(coalesce(fantasy_points_ppr, 0)) AS points
        FROM {PLAYER_WEEKS} GROUP BY recent_team, season, week),
    earlier AS (
        SELECT game_id, team, g.season, g.week, points,
            row_number() OVER (PARTITION BY game_id, team ORDER BY w.season DESC, w.week DESC) AS age
        FROM ({TEAM_PERSPECTIVE}) g
        LEFT JOIN team_weeks w ON recent_team = team AND (w.season, w.week) < (g.season, g.week))
    SELECT game_id, team, season, week,
        {expand_template("coalesce(avg(points) FILTER (age <= @), 0) AS team_rolling_fantasy_points_@_weeks", "3 5 8")}
    FROM earlier GROUP BY game_id, team, season, week"""

_FORM_ARRAYS = ", ".join(
    f"[{expand_template(lagged_mean_sql('@', _TEAM_WINDOW_SPEC, window), f'{SCORE_METRICS} {PLAY_METRICS}')}] AS rolling_{window}_games"
    for window in WINDOWS
)
TEAM_GAME_FEATURES = f"""
    SELECT * EXCLUDE ({expand_template("@", PLAY_METRICS)}), {_FORM_ARRAYS}, {expand_template("@", PLAY_METRICS)}
    FROM (
        SELECT sides.*, {expand_template("coalesce(@, 0) AS @", PLAY_METRICS)}
        FROM ({TEAM_PERSPECTIVE}) sides
        LEFT JOIN ({TEAM_GAME_EFFICIENCY}) USING (game_id, team)
        LEFT JOIN ({TEAM_DRIVE_STATS}) USING (game_id, team))"""

_PER_TEAM_COLUMNS = """team_rest team_moneyline team_spread_line team_spread_odds
    rolling_3_games rolling_5_games rolling_8_games
    team_rolling_fantasy_points_3_weeks team_rolling_fantasy_points_5_weeks team_rolling_fantasy_points_8_weeks"""
MATCHUP_TABLE = f"""
    WITH team_games AS MATERIALIZED (
        SELECT * FROM ({TEAM_GAME_FEATURES}) JOIN ({TEAM_FANTASY_FORM}) USING (game_id, team, season, week))
    SELECT g.game_id, g.season, g.week, g.gameday, home_team, away_team,
        home_score - away_score AS score_differential, (home_score > away_score)::INT AS home_win,
        g.total, g.total_line, total_over_odds, total_under_odds, temp AS temperature, wind, precipitation,
        {expand_template("home.@ AS home_@, away.@ AS away_@", _PER_TEAM_COLUMNS)},
        home_blitz_rate, home_starters_out, away_blitz_rate, away_starters_out, game_notes
    FROM {CLEANED_GAMES} g
    JOIN team_games home ON home.game_id = g.game_id AND home.team = home_team
    JOIN team_games away ON away.game_id = g.game_id AND away.team = away_team
    LEFT JOIN {EXTRAS} x ON x.game_id = g.game_id AND x.season = g.season AND x.week = g.week"""
