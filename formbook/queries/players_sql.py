"""DuckDB SQL for the weekly player queries."""

from formbook.queries.inputs_sql import (
    CLEANED_PLAYER_WEEKS,
    PLAYER_WEEKS,
    expand_template,
    lagged_means,
)
from formbook.queries.plays_sql import TEAM_PACE
from formbook.queries.teams_sql import (
    PLAY_METRICS,
    TEAM_GAME_FEATURES,
    TEAM_PERSPECTIVE,
)

_KEY = "player_id, season, week"
_SCORING_COLUMNS = """passing_yards passing_tds interceptions rushing_yards rushing_tds receiving_yards receiving_tds
    receptions fumbles_lost"""
_CORE_METRICS = """passing_yards passing_tds interceptions sacks carries rushing_yards rushing_tds receptions targets
    receiving_yards receiving_tds fantasy_points_ppr fantasy_points_fanduel"""
_SPLIT_METRICS = "fantasy_points_ppr passing_yards rushing_yards receiving_yards"
_PLAYER_WINDOW_SPEC = "PARTITION BY player_id ORDER BY season, week"


def fantasy_points_sql(player_weeks: str) -> str:
    """Build a subquery that adds FanDuel fantasy points to each player week, treating null scoring stats as zero."""
    return f"""(
    SELECT *, 0.04e0 * passing_yards + 4 * passing_tds - interceptions + 0.1e0 * (rushing_yards + receiving_yards)
        + 6 * (rushing_tds + receiving_tds) + 0.5e0 * receptions - fumbles_lost AS fantasy_points_fanduel
    FROM (SELECT * REPLACE ({expand_template("coalesce(@, 0) AS @", _SCORING_COLUMNS)}) FROM {player_weeks}))"""


def _split_form_sql(source: str, split_column: str, suffix: str) -> str:
    """Build a query for lagged rolling means per player and ``split_column``.

    Each row with a null split value gets its own window partition, so it has no history.
    """
    window_spec = f"PARTITION BY player_id, {split_column}, if({split_column} IS NULL, (season, week), NULL) ORDER BY season, week"
    return f"SELECT {_KEY}, {split_column}, {lagged_means(_SPLIT_METRICS, window_spec, suffix)} FROM {source}"


def _form_array_sql(form_query: str, alias: str) -> str:
    return f"(SELECT {_KEY}, list_value(*COLUMNS('^rolling_')) AS {alias} FROM ({form_query}))"


_SCORED_WEEKS = fantasy_points_sql(CLEANED_PLAYER_WEEKS)

PLAYER_GAME_LOOKUP = f"""
    SELECT player_id, w.season, w.week, recent_team, game_id, gameday, is_home
    FROM {PLAYER_WEEKS} w
    LEFT JOIN ({TEAM_PERSPECTIVE}) g ON g.season = w.season AND g.week = w.week AND team = recent_team
    QUALIFY row_number() OVER (
        PARTITION BY player_id, w.season, w.week ORDER BY (opponent = opponent_team) IS NOT TRUE, game_id) = 1"""

PLAYER_FANTASY_POINTS = (
    f"SELECT {_KEY}, recent_team, position, fantasy_points_fanduel FROM {_SCORED_WEEKS}"
)

PLAYER_FORM = f"SELECT {_KEY}, {lagged_means(_CORE_METRICS, _PLAYER_WINDOW_SPEC, '#_weeks')} FROM {_SCORED_WEEKS}"

PLAYER_USAGE_FORM = f"""
    SELECT {_KEY}, {lagged_means("target_share snap_percentage", _PLAYER_WINDOW_SPEC, "#_weeks")} FROM {_SCORED_WEEKS}"""

PLAYER_VS_OPPONENT_FORM = _split_form_sql(
    _SCORED_WEEKS, "opponent_team", "vs_opponent_#_weeks"
)

_WEEKS_WITH_GAMES = f"{_SCORED_WEEKS} JOIN ({PLAYER_GAME_LOOKUP}) USING ({_KEY})"
PLAYER_VENUE_FORM = _split_form_sql(_WEEKS_WITH_GAMES, "is_home", "home_#_weeks")

OPPONENT_ALLOWANCE = f"""
    SELECT season, week, opponent_team, position, count(*) AS players,
        avg(fantasy_points_ppr) AS opp_avg_fantasy_allowed
    FROM {PLAYER_WEEKS} WHERE opponent_team IS NOT NULL AND position IS NOT NULL GROUP BY ALL"""

PREGAME_DEFENSE_RANKS = f"""
    WITH records AS MATERIALIZED (
        SELECT season, week, opponent_team, position,
            count(opp_avg_fantasy_allowed) OVER earlier AS prior_weeks,
            avg(opp_avg_fantasy_allowed) OVER earlier AS prior_avg_allowed
        FROM ({OPPONENT_ALLOWANCE})
        WINDOW earlier AS (
            PARTITION BY season, opponent_team, position
            ORDER BY week RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))
    SELECT r.*, if(r.prior_avg_allowed IS NULL, NULL, 1 + count(better.week))::INT AS defense_rank
    FROM records r LEFT JOIN records better
        ON better.season = r.season AND better.week = r.week AND better.position = r.position
        AND better.prior_avg_allowed < r.prior_avg_allowed - 1e-9
    GROUP BY r.season, r.week, r.opponent_team, r.position, r.prior_weeks, r.prior_avg_allowed"""

_TEAM_COLUMNS = """team_score opponent_score team_score_differential team_win team_rest total total_line total_over
    team_moneyline team_spread_line opponent_spread_line team_spread_odds"""
PLAYER_WEEK_FEATURES = f"""
    SELECT w.*, l.game_id, l.gameday, l.is_home,
        player_form, player_vs_opponent_form, player_venue_form, player_usage_form,
        opp_avg_fantasy_allowed, pace, run_pass_ratio, opponent,
        CASE WHEN t.team IS NOT NULL THEN flatten([
            [{expand_template("@::DOUBLE", _TEAM_COLUMNS)}], rolling_3_games, rolling_5_games, rolling_8_games,
            [{expand_template("@::DOUBLE", PLAY_METRICS)}]]) END AS team_context
    FROM {_SCORED_WEEKS} w
    JOIN ({PLAYER_GAME_LOOKUP}) l USING ({_KEY})
    JOIN {_form_array_sql(PLAYER_FORM, "player_form")} USING ({_KEY})
    JOIN {_form_array_sql(PLAYER_VS_OPPONENT_FORM, "player_vs_opponent_form")} USING ({_KEY})
    JOIN {_form_array_sql(PLAYER_VENUE_FORM, "player_venue_form")} USING ({_KEY})
    JOIN {_form_array_sql(PLAYER_USAGE_FORM, "player_usage_form")} USING ({_KEY})
    LEFT JOIN ({OPPONENT_ALLOWANCE}) USING (season, week, opponent_team, position)
    LEFT JOIN ({TEAM_PACE}) p ON p.season = w.season AND p.week = w.week AND p.team = w.recent_team
    LEFT JOIN ({TEAM_GAME_FEATURES}) t ON t.game_id = l.game_id AND t.team = w.recent_team"""
