"""DuckDB SQL for the queries on plays and drives."""

from formbook.queries.inputs_sql import PLAYS


def flagged_plays_sql(plays: str) -> str:
    """Build a subquery that adds yards gained, truncated to an integer, and the play flags to each play."""
    return f"""(
    SELECT *,
        (yardline_100 <= 20 AND play_type IN ('pass', 'run')) IS TRUE AS is_redzone_attempt,
        (is_redzone_attempt AND touchdown = 1) IS TRUE AS is_redzone_td,
        (down = 3) IS TRUE AS is_third_down_attempt,
        (down = 3 AND first_down = 1) IS TRUE AS is_third_down_conversion,
        (play_type = 'run' AND yards >= 10 OR play_type = 'pass' AND yards >= 20) IS TRUE AS is_explosive_play,
        (interception = 1 OR fumble_lost = 1) IS TRUE AS turnover_committed,
        (down = 1 AND yards >= 0.4e0 * ydstogo OR down = 2 AND yards >= 0.6e0 * ydstogo
            OR down IN (3, 4) AND first_down = 1) IS TRUE AS is_success,
        (touchdown = 1 OR field_goal_result = 'made') IS TRUE AS is_scoring_play
    FROM (SELECT *, trunc(coalesce(yards_gained, 0))::BIGINT AS yards FROM {plays}))"""


def offense_totals(plays: str) -> str:
    """Build a query that aggregates offensive totals per team and game."""
    return f"""
    SELECT game_id, posteam AS team, count(*) AS total_offensive_plays, sum(yards)::BIGINT AS total_offensive_yards,
        count(*) FILTER (is_redzone_attempt) AS redzone_attempts,
        count(*) FILTER (is_redzone_td) AS redzone_tds,
        count(*) FILTER (is_third_down_attempt) AS third_down_attempts,
        count(*) FILTER (is_third_down_conversion) AS third_down_conversions,
        count(*) FILTER (turnover_committed) AS turnovers_committed,
        count(*) FILTER (is_explosive_play) AS offensive_explosive_plays,
        count(*) FILTER (is_success) AS offensive_successes,
        coalesce(sum(penalty_yards), 0) AS penalty_yards_committed,
        avg(epa) AS offensive_epa_per_play
    FROM {flagged_plays_sql(plays)} WHERE posteam IS NOT NULL GROUP BY game_id, posteam"""


PLAY_FLAGS = f"""
    SELECT game_id, play_id, yards, is_redzone_attempt, is_redzone_td, is_third_down_attempt,
        is_third_down_conversion, is_explosive_play, turnover_committed, is_success, is_scoring_play
    FROM {flagged_plays_sql(PLAYS)}"""

OFFENSE_GAME_STATS = offense_totals(PLAYS)

DEFENSE_GAME_STATS = f"""
    SELECT game_id, defteam AS team, count(*) AS total_defensive_plays_faced,
        sum(yards)::BIGINT AS total_defensive_yards_allowed,
        count(*) FILTER (turnover_committed) AS turnovers_forced,
        count(*) FILTER (is_explosive_play) AS explosive_plays_allowed,
        coalesce(sum(penalty_yards), 0) AS penalty_yards_forced,
        avg(epa) AS defensive_epa_per_play_allowed
    FROM {flagged_plays_sql(PLAYS)} WHERE defteam IS NOT NULL GROUP BY game_id, defteam"""

DRIVES = f"""
    SELECT game_id, drive_id, posteam AS team, count(*) AS plays,
        min(play_id) AS first_play_id, max(play_id) AS last_play_id,
        first(yardline_100 ORDER BY play_id) FILTER (yardline_100 IS NOT NULL) AS start_yardline,
        bool_or(is_scoring_play)::INT AS is_drive_successful
    FROM {flagged_plays_sql(PLAYS)} WHERE drive_id IS NOT NULL AND posteam IS NOT NULL GROUP BY game_id, drive_id, posteam"""

DRIVE_OUTCOMES = f"SELECT * EXCLUDE (first_play_id, last_play_id) FROM ({DRIVES})"

TEAM_DRIVE_STATS = f"""
    SELECT game_id, team, count(*) AS drives, avg(is_drive_successful) AS offensive_drive_success_rate,
        coalesce(avg(start_yardline), 0) AS avg_starting_field_position
    FROM ({DRIVES}) GROUP BY game_id, team"""

TEAM_GAME_EFFICIENCY = f"""
    SELECT game_id, team,
        coalesce(redzone_tds / nullif(redzone_attempts, 0), 0) AS redzone_td_pct,
        coalesce(third_down_conversions / nullif(third_down_attempts, 0), 0) AS third_down_conv_pct,
        coalesce(turnovers_forced, 0) - coalesce(turnovers_committed, 0) AS turnover_differential,
        offensive_epa_per_play, defensive_epa_per_play_allowed,
        (coalesce(total_offensive_yards, 0) - coalesce(total_defensive_yards_allowed, 0))
            / (coalesce(total_offensive_plays, 0) + coalesce(total_defensive_plays_faced, 0)) AS net_yards_per_play,
        coalesce(penalty_yards_forced, 0) - coalesce(penalty_yards_committed, 0) AS penalty_differential,
        coalesce(offensive_explosive_plays / total_offensive_plays, 0) AS offensive_explosive_play_rate,
        coalesce(explosive_plays_allowed / total_defensive_plays_faced, 0) AS defensive_explosive_play_rate_allowed,
        coalesce(offensive_successes / total_offensive_plays, 0) AS offensive_success_rate
    FROM ({OFFENSE_GAME_STATS}) FULL JOIN ({DEFENSE_GAME_STATS}) USING (game_id, team)"""

TEAM_PACE = f"""
    SELECT season, week, posteam AS team, count(*) AS pace,
        count(*) FILTER (play_type = 'run') AS run_plays, count(*) FILTER (play_type = 'pass') AS pass_plays,
        run_plays / if(pass_plays = 0, 1, pass_plays) AS run_pass_ratio
    FROM {PLAYS} WHERE posteam IS NOT NULL GROUP BY season, week, posteam"""
