"""DuckDB SQL for the final output of the streaming jobs, computed in batch over the full tables."""

from formbook.queries.betting_sql import OPEN_VALUE_BETS
from formbook.queries.inputs_sql import (
    GAME_FEED,
    GAMES,
    PLAY_FEED,
    expand_template,
    latest_by_key_sql,
)
from formbook.queries.loading_sql import INGEST_WEEKLY_STATS
from formbook.queries.players_sql import fantasy_points_sql
from formbook.queries.plays_sql import DRIVES, offense_totals

STREAM_INGEST_PLAYS = f"""
    SELECT * FROM {PLAY_FEED} ANTI JOIN pbp USING (season, game_id, play_id)
    QUALIFY feed_id = min(feed_id) OVER (PARTITION BY season, game_id, play_id)"""

STREAM_UPSERT_SCHEDULES = f"""
    SELECT * EXCLUDE (feed_id, fetched_at), feed_id, fetched_at FROM (
        SELECT * FROM {GAMES} ANTI JOIN schedules_feed USING (season, game_id)
        UNION ALL BY NAME SELECT * FROM {latest_by_key_sql(GAME_FEED, "season, game_id")})"""

STREAM_OFFENSE_TOTALS = f"""
    SELECT game_id, team, total_offensive_plays, total_offensive_yards, turnovers_committed, third_down_attempts,
        third_down_conversions, offensive_epa_per_play
    FROM ({offense_totals(latest_by_key_sql(PLAY_FEED, "game_id, play_id"))})"""

STREAM_DRIVE_OUTCOMES = DRIVES

STREAM_PLAYER_FORM = f"""
    SELECT player_id, count(*) AS appearances, max(season) AS last_season, max(week) FILTER (age = 1) AS last_week,
        {expand_template("avg(fantasy_points_fanduel) FILTER (age <= @) AS rolling_fantasy_points_fanduel_@_weeks", "3 5 8")}
    FROM (
        SELECT *, row_number() OVER (PARTITION BY player_id ORDER BY season DESC, week DESC) AS age
        FROM {fantasy_points_sql(f"({INGEST_WEEKLY_STATS})")})
    GROUP BY player_id"""

STREAM_BET_SETTLEMENT = f"""
    SELECT game_id, target, bet_side, line, decimal_odds,
        CASE WHEN v IS NULL THEN 'open' WHEN v = 0 AND target != 'home_win' THEN 'push'
            WHEN (v > 0) = (bet_side LIKE 'home%' OR bet_side LIKE 'over%') THEN 'won' ELSE 'lost' END AS status,
        CASE status WHEN 'won' THEN 10 * (decimal_odds - 1) WHEN 'lost' THEN -10 WHEN 'push' THEN 0 END AS profit_loss
    FROM (
        SELECT *, CASE target WHEN 'home_win' THEN home_score - away_score WHEN 'total_over' THEN total - line
            ELSE home_score - away_score + line END AS v
        FROM ({OPEN_VALUE_BETS}) LEFT JOIN {latest_by_key_sql(GAME_FEED, "game_id")} USING (game_id))"""

STREAM_FEED_VOLUME = """
    SELECT fetch_day, season, count(*) AS rows_fetched, count(DISTINCT game_id) AS games,
        count(*) FILTER (delivery = 1) AS new_plays
    FROM (
        SELECT *, make_timestamp(epoch_us(fetched_at))::DATE AS fetch_day,
            row_number() OVER (PARTITION BY season, game_id, play_id ORDER BY fetched_at) AS delivery
        FROM pbp_feed)
    GROUP BY fetch_day, season"""
