"""DuckDB reference SQL for the ingestion and cleaning queries."""

from formbook.queries.inputs_sql import (
    ADVANCED_METRICS,
    CLEANED_GAMES,
    CLEANED_PLAYER_WEEKS,
    GAME_FEED,
    GAMES,
    PLAY_FEED,
    PLAYER_WEEKS,
    PLAYS,
    WEEKLY_FEED,
    expand_template,
    latest_by_key_sql,
    parse_number_sql,
)
from formbook.queries.plays_sql import TEAM_GAME_EFFICIENCY
from formbook.queries.teams_sql import MATCHUP_TABLE


def _merge_sql(
    stored: str, feed: str, key: str, order_by: str = "feed_id NULLS FIRST"
) -> str:
    return f"""
    SELECT * EXCLUDE (feed_id, fetched_at) FROM (SELECT * FROM {stored} UNION ALL BY NAME SELECT * FROM {feed})
    QUALIFY row_number() OVER (PARTITION BY season, {key} ORDER BY {order_by}) = 1"""


def _merge_report_sql(table: str, feed: str, key: str) -> str:
    stored_keys, feed_keys = (
        f"SELECT DISTINCT {key} FROM {name} WHERE season = listed"
        for name in (table, feed)
    )
    return f"""
    SELECT *, stored_rows + added_rows AS total_rows,
        CASE WHEN fetched_rows = 0 THEN 'skipped' WHEN stored_rows = 0 THEN 'created' ELSE 'merged' END AS action
    FROM (
        SELECT '{table}' AS dataset, listed::INT AS season,
            (SELECT count(*) FROM ({stored_keys})) AS stored_rows,
            (SELECT count(*) FROM {feed} WHERE season = listed) AS fetched_rows,
            (SELECT count(*) FROM ({feed_keys} EXCEPT {stored_keys})) AS added_rows
        FROM range(2007, 2025) seasons(listed))"""


def _cleaning_report_sql(
    table: str, before: str, after: str, key: str, filled_columns: str
) -> str:
    return f"""
    SELECT '{table}' AS dataset, b.season, (SELECT count(*) FROM {table} WHERE season = b.season) AS rows_read,
        count(*) AS rows_written,
        {expand_template("count(*) FILTER (b.@ IS NULL AND a.@ IS NOT NULL)", filled_columns, " + ")} AS cells_filled
    FROM {before} b JOIN ({after}) a USING ({key}) WHERE b.season BETWEEN 2007 AND 2024 GROUP BY b.season"""


INGEST_SCHEDULES = _merge_sql(GAMES, GAME_FEED, "game_id")
INGEST_WEEKLY_STATS = _merge_sql(PLAYER_WEEKS, WEEKLY_FEED, "player_id, week")
INGEST_PLAYS = _merge_sql(PLAYS, PLAY_FEED, "game_id, play_id")

INGEST_ALL_SEASONS = f"""
    {_merge_report_sql("schedules", "schedules_feed", "game_id")}
    UNION ALL {_merge_report_sql("weekly_stats", "weekly_feed", "player_id, week")}
    UNION ALL {_merge_report_sql("pbp", "pbp_feed", "game_id, play_id")}"""

UPSERT_PLAY_CORRECTIONS = f"""
    SELECT * EXCLUDE (feed_id, fetched_at),
        CASE WHEN count(*) OVER play = 2 THEN 'replaced' WHEN feed_id IS NULL THEN 'kept' ELSE 'inserted' END AS origin
    FROM (SELECT * FROM {PLAYS} UNION ALL BY NAME SELECT * FROM {latest_by_key_sql(PLAY_FEED, "season, game_id, play_id")})
    WINDOW play AS (PARTITION BY season, game_id, play_id)
    QUALIFY feed_id IS NOT NULL OR count(*) OVER play = 1"""

CLEAN_SCHEDULES = f"SELECT * FROM {CLEANED_GAMES}"
CLEAN_WEEKLY_STATS = f"SELECT * FROM {CLEANED_PLAYER_WEEKS}"

_EVENT_COLUMNS = "touchdown complete_pass interception fumble_lost sack tackles_for_loss penalty_yards was_pressure"
_PARSED_COLUMNS = expand_template(
    f"{parse_number_sql('@')} AS @", "air_yards time_to_throw was_pressure"
)
_PARSED_PLAYS = f"(SELECT * REPLACE ({_PARSED_COLUMNS}) FROM {PLAYS})"
CLEAN_PLAYS = f"""
    SELECT * EXCLUDE (pff_grade) REPLACE (
        {expand_template("coalesce(@, 0) AS @", _EVENT_COLUMNS)}, {expand_template("trunc(coalesce(@, 0))::BIGINT AS @", "n_offense n_defense")})
    FROM {_PARSED_PLAYS}"""

CLEAN_ALL_SEASONS = " UNION ALL ".join(
    [
        _cleaning_report_sql(
            "schedules", GAMES, CLEAN_SCHEDULES, "game_id", "overtime surface temp wind"
        ),
        _cleaning_report_sql(
            "weekly_stats",
            PLAYER_WEEKS,
            CLEAN_WEEKLY_STATS,
            "player_id, season, week",
            ADVANCED_METRICS,
        ),
        _cleaning_report_sql(
            "pbp",
            _PARSED_PLAYS,
            CLEAN_PLAYS,
            "game_id, play_id",
            f"{_EVENT_COLUMNS} n_offense n_defense",
        ),
    ]
)


def _matchups_sql(schedules: str, weekly_stats: str, plays: str) -> str:
    return f"""
    WITH merged_schedules AS MATERIALIZED ({schedules}),
        merged_weekly_stats AS MATERIALIZED ({weekly_stats}),
        merged_pbp AS MATERIALIZED ({plays})
    SELECT * FROM (
        WITH {expand_template("@ AS (SELECT * FROM merged_@ WHERE season BETWEEN 2007 AND 2024)", "schedules weekly_stats pbp")}
        SELECT * FROM ({MATCHUP_TABLE}))"""


FULL_REFRESH = _matchups_sql(INGEST_SCHEDULES, INGEST_WEEKLY_STATS, INGEST_PLAYS)

_NEWEST_FIRST = "fetched_at DESC NULLS LAST, feed_id DESC"
CORRECTED_REFRESH = _matchups_sql(
    _merge_sql(GAMES, GAME_FEED, "game_id", _NEWEST_FIRST),
    _merge_sql(PLAYER_WEEKS, WEEKLY_FEED, "player_id, week", _NEWEST_FIRST),
    _merge_sql(PLAYS, PLAY_FEED, "game_id, play_id", _NEWEST_FIRST),
)

BUCKETED_GAME_EFFICIENCY = f"""
    WITH merged AS MATERIALIZED ({INGEST_PLAYS})
    SELECT * FROM (WITH pbp AS (FROM merged WHERE season BETWEEN 2007 AND 2024) FROM ({TEAM_GAME_EFFICIENCY}))"""

INGESTED_PLAY_COLUMNS = f"""
    WITH spelled AS MATERIALIZED (SELECT season, COLUMNS(* EXCLUDE (season))::VARCHAR FROM ({INGEST_PLAYS}))
    SELECT season, column_name,
        column_name IN ({expand_template("'@'", _EVENT_COLUMNS)}) AND count(*) FILTER ({parse_number_sql("cell")} % 1 != 0) > 0
            AS is_fractional_event
    FROM (UNPIVOT spelled ON COLUMNS(* EXCLUDE (season)) INTO NAME column_name VALUE cell)
    GROUP BY season, column_name"""


def _before_after_ctes(
    table: str, key: str, feed: str, cleaning_sql: str, feed_only_columns: str
) -> str:
    return f"""
    WITH corrected AS MATERIALIZED (
            SELECT * EXCLUDE ({expand_template("@", f"feed_id fetched_at {feed_only_columns}")})
            FROM (FROM {table} UNION ALL BY NAME FROM {feed})
            QUALIFY row_number() OVER (PARTITION BY season, {key} ORDER BY fetched_at DESC, feed_id DESC) = 1),
        earlier AS MATERIALIZED ({cleaning_sql}),
        later AS MATERIALIZED (WITH {table} AS (FROM corrected) {cleaning_sql})"""


def _row_changes_sql(table: str, key: str, *cte_args: str) -> str:
    return f"""({_before_after_ctes(table, key, *cte_args)}
    SELECT '{table}' AS dataset, season, count(*) FILTER (part = 1) AS rows_before,
        count(*) FILTER (part = 2) AS rows_after, rows_after - rows_before AS inserted,
        rows_before - count(*) FILTER (part = 3) AS updated, count(*) FILTER (part = 3) AS unchanged
    FROM (
        SELECT season, 1 AS part FROM earlier UNION ALL SELECT season, 2 FROM later
        UNION ALL SELECT season, 3 FROM (FROM earlier INTERSECT FROM later))
    GROUP BY season)"""


def _cell_changes_sql(table: str, key: str, *cte_args: str) -> str:
    value_columns = f"COLUMNS(* EXCLUDE (season, {key}))"
    unpivot_template = f"""(FROM (SELECT season, {key}, {value_columns}::VARCHAR FROM @)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN ({value_columns}))) @_cells"""
    return f"""({_before_after_ctes(table, key, *cte_args)}
    SELECT '{table}' AS dataset, season, column_name, count(*) - count(earlier_cells.cell) AS filled,
        count(*) - count(later_cells.cell) AS emptied, count(*) - filled - emptied AS altered
    FROM {expand_template(unpivot_template, "earlier later", " JOIN ")} USING (season, {key}, column_name)
    WHERE earlier_cells.cell IS DISTINCT FROM later_cells.cell GROUP BY season, column_name)"""


_REPUBLISHED_DATASETS = (
    ("schedules", "game_id", "schedules_feed", CLEAN_SCHEDULES, "game_type"),
    ("weekly_stats", "player_id, week", "weekly_feed", CLEAN_WEEKLY_STATS, ""),
    ("pbp", "game_id, play_id", "pbp_feed", CLEAN_PLAYS, "xpass"),
)
REPUBLISH_TABLES = " UNION ALL ".join(
    _row_changes_sql(*dataset) for dataset in _REPUBLISHED_DATASETS
)
REPUBLISHED_CELLS = " UNION ALL ".join(
    _cell_changes_sql(*dataset) for dataset in _REPUBLISHED_DATASETS
)
