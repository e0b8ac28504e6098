"""DuckDB reference SQL for the input tables, which must be registered as views under their table names.

The ``*_sql`` modules share no code with the Spark implementation and are written to be as simple as possible.
"""

SCHEDULE_DOUBLE_COLUMNS = """overtime spread_line total_line home_moneyline away_moneyline home_spread_odds away_spread_odds
    total_over_odds total_under_odds temp wind precipitation"""
PLAY_DOUBLE_COLUMNS = """qtr down ydstogo yardline_100 yards_gained epa touchdown pass_touchdown rush_touchdown first_down
    complete_pass interception fumble_lost sack tackles_for_loss penalty_yards n_offense n_defense"""
WEEKLY_DOUBLE_COLUMNS = """passing_yards passing_tds interceptions sacks carries rushing_yards rushing_tds targets receptions
    receiving_yards receiving_tds fumbles_lost fantasy_points_ppr target_share snap_percentage passing_epa
    rushing_epa receiving_epa pacr racr wopr air_yards_share"""
WINDOWS = (3, 5, 8)


def expand_template(template: str, names: str, separator: str = ", ") -> str:
    """Render the template for each whitespace-separated name, replacing ``@`` with the name, and join the results."""
    return separator.join(template.replace("@", name) for name in names.split())


def distinct_nan_to_null_sql(table: str, double_columns: str) -> str:
    """Return a subquery that replaces NaN with null and deduplicates the table's rows.

    NaN is detected by casting to string, since DuckDB may evaluate ``isnan`` from Parquet statistics that exclude it.
    """
    replacements = expand_template(
        "if(@::VARCHAR LIKE '%nan', NULL, @) AS @", double_columns
    )
    return f"(SELECT DISTINCT * REPLACE ({replacements}) FROM {table})"


def parse_date_sql(column: str) -> str:
    """Return a SQL expression that parses a string column as a strict ``YYYY-MM-DD`` date, or null if invalid."""
    return f"CASE WHEN strftime(try_cast({column} AS DATE), '%Y-%m-%d') = {column} THEN try_cast({column} AS DATE) END"


def parse_number_sql(column: str) -> str:
    """Return a SQL expression that parses a string column as a finite decimal number, or null if invalid."""
    decimal_pattern = r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?"
    parsed = f"try_cast(trim({column}, ' ') AS DOUBLE)"
    return f"CASE WHEN regexp_full_match(trim({column}, ' '), '{decimal_pattern}') AND isfinite({parsed}) THEN {parsed} END"


def lagged_mean_sql(metric: str, window_spec: str, window_size: int) -> str:
    """Return a SQL expression for the mean over the preceding ``window_size`` rows, defaulting to 0."""
    return f"coalesce(avg({metric}) OVER ({window_spec} ROWS BETWEEN {window_size} PRECEDING AND 1 PRECEDING), 0)"


def lagged_means(metrics: str, window_spec: str, suffix: str) -> str:
    """Return a select list with one ``rolling_<metric>_<suffix>`` column per metric and window size.

    ``#`` in the suffix is replaced with the window size.
    """
    return ", ".join(
        f"{lagged_mean_sql(metric, window_spec, window_size)} AS rolling_{metric}_{suffix.replace('#', str(window_size))}"
        for metric in metrics.split()
        for window_size in WINDOWS
    )


def latest_by_key_sql(feed: str, key: str) -> str:
    """Return a subquery that selects the most recently fetched row for each key."""
    window_spec = f"PARTITION BY {key} ORDER BY fetched_at DESC, feed_id DESC"
    return f"(SELECT * FROM {feed} QUALIFY row_number() OVER ({window_spec}) = 1)"


GAMES = distinct_nan_to_null_sql("schedules", SCHEDULE_DOUBLE_COLUMNS)
PLAYS = distinct_nan_to_null_sql("pbp", f"{PLAY_DOUBLE_COLUMNS} pff_grade")
PLAYER_WEEKS = distinct_nan_to_null_sql(
    "weekly_stats", f"{WEEKLY_DOUBLE_COLUMNS} dakota"
)
GAME_FEED = distinct_nan_to_null_sql("schedules_feed", SCHEDULE_DOUBLE_COLUMNS)
PLAY_FEED = distinct_nan_to_null_sql("pbp_feed", f"{PLAY_DOUBLE_COLUMNS} xpass")
WEEKLY_FEED = distinct_nan_to_null_sql("weekly_feed", WEEKLY_DOUBLE_COLUMNS)
EXTRAS = distinct_nan_to_null_sql("advanced_games", "home_blitz_rate away_blitz_rate")
FORECASTS = distinct_nan_to_null_sql("forecasts", "prob_a prob_b prob_c")

_IS_OUTDOOR = "(roof IS NULL OR roof NOT IN ('Dome', 'Retr. Roof-Closed'))"
_IMPUTE_TEMPLATE = f"coalesce(@, if({_IS_OUTDOOR}, median(@) FILTER ({_IS_OUTDOOR}) OVER (PARTITION BY season), 0)) AS @"
CLEANED_GAMES = f"""(
    SELECT * EXCLUDE (nfl_detail_id, pff, ftn) REPLACE (
        {parse_date_sql("gameday")} AS gameday,
        trunc(coalesce(overtime, 0))::INT AS overtime,
        coalesce(surface, 'Unknown') AS surface,
        {expand_template(_IMPUTE_TEMPLATE, "temp wind")})
    FROM {GAMES})"""

ADVANCED_METRICS = "passing_epa rushing_epa receiving_epa pacr racr dakota wopr target_share air_yards_share"
CLEANED_PLAYER_WEEKS = f"(SELECT * REPLACE ({expand_template('coalesce(@, 0) AS @', ADVANCED_METRICS)}) FROM {PLAYER_WEEKS})"
