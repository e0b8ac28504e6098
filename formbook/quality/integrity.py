"""Data integrity checks for raw table errors that downstream jobs would not detect."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrays_zip, col, count, expr, inline, lit

from formbook.betting.markets import ODDS_COLUMNS
from formbook.functions.dates import parse_date
from formbook.operators.columns import (
    ensure_columns,
    to_aliased_columns,
    quoted,
    select_by_name,
)
from formbook.operators.merge import keep_latest_by_key, only_keys, union_by_name
from formbook.sources.schemas import (
    NUMERIC_TYPES,
    PLAYS,
    SCHEDULES,
    VERSION_ORDER,
    WEEKLY_STATS,
)


def build_integrity_report(
    raw_games: DataFrame, raw_plays: DataFrame, raw_player_weeks: DataFrame
) -> DataFrame:
    """Count duplicates, invalid values and referential integrity violations.

    Returns one row per ``check_name`` and season that has ``violations``. Plays and player weeks are
    aggregated to counts per game or team before any join.
    """
    games = (
        ensure_columns(raw_games, SCHEDULES.columns)
        .groupBy(
            "game_id",
            "season",
            "week",
            "home_team",
            "away_team",
            parse_date(col("gameday")).isNull().alias("bad_gameday"),
            expr(f"0 IN ({', '.join(ODDS_COLUMNS)}) AS zero_odds"),
            expr("total != home_score + away_score AS total_mismatch"),
            expr("home_score IS NOT NULL AND away_score IS NOT NULL AS played"),
        )
        .agg(count("*").alias("copies"))
    )
    violations = union_by_name(
        [
            _find_game_violations(games, raw_plays),
            _find_player_violations(games, raw_player_weeks),
        ]
    )
    return violations.groupBy("check_name", "season").agg(
        F.sum("violations").alias("violations")
    )


def _find_game_violations(games: DataFrame, raw_plays: DataFrame) -> DataFrame:
    play_counts = _count_rows_and_duplicates(
        raw_plays, PLAYS.key, ["game_id", "season", "posteam", "defteam"]
    )
    joined = games.join(play_counts, ["game_id", "season"], "full")
    is_wrong_team = (
        "posteam NOT IN (home_team, away_team) OR defteam NOT IN (home_team, away_team)"
    )
    game_checks = {
        "repeated_games": "copies - 1",
        "bad_gameday": "bad_gameday",
        "zero_odds": "zero_odds",
        "total_mismatch": "total_mismatch",
    }
    play_checks = {
        "repeated_plays": "repeats",
        "played_without_plays": "played AND `rows` IS NULL",
        "play_without_game": "if(copies IS NULL, `rows`, 0)",
        "play_of_wrong_team": f"if({is_wrong_team}, `rows`, 0)",
    }
    return _run_checks(games, game_checks).unionByName(_run_checks(joined, play_checks))


def _find_player_violations(games: DataFrame, raw_player_weeks: DataFrame) -> DataFrame:
    join_keys = ["season", "week", "recent_team"]
    team_games = games.selectExpr(
        "season", "week", "explode(array(home_team, away_team)) AS recent_team"
    )
    game_counts = team_games.groupBy(*join_keys).agg(count("*").alias("games"))
    joined = _count_rows_and_duplicates(
        raw_player_weeks, WEEKLY_STATS.key, join_keys
    ).join(game_counts, join_keys, "left")
    checks = {
        "repeated_player_weeks": "repeats",
        "player_week_without_game": "if(games IS NULL, `rows`, 0)",
        "player_week_with_several_games": "if(games > 1, `rows`, 0)",
    }
    return _run_checks(joined, checks)


def _count_rows_and_duplicates(
    df: DataFrame, key: Sequence[str], group_columns: Sequence[str]
) -> DataFrame:
    """Count each group's distinct keys as ``rows`` and its extra duplicate rows as ``repeats``."""
    key_counts = df.groupBy(*dict.fromkeys([*key, *group_columns])).count()
    return key_counts.groupBy(*group_columns).agg(
        *to_aliased_columns({"rows": "count(*)", "repeats": "sum(count - 1)"})
    )


def _run_checks(df: DataFrame, checks: Mapping[str, str]) -> DataFrame:
    """Return one row per input row and failed check.

    Each check is a SQL expression that evaluates to a boolean flag or a violation count.
    """
    stack_args = ", ".join(f"'{name}', bigint({sql})" for name, sql in checks.items())
    results = df.selectExpr(
        "season", f"stack({len(checks)}, {stack_args}) AS (check_name, violations)"
    )
    return results.filter("violations > 0")


def find_ignored_corrections(
    stored: DataFrame, feed: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return the numeric values that differ between each key's latest feed row and its stored row.

    The result has one row per key and column. These are the corrections that an insert-only merge discards.
    """
    feed_dtypes = dict(feed.dtypes)
    numeric_columns = [
        name
        for name, dtype in stored.dtypes
        if name not in key
        and dtype in NUMERIC_TYPES
        and feed_dtypes.get(name) in NUMERIC_TYPES
    ]
    values_sql = (
        f"array({', '.join(f'double({quoted(name)})' for name in numeric_columns)})"
    )
    latest_feed = keep_latest_by_key(
        feed.selectExpr(*key, *VERSION_ORDER, f"{values_sql} AS feed_value"),
        key,
        VERSION_ORDER,
    )
    changed_rows = (
        only_keys(stored, feed, key)
        .dropDuplicates(list(key))
        .selectExpr(*key, f"{values_sql} AS stored_value")
        .join(select_by_name(latest_feed, [*key, "feed_value"]), list(key))
        .filter("stored_value != feed_value")
    )
    cells = arrays_zip(
        lit(numeric_columns).alias("column_name"), "stored_value", "feed_value"
    )
    return changed_rows.select(*key, inline(cells)).filter(
        "stored_value IS DISTINCT FROM feed_value"
    )
