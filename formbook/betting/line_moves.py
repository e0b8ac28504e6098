"""Closing line value (CLV): line movement after a pick is made, which indicates skill sooner than profit does."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from formbook.betting.markets import SPREAD, TOTAL
from formbook.operators.columns import (
    ensure_columns,
    to_aliased_columns,
    with_sql_columns,
)
from formbook.sources.schemas import VERSION_ORDER, columns_of_type

_FEED_INPUTS = {
    **columns_of_type("double", "spread_line total_line"),
    **columns_of_type("int", "home_score away_score total"),
}


def _bet_status_sql(line_column: str) -> str:
    result_sql = f"if(target = '{TOTAL.target}', outcome - {line_column}, outcome + {line_column})"
    backs_first_side = f"bet_side IN ('{TOTAL.first.name}', '{SPREAD.first.name}')"
    return f"""CASE WHEN {result_sql} IS NULL THEN 'open' WHEN {result_sql} = 0 THEN 'push'
                    WHEN ({result_sql} > 0) = ({backs_first_side}) THEN 'won' ELSE 'lost' END"""


def compute_closing_line_value(picks: DataFrame, schedule_feed: DataFrame) -> DataFrame:
    """Return each total or spread pick's line at issue time, closing line, points gained, and status at both lines.

    ``picks`` must have ``game_id``, ``target``, ``forecast_id``, ``issued_at`` and ``bet_side``. Picks issued before any
    line was fetched are dropped. Each feed row joins to at most two picks, and a game's rows are aggregated incrementally.
    """
    line_picks = picks.filter(
        col("target").isin(TOTAL.target, SPREAD.target) & col("bet_side").isNotNull()
    )
    feed_versions = ensure_columns(schedule_feed, _FEED_INPUTS).select(
        "game_id", *VERSION_ORDER, *_FEED_INPUTS
    )
    is_total = f"target = '{TOTAL.target}'"
    version_key = f"struct({', '.join(VERSION_ORDER)})"
    market_exprs = {
        "line": f"if({is_total}, total_line, spread_line)",
        "outcome": f"if({is_total}, total, home_score - away_score)",
    }
    agg_exprs = {
        "taken_line": f"max_by(line, {version_key}) FILTER (WHERE line IS NOT NULL AND fetched_at <= issued_at)",
        "closing_line": f"max_by(line, {version_key}) FILTER (WHERE line IS NOT NULL)",
        "outcome": f"max_by(outcome, {version_key})",
    }
    gains_when_line_rises = (
        f"bet_side IN ('{TOTAL.first.name}', '{SPREAD.second.name}')"
    )
    clv_exprs = {
        "line_value": f"if({gains_when_line_rises}, closing_line - taken_line, taken_line - closing_line)",
        "status_taken": _bet_status_sql("taken_line"),
        "status_closing": _bet_status_sql("closing_line"),
    }
    line_history = with_sql_columns(
        line_picks.join(feed_versions, "game_id"), market_exprs
    )
    lines_df = line_history.groupBy("game_id", "target", "forecast_id", "bet_side").agg(
        *to_aliased_columns(agg_exprs)
    )
    return with_sql_columns(lines_df.filter("taken_line IS NOT NULL"), clv_exprs).drop(
        "outcome"
    )
