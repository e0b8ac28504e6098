"""DuckDB reference SQL for the odds and betting queries."""

from formbook.queries.inputs_sql import (
    FORECASTS,
    GAME_FEED,
    GAMES,
    parse_date_sql,
    expand_template,
    latest_by_key_sql,
)

_TARGETS = (
    "(VALUES ('home_win'), ('total_over'), ('home_cover_spread')) targets(target)"
)
_SIDES = """(VALUES
    ('home_win', 'home_moneyline', 'away_moneyline'),
    ('total_over', 'over_total', 'under_total'),
    ('home_cover_spread', 'home_spread_cover', 'away_spread_cover')) sides(target, first_side, second_side)"""
_RETURN_METRICS = """
    coalesce(sum(profit_loss), 0) AS total_profit, 10e0 * count(profit_loss) AS total_wagered,
    count(profit_loss) AS total_bets_placed, coalesce(100 * avg(true_outcome), 0) AS win_rate_on_bets,
    coalesce(10 * avg(profit_loss), 0) AS roi"""


def implied_probability_sql(odds: str) -> str:
    """Return a SQL expression that converts American odds to an implied probability."""
    return f"CASE WHEN {odds} > 0 THEN 100 / ({odds} + 100) WHEN {odds} < 0 THEN abs({odds}) / (abs({odds}) + 100) END"


def _decimal_odds_sql(odds: str) -> str:
    return f"CASE WHEN {odds} > 0 THEN 1 + {odds} / 100 WHEN {odds} < 0 THEN 1 + 100 / abs({odds}) END"


def _price_columns_sql(odds: str, probability_alias: str, decimal_alias: str) -> str:
    return f"{implied_probability_sql(odds)} AS {probability_alias}, {_decimal_odds_sql(odds)} AS {decimal_alias}"


def _votes(forecasts: str) -> str:
    return f"""(
    SELECT *, 0.5e0 * prob_a + 0.05e0 * prob_b + 0.45e0 * prob_c AS p FROM {forecasts}
    QUALIFY forecast_id = max(forecast_id) OVER (PARTITION BY game_id, target))"""


def _picks_sql(forecast_markets: str) -> str:
    return f"""(
    SELECT *, if(p >= 0.5, first_side, second_side) AS bet_side, if(p >= 0.5, p, 1 - p) AS model_prob,
        if(p >= 0.5, first_odds, second_odds) AS original_odds, {_decimal_odds_sql("original_odds")} AS decimal_odds,
        1 / decimal_odds AS implied_prob, model_prob - implied_prob AS edge
    FROM {forecast_markets} JOIN {_SIDES} USING (target))"""


def _settled_bets_sql(forecast_markets: str, min_edge: str = "0.02e0") -> str:
    return f"""(
    SELECT *, ((p >= 0.5) = (v > 0))::INT AS true_outcome,
        if(true_outcome = 1, 10 * (decimal_odds - 1), -10) AS profit_loss
    FROM {_picks_sql(forecast_markets)} WHERE edge > {min_edge} AND label IS NOT NULL)"""


MARKETS = f"""(
    SELECT *, CASE WHEN v != 0 OR target = 'home_win' THEN (v > 0)::INT END AS label FROM (
        SELECT *, 'home_win' AS target, NULL::DOUBLE AS line, home_score - away_score AS v,
            home_moneyline AS first_odds, away_moneyline AS second_odds FROM {GAMES}
        UNION ALL SELECT *, 'total_over', total_line, total - total_line, total_over_odds, total_under_odds FROM {GAMES}
        UNION ALL SELECT *, 'home_cover_spread', spread_line, home_score - away_score + spread_line,
            home_spread_odds, away_spread_odds FROM {GAMES}))"""
_VOTES = _votes(FORECASTS)
_FORECAST_MARKETS = f"(SELECT * FROM {MARKETS} JOIN {_VOTES} USING (game_id, target))"
_BETS = _settled_bets_sql(_FORECAST_MARKETS)

MARKET_PRICES = f"""
    SELECT game_id,
        {_price_columns_sql("home_moneyline", "home_implied_moneyline_prob", "home_moneyline_decimal")},
        {_price_columns_sql("away_moneyline", "away_implied_moneyline_prob", "away_moneyline_decimal")},
        {_price_columns_sql("home_spread_odds", "home_implied_spread_prob", "home_spread_decimal")},
        {_price_columns_sql("away_spread_odds", "away_implied_spread_prob", "away_spread_decimal")},
        {_price_columns_sql("total_over_odds", "over_implied_prob", "over_decimal")},
        {_price_columns_sql("total_under_odds", "under_implied_prob", "under_decimal")}
    FROM {GAMES}"""

BOOKMAKER_MARGINS = f"""
    SELECT target, season, count(*) AS priced_games, avg(margin) AS mean_margin, min(margin) AS lowest_margin
    FROM (SELECT *, {implied_probability_sql("first_odds")} + {implied_probability_sql("second_odds")} - 1 AS margin FROM {MARKETS})
    WHERE first_odds != 0 AND second_odds != 0 GROUP BY target, season"""

AVAILABLE_TARGETS = f"""
    SELECT target, count(label) AS labelled_games, count(*) FILTER (label = 1) AS positives,
        count(*) FILTER (v = 0 AND target != 'home_win') AS pushes,
        count(label) FILTER (first_odds != 0 AND second_odds != 0) AS priced_games, count(label) > 0 AS is_available
    FROM {_TARGETS} LEFT JOIN {MARKETS} USING (target) GROUP BY target"""

SOFT_VOTE = f"""
    SELECT game_id, target, forecast_id, p AS probability,
        CASE WHEN p >= 0.5 THEN first_side WHEN p < 0.5 THEN second_side END AS bet_side,
        if(p >= 0.5, p, 1 - p) AS model_prob
    FROM {_VOTES} JOIN {_SIDES} USING (target)"""

VALUE_BET_LEDGER = f"""
    SELECT game_id, season, week, {parse_date_sql("gameday")} AS gameday, home_team, away_team, target, bet_side, model_prob,
        implied_prob, edge, original_odds, decimal_odds, true_outcome, 1 AS predicted_outcome, profit_loss,
        if(true_outcome = 1, 'Win', 'Loss') AS outcome_str
    FROM {_BETS}"""

OPEN_VALUE_BETS = f"""
    SELECT game_id, target, season, week, bet_side, line, model_prob, original_odds, decimal_odds, edge,
        10 * (model_prob * decimal_odds - 1) AS expected_profit
    FROM {_picks_sql(_FORECAST_MARKETS)}
    WHERE home_score IS NULL AND away_score IS NULL AND edge > 0.02e0 AND (target = 'home_win' OR line IS NOT NULL)"""

BACKTEST_SUMMARY = f"SELECT target, {_RETURN_METRICS} FROM {_TARGETS} LEFT JOIN {_BETS} USING (target) GROUP BY target"

_PREGAME_FORECASTS = f"""(
    SELECT f.* FROM {FORECASTS} f JOIN {GAMES} USING (game_id)
    WHERE make_timestamp(epoch_us(issued_at)) < {parse_date_sql("gameday")})"""
PREGAME_BACKTEST_SUMMARY = f"""
    SELECT target, {_RETURN_METRICS} FROM {_TARGETS}
    LEFT JOIN {_settled_bets_sql(f"{MARKETS} JOIN {_votes(_PREGAME_FORECASTS)} USING (game_id, target)")} USING (target)
    GROUP BY target"""

BACKTEST_BREAKDOWN = f"SELECT target, season, bet_side, {_RETURN_METRICS}, avg(edge) AS mean_edge FROM {_BETS} GROUP BY ALL"

FIRST_BETS = f"""
    SELECT target,
        row_number() OVER (PARTITION BY target ORDER BY season, week, gameday NULLS LAST, game_id)::INT AS bet_number,
        game_id, season, week, bet_side, edge, profit_loss
    FROM ({VALUE_BET_LEDGER}) QUALIFY bet_number <= 5"""

PROFIT_CURVE = f"""
    SELECT *, greatest(0, max(cumulative_profit) OVER (PARTITION BY target ORDER BY season, week))
        - cumulative_profit AS drawdown
    FROM (
        SELECT target, season, week, count(*) AS bets, sum(profit_loss) AS profit,
            sum(sum(profit_loss)) OVER (PARTITION BY target ORDER BY season, week) AS cumulative_profit
        FROM {_BETS} GROUP BY target, season, week)"""

EDGE_THRESHOLD_SWEEP = f"""
    SELECT grid.target, threshold_pct, {_RETURN_METRICS}
    FROM (SELECT target, unnest(range(11))::INT AS threshold_pct FROM {_TARGETS}) grid
    LEFT JOIN {_settled_bets_sql(_FORECAST_MARKETS, "-1")} bets ON bets.target = grid.target AND edge > threshold_pct / 100
    GROUP BY grid.target, threshold_pct"""

_WEIGHT_GRID = f"""(
    SELECT *, 100 - weight_a - weight_b AS weight_c FROM (
        SELECT *, unnest(range(0, 101 - weight_a, 5))::INT AS weight_b FROM (
            SELECT target, unnest(range(0, 101, 5))::INT AS weight_a FROM {_TARGETS})))"""
_BLENDED_FORECASTS = f"""(
    SELECT * REPLACE ((weight_a * prob_a + weight_b * prob_b + weight_c * prob_c) / 100 AS p)
    FROM {_FORECAST_MARKETS} JOIN {_WEIGHT_GRID} USING (target))"""
VOTE_WEIGHT_SWEEP = f"""
    SELECT target, weight_a, weight_b, weight_c, {_RETURN_METRICS}
    FROM {_WEIGHT_GRID} LEFT JOIN {_settled_bets_sql(_BLENDED_FORECASTS)} USING (target, weight_a, weight_b, weight_c) GROUP BY ALL"""

FORECAST_CALIBRATION = f"""
    SELECT target, least(floor(10 * p), 9)::INT AS bin, count(*) AS games, avg(p) AS mean_probability,
        avg(label) AS observed_rate
    FROM {_FORECAST_MARKETS} WHERE p IS NOT NULL AND label IS NOT NULL GROUP BY ALL"""

FORECAST_VS_MARKET = f"""
    SELECT target, season, count(*) AS games, avg(((p >= 0.5) = (label = 1))::INT) AS accuracy,
        avg((p - label) ^ 2) AS brier, avg((m - label) ^ 2) AS market_brier,
        avg(-ln(greatest(1e-6, if(label = 1, p, 1 - p)))) AS log_loss,
        (sum(label * mid_rank) - sum(label) * (sum(label) + 1) / 2) / nullif(sum(label) * sum(1 - label), 0) AS auc
    FROM (
        SELECT *, {implied_probability_sql("first_odds")} / ({implied_probability_sql("first_odds")} + {implied_probability_sql("second_odds")}) AS m,
            (rank() OVER by_probability + count(*) OVER by_probability) / 2 AS mid_rank
        FROM {_FORECAST_MARKETS} WHERE p IS NOT NULL AND label IS NOT NULL AND first_odds != 0 AND second_odds != 0
        WINDOW by_probability AS (PARTITION BY target, season ORDER BY p))
    GROUP BY target, season"""

_LINE_STATUS = """CASE sign(if(target = 'total_over', total - @_line, home_score - away_score + @_line))
        * if(bet_side IN ('over_total', 'home_spread_cover'), 1, -1)
    WHEN 1 THEN 'won' WHEN -1 THEN 'lost' WHEN 0 THEN 'push' ELSE 'open' END AS status_@"""
CLOSING_LINE_VALUE = f"""
    WITH quotes AS (
        SELECT game_id, target, forecast_id, bet_side, issued_at, fetched_at, feed_id,
            CASE target WHEN 'total_over' THEN total_line WHEN 'home_cover_spread' THEN spread_line END AS line
        FROM ({SOFT_VOTE}) JOIN (SELECT forecast_id, issued_at FROM forecasts) USING (forecast_id)
        JOIN {GAME_FEED} USING (game_id) WHERE bet_side IS NOT NULL AND line IS NOT NULL),
    on_offer AS (FROM quotes WHERE fetched_at <= issued_at),
    taken AS (SELECT * RENAME (line AS taken_line) FROM {latest_by_key_sql("on_offer", "forecast_id")}),
    closing AS (SELECT forecast_id, line AS closing_line FROM {latest_by_key_sql("quotes", "forecast_id")})
    SELECT game_id, target, forecast_id, bet_side, taken_line, closing_line,
        if(bet_side IN ('over_total', 'away_spread_cover'), 1, -1) * (closing_line - taken_line) AS line_value,
        {expand_template(_LINE_STATUS, "taken closing")}
    FROM taken JOIN closing USING (forecast_id) JOIN {latest_by_key_sql(GAME_FEED, "game_id")} USING (game_id)"""

PRICED_FORECASTS = f"""
    SELECT game_id, target, season, label, p AS probability, first_odds, second_odds
    FROM {_FORECAST_MARKETS} WHERE p IS NOT NULL"""
