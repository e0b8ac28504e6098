"""Queries on betting odds and on bets based on external forecasts."""

from pyspark.sql import DataFrame, SparkSession

from formbook.betting import (
    accuracy,
    ledger,
    line_moves,
    markets,
    recalibration,
    reports,
    tuning,
)
from formbook.plans.inputs import RawInputs
from formbook.sources.schemas import FORECASTS, SCHEDULE_DATA, SCHEDULES

_RULES = ledger.BettingRules()


def _games(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    return RawInputs(spark, data_dir).cleaned(
        SCHEDULES, [*markets.MARKET_INPUTS, *columns]
    )


def _votes(spark: SparkSession, data_dir: str) -> DataFrame:
    return ledger.with_ensemble_probability(
        ledger.get_latest_forecasts(RawInputs(spark, data_dir).raw(FORECASTS))
    )


def _load_markets(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    return ledger.with_markets(
        _votes(spark, data_dir), _games(spark, data_dir, *columns), _RULES
    )


def _load_settled_bets(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    return ledger.get_settled_bets(_load_markets(spark, data_dir, *columns), _RULES)


def market_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each game's six American odds to implied probabilities and decimal odds."""
    odds = RawInputs(spark, data_dir).cleaned(SCHEDULES, markets.ODDS_COLUMNS)
    return markets.with_prices(odds).drop(*markets.ODDS_COLUMNS)


def bookmaker_margins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the bookmaker's margin (overround) per market and season."""
    return markets.compute_overround(_games(spark, data_dir))


def available_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which targets can be modelled, with counts of labelled and priced games for each."""
    return markets.summarize_target_availability(_games(spark, data_dir))


def soft_vote(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three forecasters' ensemble probability and its favoured side per game and target."""
    picks = ledger.with_favoured_side(markets.with_market_odds(_votes(spark, data_dir)))
    return picks.select(
        "game_id", "target", "forecast_id", "probability", "bet_side", "model_prob"
    )


def closing_line_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each total and spread pick with its line at forecast time, the closing line and the result under each."""
    inputs = RawInputs(spark, data_dir)
    forecasts = ledger.with_ensemble_probability(
        ledger.get_latest_forecasts(inputs.raw(FORECASTS), "issued_at")
    )
    picks = ledger.with_favoured_side(markets.with_market_odds(forecasts)).select(
        *forecasts.columns, "bet_side"
    )
    return line_moves.compute_closing_line_value(picks, inputs.raw(SCHEDULE_DATA.feed))


def value_bet_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all settled bets on a favoured side whose edge exceeds the minimum."""
    games = _games(spark, data_dir, "gameday", "home_team", "away_team")
    return ledger.build_bet_ledger(_votes(spark, data_dir), games, _RULES)


def open_value_bets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the value bets available for games that have no result yet."""
    return ledger.get_open_bets(
        _votes(spark, data_dir), _games(spark, data_dir), _RULES
    ).drop("backs_first_side")


def backtest_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize profit, amount wagered, win rate and ROI of the value bets per target."""
    return reports.summary(_load_settled_bets(spark, data_dir), _RULES.stake)


def pregame_backtest_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the backtest using only forecasts issued before game day, to measure look-ahead bias."""
    games = _games(spark, data_dir, "gameday")
    forecasts = ledger.filter_pregame_forecasts(
        RawInputs(spark, data_dir).raw(FORECASTS), games
    )
    forecast_markets = ledger.with_markets(
        ledger.with_ensemble_probability(ledger.get_latest_forecasts(forecasts)),
        games,
        _RULES,
    )
    return reports.summary(
        ledger.get_settled_bets(forecast_markets, _RULES), _RULES.stake
    )


def backtest_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate value bet returns by target, season and side."""
    return reports.breakdown(_load_settled_bets(spark, data_dir), _RULES.stake)


def first_bets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five value bets for each target."""
    earliest = reports.earliest_bets(_load_settled_bets(spark, data_dir, "gameday"))
    return earliest.select(
        "target",
        "bet_number",
        "game_id",
        "season",
        "week",
        "bet_side",
        "edge",
        "profit_loss",
    )


def profit_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cumulative profit and drawdown per target and week."""
    return reports.running_profit(_load_settled_bets(spark, data_dir))


def roi_bootstrap_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 95% bootstrap confidence interval for each target's ROI, to distinguish an edge from chance."""
    return reports.roi_interval(_load_settled_bets(spark, data_dir), _RULES.stake)


def edge_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute returns for each minimum edge threshold from 0% to 10%."""
    return tuning.sweep_edge_thresholds(_load_markets(spark, data_dir), rules=_RULES)


def vote_weight_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute returns for each combination of the three forecasters' ensemble weights, in 5% steps."""
    return tuning.sweep_vote_weights(_load_markets(spark, data_dir), rules=_RULES)


def forecast_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare ensemble probabilities with observed outcome rates per probability bin."""
    return accuracy.calibration(_load_markets(spark, data_dir)).drop("positives")


def recalibrate_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recalibrate ensemble probabilities on earlier seasons' outcomes and report the effect on value bets."""
    return recalibration.recalibrate_probabilities(
        _load_markets(spark, data_dir), _RULES
    )


def forecast_vs_market(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score ensemble probabilities against the bookmaker's implied probabilities per target and season."""
    return accuracy.against_market(_load_markets(spark, data_dir))
