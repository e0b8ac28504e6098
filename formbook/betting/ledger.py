"""Build a ledger of flat-stake value bets from predicted probabilities per game and target."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from formbook.betting.markets import MONEYLINE, TARGETS, with_market_odds, with_result
from formbook.functions.dates import utc_date
from formbook.functions.numbers import weighted_sum
from formbook.functions.odds import decimal_odds
from formbook.operators.columns import with_sql_columns
from formbook.operators.merge import keep_latest_by_key
from formbook.sources.schemas import columns_of_type

FORECASTERS = ("prob_a", "prob_b", "prob_c")

VOTE_WEIGHTS = (0.5, 0.05, 0.45)
"""Soft-voting weights of the three ensemble members, in order."""

LEDGER_COLUMNS = {
    "game_id": "string",
    **columns_of_type("int", "season week"),
    "gameday": "date",
    **columns_of_type("string", "home_team away_team target bet_side"),
    **columns_of_type(
        "double", "model_prob implied_prob edge original_odds decimal_odds"
    ),
    **columns_of_type("int", "true_outcome predicted_outcome"),
    "profit_loss": "double",
    "outcome_str": "string",
}


@dataclass(frozen=True)
class BettingRules:
    """Rules for betting ``stake`` when the model probability exceeds the implied probability by more than ``min_edge``.

    A tied game settles as an away moneyline win unless ``tie_is_push`` is set.
    """

    stake: float = 10.0
    min_edge: float = 0.02
    tie_is_push: bool = False

    def __post_init__(self) -> None:
        if not self.stake > 0:
            raise ValueError(f"the stake must be positive, not {self.stake}")


def get_latest_forecasts(forecasts: DataFrame, *extra_columns: str) -> DataFrame:
    """Return the latest forecast for each game and supported target, even if it contains nulls."""
    supported_df = forecasts.filter(col("target").isin(*TARGETS))
    projected_df = supported_df.select(
        "game_id", "target", "forecast_id", *FORECASTERS, *extra_columns
    )
    return keep_latest_by_key(projected_df, ["game_id", "target"], ["forecast_id"])


def filter_pregame_forecasts(forecasts: DataFrame, games: DataFrame) -> DataFrame:
    """Keep forecasts issued before the cleaned schedule's game day, in UTC. Later ones could leak the result."""
    joined_df = forecasts.join(games.select("game_id", "gameday"), "game_id")
    return joined_df.filter(utc_date(col("issued_at")) < col("gameday")).drop("gameday")


def with_ensemble_probability(
    df: DataFrame,
    member_columns: Sequence[str] = FORECASTERS,
    weights: Sequence[float] = VOTE_WEIGHTS,
) -> DataFrame:
    """Add ``probability``, the weighted mean of the ensemble members' predictions, or null if any of them is null."""
    return df.withColumn("probability", weighted_sum(member_columns, weights))


def with_markets(
    predictions: DataFrame, games: DataFrame, rules: BettingRules = BettingRules()
) -> DataFrame:
    """Add the market odds and result for each row's game and target. Rows with no match in ``games`` are dropped."""
    projected_df = predictions.drop(
        *(name for name in (*games.columns, "label") if name != "game_id")
    )
    return with_result(
        with_market_odds(projected_df.join(games, "game_id")), rules.tie_is_push
    )


def with_favoured_side(offers: DataFrame) -> DataFrame:
    """Add the ``bet_side`` favoured by ``probability``, along with its ``model_prob``, prices and ``edge``.

    The opposite side is never considered, even if it has a positive edge.
    """

    def favoured_side_sql(first_sql: str, second_sql: str) -> str:
        return f"CASE WHEN probability >= 0.5 THEN {first_sql} WHEN probability < 0.5 THEN {second_sql} END"

    pick_exprs = {
        "backs_first_side": "probability >= 0.5",
        "bet_side": favoured_side_sql("first_side", "second_side"),
        "model_prob": favoured_side_sql("probability", "1 - probability"),
        "original_odds": favoured_side_sql("first_odds", "second_odds"),
    }
    priced_df = with_sql_columns(offers, pick_exprs).withColumn(
        "decimal_odds", decimal_odds(col("original_odds"))
    )
    return with_sql_columns(
        priced_df,
        {"implied_prob": "1 / decimal_odds", "edge": "model_prob - 1 / decimal_odds"},
    )


def with_settlement(picks: DataFrame, stake: float) -> DataFrame:
    """Add ``status`` (open, push, won or lost) and ``profit_loss``, which is null for open bets and 0 for a push."""
    status_sql = """CASE WHEN result IS NULL THEN 'open' WHEN label IS NULL THEN 'push'
                     WHEN backs_first_side = (label = 1) THEN 'won' ELSE 'lost' END"""
    profit_sql = f"{stake}D * CASE status WHEN 'won' THEN decimal_odds - 1 WHEN 'lost' THEN -1 WHEN 'push' THEN 0 END"
    return with_sql_columns(
        with_sql_columns(picks, {"status": status_sql}), {"profit_loss": profit_sql}
    )


def get_settled_bets(
    markets: DataFrame, rules: BettingRules = BettingRules()
) -> DataFrame:
    """Return the won and lost value bets from ``with_markets`` rows that have a ``probability``.

    Pushes are excluded, so they do not count towards the amount wagered.
    """
    picks = with_favoured_side(markets.filter("label IS NOT NULL")).filter(
        col("edge") > rules.min_edge
    )
    outcome_exprs = {
        "true_outcome": "int(status = 'won')",
        "predicted_outcome": "1",
        "outcome_str": "if(status = 'won', 'Win', 'Loss')",
    }
    return with_sql_columns(with_settlement(picks, rules.stake), outcome_exprs)


def build_bet_ledger(
    predictions: DataFrame, games: DataFrame, rules: BettingRules = BettingRules()
) -> DataFrame:
    """Return the ``LEDGER_COLUMNS`` of every settled value bet. ``games`` is a cleaned schedule or a matchup table."""
    return get_settled_bets(with_markets(predictions, games, rules), rules).selectExpr(
        *LEDGER_COLUMNS
    )


def get_open_bets(
    predictions: DataFrame, games: DataFrame, rules: BettingRules = BettingRules()
) -> DataFrame:
    """Return the value bets available on scheduled games that have no score yet, with their ``expected_profit``."""
    unplayed_games = games.filter("home_score IS NULL AND away_score IS NULL")
    offers = with_markets(predictions, unplayed_games, rules).filter(
        f"line IS NOT NULL OR target = '{MONEYLINE.target}'"
    )
    return (
        with_favoured_side(offers)
        .filter(col("edge") > rules.min_edge)
        .selectExpr(
            "game_id",
            "target",
            "season",
            "week",
            "bet_side",
            "backs_first_side",
            "line",
            "model_prob",
            "original_odds",
            "decimal_odds",
            "edge",
            f"{rules.stake}D * (model_prob * decimal_odds - 1) AS expected_profit",
        )
    )
