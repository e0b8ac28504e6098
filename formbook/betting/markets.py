"""The three betting markets of a game: moneyline, total (over/under) and point spread.

``spread_line`` is added to the home margin, so a negative value means the home team is favoured.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, expr, lit, when

from formbook.functions.odds import decimal_odds, implied_probability
from formbook.functions.outcomes import line_label, win_label
from formbook.operators.columns import (
    ensure_columns,
    fill_nulls_with_zero,
    has_columns,
    to_aliased_columns,
    with_sql_columns,
)


@dataclass(frozen=True)
class Side:
    """One side of a market: its name and its American odds, implied probability and decimal odds column names."""

    name: str
    odds: str
    probability: str
    decimal: str


@dataclass(frozen=True)
class Market:
    """A two-way market. When ``result`` is positive, ``target`` is true and the first side wins.

    ``result`` is a SQL expression over the game's ``outcome`` column and the bet's ``line``.
    """

    target: str
    outcome: str
    line: str | None
    result: str
    first: Side
    second: Side

    @property
    def inputs(self) -> list[str]:
        """The game columns required to bet on this market."""
        return [
            name
            for name in (self.outcome, self.line, self.first.odds, self.second.odds)
            if name
        ]


MONEYLINE = Market(
    target="home_win",
    outcome="score_differential",
    line=None,
    result="score_differential",
    first=Side(
        "home_moneyline",
        "home_moneyline",
        "home_implied_moneyline_prob",
        "home_moneyline_decimal",
    ),
    second=Side(
        "away_moneyline",
        "away_moneyline",
        "away_implied_moneyline_prob",
        "away_moneyline_decimal",
    ),
)
TOTAL = Market(
    target="total_over",
    outcome="total",
    line="total_line",
    result="total - line",
    first=Side("over_total", "total_over_odds", "over_implied_prob", "over_decimal"),
    second=Side(
        "under_total", "total_under_odds", "under_implied_prob", "under_decimal"
    ),
)
SPREAD = Market(
    target="home_cover_spread",
    outcome="score_differential",
    line="spread_line",
    result="score_differential + line",
    first=Side(
        "home_spread_cover",
        "home_spread_odds",
        "home_implied_spread_prob",
        "home_spread_decimal",
    ),
    second=Side(
        "away_spread_cover",
        "away_spread_odds",
        "away_implied_spread_prob",
        "away_spread_decimal",
    ),
)
MARKETS = (MONEYLINE, SPREAD, TOTAL)
TARGETS = tuple(market.target for market in MARKETS)
_SIDES = tuple(side for market in MARKETS for side in (market.first, market.second))
ODDS_COLUMNS = tuple(side.odds for side in _SIDES)

LABEL_INPUTS = (
    "season",
    "week",
    "home_score",
    "away_score",
    "total",
    "total_line",
    "spread_line",
)
MARKET_INPUTS = (*LABEL_INPUTS, *ODDS_COLUMNS)

# Maps the matchup table's odds and line columns to their schedule names.
_MATCHUP_COLUMN_MAPPING = {
    "home_team_moneyline": "home_moneyline",
    "away_team_moneyline": "away_moneyline",
    "home_team_spread_line": "spread_line",
    "home_team_spread_odds": "home_spread_odds",
    "away_team_spread_odds": "away_spread_odds",
}


def normalize_market_columns(games: DataFrame) -> DataFrame:
    """Normalize a schedule or matchup table to the column names used by the market definitions."""
    if has_columns(games, ["home_score", "away_score"]):
        return with_sql_columns(
            games, {"score_differential": "home_score - away_score"}
        )
    return games.withColumnsRenamed(_MATCHUP_COLUMN_MAPPING)


def get_available_targets(games: DataFrame) -> list[str]:
    """Return the targets for which ``games`` has the required outcome, line and odds columns."""
    normalized_df = normalize_market_columns(games)
    return [
        market.target for market in MARKETS if has_columns(normalized_df, market.inputs)
    ]


def create_targets_df(
    spark: SparkSession, targets: tuple[str, ...] = TARGETS
) -> DataFrame:
    """Create a DataFrame with one row per target, so reports can include targets that have no data."""
    return spark.range(1, numPartitions=1).select(
        explode(lit(list(targets)).cast("array<string>")).alias("target")
    )


def with_prices(games: DataFrame) -> DataFrame:
    """Add the implied probability and the decimal odds of every side whose odds column exists."""
    price_columns = {}
    for side in _SIDES:
        if side.odds in games.columns:
            price_columns[side.probability] = implied_probability(col(side.odds))
            price_columns[side.decimal] = decimal_odds(col(side.odds))
    return games.withColumns(price_columns)


def _case_by_target_sql(market_exprs: list[str | None]) -> str:
    """Build a SQL CASE expression that selects one of the per-market expressions based on the row's ``target``."""
    when_clauses = (
        f"WHEN '{market.target}' THEN {sql}"
        for market, sql in zip(MARKETS, market_exprs, strict=True)
        if sql
    )
    return f"CASE target {' '.join(when_clauses)} END"


def with_market_odds(df: DataFrame) -> DataFrame:
    """Add the market's ``line`` and the names and odds of both sides to game rows that have a ``target``."""
    odds_exprs = {
        "line": _case_by_target_sql([market.line for market in MARKETS]),
        "first_side": _case_by_target_sql(
            [f"'{market.first.name}'" for market in MARKETS]
        ),
        "second_side": _case_by_target_sql(
            [f"'{market.second.name}'" for market in MARKETS]
        ),
        "first_odds": _case_by_target_sql([market.first.odds for market in MARKETS]),
        "second_odds": _case_by_target_sql([market.second.odds for market in MARKETS]),
    }
    input_types = {name: "double" for market in MARKETS for name in market.inputs}
    return with_sql_columns(
        ensure_columns(normalize_market_columns(df), input_types), odds_exprs
    )


def with_result(df: DataFrame, tie_is_push: bool = False) -> DataFrame:
    """Add ``result`` and ``label`` (null for a push) to game rows that have a ``target`` and its ``line``."""
    result = expr(_case_by_target_sql([market.result for market in MARKETS]))
    label = when(
        col("target") == MONEYLINE.target, win_label(result, tie_is_push)
    ).otherwise(line_label(result))
    return normalize_market_columns(df).withColumns({"result": result, "label": label})


def build_game_markets(games: DataFrame, tie_is_push: bool = False) -> DataFrame:
    """Explode each game into three rows, one per target, with that market's line, odds and result."""
    return with_result(
        with_market_odds(games.withColumn("target", explode(lit(list(TARGETS))))),
        tie_is_push,
    )


def compute_overround(games: DataFrame) -> DataFrame:
    """Summarize the overround an edge must overcome (sum of implied probabilities minus 1) per target and season."""
    margin = (
        implied_probability(col("first_odds"))
        + implied_probability(col("second_odds"))
        - 1
    )
    priced_df = (
        build_game_markets(games)
        .withColumn("margin", margin)
        .filter("margin IS NOT NULL")
    )
    agg_exprs = {
        "priced_games": "count(*)",
        "mean_margin": "avg(margin)",
        "lowest_margin": "min(margin)",
    }
    return priced_df.groupBy("target", "season").agg(*to_aliased_columns(agg_exprs))


def summarize_target_availability(games: DataFrame) -> DataFrame:
    """Count labelled, positive, pushed and priced games per target, and flag whether the target can be modelled."""
    count_exprs = {
        "labelled_games": "count(label)",
        "positives": "count_if(label = 1)",
        "pushes": "count_if(result = 0 AND label IS NULL)",
        "priced_games": "count_if(label IS NOT NULL AND first_odds != 0 AND second_odds != 0)",
    }
    counts_df = (
        build_game_markets(games)
        .groupBy("target")
        .agg(*to_aliased_columns(count_exprs))
    )
    summary_df = fill_nulls_with_zero(
        create_targets_df(games.sparkSession).join(counts_df, "target", "left"),
        count_exprs,
    )
    has_required_columns = col("target").isin(get_available_targets(games))
    return summary_df.withColumn(
        "is_available", has_required_columns & (col("labelled_games") > 0)
    )
