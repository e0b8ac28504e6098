"""Parameter sweeps that backtest many settings in a single pass.

Each market row is exploded into one row per setting and partially aggregated on the map side, so only
one row per task, target and setting is shuffled.
"""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from formbook.betting.ledger import FORECASTERS, BettingRules, get_settled_bets
from formbook.betting.markets import create_targets_df
from formbook.betting.reports import returns_for
from formbook.functions.numbers import weighted_sum

WEIGHT_COLUMNS = ("weight_a", "weight_b", "weight_c")


def sweep_edge_thresholds(
    markets: DataFrame,
    threshold_pcts: Sequence[int] = range(11),
    rules: BettingRules = BettingRules(),
) -> DataFrame:
    """Compute returns per target and minimum edge threshold (in percent) for market rows that have a ``probability``."""
    thresholds_sql = (
        f"explode(array({', '.join(map(str, threshold_pcts))})) AS threshold_pct"
    )
    candidate_bets = get_settled_bets(
        markets, replace(rules, min_edge=min(threshold_pcts) / 100)
    )
    bets = candidate_bets.selectExpr("*", thresholds_sql).filter(
        "edge > threshold_pct / 100"
    )
    return returns_for(
        create_targets_df(markets.sparkSession).selectExpr("*", thresholds_sql),
        bets,
        rules.stake,
    )


def sweep_vote_weights(
    markets: DataFrame,
    member_columns: Sequence[str] = FORECASTERS,
    step: int = 5,
    rules: BettingRules = BettingRules(),
) -> DataFrame:
    """Compute returns per target over a grid of weights for three ensemble members, in multiples of ``step`` percent."""
    if step <= 0 or 100 % step:
        raise ValueError(f"the step must divide 100, which {step} doesn't")
    weight_tuples = (
        f"({a}, {b}, {100 - a - b})"
        for a in range(0, 101, step)
        for b in range(0, 101 - a, step)
    )
    grid_sql = (
        f"inline(array({', '.join(weight_tuples)})) AS ({', '.join(WEIGHT_COLUMNS)})"
    )
    ensemble_prob = weighted_sum(member_columns, map(col, WEIGHT_COLUMNS)) / 100
    bets = get_settled_bets(
        markets.selectExpr("*", grid_sql).withColumn("probability", ensemble_prob),
        rules,
    )
    return returns_for(
        create_targets_df(markets.sparkSession).selectExpr("*", grid_sql),
        bets,
        rules.stake,
    )
