"""Recalibrate over- or underconfident probabilities with Platt scaling (Platt, 1999) fitted on earlier seasons.

Each target and season gets its own slope and intercept on the log odds. They minimize the log loss on earlier seasons
plus an L2 penalty (half the squared distance from slope 1 and intercept 0), so fits with little history stay close to
the identity. All fits share one pass over the data per Newton iteration.
"""

import numpy as np
from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import broadcast, coalesce, col, lit

from formbook.betting.ledger import BettingRules, with_favoured_side
from formbook.functions.outcomes import MIN_PROBABILITY
from formbook.operators.columns import to_aliased_columns, with_sql_columns
from formbook.sources.scratch import materialize
from formbook.sources.store import create_local_df

CONVERGENCE_TOLERANCE = 1e-7
MAX_ITERATIONS = 200

_IDENTITY_COEFFICIENTS = np.array([1.0, 0.0])
_NEWTON_AGGREGATES = {
    "train_rows": "count(*)",
    "loss": "sum(greatest(margin, 0) + log1p(exp(-abs(margin))) - label * margin)",
    "gradient": "array(sum((chance - label) * log_odds), sum(chance - label))",
    "curvature": "array(sum(weight * log_odds * log_odds), sum(weight * log_odds), sum(weight))",
}

CalibrationCoefficients = dict[tuple[str, int], np.ndarray]
"""Slope and intercept, keyed by target and season."""


def _compute_newton_aggregates(
    labelled_df: DataFrame, candidates: CalibrationCoefficients
) -> list[Row]:
    """Collect ``_NEWTON_AGGREGATES`` for each candidate with earlier games. Broadcasts one row per target and season."""
    coef_rows = [(*key, *coefs) for key, coefs in candidates.items()]
    coefs_df = create_local_df(
        labelled_df.sparkSession,
        coef_rows,
        "target string, fit_season int, slope double, intercept double",
    )
    train_df = labelled_df.join(broadcast(coefs_df), "target").filter(
        "season < fit_season"
    )
    logistic_exprs = {
        "margin": "slope * log_odds + intercept",
        "chance": "1 / (1 + exp(-margin))",
        "weight": "chance * (1 - chance)",
    }
    return (
        with_sql_columns(train_df, logistic_exprs)
        .groupBy("target", "fit_season")
        .agg(*to_aliased_columns(_NEWTON_AGGREGATES))
        .collect()
    )


def fit_calibration(forecasts: DataFrame) -> DataFrame:
    """Fit ``label`` on ``log_odds``, returning ``train_rows``, ``slope`` and ``intercept`` per ``target`` and ``season``.

    Uses Newton's method with backtracking: a step that increases the objective is halved.
    """
    keys = [
        tuple(key) for key in forecasts.select("target", "season").distinct().collect()
    ]
    fitted = dict.fromkeys(keys, (0, *_IDENTITY_COEFFICIENTS))
    best = dict.fromkeys(keys, (np.inf, None))
    candidates = dict.fromkeys(keys, np.zeros(2))
    for _ in range(MAX_ITERATIONS):
        current, candidates = candidates, {}
        for stats in _compute_newton_aggregates(
            forecasts.filter("label IS NOT NULL"), current
        ):
            key = stats.target, stats.fit_season
            coefs, (best_objective, best_coefs) = current[key], best[key]
            objective = stats.loss + np.sum((coefs - _IDENTITY_COEFFICIENTS) ** 2) / 2
            hessian = np.array([stats.curvature[:2], stats.curvature[1:]]) + np.eye(2)
            step = np.linalg.solve(
                hessian, stats.gradient + coefs - _IDENTITY_COEFFICIENTS
            )
            if np.abs(step).max() < CONVERGENCE_TOLERANCE:
                fitted[key] = stats.train_rows, *(coefs - step)
            elif objective > best_objective * (1 + 1e-12):
                candidates[key] = (coefs + best_coefs) / 2
            else:
                best[key], candidates[key] = (objective, coefs), coefs - step
        if not candidates:
            schema = "target string, season int, train_rows bigint, slope double, intercept double"
            return create_local_df(
                forecasts.sparkSession,
                [(*key, *values) for key, values in fitted.items()],
                schema,
            )
    raise ArithmeticError(
        f"{len(candidates)} calibration lines have not converged after {MAX_ITERATIONS} passes"
    )


def recalibrate_probabilities(
    markets: DataFrame, rules: BettingRules = BettingRules()
) -> DataFrame:
    """Return the coefficients and ``calibrated_probability`` for ``with_markets`` rows that have a ``probability``.

    ``was_value_bet`` and ``is_value_bet`` flag whether the favoured side exceeds the minimum edge before and after
    calibration, regardless of the result. A side with missing odds is never a value bet.
    """
    clipped_sql = (
        f"least(greatest(probability, {MIN_PROBABILITY}D), 1 - {MIN_PROBABILITY}D)"
    )
    has_edge = coalesce(col("edge") > rules.min_edge, lit(False))
    uncalibrated_df = with_favoured_side(
        markets.filter("probability IS NOT NULL")
    ).select(
        *(
            "game_id",
            "target",
            "season",
            "label",
            "first_side",
            "second_side",
            "first_odds",
            "second_odds",
        ),
        *to_aliased_columns(
            {
                "given": "probability",
                "log_odds": f"ln({clipped_sql} / (1 - {clipped_sql}))",
            }
        ),
        has_edge.alias("was_value_bet"),
    )
    forecasts = materialize(uncalibrated_df, "forecasts")
    joined_df = forecasts.join(
        broadcast(fit_calibration(forecasts)), ["target", "season"]
    )
    calibrated_df = with_sql_columns(
        joined_df, {"probability": "1 / (1 + exp(-(slope * log_odds + intercept)))"}
    )
    return with_favoured_side(calibrated_df).select(
        *("game_id", "target", "season", "label"),
        col("given").alias("probability"),
        *("train_rows", "slope", "intercept"),
        col("probability").alias("calibrated_probability"),
        "was_value_bet",
        has_edge.alias("is_value_bet"),
    )
