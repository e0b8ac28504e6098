"""Tests for bets against hand-computed cases, and for the bootstrap against the normal approximation."""

import numpy as np
import pyarrow as pa
import pytest

from formbook.betting.ledger import (
    BettingRules,
    build_bet_ledger,
    get_latest_forecasts,
    with_ensemble_probability,
)
from formbook.betting.markets import summarize_target_availability
from formbook.queries.betting import roi_bootstrap_interval
from formbook.queries.betting_sql import VALUE_BET_LEDGER
from formbook.sources.schemas import FORECASTS, SCHEDULES
from tests.helpers import column, make_df, make_game, run_sql


def build_ledger(spark, games, probabilities, target="home_win", rules=BettingRules()):
    game_ids = [row["game_id"] for row in games]
    predictions = pa.table(
        {
            "game_id": game_ids,
            "target": [target] * len(game_ids),
            "probability": probabilities,
        }
    )
    return build_bet_ledger(
        spark.createDataFrame(predictions), make_df(spark, SCHEDULES, games), rules
    )


def test_tie_pays_away_side_unless_treated_as_push(spark):
    tied_games = [
        make_game(
            "g",
            home_score=20,
            away_score=20,
            away_moneyline=100,
            away_spread_odds=100,
            spread_line=0,
        )
    ]
    assert (
        build_ledger(spark, tied_games, [0.2], rules=BettingRules(stake=50))
        .first()
        .profit_loss
        == 50
    )
    assert build_ledger(
        spark, tied_games, [0.2], rules=BettingRules(tie_is_push=True)
    ).isEmpty()
    assert build_ledger(spark, tied_games, [0.2], target="home_cover_spread").isEmpty()


def test_min_edge_threshold_is_exclusive(spark):
    games = [
        make_game(game_id, home_score=1, away_score=0, home_moneyline=100)
        for game_id in ("at", "above")
    ]
    ledger_df = build_ledger(
        spark, games, [0.625, 0.626], rules=BettingRules(min_edge=0.125)
    )
    assert column(ledger_df, "game_id", by="game_id") == ["above"]


def test_latest_forecast_is_used_even_with_null_probability(spark):
    forecast_values = [
        ("1", 0.6, 0.4, 0.8),
        ("2", 0.5, 0.5, 0.5),
        ("3", 1, 1, 1),
        ("3", 1, 1, None),
    ]
    forecasts = [
        {
            "forecast_id": forecast_id,
            "game_id": game_id,
            "target": "home_win",
            "prob_a": a,
            "prob_b": b,
            "prob_c": c,
        }
        for forecast_id, (game_id, a, b, c) in enumerate(forecast_values)
    ]
    ensemble_df = with_ensemble_probability(
        get_latest_forecasts(make_df(spark, FORECASTS, forecasts))
    )
    assert column(ensemble_df, "probability", by="game_id") == [
        pytest.approx(0.68),
        0.5,
        None,
    ]


def test_target_is_unavailable_when_required_columns_are_missing(spark):
    games_df = make_df(
        spark,
        SCHEDULES,
        [
            make_game(
                "g", home_score=7, away_score=0, total=7, total_line=40, spread_line=1
            )
        ],
    )
    availability = summarize_target_availability(
        games_df.drop("total_line", "away_spread_odds")
    ).collect()
    actual = {
        row.target: (row.labelled_games, row.is_available) for row in availability
    }
    assert actual == {
        "home_win": (1, True),
        "total_over": (0, False),
        "home_cover_spread": (1, False),
    }


def test_roi_bootstrap_interval_is_close_to_normal_approximation(spark, medium_dir):
    ledger = run_sql(VALUE_BET_LEDGER, medium_dir).to_pandas()
    intervals = roi_bootstrap_interval(spark, medium_dir).collect()
    assert len(intervals) == 3
    for row in intervals:
        profits = ledger.profit_loss[ledger.target == row.target]
        roi = 10 * profits.mean()
        std_error = 10 * profits.std() / np.sqrt(len(profits))
        assert (row.bets, row.roi) == (len(profits), pytest.approx(roi))
        assert [row.roi_low, row.roi_high] == pytest.approx(
            [roi - 1.96 * std_error, roi + 1.96 * std_error], abs=std_error / 2
        )
