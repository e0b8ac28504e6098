"""Tests for calibration fits, using optimality conditions and synthetic overconfident forecasts."""

import numpy as np
import pyarrow as pa
import pytest

from formbook.betting.recalibration import fit_calibration
from formbook.queries.betting import recalibrate_forecasts
from formbook.queries.betting_sql import PRICED_FORECASTS
from tests.helpers import assert_same_rows, copy_tables, run_sql


def sigmoid(log_odds):
    return 1 / (1 + np.exp(-log_odds))


def assert_minimizes_loss(fit, log_odds, labels):
    """Assert that the loss gradient is near zero at the fitted slope and intercept.

    The objective is 1-strongly convex, so a small gradient implies that the fit is close to the minimum.
    """
    residuals = sigmoid(fit.slope * log_odds + fit.intercept) - labels
    assert fit.train_rows == len(labels)
    assert (
        np.hypot(residuals @ log_odds + fit.slope - 1, residuals.sum() + fit.intercept)
        < 1e-6
    )


def test_calibration_minimizes_loss_on_prior_seasons_and_updates_value_bets(
    spark, damaged_dir
):
    expected = run_sql(PRICED_FORECASTS, damaged_dir)
    actual = recalibrate_forecasts(spark, damaged_dir).toArrow()
    assert_same_rows(actual.select(range(5)), expected.select(range(5)))
    pdf = actual.to_pandas().merge(
        expected.drop_columns(["season", "label", "probability"]).to_pandas()
    )
    clipped = pdf.probability.clip(1e-6, 1 - 1e-6)
    log_odds = np.log(clipped / (1 - clipped))
    for fit in pdf.drop_duplicates(
        ["target", "season", "slope", "intercept"]
    ).itertuples():
        train_mask = (
            (pdf.target == fit.target) & (pdf.season < fit.season) & pdf.label.notna()
        )
        assert_minimizes_loss(fit, log_odds[train_mask], pdf.label[train_mask])
    np.testing.assert_allclose(
        pdf.calibrated_probability, sigmoid(pdf.slope * log_odds + pdf.intercept)
    )
    for flags, probabilities in (
        (pdf.was_value_bet, pdf.probability),
        (pdf.is_value_bet, pdf.calibrated_probability),
    ):
        odds = pdf.first_odds.where(probabilities >= 0.5, pdf.second_odds).replace(
            0, np.nan
        )
        edges = np.maximum(probabilities, 1 - probabilities) - np.where(
            odds > 0, 100, -odds
        ) / (odds.abs() + 100)
        assert flags.any() and (flags == (edges > 0.02)).all()


def test_calibration_corrects_overconfidence_and_inverts_confidently_wrong_forecasts(
    spark,
):
    rng = np.random.default_rng(1)
    true_log_odds = rng.normal(size=6000)
    labels = (rng.random(6000) < sigmoid(true_log_odds)).astype("int32")
    log_odds_by_target = {
        "overconfident": 3 * true_log_odds,
        "wrong": 13.8 * (1 - 2 * labels),
    }
    shared_columns = {
        "season": np.int32(2019 + (np.arange(6000) >= 5000)),
        "label": labels,
    }
    tables = [
        pa.table({"target": [target] * 6000, "log_odds": values, **shared_columns})
        for target, values in log_odds_by_target.items()
    ]
    fits = {
        row[:2]: row
        for row in fit_calibration(
            spark.createDataFrame(pa.concat_tables(tables))
        ).collect()
    }
    for target, log_odds in log_odds_by_target.items():
        assert fits[target, 2019][2:] == (0, 1, 0)
        assert_minimizes_loss(fits[target, 2020], log_odds[:5000], labels[:5000])
    assert (
        fits["overconfident", 2020].slope == pytest.approx(1 / 3, abs=0.04)
        and fits["wrong", 2020].slope < 0
    )


def test_empty_forecasts_return_no_rows(spark, small_dir, tmp_path):
    assert (
        recalibrate_forecasts(
            spark, copy_tables(small_dir, tmp_path, empty=["forecasts"])
        ).collect()
        == []
    )
