"""Integration tests for the model jobs on the real tables, from matchups through to bets and picks."""

import json

import numpy as np
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from formbook.betting.ledger import BettingRules
from formbook.features.matrix import build_feature_matrix
from formbook.models.folds import WalkForward, build_labelled_examples
from formbook.operators.columns import MissingColumnsError
from formbook.plans.features import build_matchups
from formbook.queries import models, plays
from formbook.queries.inputs_sql import GAMES
from formbook.queries.models_sql import (
    FEATURE_DRIFT_BY_INDEX,
    MODEL_FEATURE_MATRIX,
    WALK_FORWARD_FOLDS,
)
from tests.helpers import (
    assert_same_rows,
    copy_tables,
    reference_logistic_probabilities,
    run_sql,
)


@pytest.fixture(scope="module")
def matchups(spark, damaged_dir, tmp_path_factory):
    work_dir = tmp_path_factory.mktemp("matchups")
    return build_matchups(
        spark,
        copy_tables(damaged_dir, work_dir, skip=["advanced_games"]),
        str(work_dir),
    )


@pytest.fixture(scope="module")
def infinite_dir(small_dir, tmp_path_factory):
    """Copy the small tables and inject a few infinite values into columns that are not validated against them."""
    data_dir = copy_tables(small_dir, tmp_path_factory.mktemp("infinite"))
    for table_name, col_name in (
        ("pbp", "epa"),
        ("schedules", "temp"),
        ("weekly_stats", "fantasy_points_ppr"),
    ):
        table = pq.read_table(f"{data_dir}/{table_name}.parquet")
        values = pc.if_else(
            pc.equal(table[col_name], pc.max(table[col_name])),
            float("inf"),
            table[col_name],
        )
        pq.write_table(
            table.set_column(table.column_names.index(col_name), col_name, values),
            f"{data_dir}/{table_name}.parquet",
        )
    return data_dir


def labelled_games(data_dir, label_col="home_cover_spread"):
    """Return the labelled games from the reference SQL, ordered by ID, and their 170 features with infinities set to 0."""
    games = run_sql(
        f"FROM ({MODEL_FEATURE_MATRIX}) WHERE {label_col} IS NOT NULL ORDER BY game_id",
        data_dir,
    ).to_pandas()
    features = np.column_stack([np.stack(games[name]) for name in games.columns[6:]])
    return games.assign(label=games[label_col].astype(int)), np.nan_to_num(
        features, posinf=0, neginf=0
    )


def auc(scores, labels):
    positives = labels.sum()
    negatives = (1 - labels).sum()
    return (scores.rank()[labels == 1].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


def test_matchups_exclude_same_game_play_metrics_and_extra_columns(matchups):
    assert [
        name for name in matchups.columns if "epa" in name and "rolling" not in name
    ] == []
    assert "game_notes" not in matchups.columns


def test_feature_names_are_unique_and_in_expected_order(matchups):
    names = build_feature_matrix(matchups).names
    assert len(set(names)) == 170
    assert names[:2] == (
        "home_rolling_team_score_3_games",
        "away_rolling_team_score_3_games",
    )
    assert names[134:136] == (
        "home_team_spread_line_sq",
        "home_team_spread_line_x_away_team_spread_line",
    )


def test_missing_optional_column_drops_features_and_missing_required_column_raises(
    matchups,
):
    assert len(build_feature_matrix(matchups.drop("wind")).names) == 169
    odds_probability_and_interaction_count = 10
    assert (
        len(build_feature_matrix(matchups.drop("home_team_moneyline")).names)
        == 170 - odds_probability_and_interaction_count
    )
    with pytest.raises(MissingColumnsError, match="away_team_rest"):
        build_feature_matrix(matchups.drop("away_team_rest"))


@pytest.fixture(scope="module")
def many_games(spark, large_dir, tmp_path_factory):
    matchups_df = build_matchups(spark, large_dir, str(tmp_path_factory.mktemp("many")))
    examples = build_labelled_examples(
        build_feature_matrix(matchups_df).checkpointed(),
        ["home_win", "home_cover_spread"],
    )
    return matchups_df, WalkForward(range(2015, 2025)).mark(examples)


def mean_log_loss(predictions, probability_col):
    return -np.log(
        predictions[probability_col].where(
            predictions.label == 1, 1 - predictions[probability_col]
        )
    ).mean()


def test_fits_tolerate_infinite_values_and_logistic_walk_forward_matches_reference(
    spark, infinite_dir
):
    games, features = labelled_games(infinite_dir, "home_win")
    train_mask = (games.season < 2024).to_numpy()
    test_mask = ((games.season == 2024) & (games.week <= 18)).to_numpy()
    predictions = (
        models.logistic_walk_forward(spark, infinite_dir).orderBy("game_id").toPandas()
    )
    expected = reference_logistic_probabilities(
        features[train_mask], games.label[train_mask], features[test_mask]
    )
    np.testing.assert_allclose(
        predictions.query("target == 'home_win' and season == 2024").probability,
        expected,
        atol=1e-3,
    )
    assert (
        predictions.target.nunique() == 3
        and predictions.probability.between(0, 1).all()
    )
    assert np.isfinite(
        plays.opponent_adjusted_epa(spark, infinite_dir).toPandas().offense_effect
    ).all()


def test_drift_report_matches_reference_sql_and_has_unique_feature_names(
    spark, damaged_dir
):
    report = models.feature_drift_report(spark, damaged_dir).toArrow()
    assert_same_rows(
        report.drop_columns("feature_name"),
        run_sql(FEATURE_DRIFT_BY_INDEX, damaged_dir),
        tolerance=1e-8,
    )
    index_by_name = dict(
        zip(report["feature_name"].to_pylist(), report["feature_index"].to_pylist())
    )
    assert (
        sorted(index_by_name.values()) == list(range(1, 171))
        and index_by_name["home_team_rest"] == 91
    )


@pytest.mark.parametrize(
    "name",
    [
        "score_unplayed_games",
        "spread_feature_importance",
        "boosting_round_selection",
        "leafwise_boosted_trees",
        "walk_forward_calibration",
        "full_size_backtest",
    ],
)
def test_model_query_returns_no_rows_without_labelled_games(
    spark, small_dir, tmp_path, name
):
    assert (
        getattr(models, name)(
            spark, copy_tables(small_dir, tmp_path, empty=["schedules"])
        ).collect()
        == []
    )


def test_weekly_refits_match_reference_fits_on_all_features(spark, damaged_dir):
    games = run_sql(
        f"FROM ({MODEL_FEATURE_MATRIX}) WHERE home_cover_spread IS NOT NULL",
        damaged_dir,
    ).to_pandas()
    features = np.column_stack([np.stack(games[name]) for name in games.columns[6:]])
    labels = games.home_cover_spread.to_numpy()
    season_week = (games.season * 100 + games.week).to_numpy()
    rows = models.weekly_refit_predictions(spark, damaged_dir).collect()
    assert sorted(row.game_id for row in rows) == sorted(
        games.game_id[(games.season >= 2009) & (games.week <= 18)]
    )
    for row in rows:
        train_mask = season_week < row.season * 100 + row.week
        (expected,) = reference_logistic_probabilities(
            features[train_mask],
            labels[train_mask],
            features[games.game_id == row.game_id],
        )
        assert (row.train_rows, row.train_positives) == (
            train_mask.sum(),
            labels[train_mask].sum(),
        )
        assert row.probability == pytest.approx(expected, abs=1e-3)


def test_exported_model_training_log_loss_beats_chance(spark, damaged_dir):
    predictions = models.export_spread_model(spark, damaged_dir).toPandas()
    true_class_probability = predictions.probability.where(
        predictions.label == 1, 1 - predictions.probability
    )
    assert len(predictions) == len(
        run_sql(
            f"FROM {GAMES} WHERE home_score - away_score + spread_line != 0",
            damaged_dir,
        )
    )
    assert -np.log(true_class_probability).mean() < np.log(2)
