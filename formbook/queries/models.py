"""Queries that prepare, fit and apply the models.

Queries that fit the ensemble take its settings as a third argument. They default to ``SHORT`` unless they need
the full-size model, whereas the jobs in ``formbook.plans`` default to the full settings.
"""

from pyspark.sql import DataFrame, SparkSession

from formbook.betting.accuracy import calibration
from formbook.betting.ledger import LEDGER_COLUMNS
from formbook.betting.markets import (
    LABEL_INPUTS,
    MARKET_INPUTS,
    SPREAD,
    build_game_markets,
)
from formbook.features.matrix import (
    GAME_KEY,
    LABELS,
    FeatureMatrix,
    build_feature_matrix,
)
from formbook.models.ensemble import (
    IMPORTANCE_SCHEMA,
    FittedEnsemble,
    NoLabelledGamesError,
)
from formbook.models.evaluation import FOLD_REPORT_SCHEMA
from formbook.models.folds import WalkForward, summarize_folds, build_labelled_examples
from formbook.models.logistic import logistic_predictions
from formbook.models.projection import PROJECTION_INPUTS, project_points
from formbook.models.scaling import fold_moments, standardized
from formbook.models.search import search_tree_settings
from formbook.models.settings import FULL, MEMBERS, SHORT, Ensemble
from formbook.models.trees import BoostedTrees
from formbook.operators.columns import ensure_columns
from formbook.plans.backtest import (
    SUMMARY_SCHEMA,
    Backtest,
    NoGamesError,
    backtest,
    write_predictions,
)
from formbook.plans.features import build_matchups, compute_matchups
from formbook.plans.inputs import RawInputs
from formbook.plans.live_model import (
    PICK_SCHEMA,
    export_member,
    export_model,
    load_member,
    load_model,
    score_unplayed,
    spread_examples,
)
from formbook.plans.model_update import COMPARISON_SCHEMA, compare_models, update_model
from formbook.plans.republish import CorrectedInputs
from formbook.plans.tuning import tune_rounds
from formbook.quality.drift import compute_feature_drift
from formbook.queries.packing import in_packed_order, packed_features
from formbook.session import run_in_parallel
from formbook.sources.schemas import SCHEDULES, WEEKLY_STATS, to_ddl
from formbook.sources.scratch import new_scratch_path
from formbook.sources.store import Store, create_empty_df


def _load_feature_matrix(spark: SparkSession, data_dir: str) -> FeatureMatrix:
    return build_feature_matrix(compute_matchups(RawInputs(spark, data_dir)))


def _predict_logistic(examples: DataFrame) -> DataFrame:
    trainable_fold_moments = {
        fold: moments
        for fold, moments in fold_moments(examples).items()
        if fold.classes.has_both
    }
    return logistic_predictions(examples, trainable_fold_moments)


def _run_backtest(spark: SparkSession, data_dir: str, settings: Ensemble) -> Backtest:
    scratch_dir = new_scratch_path(spark, "backtest")
    build_matchups(spark, data_dir, scratch_dir)
    return backtest(spark, scratch_dir, scratch_dir, model=settings)


def _load_member_nodes(
    spark: SparkSession, data_dir: str, member: str, settings: Ensemble
) -> DataFrame:
    matrix = in_packed_order(_load_feature_matrix(spark, data_dir).checkpointed())
    store = Store.scratch(spark, "model")
    try:
        export_member(matrix, store, member, settings)
    except NoLabelledGamesError:
        return spark.createDataFrame(BoostedTrees().nodes)
    return spark.createDataFrame(load_member(store, member).nodes)


def model_feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three labels and 170 features for each game."""
    return packed_features(
        _load_feature_matrix(spark, data_dir), [*GAME_KEY, *LABELS.values()]
    )


def feature_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each feature per season with prior seasons to detect drift and missing data masked by zero-filling."""
    return compute_feature_drift(in_packed_order(_load_feature_matrix(spark, data_dir)))


def walk_forward_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return fold sizes and class balance per target and test season."""
    labelled_df = build_game_markets(
        RawInputs(spark, data_dir).cleaned(SCHEDULES, LABEL_INPUTS)
    )
    return summarize_folds(WalkForward().mark(labelled_df)).drop("period")


def fold_standardized_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the spread model's test features, standardized with statistics from prior seasons."""
    matrix = _load_feature_matrix(spark, data_dir).checkpointed()
    examples = WalkForward().mark(build_labelled_examples(matrix, [SPREAD.target]))
    return packed_features(
        FeatureMatrix(standardized(examples), matrix.names), [*GAME_KEY, "label"]
    )


def logistic_walk_forward(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return out-of-time probabilities from the logistic regression member for all three targets."""
    examples = WalkForward().mark(
        build_labelled_examples(_load_feature_matrix(spark, data_dir).checkpointed())
    )
    return _predict_logistic(examples).select(
        "game_id", "target", "season", "week", "label", "probability"
    )


def weekly_refit_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return spread probabilities from a logistic regression model that is refitted before each week."""
    matrix = _load_feature_matrix(spark, data_dir).checkpointed()
    examples = WalkForward(step="week").mark(
        build_labelled_examples(matrix, [SPREAD.target])
    )
    return _predict_logistic(examples).select(
        *GAME_KEY, "label", "train_rows", "train_positives", "probability"
    )


def walk_forward_predictions(
    spark: SparkSession, data_dir: str, settings: Ensemble = SHORT
) -> DataFrame:
    """Return out-of-time probabilities from the ensemble and its members for each target and test season."""
    examples = build_labelled_examples(
        _load_feature_matrix(spark, data_dir).checkpointed()
    )
    return write_predictions(
        Store.scratch(spark, "backtest"), examples, WalkForward(), settings
    )


def walk_forward_backtest(
    spark: SparkSession, data_dir: str, settings: Ensemble = SHORT
) -> DataFrame:
    """Return the walk-forward backtest's bet ledger. The job also writes the returns and first bets per target."""
    try:
        return _run_backtest(spark, data_dir, settings).ledger
    except NoGamesError:
        return create_empty_df(spark, to_ddl(LEDGER_COLUMNS))


def walk_forward_summary(
    spark: SparkSession, data_dir: str, settings: Ensemble = SHORT
) -> DataFrame:
    """Return the walk-forward backtest's profit, amount wagered, win rate and ROI per target."""
    try:
        return _run_backtest(spark, data_dir, settings).summary
    except NoGamesError:
        return create_empty_df(spark, SUMMARY_SCHEMA)


def walk_forward_calibration(
    spark: SparkSession, data_dir: str, settings: Ensemble = SHORT
) -> DataFrame:
    """Return the calibration of the ensemble's out-of-time probabilities per target, in ten equal-width bins."""
    return calibration(walk_forward_predictions(spark, data_dir, settings))


def full_size_backtest(
    spark: SparkSession, data_dir: str, settings: Ensemble = FULL
) -> DataFrame:
    """Run the backtest with all 1,650 trees per fold and return each fold's bets and held-out loss per member."""
    try:
        return _run_backtest(spark, data_dir, settings).folds.drop("period")
    except NoGamesError:
        return create_empty_df(spark, FOLD_REPORT_SCHEMA).drop("period")


def regularized_boosted_trees(
    spark: SparkSession, data_dir: str, settings: Ensemble = FULL
) -> DataFrame:
    """Return the nodes of the spread model's 900 class-weighted trees after a save/load round trip."""
    return _load_member_nodes(spark, data_dir, "weighted_trees", settings)


def leafwise_boosted_trees(
    spark: SparkSession, data_dir: str, settings: Ensemble = FULL
) -> DataFrame:
    """Return the nodes of the spread model's 750 leaf-wise trees after a save/load round trip."""
    return _load_member_nodes(spark, data_dir, "trees", settings)


def boosting_round_selection(
    spark: SparkSession, data_dir: str, settings: Ensemble = FULL
) -> DataFrame:
    """Select the number of boosting rounds per tree member and target by validation loss on the latest season."""
    return tune_rounds(
        _load_feature_matrix(spark, data_dir), Store.scratch(spark, "tuning"), settings
    )


def model_parameter_search(
    spark: SparkSession, data_dir: str, settings: Ensemble = SHORT
) -> DataFrame:
    """Compare tree depths and class weighting for the boosted spread model, validating on the latest season."""
    examples = build_labelled_examples(
        _load_feature_matrix(spark, data_dir), [SPREAD.target]
    )
    return search_tree_settings(examples, settings.weighted_trees)


def export_spread_model(
    spark: SparkSession, data_dir: str, settings: Ensemble = SHORT
) -> DataFrame:
    """Fit and save the final spread ensemble, then reload it and score its training games."""
    matrix = _load_feature_matrix(spark, data_dir).checkpointed()
    store = Store.scratch(spark, "model")
    examples = spread_examples(matrix)
    try:
        export_model(matrix, store, settings)
    except NoLabelledGamesError:
        return ensure_columns(
            examples.rows.drop("features"),
            dict.fromkeys([*MEMBERS, "probability"], "double"),
        )
    return load_model(store).score(examples)


def updated_spread_model(
    spark: SparkSession, data_dir: str, settings: Ensemble = SHORT
) -> DataFrame:
    """Export a model fitted on stored games, append trees for feed results, and score all games with both versions."""

    def build_matrix(inputs: RawInputs) -> FeatureMatrix:
        return build_feature_matrix(compute_matchups(inputs)).checkpointed()

    stored_matrix, corrected_matrix = run_in_parallel(
        spark,
        build_matrix,
        [RawInputs(spark, data_dir), CorrectedInputs(spark, data_dir)],
    )
    store = Store.scratch(spark, "model")
    try:
        export_model(stored_matrix, store, settings)
    except NoLabelledGamesError:
        return create_empty_df(spark, COMPARISON_SCHEMA)
    return compare_models(
        corrected_matrix, store, *update_model(corrected_matrix, store)
    )


def score_unplayed_games(
    spark: SparkSession, data_dir: str, settings: Ensemble = SHORT
) -> DataFrame:
    """Return the exported model's picks for unplayed games, with value bets flagged. Empty if no game is labelled."""
    matrix = _load_feature_matrix(spark, data_dir).checkpointed()
    store = Store.scratch(spark, "model")
    try:
        export_model(matrix, store, settings)
    except NoLabelledGamesError:
        return create_empty_df(spark, PICK_SCHEMA)
    games_df = RawInputs(spark, data_dir).cleaned(SCHEDULES, MARKET_INPUTS)
    return score_unplayed(matrix, games_df, load_model(store), store)


def spread_feature_importance(
    spark: SparkSession, data_dir: str, settings: Ensemble = SHORT
) -> DataFrame:
    """Rank features by importance in the fitted spread ensemble. Empty if no game is labelled."""
    examples = spread_examples(_load_feature_matrix(spark, data_dir).checkpointed())
    try:
        model = FittedEnsemble.fit(examples, settings.for_target(SPREAD.target))
    except NoLabelledGamesError:
        return create_empty_df(spark, IMPORTANCE_SCHEMA)
    return spark.createDataFrame(model.feature_importance())


def player_points_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest season's actual fantasy points and their projections from lagged form features."""
    return project_points(
        RawInputs(spark, data_dir).cleaned(WEEKLY_STATS, PROJECTION_INPUTS)
    )
