"""The command line: one sub-command per job."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from formbook.betting.ledger import BettingRules
from formbook.betting.markets import MARKET_INPUTS
from formbook.features.matrix import build_feature_matrix
from formbook.models.folds import WalkForward
from formbook.models.settings import PROFILES, Ensemble
from formbook.plans import (
    align,
    backtest,
    clean,
    features,
    ingest,
    live_model,
    refresh,
    republish,
    tuning,
)
from formbook.plans.inputs import PublishedInputs
from formbook.plans.model_update import compare_models, comparison_summary, update_model
from formbook.queries import (
    betting,
    coverage,
    loading,
    models,
    players,
    plays,
    quality,
    streams,
    teams,
)
from formbook.session import build_session
from formbook.settings import SEASONS, TEST_SEASONS
from formbook.sources.schemas import DATASETS, SCHEDULES
from formbook.sources.store import Store
from formbook.streaming.jobs import JOBS

Arguments = argparse.Namespace

QUERIES = {
    name: function
    for module in (
        loading,
        quality,
        teams,
        plays,
        players,
        coverage,
        betting,
        models,
        streams,
    )
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}

_PATHS = {
    "input": "the folder of the delivered tables and feeds",
    "store": "the folder that jobs write their tables to, and read those of earlier jobs from",
    "output": "the folder for the results",
    "landing": "the folder in which new Parquet files arrive",
}


def _model_settings(spark: SparkSession, arguments: Arguments) -> Ensemble:
    if arguments.profile == "tuned":
        settings = tuning.tuned_settings(Store(spark, arguments.store))
    else:
        settings = PROFILES[arguments.profile]
    return settings.with_trees(trees=arguments.rounds) if arguments.rounds else settings


def _align_spreads(spark: SparkSession, arguments: Arguments) -> DataFrame:
    """Write the schedule and its feed with every spread quoted so that a negative line favours the home side."""
    stated = {
        **dict.fromkeys(arguments.as_given, False),
        **dict.fromkeys(arguments.reversed, True),
    }
    return align.align_spreads(
        spark, arguments.input, arguments.output, stated
    ).orderBy("source", "season")


def _prepare_store(spark: SparkSession, arguments: Arguments) -> None:
    if arguments.play_buckets:
        ingest.bucket_plays(Store(spark, arguments.store), arguments.play_buckets)


def _refresh(spark: SparkSession, arguments: Arguments) -> None:
    """Ingest, clean and build all feature tables; a restart goes on where the last run stopped."""
    _prepare_store(spark, arguments)
    refresh.refresh(
        spark, arguments.input, arguments.store, arguments.seasons, arguments.schedules
    )


def _ingest(spark: SparkSession, arguments: Arguments) -> DataFrame:
    """Add the feeds' new rows to the store; stored rows win."""
    _prepare_store(spark, arguments)
    chosen = arguments.datasets, arguments.seasons, arguments.schedules
    report = ingest.ingest(spark, arguments.input, arguments.store, *chosen)
    return report.orderBy("dataset", "season")


def _upsert(spark: SparkSession, arguments: Arguments) -> DataFrame:
    """Let the newest fetched version of each row replace the stored one."""
    dataset = DATASETS[arguments.dataset]
    feed = Store(spark, arguments.input).read(dataset.feed)
    return (
        ingest.upsert_feed(Store(spark, arguments.store), dataset, feed)
        .groupBy("origin")
        .count()
    )


def _clean(spark: SparkSession, arguments: Arguments) -> DataFrame:
    """Publish the cleaned all-season tables of a store."""
    clean.clean_store(spark, arguments.store, arguments.seasons)
    return clean.cleaning_report(spark, arguments.store, arguments.seasons).orderBy(
        "dataset", "season"
    )


def _republish(spark: SparkSession, arguments: Arguments) -> DataFrame:
    """Replace the cleaned tables by ones with the feeds' corrections, without a gap for their readers."""
    return republish.republish(
        spark, arguments.input, arguments.store, arguments.max_loss
    ).orderBy("dataset", "season")


def _changes(spark: SparkSession, arguments: Arguments) -> DataFrame:
    """Count the cells that differ between two versions of a cleaned table, per season and column."""
    store = Store(spark, arguments.store)
    dataset = DATASETS[arguments.dataset]
    return republish.changed_cells(
        store, dataset, arguments.before, arguments.after
    ).orderBy("season", "column_name")


def _restore(spark: SparkSession, arguments: Arguments) -> None:
    """Make an earlier version of a table, or of spread_model, the current one again."""
    store = Store(spark, arguments.store)
    is_model = arguments.name == live_model.SPREAD_MODEL
    versions = (
        live_model.model_versions(store) if is_model else store.versions(arguments.name)
    )
    print(
        f"{arguments.name} is at version {versions.restore(arguments.version).number}"
    )


def _locate(spark: SparkSession, arguments: Arguments) -> None:
    """Print the folders that hold the current version of a table, for other tools to read."""
    store = Store(spark, arguments.store)
    keep = arguments.superseded
    for path in (
        store.paths(arguments.table)
        if keep is None
        else store.superseded(arguments.table, keep)
    ):
        print(path)


def _team_features(spark: SparkSession, arguments: Arguments) -> None:
    """Build the team feature table from raw tables."""
    features.build_team_features(
        spark, arguments.input, arguments.store, arguments.schedules
    )


def _player_features(spark: SparkSession, arguments: Arguments) -> None:
    """Build the player feature table from raw tables and the written team features."""
    features.build_player_features(spark, arguments.input, arguments.store)


def _matchups(spark: SparkSession, arguments: Arguments) -> None:
    """Build the model's input table from raw tables."""
    features.build_matchups(
        spark, arguments.input, arguments.store, arguments.schedules
    )


def _tune_rounds(spark: SparkSession, arguments: Arguments) -> DataFrame:
    """Find the best number of boosting rounds per target and member, and keep them in the store as profile "tuned"."""
    matrix = build_feature_matrix(backtest.load_matchups(spark, arguments.store))
    selection = tuning.tune_rounds(
        matrix, Store(spark, arguments.store), _model_settings(spark, arguments)
    )
    return selection.drop("train_log_loss", "valid_log_loss")


def _backtest(spark: SparkSession, arguments: Arguments) -> DataFrame:
    """Backtest the ensemble on the store's matchups against the odds."""
    walk = WalkForward(arguments.test_seasons, step=arguments.step)
    rules = BettingRules(arguments.stake, arguments.min_edge, arguments.tie_is_push)
    model = _model_settings(spark, arguments)
    return backtest.backtest(
        spark, arguments.store, arguments.output, walk, rules, model
    ).summary


def _export_model(spark: SparkSession, arguments: Arguments) -> DataFrame:
    """Fit the spread ensemble on all of the store's labelled matchups and save it there."""
    matrix = build_feature_matrix(
        backtest.load_matchups(spark, arguments.store)
    ).checkpointed()
    model = live_model.export_model(
        matrix, Store(spark, arguments.store), _model_settings(spark, arguments)
    )
    return spark.createDataFrame(model.feature_importance())


def _update_model(spark: SparkSession, arguments: Arguments) -> DataFrame:
    """Append trees to the store's saved model for the results that are new or corrected since it was saved."""
    matrix = build_feature_matrix(
        backtest.load_matchups(spark, arguments.store)
    ).checkpointed()
    store = Store(spark, arguments.store)
    versions = update_model(matrix, store, arguments.rounds)
    return comparison_summary(compare_models(matrix, store, *versions)).orderBy(
        "is_new"
    )


def _score(spark: SparkSession, arguments: Arguments) -> DataFrame:
    """Apply a refreshed store's saved model to its unplayed games."""
    matrix = build_feature_matrix(backtest.load_matchups(spark, arguments.store))
    games = PublishedInputs(spark, arguments.store).required(SCHEDULES, MARKET_INPUTS)
    model = live_model.load_model(Store(spark, arguments.store))
    rules = BettingRules(min_edge=arguments.min_edge)
    picks = live_model.score_unplayed(
        matrix, games, model, Store(spark, arguments.output), rules
    )
    return picks.filter("is_value_bet").orderBy("edge", ascending=False)


def _stream(spark: SparkSession, arguments: Arguments) -> None:
    """Run a streaming job on the files that arrive in a folder."""
    job = JOBS[arguments.job](spark, arguments.input, arguments.output)
    job.start(
        arguments.landing, arguments.files_per_batch, arguments.interval
    ).awaitTermination()


def _query(spark: SparkSession, arguments: Arguments) -> DataFrame:
    """Run a ready-made query on a folder of raw tables."""
    rows = QUERIES[arguments.name](spark, arguments.input)
    return (
        Store(spark, arguments.output).overwrite(arguments.name, rows, partition=None)
        if arguments.output
        else rows
    )


def season_range(text: str) -> range:
    """The seasons of ``2020`` or ``2007-2024``."""
    first, _, last = text.partition("-")
    seasons = range(int(first), int(last or first) + 1)
    if not seasons:
        raise argparse.ArgumentTypeError(f"{text} names no season")
    return seasons


def build_parser() -> argparse.ArgumentParser:
    """The parser of all sub-commands. The chosen one's function is ``run`` of the parsed arguments."""
    parser = argparse.ArgumentParser(
        prog="formbook", description="Football features, models and backtests on Spark."
    )
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit has set one"
    )
    parser.add_argument(
        "--show",
        type=int,
        default=60,
        metavar="ROWS",
        help="how many rows of the result to print",
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(
        run: Callable, *paths: str, **choices: Sequence[str]
    ) -> argparse.ArgumentParser:
        name = run.__name__.strip("_").replace("_", "-")
        own = commands.add_parser(name, help=run.__doc__, description=run.__doc__)
        own.set_defaults(run=run)
        for argument, allowed in choices.items():
            own.add_argument(
                argument,
                choices=allowed,
                metavar=argument,
                help=f"one of: {', '.join(allowed)}",
            )
        for path in paths:
            own.add_argument(path, help=_PATHS[path])
        return own

    ingesting = command(_ingest, "input", "store")
    ingesting.add_argument(
        "--datasets", nargs="+", choices=DATASETS, default=list(DATASETS)
    )
    refreshing = command(_refresh, "input", "store")
    for by_season in (ingesting, command(_clean, "store"), refreshing):
        by_season.add_argument(
            "--seasons", type=season_range, default=SEASONS, metavar="FIRST-LAST"
        )
    for storing in (ingesting, refreshing):
        storing.add_argument(
            "--play-buckets",
            type=int,
            help="keep a new store's plays in so many buckets of games",
        )
    republishing = command(_republish, "input", "store")
    republishing.add_argument(
        "--max-loss", type=float, help="the share of a season's column that may be lost"
    )
    comparing = command(_changes, "store", dataset=list(DATASETS))
    for option, default in (
        ("--before", "the one before the other"),
        ("--after", "the current one"),
    ):
        comparing.add_argument(
            option, type=int, metavar="VERSION", help=f"by default {default}"
        )
    restoring = command(_restore, "store")
    restoring.add_argument("name")
    restoring.add_argument("version", type=int)
    locating = command(_locate, "store")
    locating.add_argument("table")
    locating.add_argument(
        "--superseded",
        type=int,
        metavar="N",
        help="instead, those the last N versions don't need",
    )
    command(_upsert, "input", "store", dataset=list(DATASETS))
    command(_player_features, "input", "store")
    builds = [command(build, "input", "store") for build in (_team_features, _matchups)]
    for reading_lines in (ingesting, refreshing, *builds):
        reading_lines.add_argument(
            "--schedules",
            metavar="FOLDER",
            help="take the schedule from align-spreads' output",
        )
    aligning = command(_align_spreads, "input", "output")
    for option, meaning in (
        ("--reversed", "turn all their lines"),
        ("--as-given", "turn none of their lines"),
    ):
        aligning.add_argument(
            option, nargs="+", choices=align.SOURCES, default=[], help=meaning
        )

    backtesting = command(_backtest, "store", "output")
    backtesting.add_argument(
        "--test-seasons", type=season_range, default=TEST_SEASONS, metavar="FIRST-LAST"
    )
    backtesting.add_argument(
        "--step",
        choices=("season", "week"),
        default="season",
        help="how often to fit again",
    )
    backtesting.add_argument("--stake", type=float, default=BettingRules.stake)
    backtesting.add_argument(
        "--tie-is-push",
        action="store_true",
        help="place no moneyline bet on a tied game",
    )
    for fitting in (
        backtesting,
        command(_export_model, "store"),
        command(_tune_rounds, "store"),
    ):
        fitting.add_argument(
            "--profile",
            choices=[*PROFILES, "tuned"],
            default="full",
            help="the size of the ensemble",
        )
        fitting.add_argument(
            "--rounds", type=int, help="this many trees in both boosted members"
        )
    command(_update_model, "store").add_argument(
        "--rounds", type=int, help="append this many trees to both members"
    )
    for picking in (backtesting, command(_score, "store", "output")):
        picking.add_argument("--min-edge", type=float, default=BettingRules.min_edge)

    streaming = command(_stream, "input", "landing", "output", job=list(JOBS))
    streaming.add_argument("--files-per-batch", type=int)
    streaming.add_argument(
        "--interval", help="keep running, with a batch every '1 minute' or the like"
    )
    command(_query, "input", name=sorted(QUERIES)).add_argument(
        "--output", help=_PATHS["output"]
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one sub-command and print the start of its result, if it has one."""
    arguments = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("formbook").setLevel(logging.INFO)
    result = arguments.run(
        SparkSession.getActiveSession() or build_session(arguments.master), arguments
    )
    if result is not None:
        result.show(arguments.show, truncate=60)
