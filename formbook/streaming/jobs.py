"""Streaming job definitions.

Each function takes an input root with the tables that seed the job, if it needs any, and an output root. It returns
a job that is ready to be started or restarted. If the seed tables have changed before a restart, ``new_plays``
ingests their new rows, while the other jobs raise an error rather than resume from a stale seed.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from formbook.betting.ledger import (
    BettingRules,
    get_latest_forecasts,
    get_open_bets,
    with_settlement,
    with_ensemble_probability,
)
from formbook.betting.markets import MARKET_INPUTS, with_result
from formbook.features.players import (
    FANTASY_POINTS,
    HALF_PPR_SCORING,
    current_points_form,
    with_fantasy_points,
)
from formbook.features.plays import (
    DRIVE_INPUTS,
    OFFENSE_INPUTS,
    compute_drive_outcomes,
    compute_offense_stats,
)
from formbook.functions.dates import utc_date
from formbook.operators.columns import to_aliased_columns, select_typed
from formbook.operators.merge import keep_earliest_by_key, keep_latest_by_key
from formbook.plans.ingest import compact_seasons, load_table, merge_feed
from formbook.plans.inputs import RawInputs
from formbook.sources.journal import StageJournal
from formbook.sources.schemas import (
    ARRIVAL_ORDER,
    FEED_COLUMNS,
    FORECASTS,
    PLAY_DATA,
    PLAYS,
    SCHEDULE_DATA,
    SCHEDULES,
    VERSION_ORDER,
    WEEKLY_DATA,
    WEEKLY_STATS,
    Table,
    to_ddl,
    columns_of_type,
)
from formbook.sources.store import SEASON, Store, get_partition_values
from formbook.streaming.live_table import LiveTable, is_compaction_due
from formbook.streaming.runner import StreamJob

GAME_KEY = (SEASON, "game_id")
_VOLUME_COLUMNS = columns_of_type("bigint", "rows_fetched games new_plays")


def _newest_games(versions: DataFrame) -> DataFrame:
    return keep_latest_by_key(versions, GAME_KEY, VERSION_ORDER)


def new_plays(spark: SparkSession, input_root: str, output_root: str) -> StreamJob:
    """Build a job that inserts and reports plays missing from the store, with their ``feed_id`` and ``fetched_at``.

    The merge is insert-only, so the feed must be processed in arrival order.
    """
    source = Store(spark, input_root)
    store = Store(spark, output_root)
    if source.root != store.root:
        journal = StageJournal(store, "new_plays", [source.signature(PLAYS.name)])
        journal.once("seed", lambda: load_table(store, PLAY_DATA, source.read(PLAYS)))

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if is_compaction_due(batch_id):
            compact_seasons(store, PLAY_DATA, get_partition_values(batch_df))
        merge_feed(store, PLAY_DATA, batch_df, keep_feed_columns=True)

    def read_inserted_plays() -> DataFrame:
        return store.load(PLAYS.name, to_ddl(PLAY_DATA.feed.columns)).filter(
            "feed_id IS NOT NULL"
        )

    return StreamJob(
        store,
        "new_plays",
        PLAY_DATA.feed,
        process_batch,
        read_inserted_plays,
        needs_order=True,
    )


def current_schedule(
    spark: SparkSession, input_root: str, output_root: str
) -> StreamJob:
    """Build a job that upserts the latest fetched version of each game, seeded from the stored schedule."""
    table = LiveTable(
        Store(spark, output_root),
        "current_schedule",
        SCHEDULE_DATA.feed,
        GAME_KEY,
        record=lambda games_df: select_typed(
            games_df, SCHEDULE_DATA.stored_columns | FEED_COLUMNS
        ),
        winners=_newest_games,
    )
    inputs = RawInputs(spark, input_root)
    table.seed(inputs.distinct(SCHEDULES), inputs.store.signature(SCHEDULES.name))
    return table.as_job()


def offense_totals(spark: SparkSession, input_root: str, output_root: str) -> StreamJob:
    """Build a job that aggregates each offense's game totals from the latest version of every fetched play."""
    return LiveTable(
        Store(spark, output_root),
        "offense_totals",
        PLAY_DATA.feed.only([*PLAY_DATA.key, *VERSION_ORDER, *OFFENSE_INPUTS]),
        GAME_KEY,
        summarize=lambda plays_df: compute_offense_stats(plays_df, GAME_KEY),
        winners=lambda versions: keep_latest_by_key(
            versions, PLAY_DATA.key, VERSION_ORDER
        ),
    ).as_job()


def drives(spark: SparkSession, input_root: str, output_root: str) -> StreamJob:
    """Build a job that computes drive outcomes from plays that may be out of order or duplicated."""
    return LiveTable(
        Store(spark, output_root),
        "drives",
        PLAYS.only([*PLAY_DATA.key, *DRIVE_INPUTS]),
        GAME_KEY,
        summarize=lambda plays_df: compute_drive_outcomes(plays_df, GAME_KEY),
        winners=lambda plays_df: plays_df.distinct(),
    ).as_job()


def player_points_form(
    spark: SparkSession, input_root: str, output_root: str, buckets: int = 8
) -> StreamJob:
    """Build a job that maintains each player's current fantasy form.

    When deduplicating player-weeks, a stored row takes precedence, followed by the earliest fetched row.
    Form spans seasons, so the table is hash-partitioned by player into ``buckets`` partitions. That number must not
    change between restarts.
    """
    bucket_expr = f"int(pmod(xxhash64(player_id), {buckets})) AS bucket"

    def compute_points(weekly_df: DataFrame) -> DataFrame:
        return with_fantasy_points(weekly_df).selectExpr(
            bucket_expr, *WEEKLY_STATS.key, *ARRIVAL_ORDER, FANTASY_POINTS
        )

    table = LiveTable(
        Store(spark, output_root),
        "player_points_form",
        WEEKLY_DATA.feed.only([*WEEKLY_STATS.key, *ARRIVAL_ORDER, *HALF_PPR_SCORING]),
        ("bucket", "player_id"),
        summarize=lambda weekly_df: current_points_form(weekly_df).selectExpr(
            "*", bucket_expr
        ),
        record=compute_points,
        winners=lambda versions: keep_earliest_by_key(
            versions, WEEKLY_STATS.key, ARRIVAL_ORDER
        ),
    )
    inputs = RawInputs(spark, input_root)
    table.seed(inputs.raw(WEEKLY_STATS), inputs.store.signature(WEEKLY_STATS.name))
    return table.as_job()


def bet_settlement(
    spark: SparkSession,
    input_root: str,
    output_root: str,
    rules: BettingRules = BettingRules(),
) -> StreamJob:
    """Place the open value bets once and build a job that settles them against each game's latest result.

    Bets are settled again when a result is corrected.
    """
    inputs = RawInputs(spark, input_root)
    store = Store(spark, output_root)
    ensemble_df = with_ensemble_probability(get_latest_forecasts(inputs.raw(FORECASTS)))
    open_bets_df = get_open_bets(
        ensemble_df, inputs.distinct(SCHEDULES, MARKET_INPUTS), rules
    )
    signature = "\n".join(
        inputs.store.signature(table.name) for table in (FORECASTS, SCHEDULES)
    )
    journal = StageJournal(store, "settlement", [signature])
    journal.once_for_good(
        "place_bets",
        lambda: store.overwrite("placed_bets", open_bets_df, partition=None),
    )
    bets_df = store.load("placed_bets", open_bets_df.schema)

    def settle_bets(results_df: DataFrame) -> DataFrame:
        settled_df = with_settlement(
            with_result(bets_df.join(results_df, list(GAME_KEY)), rules.tie_is_push),
            rules.stake,
        )
        return settled_df.select(
            *GAME_KEY,
            "target",
            "bet_side",
            "line",
            "decimal_odds",
            "status",
            "profit_loss",
        )

    source = SCHEDULE_DATA.feed.only(
        [*GAME_KEY, *VERSION_ORDER, "home_score", "away_score", "total"]
    )
    table = LiveTable(
        store, "settlement", source, GAME_KEY, settle_bets, winners=_newest_games
    )
    table.seed(bets_df.select(*GAME_KEY), signature)
    return table.as_job()


def feed_volume(spark: SparkSession, input_root: str, output_root: str) -> StreamJob:
    """Build a job that counts fetched rows, distinct games and first-seen plays per UTC day and season.

    Late data can change the day a play was first seen, so daily counts are recomputed for each affected game.
    The report sums the resulting deltas.
    """
    store = Store(spark, output_root)
    source = PLAY_DATA.feed.only([*PLAY_DATA.key, *FEED_COLUMNS])

    def count_by_play(feed_df: DataFrame) -> DataFrame:
        return feed_df.groupBy(
            *PLAY_DATA.key, utc_date(col("fetched_at")).alias("fetch_day")
        ).count()

    def merge_counts(play_counts_df: DataFrame) -> DataFrame:
        return play_counts_df.groupBy(*PLAY_DATA.key, "fetch_day").agg(
            F.sum("count").alias("count")
        )

    def aggregate_by_game(play_counts_df: DataFrame) -> DataFrame:
        first_seen_df = play_counts_df.withColumn(
            "first_day", F.min("fetch_day").over(Window.partitionBy(*PLAY_DATA.key))
        )
        agg_exprs = {
            "rows_fetched": "sum(count)",
            "games": "max(1L)",
            "new_plays": "count_if(fetch_day = first_day)",
        }
        return first_seen_df.groupBy(*GAME_KEY, "fetch_day").agg(
            *to_aliased_columns(agg_exprs)
        )

    def aggregate_by_day(changes_df: DataFrame, sign: str = "1") -> DataFrame:
        return changes_df.groupBy("fetch_day", SEASON).agg(
            *to_aliased_columns(
                {name: f"sum({sign} * {name})" for name in _VOLUME_COLUMNS}
            )
        )

    game_table = LiveTable(
        store,
        "feed_volume_by_game",
        source,
        GAME_KEY,
        aggregate_by_game,
        count_by_play,
        merge_counts,
    )
    changes_spec = Table(
        "changes",
        {
            "fetch_day": "date",
            **columns_of_type("int", "season sign"),
            **_VOLUME_COLUMNS,
        },
        (),
        (),
    )
    report_table = LiveTable(
        store,
        "feed_volume",
        changes_spec,
        (SEASON, "fetch_day"),
        record=partial(aggregate_by_day, sign="sign"),
        winners=aggregate_by_day,
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        game_table.update(batch_df, batch_id)
        report_table.update(game_table.changes(batch_id), batch_id)

    return StreamJob(store, "feed_volume", source, process_batch, report_table.read)


JOBS = {
    job.__name__: job
    for job in (
        new_plays,
        current_schedule,
        offense_totals,
        drives,
        player_points_form,
        bet_settlement,
        feed_volume,
    )
}
