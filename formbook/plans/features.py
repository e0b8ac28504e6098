"""Jobs that build the team, player and matchup feature tables.

Each job overwrites its table, so it is safe to rerun after an interruption. If its main input is empty, it
writes nothing and returns an empty DataFrame.
"""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from formbook.features.games import PERSPECTIVE_INPUTS
from formbook.features.matchups import matchups
from formbook.features.players import (
    GAME_LOOKUP_INPUTS,
    PLAYER_PLAY_INPUTS,
    player_features,
)
from formbook.features.teams import FANTASY_FORM_INPUTS, TEAM_PLAY_INPUTS, team_features
from formbook.plans.inputs import Inputs, RawInputs
from formbook.session import shuffle_cleanup
from formbook.sources.schemas import ADVANCED_GAMES, PLAYS, SCHEDULES, WEEKLY_STATS
from formbook.sources.scratch import checkpoint, materialize
from formbook.sources.store import Store

log = logging.getLogger(__name__)

TEAM_FEATURES = "team_features"
PLAYER_FEATURES = "player_features"
MATCHUPS = "matchups"

PLAYER_ORDER = ("player_id", "gameday")


def build_team_features(
    spark: SparkSession,
    input_root: str,
    output_root: str,
    schedule_root: str | None = None,
) -> DataFrame:
    """Build ``TEAM_FEATURES`` from the raw schedule and, if available, the plays."""
    return write_team_features(
        RawInputs(spark, input_root, schedule_root), Store(spark, output_root)
    )


def build_player_features(
    spark: SparkSession, input_root: str, output_root: str
) -> DataFrame:
    """Build ``PLAYER_FEATURES`` from the raw tables and any team features stored under ``output_root``."""
    return write_player_features(
        RawInputs(spark, input_root), Store(spark, output_root)
    )


def build_matchups(
    spark: SparkSession,
    input_root: str,
    output_root: str,
    schedule_root: str | None = None,
) -> DataFrame:
    """Build ``MATCHUPS`` directly from the raw tables."""
    inputs = RawInputs(spark, input_root, schedule_root)
    return write_matchups(
        inputs, Store(spark, output_root), extras=read_game_extras(inputs)
    )


def write_team_features(inputs: Inputs, output: Store) -> DataFrame:
    """Compute and write ``TEAM_FEATURES`` from all games and plays."""
    return write_sorted_team_features(inputs, output, _compute_team_features(inputs))


def write_sorted_team_features(
    inputs: Inputs, output: Store, team_features_df: DataFrame
) -> DataFrame:
    """Write team features computed from ``inputs`` to ``TEAM_FEATURES``, sorting each file by team and date."""
    return _write_sorted(
        output,
        TEAM_FEATURES,
        team_features_df,
        ["team", "gameday"],
        inputs.has(SCHEDULES),
    )


def write_player_features(inputs: Inputs, output: Store) -> DataFrame:
    """Write ``PLAYER_FEATURES``, sorting each file by player and date. Only the weekly statistics are required.

    Player weeks and plays are read several times, so they are deduplicated and materialized once up front.
    """
    with shuffle_cleanup(output.spark):
        player_weeks_df = materialize(inputs.cleaned(WEEKLY_STATS), "player-weeks")
        plays_df = (
            materialize(inputs.cleaned(PLAYS, PLAYER_PLAY_INPUTS), "plays")
            if inputs.has(PLAYS)
            else None
        )
    games_df = inputs.optional(SCHEDULES, GAME_LOOKUP_INPUTS)
    features_df = player_features(
        player_weeks_df, games_df, plays_df, read_team_features(output)
    )
    return _write_sorted(
        output,
        PLAYER_FEATURES,
        features_df,
        PLAYER_ORDER,
        inputs.has(WEEKLY_STATS),
        gather=False,
    )


def write_matchups(
    inputs: Inputs,
    output: Store,
    team_features_df: DataFrame | None = None,
    extras: DataFrame | None = None,
) -> DataFrame:
    """Write ``MATCHUPS``, sorting each file by date."""
    return _write_sorted(
        output,
        MATCHUPS,
        compute_matchups(inputs, team_features_df, extras),
        ["gameday"],
        inputs.has(SCHEDULES),
    )


def compute_matchups(
    inputs: Inputs,
    team_features_df: DataFrame | None = None,
    extras: DataFrame | None = None,
) -> DataFrame:
    """Return the matchup table without writing it, computing the team features unless they are provided.

    The games are read several times, so they are deduplicated, cleaned and checkpointed once up front.
    """
    games_df = checkpoint(inputs.cleaned(SCHEDULES))
    if team_features_df is None:
        team_features_df = team_features(
            games_df, inputs.optional(PLAYS, TEAM_PLAY_INPUTS)
        )
    return matchups(
        games_df,
        team_features_df,
        inputs.optional(WEEKLY_STATS, FANTASY_FORM_INPUTS),
        extras,
    )


def read_team_features(store: Store) -> DataFrame | None:
    """Read ``TEAM_FEATURES``, or return None if the table doesn't exist."""
    return store.load(TEAM_FEATURES) if store.exists(TEAM_FEATURES) else None


def read_game_extras(inputs: RawInputs) -> DataFrame | None:
    """Read the optional table of additional per-game data, or return None if it is missing or empty."""
    return inputs.distinct(ADVANCED_GAMES) if inputs.has(ADVANCED_GAMES) else None


def _compute_team_features(inputs: Inputs) -> DataFrame:
    return team_features(
        inputs.cleaned(SCHEDULES, PERSPECTIVE_INPUTS),
        inputs.optional(PLAYS, TEAM_PLAY_INPUTS),
    )


def _write_sorted(
    output: Store,
    table_name: str,
    df: DataFrame,
    order: Sequence[str],
    has_rows: bool,
    gather: bool = True,
) -> DataFrame:
    if has_rows:
        return output.overwrite(table_name, df, order, gather=gather)
    log.warning("%s is not written, since its input is empty", table_name)
    return df
