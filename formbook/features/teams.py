"""Team form: rolling means of a team's performance before each game.

A team's games are ordered by date and ID, across seasons. The team key can be heavily skewed, since a code such
as ``GUEST`` is shared by many teams, so nothing here assumes that a team's games fit in a single task.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from formbook.features.games import PERSPECTIVE_COLUMNS, build_team_perspective
from formbook.features.plays import (
    DRIVE_INPUTS,
    EFFICIENCY_INPUTS,
    PLAY_METRICS,
    PlayRules,
    compute_team_efficiency,
)
from formbook.operators.columns import fill_nulls_with_zero, filter_not_null
from formbook.operators.merge import (
    only_keys,
    union_by_name,
    with_lookup,
    anti_join_by_key,
)
from formbook.operators.windows import (
    RollingMeanSpec,
    latest_rolling_means,
    lagged_means_of_any_length,
    last_n_per_group,
    with_trailing_means,
    asof_join,
)
from formbook.sources.scratch import checkpoint

TEAM_GAME = ("game_id", "team")
GAME_ORDER = ("gameday", "game_id")
SCORE_METRICS = ("team_score", "opponent_score", "team_score_differential")

SCORE_FORM = RollingMeanSpec(SCORE_METRICS, "rolling_{metric}_{window}_games")
TEAM_FORM = RollingMeanSpec((*SCORE_METRICS, *PLAY_METRICS), SCORE_FORM.template)
FANTASY_FORM = RollingMeanSpec(
    ("fantasy_points",), "team_rolling_{metric}_{window}_weeks"
)

TEAM_PLAY_INPUTS = (*EFFICIENCY_INPUTS, *DRIVE_INPUTS)
FANTASY_FORM_INPUTS = ("recent_team", "fantasy_points_ppr")

FORM_TOLERANCE = 1e-9
"""Absolute tolerance within which a rolling mean is considered unchanged."""

_FORM_FACTS = {
    name: PERSPECTIVE_COLUMNS[name]
    for name in (*TEAM_GAME, "season", "gameday", *SCORE_METRICS)
}
FORM_TABLE_SCHEMA = {**_FORM_FACTS, **dict.fromkeys(SCORE_FORM.columns, "double")}


def with_team_form(
    team_games: DataFrame, spec: RollingMeanSpec = TEAM_FORM
) -> DataFrame:
    """Add rolling means over each team's previous games, for the metrics in ``spec`` that are present in the input."""
    return lagged_means_of_any_length(
        team_games, ["team"], GAME_ORDER, spec.available_in(team_games)
    )


def team_features(
    games: DataFrame, plays: DataFrame | None = None, rules: PlayRules = PlayRules()
) -> DataFrame:
    """Build one row per game and team, with the team's game data, play metrics and pre-game form.

    Without ``plays``, only scoring form is computed. With ``plays``, metrics are zero-filled for games that have none.
    Play metrics describe the game itself, so to avoid target leakage only their rolling means may be model inputs.
    """
    return team_features_from_efficiency(
        games, None if plays is None else compute_team_efficiency(plays, rules)
    )


def team_features_from_efficiency(
    games: DataFrame, efficiency: DataFrame | None
) -> DataFrame:
    """Build ``team_features`` from plays already aggregated by ``compute_team_efficiency``."""
    team_games = build_team_perspective(games)
    if efficiency is not None:
        team_games = fill_nulls_with_zero(
            team_games.join(efficiency, list(TEAM_GAME), "left"), PLAY_METRICS
        )
    return with_team_form(team_games)


def compute_current_form(games: DataFrame) -> DataFrame:
    """Return one row per team with its scoring form going into its next game, based on its latest completed games."""
    completed_games = build_team_perspective(
        filter_not_null(games, ["home_score", "away_score"])
    )
    latest_form = latest_rolling_means(
        completed_games, ["team"], GAME_ORDER, SCORE_FORM
    )
    return latest_form.selectExpr(
        "team", "length AS games_played", "last_game_id", *SCORE_FORM.columns
    )


def with_fantasy_form(team_games: DataFrame, player_weeks: DataFrame) -> DataFrame:
    """Add rolling means of the team's total weekly fantasy points, over the most recent prior weeks that have stats."""
    team_weeks = (
        player_weeks.filter("recent_team IS NOT NULL")
        .groupBy(col("recent_team").alias("team"), "season", "week")
        .agg(expr("coalesce(sum(fantasy_points_ppr), 0) AS fantasy_points"))
    )
    weekly_form = with_trailing_means(
        team_weeks, ["team"], ["season", "week"], FANTASY_FORM
    ).drop("fantasy_points")
    return fill_nulls_with_zero(
        asof_join(team_games, weekly_form, ["team"], ["season", "week"]),
        FANTASY_FORM.columns,
    )


def build_form_table(games: DataFrame) -> DataFrame:
    """Build scoring form along with its input columns, so that ``compute_form_changes`` can update it incrementally."""
    return with_team_form(build_team_perspective(games).select(*_FORM_FACTS))


def compute_form_changes(stored_form: DataFrame, changed_games: DataFrame) -> DataFrame:
    """Return the rows of a ``build_form_table`` result that change when ``changed_games`` are upserted.

    Each team is recomputed only from the earliest date of its changed games, across their old and new versions.
    ``change_type`` is ``inserted``, ``removed`` (the team is no longer in the game), ``updated`` (its form
    changed) or ``restated`` (only the game's input columns changed). Removed rows carry their old values, and all
    others their new values.
    """
    sort_date = expr("coalesce(gameday, DATE '9999-12-31')")
    incoming_rows = checkpoint(
        build_team_perspective(changed_games).select(*_FORM_FACTS)
    )
    outdated_rows = only_keys(stored_form, incoming_rows, ["game_id"]).select(
        *_FORM_FACTS
    )
    first_change_dates = checkpoint(
        outdated_rows.unionByName(incoming_rows)
        .groupBy("team")
        .agg(F.min(sort_date).alias("first_change"))
    )
    # The lookup doesn't leave its output partitioned by team, so a skewed team can be split in the join and its last
    # rows are preselected in each task before the shuffle. ``affected`` is null for teams with no changes, so
    # neither filter below matches them.
    flagged_rows = with_lookup(stored_form, first_change_dates, ["team"]).withColumn(
        "affected", sort_date >= col("first_change")
    )

    before = flagged_rows.filter("affected")
    lookback_rows = last_n_per_group(
        flagged_rows.filter("NOT affected"),
        ["team"],
        GAME_ORDER,
        max(SCORE_FORM.windows),
    )
    input_dfs = (
        lookback_rows,
        anti_join_by_key(before, incoming_rows, ["game_id"]),
        incoming_rows.withColumn("affected", lit(True)),
    )
    after = with_team_form(
        union_by_name(df.select(*_FORM_FACTS, "affected") for df in input_dfs)
    )
    return _diff_rows(before, after.filter("affected"))


def _diff_rows(before: DataFrame, after: DataFrame) -> DataFrame:
    value_cols = [name for name in FORM_TABLE_SCHEMA if name not in TEAM_GAME]
    struct_sql = f"struct({', '.join(value_cols)})"
    form_changed_sql = " OR ".join(
        f"abs(new.{name} - old.{name}) > {FORM_TOLERANCE}"
        for name in SCORE_FORM.columns
    )
    return (
        after.selectExpr(*TEAM_GAME, f"{struct_sql} AS new")
        .join(
            before.selectExpr(*TEAM_GAME, f"{struct_sql} AS old"),
            list(TEAM_GAME),
            "full",
        )
        .filter("new IS DISTINCT FROM old")
        .selectExpr(
            *TEAM_GAME,
            f"""CASE WHEN old IS NULL THEN 'inserted' WHEN new IS NULL THEN 'removed'
                     WHEN {form_changed_sql} THEN 'updated' ELSE 'restated' END AS change_type""",
            *(f"coalesce(new, old).{name} AS {name}" for name in value_cols),
        )
    )
