"""Model input table: one row per game, with pre-game features for both teams."""

from pyspark.sql import DataFrame

from formbook.features.games import with_outcomes
from formbook.features.teams import (
    FANTASY_FORM,
    FANTASY_FORM_INPUTS,
    TEAM_FORM,
    with_fantasy_form,
)
from formbook.operators.columns import (
    has_columns,
    to_aliased_columns,
    existing_columns,
    quoted,
)
from formbook.sources.schemas import columns_of_type

SIDES = ("home", "away")
SIDE_COLUMNS = ("team_rest", "team_moneyline", "team_spread_line", "team_spread_odds")

GAME_COLUMNS = {
    "game_id": "string",
    **columns_of_type("int", "season week"),
    "gameday": "date",
    **columns_of_type("string", "home_team away_team"),
    **columns_of_type("int", "score_differential home_win total"),
    **columns_of_type(
        "double",
        "total_line total_over_odds total_under_odds temperature wind precipitation",
    ),
}


def add_side_prefixes(*names: str) -> list[str]:
    """Return each name prefixed with ``home_`` and then with ``away_``."""
    return [f"{side}_{name}" for name in names for side in SIDES]


def matchups(
    games: DataFrame,
    team_games: DataFrame,
    player_weeks: DataFrame | None = None,
    extra_features: DataFrame | None = None,
) -> DataFrame:
    """Join each cleaned game to its home and away team features, excluding the game's own play metrics.

    ``player_weeks`` adds the teams' fantasy form. ``extra_features`` supplies additional columns, left-joined on
    game, season and week.
    """
    if player_weeks is not None and has_columns(player_weeks, FANTASY_FORM_INPUTS):
        team_games = with_fantasy_form(team_games, player_weeks)
    team_cols = existing_columns(
        team_games, [*SIDE_COLUMNS, *TEAM_FORM.columns, *FANTASY_FORM.columns]
    )
    pivot_exprs = {
        f"{side}_{name}": f"max(if(is_home = {int(side == 'home')}, {name}, NULL))"
        for name in team_cols
        for side in SIDES
    }
    pivoted_features = team_games.groupBy("game_id").agg(
        *to_aliased_columns(pivot_exprs)
    )

    game_facts = with_outcomes(games).withColumnRenamed("temp", "temperature")
    game_cols = existing_columns(game_facts, GAME_COLUMNS)
    game_facts = game_facts.selectExpr(*game_cols)
    extra_cols = []
    if extra_features is not None:
        join_keys = ["game_id", "season", "week"]
        extra_cols = [
            quoted(name)
            for name in extra_features.columns
            if name not in (*game_cols, *add_side_prefixes(*team_cols))
        ]
        game_facts = game_facts.join(
            extra_features.selectExpr(*join_keys, *extra_cols), join_keys, "left"
        )
    return game_facts.join(pivoted_features, "game_id").selectExpr(
        *game_cols, *pivot_exprs, *extra_cols
    )
