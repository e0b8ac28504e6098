"""Season ratings adjusted for opponent strength.

Each rating is a ridge regression on team matchups. The linear system is diagonally dominant by a margin equal to
the shrinkage, so the solution error is bounded by the maximum residual divided by the shrinkage.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, expr

from formbook.functions.numbers import finite
from formbook.operators.columns import filter_not_null
from formbook.operators.linear_system import solve
from formbook.sources.scratch import checkpoint

RATING_INPUTS = ("season", "home_team", "away_team", "home_score", "away_score")
ADJUSTED_EPA_INPUTS = ("season", "posteam", "defteam", "epa")


def compute_strength_ratings(
    games: DataFrame, shrinkage: float = 8.0, tolerance: float = 5e-5
) -> DataFrame:
    """Compute ``games``, ``mean_margin`` and ``rating`` (in points) per season and team with a completed game.

    A rating is the sum of the team's margins and its opponents' ratings, divided by its game count plus ``shrinkage``.
    """
    matchup_totals = checkpoint(
        filter_not_null(games, ["home_score", "away_score"])
        .selectExpr(
            "season",
            """stack(2, home_team, away_team, home_score - away_score,
                        away_team, home_team, away_score - home_score) AS (team, opponent, margin)""",
        )
        .groupBy("season", "team", "opponent")
        .agg(count("*").alias("games"), F.sum("margin").alias("margin"))
    )
    team_totals = matchup_totals.groupBy("season", "team").agg(
        F.sum("games").alias("games"), F.sum("margin").alias("margin")
    )
    key_cols = ["season", "team"]
    ratings = solve(
        team_totals.selectExpr(
            *key_cols, f"games + {shrinkage}D AS diagonal", "margin AS constant"
        ),
        matchup_totals.selectExpr(
            *key_cols,
            "season AS other_season",
            "opponent AS other_team",
            "-games AS weight",
        ),
        key_cols,
        max_residual=tolerance * shrinkage,
    )
    rated_teams = team_totals.join(ratings.hint("merge"), key_cols)
    return rated_teams.selectExpr(
        *key_cols, "games", "margin / games AS mean_margin", "solution AS rating"
    )


def compute_adjusted_epa(
    plays: DataFrame, shrinkage: float = 100.0, tolerance: float = 5e-6
) -> DataFrame:
    """Compute offensive and defensive effects on EPA per play, relative to the season mean, per season and team.

    A unit's effect is the sum of its residual EPA (after subtracting the season mean and the opposing unit's effect),
    divided by its play count plus ``shrinkage``. A unit with no plays gets 0. Infinite EPA is treated as missing.
    """
    matchup_totals = checkpoint(
        filter_not_null(plays, ["posteam", "defteam", "epa"])
        .filter(finite(col("epa")).isNotNull())
        .groupBy("season", "posteam", "defteam")
        .agg(count("*").alias("plays"), F.sum("epa").alias("epa"))
    )
    season_means = broadcast(
        matchup_totals.groupBy("season").agg(expr("sum(epa) / sum(plays) AS mean_epa"))
    )
    unit_matchups = matchup_totals.selectExpr(
        "*",
        "stack(2, posteam, true, defteam, defteam, false, posteam) AS (team, has_ball, opponent)",
    )
    key_cols = ["season", "team", "has_ball"]
    unit_totals = unit_matchups.groupBy(*key_cols).agg(
        F.sum("plays").alias("plays"), F.sum("epa").alias("epa")
    )
    effects = solve(
        unit_totals.join(season_means, "season").selectExpr(
            *key_cols,
            f"plays + {shrinkage}D AS diagonal",
            "epa - plays * mean_epa AS constant",
        ),
        unit_matchups.selectExpr(
            *key_cols,
            "season AS other_season",
            "opponent AS other_team",
            "NOT has_ball AS other_has_ball",
            "plays AS weight",
        ),
        key_cols,
        max_residual=tolerance * shrinkage,
    )
    return (
        unit_totals.join(effects, key_cols)
        .groupBy("season", "team")
        .agg(
            expr("sum(if(has_ball, plays, 0)) AS offensive_plays"),
            expr("sum(if(has_ball, 0, plays)) AS defensive_plays"),
            expr("sum(if(has_ball, solution, 0)) AS offense_effect"),
            expr("sum(if(has_ball, 0, solution)) AS defense_effect"),
        )
    )
