"""Game outcome labels and the per-team view of each game."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from formbook.functions.outcomes import line_label, win_label
from formbook.operators.columns import ensure_columns, has_columns, require_columns
from formbook.sources.schemas import columns_of_type

RESULT_INPUTS = {
    **columns_of_type("int", "home_score away_score total"),
    **columns_of_type("double", "total_line spread_line"),
}

REQUIRED_GAME_COLUMNS = (
    "game_id",
    "season",
    "week",
    "gameday",
    "home_team",
    "away_team",
    "home_score",
    "away_score",
    "total",
    "total_line",
    "home_rest",
    "away_rest",
)

# Optional per-team columns, each mapped to its required schedule columns and its SQL expression.
_TEAM_ODDS = {
    "team_moneyline": (
        ("home_moneyline", "away_moneyline"),
        "if(at_home, home_moneyline, away_moneyline)",
    ),
    "team_spread_line": (("spread_line",), "if(at_home, spread_line, 0 - spread_line)"),
    "opponent_spread_line": (
        ("spread_line",),
        "if(at_home, 0 - spread_line, spread_line)",
    ),
    "team_spread_odds": (
        ("home_spread_odds", "away_spread_odds"),
        "if(at_home, home_spread_odds, away_spread_odds)",
    ),
}

PERSPECTIVE_INPUTS = (
    *REQUIRED_GAME_COLUMNS,
    *(name for input_cols, _ in _TEAM_ODDS.values() for name in input_cols),
)

PERSPECTIVE_COLUMNS = {
    **columns_of_type("string", "game_id team opponent"),
    **columns_of_type("int", "season week"),
    "gameday": "date",
    **columns_of_type(
        "int",
        "is_home team_score opponent_score team_score_differential team_win team_rest total",
    ),
    **columns_of_type("double", "total_line total_over"),
    **dict.fromkeys(_TEAM_ODDS, "double"),
}
"""Output schema of ``build_team_perspective`` when the schedule has all odds columns."""


def with_outcomes(games: DataFrame, tie_is_push: bool = False) -> DataFrame:
    """Add the score margin and the three labels, which are null for a push or a missing result.

    ``total_over`` is the over/under label as a feature, with nulls filled with 0.5. The published ``total`` is
    used as is, even when it differs from the sum of the scores.
    """
    margin = col("home_score") - col("away_score")
    over_label = line_label(col("total") - col("total_line"))
    return ensure_columns(games, RESULT_INPUTS).withColumns(
        {
            "score_differential": margin,
            "abs_score_differential": F.abs(margin),
            "home_win": win_label(margin, tie_is_push),
            "total_over": coalesce(over_label, lit(0.5)),
            "total_over_label": over_label,
            "home_cover_spread": line_label(margin + col("spread_line")),
        }
    )


def build_team_perspective(games: DataFrame, tie_is_push: bool = False) -> DataFrame:
    """Explode each cleaned game into two rows, one per team, with that team's score, result, rest and odds."""
    require_columns(games, REQUIRED_GAME_COLUMNS, "schedules")
    exploded_games = with_outcomes(games, tie_is_push).selectExpr(
        "*", "explode(array(true, false)) AS at_home"
    )
    return exploded_games.selectExpr(
        "game_id",
        "if(at_home, home_team, away_team) AS team",
        "if(at_home, away_team, home_team) AS opponent",
        "season",
        "week",
        "gameday",
        "int(at_home) AS is_home",
        "if(at_home, home_score, away_score) AS team_score",
        "if(at_home, away_score, home_score) AS opponent_score",
        "if(at_home, score_differential, -score_differential) AS team_score_differential",
        "if(at_home, home_win, 1 - home_win) AS team_win",
        "if(at_home, home_rest, away_rest) AS team_rest",
        "total",
        "total_line",
        "total_over",
        *(
            f"{sql} AS {name}"
            for name, (input_cols, sql) in _TEAM_ODDS.items()
            if has_columns(games, input_cols)
        ),
    )
