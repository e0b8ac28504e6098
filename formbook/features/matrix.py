"""Labels and the ordered feature vector for the game models."""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations_with_replacement

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, expr, lit, transform, when

from formbook.features.matchups import SIDES, add_side_prefixes
from formbook.features.plays import PLAY_METRICS
from formbook.features.teams import FANTASY_FORM, SCORE_FORM, TEAM_FORM
from formbook.functions.numbers import finite
from formbook.functions.odds import implied_probability
from formbook.functions.outcomes import line_label, win_label
from formbook.operators.columns import (
    ensure_columns,
    has_columns,
    existing_columns,
    require_columns,
    with_sql_columns,
)
from formbook.operators.windows import RollingMeanSpec
from formbook.session import shuffle_cleanup
from formbook.sources.scratch import checkpoint

GAME_KEY = ("game_id", "season", "week")

LABELS = {
    "home_win": "home_win",
    "total_over": "total_over_label",
    "home_cover_spread": "home_cover_spread",
}
"""Maps each target to its label column."""

# Play metrics whose rolling means get a home-minus-away difference feature.
DIFFERENCE_FORM = RollingMeanSpec(
    PLAY_METRICS[PLAY_METRICS.index("net_yards_per_play") :],
    "rolling_{metric}_diff_{window}_games",
)

# Maps each implied probability feature to its source odds column.
IMPLIED_PROBABILITIES = {
    f"{side}_implied_{market}_prob": f"{side}_{odds_col}"
    for market, odds_col in (
        ("moneyline", "team_moneyline"),
        ("spread", "team_spread_odds"),
    )
    for side in SIDES
}
# Maps each offence-versus-opposing-defence EPA feature to the pair of columns to subtract.
EPA_MATCHUPS = {
    f"{side}_off_vs_{opposing_side}_def_epa_diff": (
        f"{side}_{TEAM_FORM.column('offensive_epa_per_play', 5)}",
        f"{opposing_side}_{TEAM_FORM.column('defensive_epa_per_play_allowed', 5)}",
    )
    for side, opposing_side in (SIDES, SIDES[::-1])
}
SIDE_DIFFERENCES = {
    name: add_side_prefixes(TEAM_FORM.column(*metric_window))
    for name, metric_window in DIFFERENCE_FORM.means.items()
}

# Base features for the polynomial terms (squares and pairwise interactions).
PRODUCT_FACTORS = add_side_prefixes(
    "team_spread_line",
    "implied_moneyline_prob",
    TEAM_FORM.column("defensive_epa_per_play_allowed", 8),
    TEAM_FORM.column("turnover_differential", 8),
)
PRODUCTS = {
    f"{left}_sq" if left == right else f"{left}_x_{right}": (left, right)
    for left, right in combinations_with_replacement(PRODUCT_FACTORS, 2)
}

WEATHER_FEATURES = ("temperature", "wind", "precipitation")
MARKET_FEATURES = (
    *add_side_prefixes("team_moneyline", "team_spread_line", "team_spread_odds"),
    *IMPLIED_PROBABILITIES,
)
REQUIRED_FEATURES = add_side_prefixes(
    *(name for window in SCORE_FORM.windows for name in SCORE_FORM.columns_of(window)),
    "team_rest",
)
OPTIONAL_FEATURES = (
    *add_side_prefixes(
        *RollingMeanSpec(PLAY_METRICS, TEAM_FORM.template).columns,
        *FANTASY_FORM.columns,
    ),
    *WEATHER_FEATURES,
    *EPA_MATCHUPS,
    *MARKET_FEATURES,
    *SIDE_DIFFERENCES,
)


@dataclass(frozen=True)
class FeatureMatrix:
    """Game rows with a ``features`` array column, plus the feature ``names`` in array order."""

    rows: DataFrame
    names: tuple[str, ...]

    def checkpointed(self) -> FeatureMatrix:
        """Return a checkpointed copy, so that iterative model fitting doesn't recompute the matrix on every pass."""
        with shuffle_cleanup(self.rows.sparkSession):
            return FeatureMatrix(checkpoint(self.rows.select("*")), self.names)

    def finite(self) -> FeatureMatrix:
        """Return a copy with non-finite features replaced by 0, like any other missing value."""
        zero_filled = transform(
            "features", lambda value: coalesce(finite(value), lit(0.0))
        )
        # ``transform`` has no codegen, so skip it for rows that are already finite. The check also catches nulls
        # (it evaluates to null) and NaN (which sorts as the maximum).
        all_finite = expr(
            "NOT array_contains(features, double('-inf')) AND array_max(features) < double('inf')"
        )
        features = when(all_finite, col("features")).otherwise(zero_filled)
        return FeatureMatrix(self.rows.withColumn("features", features), self.names)

    def flat(self) -> DataFrame:
        """Return the rows with the ``features`` array expanded into one column per feature."""
        feature_exprs = {
            name: f"features[{index}]" for index, name in enumerate(self.names)
        }
        return with_sql_columns(self.rows, feature_exprs).drop("features")


def build_feature_matrix(
    matchups: DataFrame, tie_is_push: bool = False
) -> FeatureMatrix:
    """Build ``LABELS`` and up to 170 features per game, omitting optional features whose inputs are missing.

    Differences are computed first, then nulls and NaNs are filled with 0, and polynomial terms are computed last.
    Null labels are preserved.
    """
    require_columns(matchups, [*GAME_KEY, *REQUIRED_FEATURES], "the matchup table")
    available_odds = {
        name: odds_col
        for name, odds_col in IMPLIED_PROBABILITIES.items()
        if odds_col in matchups.columns
    }
    df = matchups.withColumns(
        {
            name: implied_probability(col(odds_col))
            for name, odds_col in available_odds.items()
        }
    )
    differences = {
        name: pair
        for name, pair in (EPA_MATCHUPS | SIDE_DIFFERENCES).items()
        if has_columns(df, pair)
    }
    df = with_sql_columns(
        df, {name: f"{left} - {right}" for name, (left, right) in differences.items()}
    )

    feature_cols = existing_columns(df, [*REQUIRED_FEATURES, *OPTIONAL_FEATURES])
    feature_exprs = {
        name: f"nanvl(coalesce(double({name}), 0D), 0D)" for name in feature_cols
    }
    for name, (left, right) in PRODUCTS.items():
        if left in feature_exprs and right in feature_exprs:
            feature_exprs[name] = f"{feature_exprs[left]} * {feature_exprs[right]}"

    label_input_schema = {
        "score_differential": "int",
        "total": "int",
        "total_line": "double",
        "home_team_spread_line": "double",
    }
    margin = col("score_differential")
    labelled_df = ensure_columns(df, label_input_schema).select(
        *GAME_KEY,
        win_label(margin, tie_is_push).alias(LABELS["home_win"]),
        line_label(col("total") - col("total_line")).alias(LABELS["total_over"]),
        line_label(margin + col("home_team_spread_line")).alias(
            LABELS["home_cover_spread"]
        ),
        expr(f"array({', '.join(feature_exprs.values())}) AS features"),
    )
    return FeatureMatrix(labelled_df, tuple(feature_exprs))
