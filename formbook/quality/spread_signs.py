"""Detect a source's spread sign convention using moneylines, which identify the favourite under either convention."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, signum

from formbook.functions.odds import implied_probability
from formbook.functions.outcomes import line_label
from formbook.operators.columns import ensure_columns

SIGN_INPUTS = (
    "season",
    "home_score",
    "away_score",
    "spread_line",
    "home_moneyline",
    "away_moneyline",
)


def build_sign_report(games: DataFrame) -> DataFrame:
    """Report per season how often spread and moneylines favour the same side, and how many labels a sign flip changes.

    Expects deduplicated games. A season ``is_reversed`` if they disagree more often than they agree.
    Games with a zero spread or equal moneylines count as neither agreeing nor disagreeing.
    """
    games = ensure_columns(games, dict.fromkeys(SIGN_INPUTS, "double"))
    spread = col("spread_line")
    margin = col("home_score") - col("away_score")
    implied_prob_diff = implied_probability(
        col("home_moneyline")
    ) - implied_probability(col("away_moneyline"))
    agreement = signum(-spread) * signum(implied_prob_diff)
    agree_count = count_if(agreement > 0)
    disagree_count = count_if(agreement < 0)
    original_label = line_label(margin + spread)
    flipped_label = line_label(margin - spread)
    return games.groupBy("season").agg(
        count("*").alias("games"),
        agree_count.alias("agreeing"),
        disagree_count.alias("disagreeing"),
        (disagree_count > agree_count).alias("is_reversed"),
        count_if(original_label == 1).alias("covers_as_given"),
        count_if(flipped_label == 1).alias("covers_flipped"),
        count_if(~original_label.eqNullSafe(flipped_label)).alias("labels_at_stake"),
    )
