"""Feature drift between each season and the prior seasons that its model is trained on."""

from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    count,
    expr,
    lit,
    posexplode,
    sqrt,
    transform,
)

from formbook.features.matrix import FeatureMatrix
from formbook.operators.columns import with_sql_columns

ZERO_TOLERANCE = 1e-9
MIN_STDDEV = 1e-6
"""``shift`` is null for features whose prior standard deviation is below this threshold."""


def _by_season(matrix: FeatureMatrix) -> DataFrame:
    is_zero = transform(
        "features", lambda value: (F.abs(value) <= ZERO_TOLERANCE).cast("double")
    )
    summaries_df = matrix.rows.groupBy("season").agg(
        count("*").alias("games"),
        Summarizer.metrics("mean", "variance")
        .summary(array_to_vector(col("features")))
        .alias("moments"),
        Summarizer.sum(array_to_vector(is_zero)).alias("zeros"),
    )
    feature_stats = arrays_zip(
        lit(list(matrix.names)).alias("name"),
        vector_to_array(col("moments.mean")).alias("mean"),
        vector_to_array(col("moments.variance")).alias("variance"),
        vector_to_array(col("zeros")).alias("zeros"),
    )
    return summaries_df.select(
        "season", "games", posexplode(feature_stats).alias("place", "own")
    ).selectExpr(
        "season",
        "place + 1 AS feature_index",
        "own.name AS feature_name",
        "games",
        "own.mean AS mean",
        "sqrt(own.variance * (games - 1) / games) AS deviation",
        "own.zeros / games AS zero_share",
    )


def _pooled_mean_sql(expression: str) -> str:
    return f"aggregate(earlier, 0D, (total, past) -> total + past.games * ({expression})) / prior_games"


def compute_feature_drift(matrix: FeatureMatrix) -> DataFrame:
    """Compare each feature's mean, standard deviation and share of zeros in each season with all prior seasons.

    The first season is omitted. ``shift`` is the change in the mean, in units of the prior standard deviation. A
    jump in the share of zeros indicates zero-filled missing data. Games are aggregated once per season, and the
    prior statistics are pooled from those aggregates.
    """
    prior_window = "OVER (PARTITION BY feature_index ORDER BY season ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    history_exprs = {
        "earlier": f"collect_list(struct(games, mean, deviation, zero_share)) {prior_window}",
        "prior_games": f"sum(games) {prior_window}",
    }
    prior_variance_sql = _pooled_mean_sql(
        "pow(past.deviation, 2) + pow(past.mean - prior_mean, 2)"
    )
    shift_sql = f"if(prior_deviation < {MIN_STDDEV}, NULL, (mean - prior_mean) / prior_deviation)"
    return (
        with_sql_columns(_by_season(matrix.finite()), history_exprs)
        .filter("prior_games > 0")
        .withColumn("prior_mean", expr(_pooled_mean_sql("past.mean")))
        .withColumn("prior_deviation", sqrt(expr(prior_variance_sql)))
        .withColumn("prior_zero_share", expr(_pooled_mean_sql("past.zero_share")))
        .withColumn("shift", expr(shift_sql))
        .drop("earlier")
    )
