"""Project a player's weekly fantasy points using only data available before that week."""

from pyspark.ml import Pipeline
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from formbook.features.players import (
    CORE_FORM,
    FANTASY_POINTS,
    HALF_PPR_SCORING,
    OPPONENT_FORM,
    USAGE_FORM,
    with_all_player_form,
    with_fantasy_points,
)
from formbook.functions.numbers import finite
from formbook.operators.columns import ensure_columns, existing_columns
from formbook.sources.scratch import checkpoint

PROJECTION_INPUTS = (
    "position",
    "opponent_team",
    *HALF_PPR_SCORING,
    *CORE_FORM.metrics,
    *USAGE_FORM.metrics,
)


def project_points(player_weeks_df: DataFrame, reg_param: float = 0.1) -> DataFrame:
    """Return the latest season's player weeks with ``actual_points`` and ``projected_points``.

    The model is a ridge regression on position and lagged form features, trained on all earlier seasons. Position
    is one-hot encoded, with null and unseen values sharing one category. Infinite statistics are treated as missing.
    The result is empty if there is no earlier season.
    """
    double_columns = [
        name for name, dtype in player_weeks_df.dtypes if dtype == "double"
    ]
    player_weeks_df = player_weeks_df.withColumns(
        {name: finite(col(name)) for name in double_columns}
    )
    first_season, latest_season = player_weeks_df.agg(
        F.min("season"), F.max("season")
    ).first()
    form_df = with_all_player_form(
        with_fantasy_points(ensure_columns(player_weeks_df, {"position": "string"}))
    )
    form_df = form_df.withColumnRenamed(FANTASY_POINTS, "actual_points")
    output_columns = ["player_id", "season", "week", "position", "actual_points"]
    if first_season == latest_season:
        return form_df.select(
            *output_columns, lit(0.0).alias("projected_points")
        ).limit(0)

    lagged_columns = existing_columns(
        form_df, [*CORE_FORM.columns, *USAGE_FORM.columns, *OPPONENT_FORM.columns]
    )
    examples_df = checkpoint(form_df.select(*output_columns, *lagged_columns))
    stages = [
        StringIndexer(
            inputCol="position", outputCol="position_number", handleInvalid="keep"
        ),
        OneHotEncoder(
            inputCol="position_number",
            outputCol="indicators",
            dropLast=False,
            handleInvalid="keep",
        ),
        VectorAssembler(
            inputCols=[*lagged_columns, "indicators"], outputCol="features"
        ),
        LinearRegression(
            labelCol="actual_points",
            predictionCol="projected_points",
            regParam=reg_param,
        ),
    ]
    model = Pipeline(stages=stages).fit(
        examples_df.filter(col("season") < latest_season)
    )
    return model.transform(examples_df.filter(col("season") == latest_season)).select(
        *output_columns, "projected_points"
    )
