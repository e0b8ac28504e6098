"""Approximate quantiles and distinct counts from mergeable sketches with bounded memory use."""

from pyspark.sql import DataFrame

from formbook.features.cleaning import WEATHER_COLUMNS, is_indoor
from formbook.features.coverage import ROLES
from formbook.operators.columns import to_aliased_columns

QUANTILE_ACCURACY = 2000
"""Accuracy for ``percentile_approx``. The relative rank error is at most 1 / QUANTILE_ACCURACY."""

SKETCH_BITS = 14
"""HyperLogLog precision. 2^14 registers give a standard error of 0.8 percent."""

QUANTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9, "p99": 0.99}
QUANTILE_METRICS = ("yards_gained", "epa")
QUANTILE_INPUTS = ("season", "play_type", "down", *QUANTILE_METRICS)


def estimate_weather_medians(games_df: DataFrame) -> DataFrame:
    """Return counts and approximate medians of outdoor temperature and wind readings per season of uncleaned games."""
    count_exprs = {
        f"{name}_readings": f"count({name}) FILTER (WHERE outdoor)"
        for name in WEATHER_COLUMNS
    }
    median_exprs = {
        f"median_{name}": f"percentile_approx({name}, 0.5, {QUANTILE_ACCURACY}) FILTER (WHERE outdoor)"
        for name in WEATHER_COLUMNS
    }
    return (
        games_df.withColumn("outdoor", ~is_indoor(games_df))
        .groupBy("season")
        .agg(*to_aliased_columns(count_exprs | median_exprs))
    )


def estimate_play_quantiles(plays_df: DataFrame) -> DataFrame:
    """Return approximate ``QUANTILES`` of yards and EPA for passes and runs, per season, play type and down."""
    probabilities_sql = f"array({', '.join(map(str, QUANTILES.values()))})"
    summary_exprs = {
        name: f"struct(count({name}) AS n, percentile_approx({name}, {probabilities_sql}, {QUANTILE_ACCURACY}) AS quantiles)"
        for name in QUANTILE_METRICS
    }
    return (
        plays_df.filter("play_type IN ('pass', 'run') AND down IN (1, 2, 3, 4)")
        .groupBy("season", "play_type", "down")
        .agg(*to_aliased_columns(summary_exprs))
        .unpivot(
            ["season", "play_type", "down"], list(summary_exprs), "metric", "summary"
        )
        .filter("summary.n > 0")
        .selectExpr(
            "season",
            "play_type",
            "int(down) AS down",
            "metric",
            "summary.n",
            *(
                f"summary.quantiles[{index}] AS {name}"
                for index, name in enumerate(QUANTILES)
            ),
        )
    )


def estimate_season_cardinalities(plays_df: DataFrame) -> DataFrame:
    """Estimate distinct games, drives, players and player weeks, per season and overall (``scope`` 'all').

    Duplicates don't affect the sketches, so the raw plays are scanned once and only sketches are shuffled.
    """
    player_columns = [role.player for role in ROLES]
    # Maps each entity being counted to the column tuples that can identify it.
    entity_keys = {
        "games": [("game_id",)],
        "drives": [("game_id", "drive_id", "posteam")],
        "players": [(column,) for column in player_columns],
        "player_weeks": [(column, "season", "week") for column in player_columns],
    }

    def build_sketch_sql(keys: list[tuple[str, ...]]) -> str:
        columns, *remaining_keys = keys
        all_not_null = " AND ".join(f"{name} IS NOT NULL" for name in columns)
        sketch_sql = f"hll_sketch_agg(if({all_not_null}, xxhash64({', '.join(columns)}), NULL), {SKETCH_BITS})"
        return (
            f"hll_union({sketch_sql}, {build_sketch_sql(remaining_keys)})"
            if remaining_keys
            else sketch_sql
        )

    sketches_df = plays_df.groupBy("season").agg(
        *to_aliased_columns(
            {name: build_sketch_sql(keys) for name, keys in entity_keys.items()}
        )
    )
    # Ensure that the 'all' row exists even if the input is empty.
    overall_placeholder_df = plays_df.sparkSession.sql("SELECT 'all' AS scope")
    return (
        sketches_df.selectExpr(
            "explode(array(string(season), 'all')) AS scope", *entity_keys
        )
        .unionByName(overall_placeholder_df, allowMissingColumns=True)
        .groupBy("scope")
        .agg(
            *to_aliased_columns(
                {
                    name: f"hll_sketch_estimate(hll_union_agg({name}))"
                    for name in entity_keys
                }
            )
        )
    )
