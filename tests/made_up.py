"""Synthetic games with a known signal for the model tests."""

import numpy as np
import pyarrow as pa

from formbook.models.folds import WalkForward

FEATURE_NAMES = (
    "noise",
    "signal",
    "signal_again",
    "constant",
    "far_from_zero",
    "heavy_tailed",
)


def make_synthetic_games(seasons=(2018, 2019, 2020), games_per_season=300, seed=3):
    """Generate games for one target whose label depends on ``signal``, plus features that make fitting difficult."""
    rng = np.random.default_rng(seed)
    num_games = len(seasons) * games_per_season
    signal, noise, offset_noise = rng.normal(size=(3, num_games))
    features = [
        noise,
        signal,
        -signal,
        np.full(num_games, 0.1),
        1e6 + offset_noise,
        rng.standard_cauchy(num_games),
    ]
    return pa.table(
        {
            "game_id": [f"g{i:04}" for i in range(num_games)],
            "target": ["home_win"] * num_games,
            "season": np.repeat(seasons, games_per_season).astype("int32"),
            "week": rng.choice([1, 2, 3, 19], num_games).astype("int32"),
            "label": (rng.logistic(size=num_games) < 2.5 * signal + 0.7).astype(
                "int32"
            ),
            "features": list(np.column_stack(features)),
        }
    ).to_pandas()


def make_examples_df(spark, games, walk_forward=WalkForward()):
    return walk_forward.mark(
        spark.createDataFrame(pa.Table.from_pandas(games, preserve_index=False))
    )
