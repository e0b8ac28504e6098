"""Tests for opponent-adjusted ratings against a dense ridge regression reference."""

import numpy as np
import pyarrow as pa
import pytest

from formbook.features.ratings import compute_strength_ratings
from formbook.operators import linear_system
from formbook.operators.linear_system import solve
from formbook.queries.inputs_sql import GAMES, PLAYS
from formbook.queries.plays import opponent_adjusted_epa
from formbook.queries.teams import team_strength_ratings
from formbook.sources.schemas import SCHEDULES
from tests.helpers import make_df, make_game, get_physical_plan, run_sql


def reference_ridge(targets, equations, shrinkage):
    """Solve a ridge regression given one ``{unknown: coefficient}`` dict per target value.

    Return a mapping from each unknown to its observation count and fitted value.
    """
    unknowns = sorted({unknown for terms in equations for unknown in terms})
    design = np.array(
        [[terms.get(unknown, 0) for unknown in unknowns] for terms in equations],
        dtype=float,
    )
    solution = np.linalg.solve(
        design.T @ design + shrinkage * np.eye(len(unknowns)), design.T @ targets
    )
    return dict(zip(unknowns, zip(np.abs(design).sum(axis=0), solution)))


def test_strength_ratings_match_reference_ridge(spark, damaged_dir):
    games = run_sql(
        f"SELECT * FROM {GAMES} WHERE home_score + away_score IS NOT NULL", damaged_dir
    ).to_pylist()
    margins = [row["home_score"] - row["away_score"] for row in games]
    equations = [
        {(row["season"], row["home_team"]): 1, (row["season"], row["away_team"]): -1}
        for row in games
    ]
    expected = reference_ridge(margins, equations, shrinkage=8)
    ratings = team_strength_ratings(spark, damaged_dir).collect()
    actual = {(row.season, row.team): (row.games, row.rating) for row in ratings}
    assert actual.keys() == expected.keys()
    np.testing.assert_allclose(
        [actual[key] for key in expected], list(expected.values()), atol=1e-4
    )


def test_adjusted_epa_matches_reference_ridge(spark, damaged_dir):
    plays = run_sql(
        f"""SELECT season, posteam, defteam, epa - avg(epa) OVER (PARTITION BY season) AS excess FROM {PLAYS}
            WHERE posteam IS NOT NULL AND defteam IS NOT NULL AND epa IS NOT NULL""",
        damaged_dir,
    ).to_pylist()
    equations = [
        {
            (row["season"], row["posteam"], "offense"): 1,
            (row["season"], row["defteam"], "defense"): 1,
        }
        for row in plays
    ]
    expected = reference_ridge(
        [row["excess"] for row in plays], equations, shrinkage=100
    )
    rows = opponent_adjusted_epa(spark, damaged_dir).collect()
    assert {(row.season, row.team) for row in rows} == {key[:2] for key in expected}
    for row in rows:
        expected_effects = [
            expected.get((row.season, row.team, unit), (0, 0))
            for unit in ("offense", "defense")
        ]
        actual_effects = [
            (row.offensive_plays, row.offense_effect),
            (row.defensive_plays, row.defense_effect),
        ]
        np.testing.assert_allclose(actual_effects, expected_effects, atol=1e-5)


def test_ratings_shrink_single_game_margin_and_exclude_unplayed_games(spark):
    games_df = make_df(
        spark,
        SCHEDULES,
        [
            make_game("1", home_score=30, away_score=10),
            make_game("2", home_team="C", home_score=3),
        ],
    )
    actual = compute_strength_ratings(games_df).orderBy("team").collect()
    assert [(row.team, row.mean_margin) for row in actual] == [("A", 20), ("B", -20)]
    assert [row.rating for row in actual] == pytest.approx([2, -2])
    assert compute_strength_ratings(games_df.filter("game_id = '2'")).isEmpty()


def test_solver_raises_when_not_converged(spark):
    equations_df = spark.createDataFrame(
        pa.table({"id": [1, 2], "diagonal": [3, 2], "constant": [1, 5]})
    )
    couplings_df = spark.createDataFrame(
        pa.table({"id": [1, 2], "other_id": [2, 1], "weight": [1, 1]})
    )
    with pytest.raises(ArithmeticError):
        solve(equations_df, couplings_df, ["id"], max_residual=1e-9, max_iterations=1)


def test_solver_iterations_do_not_broadcast_matchups_or_ratings(spark, monkeypatch):
    plans = []
    original_checkpoint = linear_system.checkpoint
    monkeypatch.setattr(
        linear_system,
        "checkpoint",
        lambda df: plans.append(get_physical_plan(df)) or original_checkpoint(df),
    )
    plans.append(
        get_physical_plan(
            compute_strength_ratings(
                make_df(
                    spark, SCHEDULES, [make_game("1", home_score=30, away_score=10)]
                )
            )
        )
    )
    assert sum("Join" in plan for plan in plans) > 1 and not any(
        "Broadcast" in plan for plan in plans
    )
