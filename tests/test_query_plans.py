"""Tests for the physical plan properties that let queries scale to large and skewed data."""

import inspect
import re

import pytest

from formbook.cli import QUERIES
from formbook.features import teams
from formbook.features.games import REQUIRED_GAME_COLUMNS
from formbook.operators.merge import only_keys, with_lookup
from formbook.plans.inputs import RawInputs
from formbook.queries import betting, coverage, quality
from formbook.sources.schemas import SCHEDULES
from formbook.sources.store import Store

SINGLE_PLAN_QUERIES = [
    *(
        name
        for name, query in QUERIES.items()
        if inspect.getmodule(query) in (betting, coverage, quality)
    ),
    "team_score_form",
    "current_team_form",
    "team_fantasy_form",
    "team_game_efficiency",
    "model_feature_matrix",
    "walk_forward_folds",
]


@pytest.fixture
def plan_of(spark, small_dir, capsys):
    def explain(name: str) -> str:
        QUERIES[name](spark, small_dir).explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize("name", SINGLE_PLAN_QUERIES)
def test_plan_has_no_cross_join_python_udf_or_single_partition_exchange(plan_of, name):
    assert not re.findall(
        "CartesianProduct|NestedLoopJoin|EvalPython|Arguments: SinglePartition",
        plan_of(name),
    )


def test_play_scan_uses_column_pruning_and_predicate_pushdown(plan_of):
    plan = plan_of("rusher_vs_coverage")
    assert "play_desc" not in plan and "passer_player_id" not in plan
    assert re.search(r"PushedFilters: .*IsNotNull\(rusher_player_id\)", plan)


def test_offense_and_defense_stats_use_single_scan_without_join(plan_of):
    plan = plan_of("team_game_efficiency")
    assert plan.count("ReadSchema") == 1 and "Join" not in plan


@pytest.mark.parametrize("name", ["first_bets", "current_team_form"])
def test_window_group_limit_is_applied_before_shuffle(plan_of, name):
    assert re.search(r"row_number\(\), \d+, Partial", plan_of(name))


def test_form_update_limits_rows_per_team_before_shuffle_with_broadcast_disabled(
    spark, small_dir, capsys
):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    games_df = RawInputs(session, small_dir).cleaned(SCHEDULES, REQUIRED_GAME_COLUMNS)
    form_df = Store.scratch(session, "form").overwrite(
        "form", teams.build_form_table(games_df)
    )
    teams.compute_form_changes(form_df, games_df.filter("season = 2024")).explain()
    partial_limit_pattern = r"Exchange hashpartitioning\(team#\d+, \d+\).*\n.*WindowGroupLimit \[team#.*row_number\(\), 8, Partial"
    assert re.search(partial_limit_pattern, capsys.readouterr().out)


@pytest.mark.parametrize("join", [only_keys, with_lookup])
def test_skew_join_splits_hot_key_when_other_side_is_too_large_to_broadcast(
    spark, capsys, join
):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "64k")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "64k"
    )
    skewed_df = session.range(200_000, numPartitions=8).selectExpr(
        "id", "if(id % 2 = 0, 'GUEST', string(id % 999)) AS team"
    )
    joined_df = join(skewed_df, skewed_df.groupBy("team").count(), ["team"]).selectExpr(
        "count(DISTINCT struct(*))"
    )
    assert joined_df.collect() == [(200_000,)]
    joined_df.explain()
    assert "skew=true" in capsys.readouterr().out
