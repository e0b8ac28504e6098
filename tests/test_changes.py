"""Tests for rolling a table back to an earlier version."""

import random

import pytest

from formbook import cli
from formbook.sources.store import Store, create_local_df
from tests.helpers import data_files, write_table

COLUMNS = "season int, id int, kind string, `odd.name` double"


def random_rows(seed):
    rng = random.Random(seed)
    keys = rng.sample(
        [(season, row_id) for season in (2019, 2020) for row_id in range(60)], 100
    )
    return {
        key: (rng.choice([None, "", "a"]), rng.choice([None, 0.0, -0.0, float("inf")]))
        for key in keys
    }


def make_table_df(spark, rows):
    return create_local_df(
        spark, [(*key, *values) for key, values in rows.items()], COLUMNS
    )


def make_constant_df(spark, value):
    return spark.range(2019, 2021).selectExpr("int(id) AS season", f"{value} AS value")


def values(df):
    return {row.season: row.value for row in df.collect()}


def test_restore_is_zero_copy_idempotent_and_reversible(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    store.overwrite("t", make_constant_df(spark, 1))
    v2_df = store.overwrite("t", make_constant_df(spark, "'two'"))
    files_before = data_files(tmp_path)
    for _ in range(2):
        cli.main(["restore", store.root, "t", "1"])
        assert store.versions("t").count() == 3 and values(store.load("t")) == {
            2019: 1,
            2020: 1,
        }
    store.versions("t").restore(2)
    assert (
        values(store.load("t")) == values(v2_df) == {2019: "two", 2020: "two"}
        and data_files(tmp_path) == files_before
    )


def test_restored_version_retains_its_directories_and_is_baseline_for_incremental_updates(
    spark, tmp_path
):
    store = Store(spark, str(tmp_path))
    for value, fingerprints in enumerate(["aa", "ab", "cc"], 1):
        store.update_seasons(
            "t",
            dict(zip([2019, 2020], fingerprints)),
            lambda _: make_constant_df(spark, value),
        )
    v3_path = store.path("t")
    store.versions("t").restore(2)
    assert values(store.load("t")) == {2019: 1, 2020: 2} and store.superseded("t") == [
        v3_path
    ]
    assert store.update_seasons(
        "t", {2019: "a", 2020: "c"}, lambda _: make_constant_df(spark, 5)
    ) == [2020]
    assert (
        values(store.load("t")) == {2019: 1, 2020: 5}
        and len(store.superseded("t")) == 2
    )


def test_restore_rejects_unknown_or_retired_version(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    for value in (1, 2):
        store.overwrite("t", make_constant_df(spark, value))
    versions = store.versions("t")
    versions.retire(versions.get(1))
    for version_number in (1, 7):
        with pytest.raises(FileNotFoundError, match=f"version {version_number}"):
            versions.restore(version_number)
    assert versions.count() == 2
