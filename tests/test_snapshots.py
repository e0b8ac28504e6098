"""Tests for table snapshots that write only changed season partitions and reuse the rest."""

import pytest
from pyspark.errors import SparkRuntimeException

from formbook import cli
from formbook.sources.store import Store
from tests.helpers import column, data_files, write_table

INITIAL_VALUES = {2019: "a", 2020: "a", 2021: "a"}


def make_constant_transform(spark, value):
    return lambda _: spark.range(2019, 2022).selectExpr(
        "int(id) AS season", f"{value} AS value"
    )


def values(df):
    return {row.season: row.value for row in df.collect()}


@pytest.fixture
def store(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    assert store.update_seasons(
        "t", INITIAL_VALUES, make_constant_transform(spark, 1)
    ) == [2019, 2020, 2021]
    return store


def test_update_writes_only_changed_partitions_with_snapshot_isolation(spark, store):
    snapshot_df = store.load("t")
    files_before = data_files(store.root)
    assert store.update_seasons(
        "t", INITIAL_VALUES | {2020: "b"}, make_constant_transform(spark, 2)
    ) == [2020]
    assert {path.parent.name for path in data_files(store.root) ^ files_before} == {
        "season=2020"
    }
    assert (
        values(store.load("t"))
        == values(store.load("t", "value int, season int"))
        == {2019: 1, 2020: 2, 2021: 1}
    )
    assert (
        values(snapshot_df)
        == values(store.load_version("t", 1))
        == {2019: 1, 2020: 1, 2021: 1}
    )
    assert list(store.published_columns("t")) == [2019, 2020, 2021]


def test_unchanged_fingerprints_create_no_new_version(spark, store):
    assert (
        store.update_seasons("t", INITIAL_VALUES, make_constant_transform(spark, 2))
        == []
    )
    assert store.versions("t").count() == 1


def test_column_type_change_invalidates_all_partitions(spark, store):
    assert store.update_seasons(
        "t", INITIAL_VALUES | {2020: "b"}, make_constant_transform(spark, "0.5D")
    ) == [2019, 2020, 2021]
    assert values(store.load("t")) == dict.fromkeys(INITIAL_VALUES, 0.5)


def test_full_overwrite_invalidates_all_partitions(spark, store):
    store.overwrite("t", make_constant_transform(spark, 2)(INITIAL_VALUES))
    assert store.update_seasons(
        "t", INITIAL_VALUES, make_constant_transform(spark, 3)
    ) == [2019, 2020, 2021]


def test_omitted_or_empty_partitions_are_dropped_and_not_rebuilt(spark, store):
    fingerprints = {2019: "a", 2020: "b"}
    assert store.update_seasons(
        "t",
        fingerprints,
        lambda seasons: make_constant_transform(spark, 2)(seasons).limit(0),
    ) == [2020]
    assert (
        store.update_seasons("t", fingerprints, make_constant_transform(spark, 3)) == []
    )
    assert store.exists("t") and values(store.load("t")) == {2019: 1}
    store.update_seasons("t", {}, make_constant_transform(spark, 3))
    assert not store.exists("t") and values(store.load("t")) == {}


def test_failed_update_leaves_table_unchanged_and_can_be_retried(spark, store):
    files_before = data_files(store.root)
    fingerprints = INITIAL_VALUES | {2021: "b"}
    with pytest.raises(SparkRuntimeException, match="broken"):
        store.update_seasons(
            "t",
            fingerprints,
            make_constant_transform(spark, "if(id < 2021, 2, raise_error('broken'))"),
        )
    assert data_files(store.root) == files_before and values(
        store.load("t")
    ) == dict.fromkeys(INITIAL_VALUES, 1)
    assert store.update_seasons(
        "t", fingerprints, make_constant_transform(spark, 2)
    ) == [2021]


def test_directory_is_superseded_only_when_no_retained_version_references_it(
    spark, store, capsys
):
    def run_locate(*options):
        cli.main(["locate", store.root, "t", *options])
        return capsys.readouterr().out.split()

    (v1_path,) = run_locate()
    store.update_seasons(
        "t", INITIAL_VALUES | {2021: "b"}, make_constant_transform(spark, 2)
    )
    store.update_seasons(
        "t", INITIAL_VALUES | {2021: "c"}, make_constant_transform(spark, 3)
    )
    v2_path, v3_path = (
        store.versions("t").path(store.versions("t").get(version)) for version in (2, 3)
    )
    assert run_locate() == [
        f"{v1_path}/season=2019",
        f"{v1_path}/season=2020",
        f"{v3_path}/season=2021",
    ]
    assert (run_locate("--superseded", "1"), run_locate("--superseded", "2")) == (
        [v2_path],
        [],
    )
    store.update_seasons(
        "t", dict.fromkeys(INITIAL_VALUES, "c"), make_constant_transform(spark, 4)
    )
    assert (store.superseded("t"), store.superseded("t", keep=2)) == (
        [v1_path, v2_path],
        [v2_path],
    )


def test_replace_seasons_allows_self_overwrite_but_requires_matching_columns_and_partitioning(
    store,
):
    snapshot_df = store.load("t")
    store.replace_seasons(
        "t",
        snapshot_df.filter("season < 2021").selectExpr("season", "value + 1 AS value"),
        [2020, 2021],
    )
    assert values(store.load("t")) == {2019: 1, 2020: 2} and values(
        snapshot_df
    ) == dict.fromkeys(INITIAL_VALUES, 1)
    assert store.snapshot("t").origins == {2019: "a"}
    with pytest.raises(ValueError, match="must have the columns"):
        store.replace_seasons(
            "t", snapshot_df.withColumnRenamed("value", "other"), [2020]
        )
    store.overwrite("t", snapshot_df, partition=None)
    with pytest.raises(ValueError, match="not kept by season"):
        store.replace_seasons("t", snapshot_df, [2020])


def test_append_raises_when_partitions_are_shared_across_versions(spark, store):
    store.update_seasons(
        "t", INITIAL_VALUES | {2021: "b"}, make_constant_transform(spark, 2)
    )
    with pytest.raises(ValueError, match="several versions"):
        store.append("t", make_constant_transform(spark, 3)(INITIAL_VALUES))
