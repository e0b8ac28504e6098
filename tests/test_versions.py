"""Tests for atomic table overwrites and reads of earlier versions."""

import pytest
from pyspark.errors import SparkRuntimeException
from formbook.sources.files import HadoopDirectory
from formbook.sources.store import Store
from formbook.sources.versions import VersionStore
from tests.helpers import column, data_files, write_table


def make_constant_df(spark, value_expr="id"):
    return spark.range(4, numPartitions=4).selectExpr(
        "int(2019 + id % 2) AS season", f"{value_expr} AS value"
    )


def values(df):
    return column(df, "value", by="value")


def test_failed_write_raises_and_keeps_previous_version_without_orphan_files(
    spark, tmp_path
):
    store = Store(spark, str(tmp_path))
    store.overwrite("t", make_constant_df(spark))
    files_before = data_files(tmp_path)
    with pytest.raises(SparkRuntimeException, match="broken"):
        store.overwrite(
            "t",
            make_constant_df(spark, "if(id < 3, id, raise_error('broken'))").coalesce(
                1
            ),
            partition=None,
        )
    assert (
        values(store.load("t")) == [0, 1, 2, 3] and data_files(tmp_path) == files_before
    )


def test_write_interrupted_before_commit_is_not_visible(spark, tmp_path, monkeypatch):
    def raise_interrupt(*_):
        raise KeyboardInterrupt

    store = Store(spark, str(tmp_path))
    store.overwrite("t", make_constant_df(spark))
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(HadoopDirectory, "publish_text", raise_interrupt)
        store.overwrite("t", make_constant_df(spark, "id + 10"))
    assert values(store.load("t")) == [0, 1, 2, 3]
    store.overwrite("t", make_constant_df(spark, "id + 20"))
    assert (
        values(store.load("t"))
        == values(store.load_version("t", 2))
        == [20, 21, 22, 23]
    )


def test_reader_keeps_snapshot_when_table_is_overwritten_from_itself_and_emptied(
    spark, tmp_path
):
    store = Store(spark, str(tmp_path))
    snapshot_df = store.overwrite("t", make_constant_df(spark))
    store.overwrite("t", snapshot_df.selectExpr("season", "value / 2 AS value"))
    assert values(store.load("t")) == [0, 0.5, 1, 1.5]
    store.overwrite("t", snapshot_df.filter("value < 0"))
    assert values(store.load("t")) == [] and values(snapshot_df) == values(
        store.load_version("t", 1)
    ) == [0, 1, 2, 3]
    assert store.published_columns("t", 2) == dict.fromkeys(
        [2019, 2020], {"season": "int", "value": "double"}
    )


def test_version_numbers_are_sequential_and_conflicting_publish_raises(spark, tmp_path):
    versions = VersionStore(spark, str(tmp_path))
    concurrent_writer = VersionStore(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        versions.get()
    assert [versions.publish(lambda _: None).number for _ in range(11)] == list(
        range(1, 12)
    )
    with pytest.raises(FileExistsError):
        versions.publish(
            lambda _: concurrent_writer.publish(lambda _: {"by": "rival"}) and {}
        )
    assert (versions.count(), versions.get().facts) == (12, {"by": "rival"})


def test_retire_deletes_files_only_for_the_publishing_run(spark, tmp_path):
    versions = VersionStore(spark, str(tmp_path))
    first_version = versions.publish(make_constant_df(spark).write.parquet)
    VersionStore(spark, str(tmp_path)).retire(first_version)
    assert data_files(tmp_path)
    versions.retire(first_version)
    assert not data_files(tmp_path)
