"""Tests for reading and writing tables, including recovery from interrupted runs."""

import os
from types import SimpleNamespace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from py4j.protocol import Py4JJavaError

from formbook.operators.columns import MissingColumnsError
from formbook.sources import scratch
from formbook.sources.journal import StageJournal
from formbook.sources.schemas import WEEKLY_STATS
from formbook.sources.scratch import new_scratch_path, shared_folder
from formbook.sources.store import Store
from tests.helpers import column, data_files, make_player_week, write_table


def write_season(root, season, **columns):
    partition_dir = root / "weekly_stats.parquet" / f"season={season}"
    partition_dir.mkdir(parents=True)
    pq.write_table(
        pa.table({"player_id": ["p1"], "week": [1], **columns}),
        partition_dir / "part.parquet",
    )


def make_seasons_df(spark, *seasons):
    return spark.createDataFrame(
        pa.table(
            {"season": pa.array(seasons, pa.int32()), "value": range(len(seasons))}
        )
    )


def test_read_merges_schemas_across_partitions(spark, tmp_path):
    write_season(tmp_path, 2019, carries=[3], extra=[1])
    write_season(tmp_path, 2020, carries=[float("nan")], extra=[2.5], targets=[4.0])
    write_season(tmp_path, 2021, carries=[" 7 "])
    df = Store(spark, str(tmp_path)).read(WEEKLY_STATS)
    assert dict(df.dtypes)["week"] == "int"
    actual = (
        df.orderBy("season").select("season", "carries", "targets", "extra").collect()
    )
    assert [tuple(row) for row in actual] == [
        (2019, 3, None, 1),
        (2020, None, 4, 2.5),
        (2021, 7, None, None),
    ]


def test_read_prunes_unrequested_partitions(spark, tmp_path):
    write_season(tmp_path, 2019, carries=[3])
    write_season(tmp_path, 2020, carries=[4])
    # Corrupt the 2019 file so that any attempt to read it fails.
    (tmp_path / "weekly_stats.parquet/season=2019/part.parquet").write_text(
        "not Parquet at all"
    )
    assert column(
        Store(spark, str(tmp_path)).read(WEEKLY_STATS, [2020, 2021]),
        "carries",
        by="season",
    ) == [4]


def test_read_reports_missing_required_column(spark, tmp_path):
    write_table(tmp_path, WEEKLY_STATS, [make_player_week(1)], without=["week"])
    with pytest.raises(
        MissingColumnsError, match="weekly_stats lacks required columns: week"
    ):
        Store(spark, str(tmp_path)).read(WEEKLY_STATS)


def test_read_raises_on_corrupt_file(spark, tmp_path):
    # Simulate a corrupt table by writing a non-Parquet file at its path.
    (tmp_path / "weekly_stats.parquet").write_text("not Parquet at all")
    with pytest.raises(Py4JJavaError):
        Store(spark, str(tmp_path)).read(WEEKLY_STATS)


def test_append_rejects_table_not_partitioned_by_season(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    store.overwrite("t", make_seasons_df(spark, 2019), partition=None)
    with pytest.raises(ValueError, match="not kept by season"):
        store.append("t", make_seasons_df(spark, 2020))


def test_append_does_not_commit_orphaned_files_from_killed_job(spark, tmp_path):
    orphaned_dir = (
        tmp_path / "t.parquet/_temporary/0/task_202001010000_0001_m_000000/season=2020"
    )
    orphaned_dir.mkdir(parents=True)
    pq.write_table(pa.table({"value": [0]}), orphaned_dir / "part-00000-killed.parquet")
    store = Store(spark, str(tmp_path))
    store.append("t", make_seasons_df(spark, 2020))
    assert store.load("t").count() == 1


def test_overwrite_partitions_clears_listed_partition_without_rows_and_preserves_unlisted(
    spark, tmp_path
):
    store = Store(spark, str(tmp_path))
    store.overwrite("t", make_seasons_df(spark, 2019, 2020, 2021))
    untouched_files = data_files(f"{store.path('t')}/season=2021")
    store.overwrite_partitions("t", make_seasons_df(spark, 2020, 2020), [2019, 2020])
    assert column(store.load("t"), "season", by="season") == [2020, 2020, 2021]
    assert set() < untouched_files <= data_files(tmp_path)


def test_rewrite_interrupted_after_partition_delete_recovers_without_data_loss(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(scratch, "shared_folder", lambda _: str(tmp_path / "scratch"))
    store = Store(spark, str(tmp_path))
    stored_df = store.overwrite("t", make_seasons_df(spark, 2019, 2020))

    def delete_partition_and_fail(*_):
        for path in data_files(f"{store.path('t')}/season=2020"):
            path.unlink()
        raise OSError("stopped")

    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(Store, "overwrite_partitions", delete_partition_and_fail)
        store.rewrite_seasons(
            "t",
            stored_df.filter("season = 2020").selectExpr(
                "season", "value + 10 AS value"
            ),
            [2020],
        )
    for expired_file in data_files(tmp_path / "scratch"):
        expired_file.unlink()
    Store(spark, str(tmp_path)).finish_rewrite("t")
    assert column(store.load("t"), "value", by="season") == [0, 11]


def test_completed_rewrite_removes_staging_files(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    store.rewrite_seasons(
        "t", store.overwrite("t", make_seasons_df(spark, 2019)), [2019]
    )
    assert data_files(tmp_path) == data_files(store.path("t")) != set()


def test_signature_detects_same_size_file_replacement_in_partition(spark, tmp_path):
    write_season(tmp_path, 2019, carries=[3])
    store, (path,) = Store(spark, str(tmp_path)), data_files(tmp_path)
    original_signature = store.signature("weekly_stats")
    assert store.signature("weekly_stats") == original_signature
    os.utime(path, (path.stat().st_atime, path.stat().st_mtime + 5))
    assert store.signature("weekly_stats") != original_signature


def test_journal_reruns_stage_only_after_failure_or_input_change(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    completed_runs = []
    with pytest.raises(ZeroDivisionError):
        StageJournal(store, "job", ["monday"]).once("stage", lambda: 1 / 0)
    for day in ("monday", "monday", "tuesday", "monday"):
        StageJournal(store, "job", [day]).once(
            "stage", lambda day=day: completed_runs.append(day)
        )
    assert completed_runs == ["monday", "tuesday", "monday"]


def test_scratch_paths_are_unique_and_under_checkpoint_dir(spark):
    assert new_scratch_path(spark, "x").startswith(
        spark.conf.get("spark.checkpoint.dir")
    )
    assert new_scratch_path(spark, "x") != new_scratch_path(spark, "x")


@pytest.mark.parametrize("master", ["yarn", "k8s://cluster", "local-cluster[2,1,1024]"])
def test_cluster_master_requires_checkpoint_dir(master):
    session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        shared_folder(session)
