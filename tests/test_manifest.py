"""Tests for the per-season manifest written during ingestion and for the store bucketed by game."""

import re

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from formbook.features.plays import (
    compute_defense_stats,
    compute_drive_stats,
    compute_offense_stats,
    compute_team_efficiency,
)
from formbook.sources.schemas import PLAY_DATA, WEEKLY_STATS
from formbook.sources.store import Store
from tests.helpers import column, data_files, make_df


def make_play_feed_df(spark, *plays):
    return make_df(
        spark,
        PLAY_DATA.feed,
        [{**play, "feed_id": i, "fetched_at": i} for i, play in enumerate(plays)],
    )


def make_player_week_df(spark, season, **columns):
    key_columns = {
        "player_id": ["p1"],
        "season": pa.array([season], pa.int32()),
        "week": [1],
    }
    return spark.createDataFrame(pa.table(key_columns | columns))


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, str(tmp_path))


def test_read_resolves_schema_drift_without_opening_data_files(spark, store):
    store.append(
        WEEKLY_STATS.name, make_player_week_df(spark, 2019, carries=[3], extra=[1])
    )
    store.append(
        WEEKLY_STATS.name,
        make_player_week_df(spark, 2020, carries=[" 7 "], extra=[2.5]),
    )
    store.append(WEEKLY_STATS.name, make_player_week_df(spark, 2020, targets=[4.0]))
    contents = {path: path.read_bytes() for path in data_files(store.root)}
    # Zero-fill the files so that their sizes are unchanged but any attempt to read them fails.
    for path, content in contents.items():
        path.write_bytes(bytes(len(content)))
    df = store.read(WEEKLY_STATS).select("season", "carries", "targets", "extra")
    for path, content in contents.items():
        path.write_bytes(content)
    assert set(map(tuple, df.collect())) == {
        (2019, 3, None, 1),
        (2020, 7, None, 2.5),
        (2020, None, 4, None),
    }


def test_externally_modified_partition_falls_back_to_parquet_footers(spark, store):
    store.append(
        WEEKLY_STATS.name,
        make_player_week_df(spark, 2019).union(make_player_week_df(spark, 2020)),
    )
    pq.write_table(
        pa.table({"carries": [5.0]}),
        f"{store.path(WEEKLY_STATS.name)}/season=2020/by-hand.parquet",
    )
    store.append(WEEKLY_STATS.name, make_player_week_df(spark, 2020))
    assert [
        season
        for season, record in store.season_records(WEEKLY_STATS.name).items()
        if record
    ] == [2019]
    assert column(store.read(WEEKLY_STATS), "carries", by="carries") == [
        None,
        None,
        None,
        5,
    ]


def test_read_skips_emptied_partition(spark, store):
    store.append(
        WEEKLY_STATS.name,
        make_player_week_df(spark, 2019).union(make_player_week_df(spark, 2020)),
    )
    store.overwrite_partitions(
        WEEKLY_STATS.name, make_player_week_df(spark, 2020), [2019, 2020]
    )
    assert column(store.read(WEEKLY_STATS), "season", by="season") == [2020]
