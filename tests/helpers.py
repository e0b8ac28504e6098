"""Helpers for building small test tables and comparing results."""

import time
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from formbook.sources.schemas import ADVANCED_GAMES, DATASETS, FORECASTS, Table

_DATASET_TABLES = [
    table for dataset in DATASETS.values() for table in (dataset.table, dataset.feed)
]
TABLES = {table.name: table for table in (*_DATASET_TABLES, ADVANCED_GAMES, FORECASTS)}

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def make_game(game_id: str, **values) -> dict:
    """Build a schedule row, defaulting to team A hosting team B in week 1 of 2020."""
    defaults = {
        "season": 2020,
        "week": 1,
        "gameday": "2020-09-13",
        "home_team": "A",
        "away_team": "B",
    }
    return {"game_id": game_id, **defaults, **values}


def make_play(play_id: int, **values) -> dict:
    """Build a play row, defaulting to team A on offense against team B in game g1."""
    return {
        "game_id": "g1",
        "play_id": play_id,
        "season": 2020,
        "week": 1,
        "posteam": "A",
        "defteam": "B",
        **values,
    }


def make_player_week(week: int, **values) -> dict:
    """Build a player-week row, defaulting to team A's receiver p1 against team B in 2020."""
    defaults = {
        "player_id": "p1",
        "season": 2020,
        "recent_team": "A",
        "opponent_team": "B",
        "position": "WR",
    }
    return {**defaults, "week": week, **values}


def make_arrow_table(spec: Table, rows: Iterable[Mapping]) -> pa.Table:
    """Build an Arrow table with the declared schema, filling missing fields with null."""
    schema = pa.schema(
        {name: _ARROW_TYPES[dtype] for name, dtype in spec.columns.items()}
    )
    return pa.Table.from_pylist(list(rows), schema)


def make_df(spark: SparkSession, spec: Table, rows: Iterable[Mapping]) -> DataFrame:
    """Return the result of ``make_arrow_table`` as a DataFrame."""
    return spark.createDataFrame(make_arrow_table(spec, rows))


def write_table(
    folder: Path, spec: Table, rows: Iterable[Mapping], without: Iterable[str] = ()
) -> None:
    """Write the result of ``make_arrow_table`` as Parquet at the path that jobs read from."""
    folder.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        make_arrow_table(spec, rows).drop_columns(list(without)),
        folder / f"{spec.name}.parquet",
    )


def copy_tables(
    source: str,
    target: Path,
    skip: Iterable[str] = (),
    empty: Iterable[str] = (),
    without: Iterable[str] = (),
) -> str:
    """Copy all tables except ``skip``, truncating those in ``empty`` and dropping the columns in ``without``."""
    target.mkdir(parents=True, exist_ok=True)
    for name in set(TABLES) - set(skip):
        table = pq.read_table(f"{source}/{name}.parquet")
        table = table.drop_columns(
            [column for column in without if column in table.column_names]
        )
        pq.write_table(
            table.slice(0, 0) if name in empty else table, target / f"{name}.parquet"
        )
    return str(target)


def column(df: DataFrame, name: str, by: str | list[str]) -> list:
    """Collect a column's values, ordered by the ``by`` columns."""
    return [row[name] for row in df.orderBy(by).collect()]


def data_files(folder: Path | str) -> set[Path]:
    """Return all Parquet files under a directory, recursively."""
    return {path for path in Path(folder).rglob("*.parquet") if path.is_file()}


@contextmanager
def unreadable(files: Iterable[Path]) -> Iterator[None]:
    """Temporarily corrupt the given files, restoring them on exit."""
    contents = {path: path.read_bytes() for path in files}
    # Synthetic corruption: zero-fill the files so that their sizes are unchanged but any read fails.
    for path, content in contents.items():
        path.write_bytes(bytes(len(content)))
    try:
        yield
    finally:
        for path, content in contents.items():
            path.write_bytes(content)


def assert_files_sorted(folder: Path | str, *sort_columns: str) -> None:
    """Assert that the directory contains Parquet files and each is sorted by the given columns, nulls last."""
    assert data_files(folder)
    for path in data_files(folder):
        sort_keys = pq.ParquetFile(path).read(list(sort_columns))
        assert sort_keys == sort_keys.sort_by(
            [(name, "ascending") for name in sort_columns]
        )


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query with the tables in ``data_dir`` registered as views."""
    with duckdb.connect() as connection:
        for name in TABLES:
            if Path(data_dir, f"{name}.parquet").exists():
                connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return connection.sql(sql).to_arrow_table()


def assert_same_rows(
    actual: DataFrame | pa.Table,
    expected: DataFrame | pa.Table,
    tolerance: float = 1e-9,
) -> None:
    """Assert that columns, types and rows match, ignoring row order and comparing doubles within ``tolerance``."""
    actual, expected = (
        table.toArrow() if isinstance(table, DataFrame) else table
        for table in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    assert len(actual) == len(expected)
    sort_columns = [
        field.name for field in actual.schema if "double" not in str(field.type)
    ]
    actual, expected = (
        table.sort_by([(name, "ascending") for name in sort_columns])
        for table in (actual, expected)
    )
    for name in actual.column_names:
        _assert_same_values(actual[name], expected[name], name, tolerance)


def _assert_same_values(
    actual: pa.ChunkedArray, expected: pa.ChunkedArray, name: str, tolerance: float
) -> None:
    assert actual.is_null().equals(expected.is_null()), f"nulls differ in {name}"
    if pa.types.is_list(actual.type):
        assert pc.list_value_length(actual).equals(
            pc.list_value_length(expected)
        ), f"lengths differ in {name}"
        _assert_same_values(
            pc.list_flatten(actual), pc.list_flatten(expected), name, tolerance
        )
    elif pa.types.is_timestamp(actual.type):
        assert actual.cast(pa.int64()).equals(
            expected.cast(pa.int64())
        ), f"instants differ in {name}"
    elif pa.types.is_floating(actual.type):
        assert actual.type == expected.type, f"types differ in {name}"
        values = actual.drop_null().to_numpy(), expected.drop_null().to_numpy()
        np.testing.assert_allclose(
            *values, rtol=tolerance, atol=tolerance, equal_nan=False, err_msg=name
        )
    else:
        assert actual.equals(expected), f"values or types differ in {name}"


def reference_logistic_probabilities(
    x_train: np.ndarray, labels: np.ndarray, x_test: np.ndarray
) -> np.ndarray:
    """Fit class-balanced L2 logistic regression on standardized features in memory and return test probabilities."""
    labels = np.asarray(labels)
    if labels.min() == labels.max():
        return np.full(len(x_test), float(labels[0]))
    mean = x_train.mean(axis=0)
    scale = np.where(np.ptp(x_train, axis=0) > 0, x_train.std(axis=0), 1)
    x_train, x_test = (
        np.column_stack([np.ones(len(x)), (x - mean) / scale])
        for x in (x_train, x_test)
    )
    weights = len(labels) / (2 * np.bincount(labels)[labels])
    penalty = np.diag([0.0] + [1.0] * len(mean))
    coefficients = np.zeros(len(penalty))
    for _ in range(200):
        probabilities = (1 + np.tanh(x_train @ coefficients / 2)) / 2
        gradient = (
            x_train.T @ (weights * (probabilities - labels)) + penalty @ coefficients
        )
        if np.abs(gradient).max() < 1e-7:
            return (1 + np.tanh(x_test @ coefficients / 2)) / 2
        hessian = (
            x_train.T * weights * probabilities * (1 - probabilities)
        ) @ x_train + penalty
        coefficients -= 0.8 * np.linalg.solve(hessian, gradient)
    raise AssertionError("the exact fit has not converged")


def list_shuffle_files(spark: SparkSession) -> set[Path]:
    """Return the shuffle data files that a local session has on disk."""
    local_dirs = (
        spark._jvm.org.apache.spark.SparkEnv.get()
        .blockManager()
        .diskBlockManager()
        .localDirsString()
    )
    return {
        path
        for local_dir in local_dirs
        for path in Path(local_dir).glob("*/shuffle_*.data")
    }


@contextmanager
def leaving_no_shuffle_files(spark: SparkSession) -> Iterator[None]:
    """Assert that shuffle files written by a local session inside the block are cleaned up shortly after it exits."""
    existing_files = list_shuffle_files(spark)
    yield
    deadline = time.monotonic() + 10
    while list_shuffle_files(spark) - existing_files and time.monotonic() < deadline:
        time.sleep(0.05)
    assert not list_shuffle_files(spark) - existing_files


def get_physical_plan(df: DataFrame) -> str:
    """Return the DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()
