"""Generate a deliberately corrupted copy of the tables. All corruption is synthetic test data."""

from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq

from tests.helpers import TABLES

NON_NULLABLE_COLUMNS = set(
    "game_id play_id player_id season week home_team away_team feed_id fetched_at forecast_id issued_at target".split()
)
UNIQUE_ID_COLUMNS = {"feed_id", "forecast_id"}


def write_corrupted_copy(source_dir: Path, target_dir: Path, seed: int = 7) -> None:
    """Corrupt 8% of nullable values, add duplicate rows to tables without a unique ID, and shuffle the rows."""
    rng = np.random.default_rng(seed)
    for name in TABLES:
        table = pq.read_table(source_dir / f"{name}.parquet")
        table = table.group_by(table.column_names, use_threads=False).aggregate([])
        corrupted = pa.table(
            {
                column: _corrupt_values(table[column], column, rng)
                for column in table.column_names
            }
        )
        indices = np.arange(len(corrupted))
        if not UNIQUE_ID_COLUMNS & set(corrupted.column_names):
            hot_row_indices = np.full(len(indices) // 2, rng.choice(indices))
            indices = np.concatenate(
                [indices, rng.choice(indices, len(indices) // 10), hot_row_indices]
            )
        pq.write_table(
            corrupted.take(rng.permutation(indices)),
            target_dir / f"{name}.parquet",
            row_group_size=1000,
        )


def _corrupt_values(
    values: pa.ChunkedArray, column: str, rng: np.random.Generator
) -> pa.ChunkedArray:
    if column in NON_NULLABLE_COLUMNS:
        return values
    draws = rng.random(len(values))
    values = pc.if_else(draws < 0.08, pa.scalar(None, values.type), values)
    if column == "gameday":
        return pc.if_else(
            draws < 0.02, "TBD", pc.if_else(draws < 0.05, "2019-11-31", values)
        )
    return (
        pc.if_else(draws < 0.04, float("nan"), values)
        if pa.types.is_floating(values.type)
        else values
    )
