"""Partitioning into tasks of bounded size, so that several steps share one shuffle and none of them spills."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import DataFrame

from formbook.operators.columns import quoted, with_sql_columns

ROWS_PER_TASK = 400_000
"""Approximate maximum number of rows per task. This many plays with all columns use about 220 MB of task memory."""

TASK_COLUMN = "_task"
"""Name of the column that holds a row's target partition ID. It is never null."""


def repartition_and_deduplicate(df: DataFrame, column: str) -> DataFrame:
    """Repartition by ``column`` and drop duplicate rows. Later aggregations by ``column`` need no further shuffle.

    Deduplication runs only after the shuffle. Before it, each task would have to hold its entire input in memory.
    """
    num_partitions = max(
        df.sparkSession.sparkContext.defaultParallelism,
        math.ceil(df.count() / ROWS_PER_TASK),
    )
    return df.repartition(num_partitions, quoted(column)).distinct()


def season_predicate(season: int | None) -> str:
    """Return a null-safe SQL predicate that matches ``season``, or a null season if it is None."""
    return f"season <=> {'NULL' if season is None else season}"


@dataclass(frozen=True)
class SeasonPartitioner:
    """Assigns rows to single-season partitions, so that they can be written by season without another shuffle.

    ``counts`` maps each season to its number of partitions. Rows of a season with equal values in the ``together``
    columns are co-located. If the table is bucketed by these columns into ``buckets`` buckets, each partition spans
    as few buckets as possible.
    """

    counts: Mapping[int | None, int]
    together: Sequence[str]
    buckets: int = 1

    @classmethod
    def for_rows(
        cls, df: DataFrame, key_columns: Sequence[str], rows_per_task: int | None = None
    ) -> SeasonPartitioner:
        """Create a partitioner sized from the row count of each season in ``df``."""
        row_counts = df.groupBy("season").count().collect()
        return cls(
            {
                season: math.ceil(count / (rows_per_task or ROWS_PER_TASK))
                for season, count in row_counts
            },
            key_columns,
        )

    def deal(self, df: DataFrame) -> DataFrame:
        """Add ``TASK_COLUMN`` and repartition by it. Seasons missing from ``counts`` are spread over all partitions."""
        key_sql = ", ".join(map(quoted, self.together))
        num_partitions = max(sum(self.counts.values()), 1)
        within_bucket = f"pmod(xxhash64({key_sql}), {1 << 30}) / {1 << 30}D"
        position = f"(pmod(hash({key_sql}), {self.buckets}) + {within_bucket}) / {self.buckets}"
        offset_sql = self._by_season(
            list(accumulate(self.counts.values(), initial=0)), otherwise=0
        )
        count_sql = self._by_season(
            list(self.counts.values()), otherwise=num_partitions
        )
        assigned_df = with_sql_columns(
            df,
            {
                TASK_COLUMN: f"coalesce({offset_sql} + int({count_sql} * ({position})), 0)"
            },
        )
        return assigned_df.repartitionById(num_partitions, TASK_COLUMN)

    def _by_season(self, values: Sequence[int], otherwise: int) -> str:
        cases = " ".join(
            f"WHEN {season_predicate(season)} THEN {value}"
            for season, value in zip(self.counts, values)
        )
        return f"CASE {cases} ELSE {otherwise} END" if cases else str(otherwise)

    def distinct(self, df: DataFrame) -> DataFrame:
        """Repartition ``df`` and drop duplicate rows within each partition."""
        return self.deal(df).distinct().drop(TASK_COLUMN)
