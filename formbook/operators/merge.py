"""Deduplication, null-safe joins and upserts by key."""

from collections.abc import Callable, Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit, max_by, min_by, struct

from formbook.operators.columns import quoted, select_by_name
from formbook.operators.dealing import TASK_COLUMN, SeasonPartitioner

MAX_PRUNING_VALUES = 1000
"""Maximum number of values in a pruning filter. A larger one would skip little data, so the join filters instead."""


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null and widening numeric types."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def keep_earliest_by_key(
    rows: DataFrame, key: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the earliest row for each key, according to ``order``."""
    return _deduplicate_by_key(rows, key, order, min_by)


def keep_latest_by_key(
    rows: DataFrame, key: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the latest row for each key, according to ``order``. Nulls sort as oldest."""
    return _deduplicate_by_key(rows, key, order, max_by)


def _deduplicate_by_key(
    rows: DataFrame,
    key: Sequence[str],
    order: Sequence[str],
    agg_func: Callable[[Column, Column], Column],
) -> DataFrame:
    """Keep one row per key. Uses an aggregation instead of a window so that hot keys are reduced before the shuffle."""
    payload = expr(
        f"struct({', '.join(quoted(name) for name in rows.columns if name not in key)})"
    )
    deduplicated_df = rows.groupBy(*map(quoted, key)).agg(
        agg_func(payload, struct(*order)).alias("_winner")
    )
    return select_by_name(
        deduplicated_df.selectExpr(*map(quoted, key), "_winner.*"), rows.columns
    )


def _null_safe_join(
    rows: DataFrame,
    others: DataFrame,
    key: Sequence[str],
    how: str,
    tasks: SeasonPartitioner | None = None,
) -> DataFrame:
    """Join on ``key`` using null-safe equality.

    A null-safe join reshuffles ``others`` even if it was just grouped by the key. Adaptive query execution needs
    that shuffle to split a skewed key in ``rows`` across several tasks.

    If given, ``tasks`` must partition by a subset of the key. Both sides are then co-partitioned with it, and
    neither is broadcast.
    """
    join_condition = " AND ".join(
        f"mine.{name} <=> theirs.{name}" for name in map(quoted, key)
    )
    if tasks:
        rows = tasks.deal(rows)
        others = tasks.deal(others).hint("merge")
        join_condition += f" AND mine.{TASK_COLUMN} = theirs.{TASK_COLUMN}"
    return rows.alias("mine").join(others.alias("theirs"), expr(join_condition), how)


def anti_join_by_key(
    rows: DataFrame,
    others: DataFrame,
    key: Sequence[str],
    tasks: SeasonPartitioner | None = None,
) -> DataFrame:
    """Return the rows whose key is not in ``others``, using a null-safe anti join."""
    return _null_safe_join(rows, others, key, "left_anti", tasks).drop(TASK_COLUMN)


def only_keys(rows: DataFrame, others: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the rows whose key is in ``others``, using a null-safe semi join."""
    return _null_safe_join(rows, others, key, "left_semi")


def build_pruning_filter(rows: DataFrame, column: str) -> Column:
    """Build a predicate that matches all of ``rows`` and enables data skipping on files sorted by ``column``."""
    values = [
        value
        for (value,) in rows.select(quoted(column))
        .distinct()
        .take(MAX_PRUNING_VALUES + 1)
    ]
    return (
        lit(True)
        if len(values) > MAX_PRUNING_VALUES or None in values
        else col(quoted(column)).isin(values)
    )


def with_lookup(
    rows: DataFrame,
    lookup: DataFrame,
    key: Sequence[str],
    tasks: SeasonPartitioner | None = None,
) -> DataFrame:
    """Add the non-key columns of ``lookup``, using a null-safe left join."""
    lookup_columns = (
        f"theirs.{quoted(name)}" for name in lookup.columns if name not in key
    )
    return (
        _null_safe_join(rows, lookup, key, "left", tasks)
        .selectExpr("mine.*", *lookup_columns)
        .drop(TASK_COLUMN)
    )


def upsert_by_key(
    existing_df: DataFrame,
    incoming_df: DataFrame,
    key: Sequence[str],
    tasks: SeasonPartitioner | None = None,
) -> DataFrame:
    """Return all incoming rows plus the existing rows they don't replace. Columns are matched by name."""
    return union_by_name(
        [anti_join_by_key(existing_df, incoming_df, key, tasks), incoming_df]
    )
