"""Rolling means and as-of joins over ordered series.

A series is the set of rows that share ``keys``, sorted ascending by ``order`` with nulls last. ``order``
must be unique within a series. A null value counts toward the window size but is excluded from the mean.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    asc_nulls_last,
    col,
    collect_set,
    desc_nulls_first,
    explode,
    first,
    last,
    lit,
    spark_partition_id,
    struct,
)

from formbook.operators.columns import (
    to_aliased_columns,
    existing_columns,
    with_sql_columns,
)
from formbook.operators.merge import only_keys, anti_join_by_key
from formbook.operators.ranking import top_n_per_group
from formbook.settings import FORM_WINDOWS
from formbook.sources.scratch import checkpoint, materialize

MAX_SERIES_ROWS = 200_000
"""Maximum length of a series that is processed by a single task."""


@dataclass(frozen=True)
class RollingMeanSpec:
    """The metrics, window sizes and output column name template for a set of rolling means."""

    metrics: tuple[str, ...]
    template: str
    windows: tuple[int, ...] = FORM_WINDOWS

    def column(self, metric: str, window: int) -> str:
        """Return the output column name for a metric and window size."""
        return self.template.format(metric=metric, window=window)

    @property
    def means(self) -> dict[str, tuple[str, int]]:
        """Mapping from output column name to its metric and window size, grouped by metric."""
        return {
            self.column(metric, window): (metric, window)
            for metric in self.metrics
            for window in self.windows
        }

    @property
    def columns(self) -> list[str]:
        """All output column names, grouped by metric."""
        return list(self.means)

    def columns_of(self, window: int) -> list[str]:
        """Return the output column names for one window size."""
        return [self.column(metric, window) for metric in self.metrics]

    def available_in(self, rows: DataFrame) -> RollingMeanSpec:
        """Return a copy of this spec limited to the metrics present in ``rows``."""
        return replace(self, metrics=tuple(existing_columns(rows, self.metrics)))


def last_n_per_group(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], count: int
) -> DataFrame:
    """Return the last ``count`` rows of each series, with ``_age`` 1 for the latest. Series may be of any length."""
    return top_n_per_group(
        rows, keys, [desc_nulls_first(name) for name in order], count, "_age"
    )


def lagged_means(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], form: RollingMeanSpec
) -> DataFrame:
    """Add rolling means over the preceding rows, defaulting to 0 if there is no history or a key is null.

    Each series is processed by a single task, so its length must be bounded (e.g. one row per week). Otherwise
    use ``lagged_means_of_any_length``.
    """
    return _with_rolling_means(rows, keys, order, form, lag=1)


def with_trailing_means(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], form: RollingMeanSpec
) -> DataFrame:
    """Add rolling means like ``lagged_means``, but with each window ending at the current row."""
    return _with_rolling_means(rows, keys, order, form, lag=0)


def _with_rolling_means(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    form: RollingMeanSpec,
    lag: int,
) -> DataFrame:
    window_spec = f"PARTITION BY {', '.join(keys)} ORDER BY {', '.join(f'{name} NULLS LAST' for name in order)}"
    keys_not_null = " AND ".join(f"{key} IS NOT NULL" for key in keys)

    def build_mean_sql(metric: str, window: int) -> str:
        frame = f"ROWS BETWEEN {window - 1 + lag} PRECEDING AND {lag} PRECEDING"
        return f"coalesce(if({keys_not_null}, avg({metric}) OVER ({window_spec} {frame}), NULL), 0)"

    return with_sql_columns(
        rows,
        {
            name: build_mean_sql(*metric_and_window)
            for name, metric_and_window in form.means.items()
        },
    )


def lagged_means_of_any_length(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    form: RollingMeanSpec,
    max_series_rows: int = MAX_SERIES_ROWS,
) -> DataFrame:
    """Compute ``lagged_means`` on skewed data, where one series may hold a large share of all rows.

    Series lengths are counted first. Series longer than ``max_series_rows`` are range-partitioned into blocks of
    about that size, and each block is padded with the lookback rows that precede it. Every other series is a single
    block. The result matches ``lagged_means`` regardless of the block boundaries.
    """

    def find_skewed_keys(df: DataFrame) -> DataFrame:
        return df.groupBy(*keys).count().filter(col("count") > max_series_rows)

    skewed_row_count = find_skewed_keys(rows).selectExpr("sum(count)").first()[0]
    if not skewed_row_count:
        return lagged_means(rows, keys, order, form)

    rows = materialize(rows, "series")
    skewed_keys_df = checkpoint(find_skewed_keys(rows))
    unskewed_df = anti_join_by_key(rows, skewed_keys_df, keys).withColumns(
        {"_block": lit(-1), "_borrowed": lit(False)}
    )
    num_blocks = math.ceil(skewed_row_count / max_series_rows)
    skewed_df = only_keys(rows, skewed_keys_df, keys).repartitionByRange(
        num_blocks, *keys, *map(asc_nulls_last, order)
    )
    # Range boundaries are sampled, so materialize the blocks to keep them consistent across both reads.
    blocks_df = materialize(
        skewed_df.withColumns(
            {"_block": spark_partition_id(), "_borrowed": lit(False)}
        ),
        "blocks",
    )
    padded_df = blocks_df.unionByName(
        _get_lookback_rows(blocks_df, keys, order, max(form.windows))
    ).unionByName(unskewed_df)
    return (
        lagged_means(padded_df, [*keys, "_block"], order, form)
        .filter("NOT _borrowed")
        .drop("_block", "_borrowed")
    )


def _get_lookback_rows(
    blocks_df: DataFrame, keys: Sequence[str], order: Sequence[str], lookback: int
) -> DataFrame:
    """Return copies of the ``lookback`` rows that precede each block of a series, labelled with that block's ID.

    Only the last ``lookback`` rows of each block are candidates. Each is copied to the other blocks that hold the
    next ``lookback`` candidates, which also handles blocks with fewer than ``lookback`` rows.
    """
    tails_df = last_n_per_group(blocks_df, [*keys, "_block"], order, lookback).drop(
        "_age"
    )
    following_window = (
        Window.partitionBy(*keys)
        .orderBy(*map(asc_nulls_last, order))
        .rowsBetween(1, lookback)
    )
    target_blocks = array_remove(
        collect_set("_block").over(following_window), col("_block")
    )
    return (
        tails_df.withColumn("_borrowers", target_blocks)
        .withColumns({"_block": explode("_borrowers"), "_borrowed": lit(True)})
        .drop("_borrowers")
    )


def latest_rolling_means(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], form: RollingMeanSpec
) -> DataFrame:
    """Return each series' ``length``, ``last_<order column>`` and latest rolling means. Series may be of any length."""
    recent_df = last_n_per_group(rows, keys, order, max(form.windows))
    last_exprs = {f"last_{name}": f"min_by({name}, _age)" for name in order}
    mean_exprs = {
        name: f"avg({metric}) FILTER (WHERE _age <= {window})"
        for name, (metric, window) in form.means.items()
    }
    latest_df = recent_df.groupBy(*keys).agg(
        *to_aliased_columns(last_exprs | mean_exprs)
    )
    return (
        rows.groupBy(*keys)
        .agg(F.count("*").alias("length"))
        .join(latest_df, list(keys))
    )


def asof_join(
    rows: DataFrame, history_df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Add the value columns of the latest ``history_df`` row strictly before each row, or nulls if there is none.

    The lookup runs on distinct combinations of ``keys`` and ``order``, so any number of rows may share one.
    """
    join_keys = [*keys, *order]
    values = struct(*(name for name in history_df.columns if name not in join_keys))
    timeline_df = (
        rows.select(*join_keys)
        .unionByName(
            history_df.select(*join_keys, values.alias("_values")),
            allowMissingColumns=True,
        )
        .groupBy(*join_keys)
        .agg(first("_values", ignorenulls=True).alias("_values"))
    )
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    filled_df = timeline_df.withColumn(
        "_values", last("_values", ignorenulls=True).over(preceding_window)
    )
    return rows.join(filled_df.select(*join_keys, "_values.*"), join_keys, "left")
