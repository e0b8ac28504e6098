"""Exact order statistics that avoid sorting an entire group in a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, floor, lit, when


def top_n_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    limit: int,
    row_number_column: str,
) -> DataFrame:
    """Return the first ``limit`` rows of each group, numbered from 1 in ``row_number_column``.

    Spark also applies the limit before the shuffle, so each task emits at most ``limit`` rows per group.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn(row_number_column, row_number).filter(
        col(row_number_column) <= limit
    )


def weight_below(
    histogram_df: DataFrame,
    keys: Sequence[str],
    value_column: str,
    weight_column: str,
    band_width: float,
) -> DataFrame:
    """Add ``weight_below``, the group's cumulative weight at smaller values, and ``weight_total``, its total weight.

    ``histogram_df`` has one row per group and distinct non-null value. Values are binned into bands of
    ``band_width``. Running sums are computed within each band, so only the band totals go to a single task.
    """
    # A non-nullable band avoids a null filter on the join key, so both uses of ``histogram_df`` reuse their shuffles.
    banded_df = histogram_df.withColumn(
        "_band", coalesce(floor(col(value_column) / band_width), lit(0))
    )
    band_keys = [*keys, "_band"]
    group_window = Window.partitionBy(*keys)
    weight = col(weight_column)
    offsets_df = (
        banded_df.groupBy(*band_keys)
        .agg(F.sum(weight).alias(weight_column))
        .select(
            *band_keys,
            (F.sum(weight).over(group_window.orderBy("_band")) - weight).alias(
                "_offset"
            ),
            F.sum(weight).over(group_window).alias("weight_total"),
        )
    )
    within_band = (
        F.sum(weight).over(Window.partitionBy(*band_keys).orderBy(value_column))
        - weight
    )
    cumulative_df = banded_df.join(offsets_df, band_keys).withColumn(
        "weight_below", within_band + col("_offset")
    )
    return cumulative_df.drop("_band", "_offset")


def exact_medians(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str], band_width: float
) -> DataFrame:
    """Return each column's exact median per group as ``median_<column>``. Groups with only nulls are omitted.

    For an even count, the median is the mean of the two middle values.
    """
    counts_df = (
        df.unpivot(list(keys), list(columns), "measure", "value")
        .filter("value IS NOT NULL")
        .groupBy(*keys, "measure", "value")
        .count()
    )
    middle_values_df = weight_below(
        counts_df, [*keys, "measure"], "value", "count", band_width
    ).filter("weight_total BETWEEN 2 * weight_below AND 2 * (weight_below + count)")
    return middle_values_df.groupBy(*keys).agg(
        *(
            avg(when(col("measure") == name, col("value"))).alias(f"median_{name}")
            for name in columns
        )
    )


def with_tolerant_rank(
    df: DataFrame,
    keys: Sequence[str],
    value_column: str,
    rank_column: str,
    tolerance: float,
    band_width: float,
) -> DataFrame:
    """Add ``rank_column``: 1 plus the number of rows in the group that are lower by more than ``tolerance``.

    Each row contributes a weight of 1 at its value and a zero-weight marker at its value minus ``tolerance``. The
    cumulative weight below the marker is the number of rows ranked ahead of it. Null values get a null rank.
    """
    marked_df = df.withColumn("_level", col(value_column) - tolerance)
    histogram_df = (
        marked_df.filter(col(value_column).isNotNull())
        .selectExpr(*keys, f"stack(2, {value_column}, 1, _level, 0) AS (_level, _rows)")
        .groupBy(*keys, "_level")
        .agg(F.sum("_rows").alias("_rows"))
    )
    ranks_df = weight_below(histogram_df, keys, "_level", "_rows", band_width).select(
        *keys, "_level", (col("weight_below") + 1).cast("int").alias(rank_column)
    )
    return marked_df.join(ranks_df, [*keys, "_level"], "left").select(
        *df.columns, rank_column
    )
