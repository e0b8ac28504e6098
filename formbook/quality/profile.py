"""Per-season column profiling for play-by-play data."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, expr, get, lit, rint, transform

from formbook.features.cleaning import get_string_typed_numeric_columns
from formbook.functions.numbers import parse_number
from formbook.operators.columns import to_aliased_columns, quoted
from formbook.operators.dealing import repartition_and_deduplicate
from formbook.sources.schemas import NUMERIC_TYPES, PLAYS


def profile_play_columns(raw_plays: DataFrame) -> DataFrame:
    """Count non-null and unparsable values per season and column, and flag whether all numbers are integers.

    Values are reduced to boolean flags before deduplication to avoid shuffling their text. Plays with
    identical flags are then aggregated, so only the distinct flag patterns are exploded by column.
    """
    dtypes = {name: dtype for name, dtype in raw_plays.dtypes if name != "season"}
    numeric_columns = [name for name, dtype in dtypes.items() if dtype in NUMERIC_TYPES]
    numeric_string_columns = get_string_typed_numeric_columns(raw_plays)
    column_names = list(
        dict.fromkeys([*numeric_columns, *numeric_string_columns, *dtypes])
    )
    numeric_values = array(
        *map(quoted, numeric_columns),
        *(parse_number(col(name)) for name in numeric_string_columns),
    )
    flags = raw_plays.select(
        "season",
        *PLAYS.key,
        expr(
            f"array({', '.join(f'{quoted(name)} IS NOT NULL' for name in column_names)}) AS has_value"
        ),
        transform(numeric_values, lambda value: value == rint(value)).alias("is_whole"),
    )
    pattern_counts = (
        repartition_and_deduplicate(flags, "game_id")
        .groupBy("season", "has_value", "is_whole")
        .count()
    )
    is_numeric = f"position < {len(numeric_columns) + len(numeric_string_columns)}"
    aggregations = {
        "plays": "sum(count)",
        "filled": "sum(if(cell.has_value, count, 0))",
        "unparsable": f"sum(if({is_numeric} AND cell.has_value AND cell.is_whole IS NULL, count, 0))",
        "all_whole": f"every(cell.is_whole IS NOT FALSE) FILTER (WHERE {is_numeric})",
    }
    return (
        pattern_counts.selectExpr(
            "season",
            "count",
            "posexplode(arrays_zip(has_value, is_whole)) AS (position, cell)",
        )
        .groupBy("season", get(lit(column_names), "position").alias("column_name"))
        .agg(*to_aliased_columns(aggregations))
        .selectExpr(
            "season",
            "column_name",
            "plays",
            "filled",
            "sum(filled) OVER (PARTITION BY column_name) = 0 AS empty_everywhere",
            "unparsable",
            "all_whole",
        )
    )
