"""Helpers for working with optional and required columns.

Wide projections are passed to Spark as SQL strings, which takes a single JVM call instead of
several per column.
"""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr


class MissingColumnsError(ValueError):
    """Raised when an input is missing required columns."""


def quoted(name: str) -> str:
    """Quote a column name as an SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def existing_columns(df: DataFrame, names: Iterable[str]) -> list[str]:
    """Return the ``names`` that exist in ``df``, deduplicated and in the given order."""
    columns = set(df.columns)
    return [name for name in dict.fromkeys(names) if name in columns]


def has_columns(df: DataFrame, names: Iterable[str]) -> bool:
    """Return whether ``df`` contains all of ``names``."""
    return set(names) <= set(df.columns)


def require_columns(df: DataFrame, names: Iterable[str], description: str) -> None:
    """Raise ``MissingColumnsError`` if ``df`` lacks any of ``names``. ``description`` names the input in the message."""
    missing = sorted(set(names) - set(df.columns))
    if missing:
        raise MissingColumnsError(
            f"{description} lacks required columns: {', '.join(missing)}"
        )


def filter_not_null(df: DataFrame, names: Iterable[str]) -> DataFrame:
    """Keep rows where all of ``names`` are non-null. Unlike ``dropna``, this is pushed down to the Parquet scan."""
    return df.filter(" AND ".join(f"{quoted(name)} IS NOT NULL" for name in names))


def to_aliased_columns(expressions: Mapping[str, str]) -> list[Column]:
    """Convert a mapping of names to SQL expressions into aliased columns."""
    return [expr(f"{sql} AS {quoted(name)}") for name, sql in expressions.items()]


def row_hash_sql(names: Iterable[str]) -> str:
    """Build SQL for a 64-bit hash of the given columns. ``xxhash64`` skips nulls, so null flags are hashed too."""
    return f"xxhash64({', '.join(f'{name}, {name} IS NULL' for name in map(quoted, names))})"


def select_by_name(df: DataFrame, names: Iterable[str]) -> DataFrame:
    """Select columns by their literal names."""
    return df.selectExpr(*map(quoted, names))


def with_sql_columns(df: DataFrame, expressions: Mapping[str, str]) -> DataFrame:
    """Add or replace columns like ``withColumns``, with each column defined by an SQL expression."""
    aliased_exprs = {
        name: f"{sql} AS {quoted(name)}" for name, sql in expressions.items()
    }
    if not existing_columns(df, aliased_exprs):
        return df.selectExpr("*", *aliased_exprs.values()) if aliased_exprs else df
    return df.selectExpr(
        *({name: quoted(name) for name in df.columns} | aliased_exprs).values()
    )


def ensure_columns(
    df: DataFrame, schema: Mapping[str, str], default: str = "NULL"
) -> DataFrame:
    """Add any columns in ``schema`` that are missing from ``df``, filled with the constant ``default``."""
    missing_exprs = {
        name: f"CAST({default} AS {schema[name]})"
        for name in schema
        if name not in df.columns
    }
    return with_sql_columns(df, missing_exprs)


def select_typed(df: DataFrame, schema: Mapping[str, str]) -> DataFrame:
    """Select exactly the columns in ``schema``, in order and cast to their types. Missing columns are null."""
    casts = (
        f"CAST({quoted(name)} AS {dtype}) AS {quoted(name)}"
        for name, dtype in schema.items()
    )
    return ensure_columns(df, schema).selectExpr(*casts)


def fill_nulls_with_zero(df: DataFrame, names: Iterable[str]) -> DataFrame:
    """Replace nulls with 0 in the given columns, skipping any that don't exist."""
    return with_sql_columns(
        df,
        {name: f"coalesce({quoted(name)}, 0)" for name in existing_columns(df, names)},
    )
