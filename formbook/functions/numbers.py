"""Numeric column functions: strict parsing, safe division and weighted sums."""

from collections.abc import Iterable
from functools import reduce
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, try_divide, when

DECIMAL_NUMBER_PATTERN = r"\A *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)? *\z"


def finite(value: Column) -> Column:
    """Return ``value``, or null if it is infinite or NaN."""
    return when(F.abs(value) < float("inf"), value)


def parse_number(text: Column) -> Column:
    """Parse ``text`` as a finite decimal number, returning null if it is invalid.

    A plain cast is too lenient: it also accepts ``NaN``, ``Infinity`` and ``1d``.
    """
    return when(text.rlike(DECIMAL_NUMBER_PATTERN), finite(text.try_cast("double")))


def safe_divide(
    numerator: Column | str, denominator: Column | str, default: float = 0.0
) -> Column:
    """Return the quotient, or ``default`` if the denominator is zero or either operand is null."""
    return coalesce(try_divide(numerator, denominator), lit(default))


def weighted_sum(columns: Iterable[str], weights: Iterable[Column | float]) -> Column:
    """Return the weighted sum of the columns, added left to right, or null if any input is null."""
    return reduce(
        add, (col(name) * weight for name, weight in zip(columns, weights, strict=True))
    )
