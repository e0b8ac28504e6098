"""Distributed solver for large sparse linear systems, built on joins and aggregations."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from formbook.operators.columns import with_sql_columns
from formbook.sources.scratch import checkpoint

_STATE = ("diagonal", "solution", "residual", "direction", "response")


def solve(
    equations_df: DataFrame,
    off_diagonal_df: DataFrame,
    key: Sequence[str],
    max_residual: float,
    max_iterations: int = 500,
) -> DataFrame:
    """Solve a symmetric positive definite system and return ``key`` and ``solution`` for every unknown.

    ``equations_df`` has one row per unknown, with its ``diagonal`` coefficient and right-hand side ``constant``.
    ``off_diagonal_df`` has the remaining matrix entries: ``weight`` is the coefficient of the unknown
    ``other_<key>`` in the equation for ``key``. On convergence, no absolute residual exceeds ``max_residual``.

    Uses the conjugate gradient method with a Jacobi (diagonal) preconditioner, in the Chronopoulos and Gear
    (1989) formulation, so each iteration needs one join, one aggregation by key and three scalar reductions.
    """
    off_diagonal_df = checkpoint(off_diagonal_df)
    state_df = equations_df.selectExpr(
        *key,
        "double(diagonal)",
        "0D AS solution",
        "double(constant) AS residual",
        "0D AS direction",
        "0D AS response",
    )
    prev_gamma, prev_step = math.inf, 1.0
    for _ in range(max_iterations):
        state_df = checkpoint(
            _with_matrix_vector_product(state_df, off_diagonal_df, key)
        )
        residual_norm, gamma, delta = state_df.selectExpr(
            "max(abs(residual))",
            "sum(residual * residual / diagonal)",
            "sum(product * residual / diagonal)",
        ).first()
        if residual_norm is None or residual_norm <= max_residual:
            return state_df.select(*key, "solution")
        if not math.isfinite(gamma):
            raise ArithmeticError("the equations are not all finite")
        beta = gamma / prev_gamma
        step = gamma / (delta - beta * gamma / prev_step)
        state_df = _conjugate_gradient_step(state_df, beta, step)
        prev_gamma, prev_step = gamma, step
    raise ArithmeticError(
        f"no solution within {max_residual} after {max_iterations} iterations"
    )


def _with_matrix_vector_product(
    state_df: DataFrame, off_diagonal_df: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Add ``product``: the system matrix times the preconditioned residual, ``residual / diagonal``."""
    scaled_df = state_df.selectExpr(
        *(f"{name} AS other_{name}" for name in key), "residual / diagonal AS scaled"
    )
    # Force a sort-merge join: both sides grow with the system, and a broadcast would hit the driver every iteration.
    joined_df = off_diagonal_df.join(
        scaled_df.hint("merge"), [f"other_{name}" for name in key]
    )
    products_df = joined_df.selectExpr(*key, "weight * scaled AS product")
    terms_df = state_df.selectExpr(*key, *_STATE, "residual AS product").unionByName(
        products_df, allowMissingColumns=True
    )
    return terms_df.groupBy(*key).agg(
        *(expr(f"sum({name}) AS {name}") for name in (*_STATE, "product"))
    )


def _conjugate_gradient_step(
    state_df: DataFrame, beta: float, step: float
) -> DataFrame:
    """Update the search direction and ``response`` (the matrix times the direction), then the solution and residual."""
    updated_df = with_sql_columns(
        state_df,
        {
            "direction": f"residual / diagonal + {beta!r}D * direction",
            "response": f"product + {beta!r}D * response",
        },
    )
    return with_sql_columns(
        updated_df,
        {
            "solution": f"solution + {step!r}D * direction",
            "residual": f"residual - {step!r}D * response",
        },
    )
