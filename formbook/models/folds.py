"""Walk-forward validation: each fold is tested on one period and trained on all earlier periods."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from formbook.features.matrix import GAME_KEY, LABELS, FeatureMatrix
from formbook.operators.columns import to_aliased_columns, with_sql_columns
from formbook.settings import LAST_REGULAR_WEEK, TEST_SEASONS

# Encode each period as a single integer that sorts chronologically.
_PERIOD_EXPRESSIONS = {
    "season": "bigint(season)",
    "week": "shiftleft(bigint(season), 32) + week",
}


@dataclass(frozen=True)
class WalkForward:
    """Walk-forward settings: which games to test on, and whether to retrain every season or every week."""

    test_seasons: Sequence[int] = TEST_SEASONS
    last_week: int = LAST_REGULAR_WEEK
    step: Literal["season", "week"] = "season"

    def __post_init__(self) -> None:
        if self.step not in _PERIOD_EXPRESSIONS or not self.test_seasons:
            raise ValueError(
                f"a walk needs a test season and a step of {' or '.join(_PERIOD_EXPRESSIONS)}"
            )

    def mark(self, games_df: DataFrame) -> DataFrame:
        """Add the ``period`` and ``is_tested`` columns to each game."""
        test_predicate = f"season IN ({', '.join(map(str, self.test_seasons))}) AND week <= {self.last_week}"
        return with_sql_columns(
            games_df,
            {"period": _PERIOD_EXPRESSIONS[self.step], "is_tested": test_predicate},
        )


@dataclass(frozen=True)
class ClassCounts:
    """The number of positive and negative examples in a training set."""

    positives: int
    negatives: int

    @property
    def rows(self) -> int:
        """The size of the training set."""
        return self.positives + self.negatives

    @property
    def has_both(self) -> bool:
        """Whether both classes are present."""
        return self.positives > 0 and self.negatives > 0

    @property
    def positive_weight(self) -> float:
        """The positive class weight that balances the two classes, or 1 if either class is missing."""
        return self.negatives / self.positives if self.has_both else 1.0

    @property
    def balanced_weights(self) -> tuple[float, float]:
        """The (negative, positive) sample weights that give each class half of the total weight."""
        if not self.has_both:
            return 1.0, 1.0
        return self.rows / (2 * self.negatives), self.rows / (2 * self.positives)


@dataclass(frozen=True)
class Fold:
    """A train/test split for ``target`` that trains on all periods before ``period``, which falls in ``season``."""

    target: str
    period: int
    season: int
    classes: ClassCounts

    def training(self, examples_df: DataFrame) -> DataFrame:
        """Return the fold's training examples. The season predicate enables partition pruning of later seasons."""
        return examples_df.filter(
            f"target = '{self.target}' AND season <= {self.season} AND period < {self.period}"
        )

    def test(self, examples_df: DataFrame) -> DataFrame:
        """Return the fold's test examples."""
        fold_predicate = f"target = '{self.target}' AND season = {self.season} AND period = {self.period}"
        return examples_df.filter(f"{fold_predicate} AND is_tested")


def count_classes(examples_df: DataFrame) -> ClassCounts:
    """Count the positive and negative labels in a training set."""
    return ClassCounts(
        *examples_df.selectExpr("count_if(label = 1)", "count_if(label = 0)").first()
    )


def build_labelled_examples(
    matrix: FeatureMatrix, targets: Sequence[str] = tuple(LABELS)
) -> DataFrame:
    """Return one row per game and target with a non-null ``label``. Infinite features count as missing and become 0."""
    stack_args = ", ".join(f"'{target}', {label}" for target, label in LABELS.items())
    stack_expr = f"stack({len(LABELS)}, {stack_args}) AS (target, label)"
    stacked_df = matrix.finite().rows.selectExpr(*GAME_KEY, "features", stack_expr)
    return stacked_df.filter(
        col("target").isin(list(targets)) & col("label").isNotNull()
    )


def summarize_folds(examples_df: DataFrame) -> DataFrame:
    """Return the row counts and class balance of every fold with non-empty training and test sets.

    ``examples_df`` has one row per game and target, with ``label`` and the columns added by ``WalkForward.mark``.
    """
    count_exprs = {
        "positives": "count_if(label = 1)",
        "negatives": "count_if(label = 0)",
        "test_rows": "count_if(label IS NOT NULL AND is_tested)",
    }
    train_window = "PARTITION BY target ORDER BY period ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    return (
        examples_df.groupBy("target", "period", "season")
        .agg(*to_aliased_columns(count_exprs))
        .selectExpr(
            "*",
            *(
                f"sum({name}) OVER ({train_window}) AS train_{name}"
                for name in ("positives", "negatives")
            ),
        )
        .selectExpr(
            "target",
            "period",
            "season AS test_season",
            "train_positives + train_negatives AS train_rows",
            "train_positives",
            "train_negatives",
            "test_rows",
            "coalesce(try_divide(train_negatives, train_positives), 1) AS positive_weight",
        )
        .filter("train_rows > 0 AND test_rows > 0")
    )


def list_folds(examples_df: DataFrame) -> list[Fold]:
    """Collect the folds from ``summarize_folds``, sorted by target and period (at most one per target and test week)."""
    rows = (
        summarize_folds(examples_df)
        .select("target", "period", "test_season", "train_positives", "train_negatives")
        .collect()
    )
    return [
        Fold(target, period, season, ClassCounts(*counts))
        for target, period, season, *counts in sorted(rows)
    ]
