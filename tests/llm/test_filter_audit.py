"""Test the filter audit against a brute-force reference that applies every filter order to every document."""

import math
import random
from itertools import permutations

import pyarrow as pa
import pytest
from pyspark.sql.functions import col, when

from formbook.llm.filter_audit import audit_filters, count_subset_paths
from formbook.llm.queries import filter_interactions
from formbook.llm.queries_sql import FILTER_INTERACTIONS
from formbook.llm.text_filters import audit_text_filters
from tests.helpers import assert_same_rows
from tests.llm.helpers import (
    run_corpus_sql,
    documents,
    capture_physical_plan,
    random_text,
)


def reference_audit_steps(rows, names):
    """Compute the expected audit steps from rows of (part, failed filter names, whether the row is marked)."""
    steps = {}
    for part in {row[0] for row in rows}:
        part_rows = [
            (set(failed), marked)
            for row_part, failed, marked in rows
            if row_part == part
        ]
        for order in permutations(names):
            remaining = part_rows
            for step, name in enumerate(order, 1):
                removed = [marked for failed, marked in remaining if name in failed]
                remaining = [row for row in remaining if name not in row[0]]
                failing = [failed for failed, _ in part_rows if name in failed]
                counts = (
                    len(remaining),
                    len(removed),
                    len(failing) - len(removed),
                    failing.count({name}),
                    sum(removed),
                )
                steps[part, "".join(order), step] = counts
    shapley = {(part, name): 0 for part, _, _ in steps for name in names}
    for (part, order, step), counts in steps.items():
        shapley[part, order[step - 1]] += counts[1]
    return {
        (part, order, step, *counts, shapley[part, order[step - 1]])
        for (part, order, step), counts in steps.items()
    }


def run_audit(spark, rows, names):
    df = spark.createDataFrame(
        pa.table(list(zip(*rows)), ["n", "failed", "kept"])
    ).repartition(3)
    failure_conditions = {
        name: when(col("failed").contains(name), True) for name in names
    }
    return audit_filters(df, failure_conditions, col("n"), {"marked": col("kept")})


def random_rows(names, num_rows=300):
    rng = random.Random(1)
    patterns = (
        "".join(name for name in names if rng.random() < 0.3) for _ in range(num_rows)
    )
    return [
        ("clean", "", True),
        *(
            (rng.choice(["a", "b", None]), failed, rng.random() < 0.5)
            for failed in patterns
        ),
    ]


def make_labels_df(spark, *rows):
    return spark.createDataFrame(list(rows), "doc_id long, quality int, toxic int")


def test_subset_path_counts_are_factorials():
    paths_to, paths_from = count_subset_paths(6)
    assert (
        paths_to
        == [math.factorial(subset.bit_count()) for subset in range(64)]
        == paths_from[::-1]
    )


@pytest.mark.parametrize("names", ["p", "pqrs"])
def test_steps_match_reference_for_all_filter_orders(spark, names):
    rows = random_rows(names)
    steps = run_audit(spark, rows, names).steps().collect()
    assert len(steps) == 4 * len(names) * math.factorial(len(names))
    assert set(map(tuple, steps)) == reference_audit_steps(rows, names)


def test_shapley_values_sum_to_total_removals_with_too_many_orders_to_enumerate(spark):
    rows = random_rows("pqrstuvw")
    audit = run_audit(spark, rows, "pqrstuvw")
    shares = audit.shares().where("part = 'a'").toPandas()
    assert shares.shapley_value.sum() == pytest.approx(
        sum(part == "a" and failed != "" for part, failed, _ in rows)
    )
    assert shares.shapley_value.between(shares.unique_fails, shares.fails).all()
    with pytest.raises(ValueError, match="too many"):
        audit.steps()


def test_query_matches_sql_without_python_udfs_or_cross_joins(
    spark, medium_dir, capsys
):
    steps_df = filter_interactions(spark, medium_dir)
    assert not any(
        node in capture_physical_plan(steps_df, capsys)
        for node in ("Python", "InArrow", "Cartesian", "NestedLoop")
    )
    assert_same_rows(steps_df, run_corpus_sql(FILTER_INTERACTIONS, medium_dir))


def test_filter_thresholds_and_edge_cases(spark):
    def make_text(num_distinct, num_words, prefix="w"):
        return "\x0b".join(f"{prefix}{i % num_distinct:03}" for i in range(num_words))

    cases = [
        (0, make_text(50, 50), ""),
        (1, make_text(49, 49), "A"),
        (2, make_text(65, 100), ""),
        (3, make_text(64, 100), "B"),
        (4, "Z" + "😀" * 19, "A"),
        (5, "Z" + "É" * 18, "AC"),
        (6, f"{make_text(50, 50)}|", "D"),
        (7, make_text(50, 50), "E"),
        (8, "", "A"),
        (9, None, "AE"),
        (None, make_text(50, 50), ""),
        (10, random_text(200_000, 1, "abcdefghijklmnopqrstuvwxyzäöü"), ""),
        (11, make_text(60, 60, "x"), ""),
        (11, make_text(60, 60, "x"), ""),
        (12, " ".join(make_text(60, 60).split("\x0b")), "A"),
    ]
    ids, texts, expected = zip(*cases)
    sources = [None, *map(str, range(1, len(cases)))]
    docs_df = documents(
        spark, texts, ids, source=sources, digest=sources, A=sources, toxic=sources
    ).repartition(3)
    labels_df = make_labels_df(
        spark, (1, 1, None), (1, 0, 0), (3, None, 1), (None, 1, 1), (99, 1, 1)
    )
    first_steps = (
        audit_text_filters(docs_df, labels_df)
        .edges.where("earlier = 0")
        .orderBy("filter")
        .collect()
    )
    failed = [
        "".join(
            row.filter
            for row in first_steps
            if row.part == (source or "") and row.removed
        )
        for source in sources
    ]
    assert failed == list(expected)
    lost_counts = {
        (row.part, row.good_lost, row.toxic_lost)
        for row in first_steps
        if row.good_lost + row.toxic_lost
    }
    assert lost_counts == {("1", 1, 0), ("3", 0, 1)}


def test_empty_input_returns_no_steps(spark):
    assert (
        audit_text_filters(documents(spark, [], source=[]), make_labels_df(spark))
        .steps()
        .collect()
        == []
    )
