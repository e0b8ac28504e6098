"""Filter interaction audit: removal counts for each step of every filter ordering, and each filter's Shapley value.

An ordering of n filters is a path through their subset lattice, from the empty set to the full set. The rows removed at
a step depend only on its edge: the set of filters already applied and the current filter. Documents are therefore
aggregated once, by the set of filters they fail, and every edge's metrics are sums over these at most 2^n counts.
Counting the paths to and from each subset gives the number of orderings that use an edge, which is its Shapley weight.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from itertools import permutations

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_if,
    explode,
    expr,
    lit,
    posexplode,
    sequence,
    when,
)

MAX_FILTERS = 10
"""Maximum number of filters per audit. At this limit the subset lattice has 5,120 edges."""

MAX_LISTED_FILTERS = 7
"""Maximum number of filters whose orderings can be enumerated. Caps the broadcast steps table at 35,280 rows."""

_STEP_SCHEMA = "filter_order string, step int, earlier int, filter string"


def count_subset_paths(num_filters: int) -> tuple[list[int], list[int]]:
    """Count the paths from the empty set to each subset, and from each subset to the full set, indexed by bitmask."""
    subsets = range(1 << num_filters)
    bits = [1 << i for i in range(num_filters)]
    paths_to = [1] * len(subsets)
    paths_from = [1] * len(subsets)
    for subset in subsets[1:]:
        paths_to[subset] = sum(paths_to[subset ^ bit] for bit in bits if subset & bit)
    for subset in reversed(subsets[:-1]):
        paths_from[subset] = sum(
            paths_from[subset | bit] for bit in bits if not subset & bit
        )
    return paths_to, paths_from


@dataclass(frozen=True)
class FilterAudit:
    """The result of ``audit_filters``.

    ``edges`` has one row per ``part``, set of ``earlier`` filters (a bitmask over ``names``) and next ``filter``. Its
    counts are ``kept`` (rows left after the step), ``removed`` (rows the step drops), ``redundant`` (rows that fail the
    filter but were already dropped), ``unique_fails`` (rows that fail only this filter), any extra counts over the
    removed rows, and ``shapley`` (the filter's removals summed over all orderings). ``orders`` is the number of
    orderings that use the edge.
    """

    edges: DataFrame
    names: tuple[str, ...]

    def steps(self, separator: str = "") -> DataFrame:
        """Return the counts per ``part``, ``filter_order`` (names joined by ``separator``) and one-based ``step``."""
        if len(self.names) > MAX_LISTED_FILTERS:
            raise ValueError(
                f"the orders of more than {MAX_LISTED_FILTERS} filters are too many to list"
            )
        bits = {name: 1 << i for i, name in enumerate(self.names)}
        step_rows = [
            (
                separator.join(order),
                step + 1,
                sum(bits[earlier] for earlier in order[:step]),
                name,
            )
            for order in permutations(self.names)
            for step, name in enumerate(order)
        ]
        steps_table = pa.table(
            list(zip(*step_rows)), ["filter_order", "step", "earlier", "filter"]
        )
        steps_df = broadcast(
            self.edges.sparkSession.createDataFrame(steps_table, _STEP_SCHEMA)
        )
        count_cols = [
            name
            for name in self.edges.columns
            if name not in ("part", "earlier", "filter", "orders")
        ]
        return self.edges.join(steps_df, ["earlier", "filter"]).select(
            "part", "filter_order", "step", *count_cols
        )

    def shares(self) -> DataFrame:
        """Return total ``fails``, ``unique_fails`` and ``shapley_value`` per ``part`` and ``filter``.

        Each Shapley value lies between the other two counts. Within a part, the values sum to the number of documents
        removed by all filters combined.
        """
        return self.edges.groupBy("part", "filter").agg(
            F.max("removed").alias("fails"),
            F.max("unique_fails").alias("unique_fails"),
            (F.max("shapley") / F.sum("orders")).alias("shapley_value"),
        )


def audit_filters(
    df: DataFrame,
    fail_conditions: Mapping[str, Column],
    group_key: Column,
    extra_counts: Mapping[str, Column] | None = None,
) -> FilterAudit:
    """Audit filters per ``group_key``. ``fail_conditions`` maps each filter's name to the condition that fails a row.

    Each entry in ``extra_counts`` adds a named count of the removed rows that meet its condition. Null conditions are
    treated as false. The group key is returned as ``part``; null keys form their own group, and every group has all
    edges, including those with zero counts. Duplicate rows are counted each time, other columns are ignored, and empty
    input yields no edges. Each task shuffles at most 2^n counts per group.
    """
    names, extra_counts = tuple(fail_conditions), extra_counts or {}
    if not 1 <= len(names) <= MAX_FILTERS:
        raise ValueError(f"an audit takes 1 to {MAX_FILTERS} filters, not {len(names)}")
    fail_mask = sum(
        when(fails, 1 << i).otherwise(0)
        for i, fails in enumerate(fail_conditions.values())
    )
    extra_aggs = (
        count_if(condition).alias(f"tally_{i}")
        for i, condition in enumerate(extra_counts.values())
    )
    mask_counts = df.groupBy(group_key.alias("part"), fail_mask.alias("failed")).agg(
        count("*").alias("n"), *extra_aggs
    )

    failed = col("failed")
    earlier = col("earlier")
    bit = expr("shiftleft(1, place)")
    by_subset = mask_counts.withColumn(
        "earlier", explode(sequence(lit(0), lit((1 << len(names)) - 1)))
    )
    by_edge = by_subset.select(
        "*", posexplode(lit(list(names))).alias("place", "filter")
    )
    passes_earlier = failed.bitwiseAND(earlier) == 0
    fails = failed.bitwiseAND(bit) != 0

    def sum_if(name: str, condition: Column, count_col: str = "n") -> Column:
        return F.sum(when(condition, col(count_col)).otherwise(0)).alias(name)

    paths_to, paths_from = (
        lit(counts).cast("array<long>") for counts in count_subset_paths(len(names))
    )
    num_orderings = paths_to[earlier] * paths_from[earlier.bitwiseOR(bit)]
    edges = (
        by_edge.filter(earlier.bitwiseAND(bit) == 0)
        .groupBy("part", "earlier", "filter", num_orderings.alias("orders"))
        .agg(
            sum_if("kept", passes_earlier & ~fails),
            sum_if("removed", passes_earlier & fails),
            sum_if("redundant", ~passes_earlier & fails),
            sum_if("unique_fails", failed == bit),
            *(
                sum_if(name, passes_earlier & fails, f"tally_{i}")
                for i, name in enumerate(extra_counts)
            ),
        )
    )
    shapley = F.sum(col("orders") * col("removed")).over(
        Window.partitionBy("part", "filter")
    )
    return FilterAudit(edges.withColumn("shapley", shapley), names)
