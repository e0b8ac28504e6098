"""Per-season table metadata that is available without opening data files.

Every write to season partitions records their schema, so readers can skip the Parquet footers. A write can also observe
conditions on its rows, such as whether a column has any non-null value. Each entry stores the count and total size of
the files it describes. If the partition was modified externally, or a run stopped before recording its write, these no
longer match and the stale entry is ignored.
"""

from __future__ import annotations

import threading
from collections.abc import Callable, Mapping, Sequence
from dataclasses import asdict, dataclass, field
from functools import cached_property
from itertools import batched

from pyspark.sql import DataFrame, Observation

from formbook.operators.columns import to_aliased_columns
from formbook.sources.buckets import BucketSpec
from formbook.sources.versions import VersionStore

ConditionProvider = Callable[[DataFrame], Mapping[str, str]]
"""Takes the DataFrame being written and returns the SQL conditions to observe, keyed by name."""

_FLAGS_PER_WORD = 62
_MANIFEST_LOCK = threading.Lock()


@dataclass(frozen=True)
class SeasonMetadata:
    """A season's manifest entry. ``findings`` lists the conditions any row met, or is None if a write was unobserved."""

    files: int
    size: int
    columns: dict[str, str]
    findings: list[str] | None = None

    def extended_by(self, appended: SeasonMetadata) -> SeasonMetadata | None:
        """Return the merged metadata after an append, or None if the column types conflict."""
        if not are_schemas_compatible(self.columns, appended.columns):
            return None
        is_observed = self.findings is not None and appended.findings is not None
        findings = sorted({*self.findings, *appended.findings}) if is_observed else None
        return SeasonMetadata(
            appended.files, appended.size, self.columns | appended.columns, findings
        )


def are_schemas_compatible(left: Mapping[str, str], right: Mapping[str, str]) -> bool:
    """Return whether all columns present in both schemas have the same type."""
    return all(right.get(name, dtype) == dtype for name, dtype in left.items())


@dataclass(frozen=True)
class Manifest:
    """A table's per-season metadata and optional bucket spec."""

    seasons: dict[int, SeasonMetadata] = field(default_factory=dict)
    buckets: BucketSpec | None = None

    @classmethod
    def read(cls, version_store: VersionStore) -> Manifest:
        """Read the latest manifest, or return an empty one if none has been written."""
        if not (latest := version_store.current()):
            return cls()
        seasons = {
            int(season): SeasonMetadata(**entry)
            for season, entry in latest.facts["seasons"].items()
        }
        return cls(
            seasons, latest.facts["buckets"] and BucketSpec(**latest.facts["buckets"])
        )

    @classmethod
    def update(
        cls, version_store: VersionStore, update_fn: Callable[[Manifest], Manifest]
    ) -> None:
        """Publish an updated manifest. A lock serializes updates from threads writing different seasons of a table."""
        with _MANIFEST_LOCK:
            version_store.publish(lambda _: asdict(update_fn(cls.read(version_store))))


class ConditionObserver:
    """Observes which conditions are met by any row of each season, during a single action on ``rows``.

    Conditions are packed into a few code-generated bitmask columns because Spark interprets observed aggregates.
    """

    def __init__(
        self, rows: DataFrame, conditions: Mapping[str, str], seasons: Sequence[int]
    ) -> None:
        self._words = {
            f"_watched_{index}": names
            for index, names in enumerate(batched(conditions, _FLAGS_PER_WORD))
        }
        self._observation = Observation()
        mask_exprs = (
            " | ".join(
                f"if({conditions[name]}, {1 << bit}L, 0L)"
                for bit, name in enumerate(names)
            )
            + f" AS {mask_col}"
            for mask_col, names in self._words.items()
        )
        agg_exprs = {
            f"{mask_col}_{season}": f"bit_or(if(season = {season}, {mask_col}, 0L))"
            for mask_col in self._words
            for season in seasons
        }
        self.rows = (
            rows.selectExpr("*", *mask_exprs)
            .observe(self._observation, *to_aliased_columns(agg_exprs))
            .drop(*self._words)
        )

    @cached_property
    def _flags(self) -> dict[str, int]:
        return self._observation.get

    def findings(self, season: int) -> list[str]:
        """Return the names of the conditions met in the season. An action must have processed at least one row first."""
        bits = (
            (mask_col, bit, name)
            for mask_col, names in self._words.items()
            for bit, name in enumerate(names)
        )
        return sorted(
            name
            for mask_col, bit, name in bits
            if self._flags[f"{mask_col}_{season}"] >> bit & 1
        )
