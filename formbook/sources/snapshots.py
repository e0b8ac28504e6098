"""Resolve the files that make up a table version.

A full write stores the whole version in its own directory. An incremental write stores only the changed seasons, and
its metadata references the earlier directories that hold the rest. Data files are immutable, so versions share them at
no cost and readers get snapshot isolation.
"""

from __future__ import annotations

from collections import defaultdict
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from formbook.operators.merge import union_by_name
from formbook.sources.versions import VersionStore

SEASON = "season"


@dataclass(frozen=True)
class Snapshot:
    """A table version with its own directory, ``folder``, under ``root``.

    ``homes`` maps each non-empty season to its version directory. Names are never reused, so they identify the content.
    ``origins`` records the inputs each season was computed from, if the writer provided them.
    """

    root: str
    folder: str
    schema: StructType
    homes: dict[int, str]
    origins: dict[int, str]

    @classmethod
    def of(
        cls, version_store: VersionStore, version_number: int | None = None
    ) -> Snapshot:
        """Load the snapshot of the given version, defaulting to the current one."""
        version = version_store.get(version_number)
        shared_dirs, origins = (
            version.facts.get(key, {}) for key in ("shared", "origins")
        )
        return cls(
            version_store.root,
            version.folder,
            StructType.fromJson(version.facts["schema"]),
            homes={
                season: shared_dirs.get(str(season), version.folder)
                for season in version.facts["seasons"]
            },
            origins={int(season): origin for season, origin in origins.items()},
        )

    @property
    def folders(self) -> set[str]:
        """The version directories needed to read this snapshot."""
        return {self.folder, *self.homes.values()}

    def paths(self) -> list[str]:
        """Return the version's own directory if it holds all rows, otherwise the path of each season partition."""
        if self.folders == {self.folder}:
            return [f"{self.root}/{self.folder}"]
        return [
            f"{self.root}/{version_dir}/{SEASON}={season}"
            for season, version_dir in sorted(self.homes.items())
        ]

    def read(self, spark: SparkSession, schema: StructType | None = None) -> DataFrame:
        """Read the snapshot with one scan per version directory: at most one per season, however long the history."""
        schema = schema or self.schema
        if self.folders == {self.folder}:
            return spark.read.schema(schema).parquet(*self.paths())
        paths_by_base = defaultdict(list)
        for path in self.paths():
            paths_by_base[path.rpartition("/")[0]].append(path)
        return union_by_name(
            spark.read.schema(schema).option("basePath", base_path).parquet(*paths)
            for base_path, paths in paths_by_base.items()
        )
