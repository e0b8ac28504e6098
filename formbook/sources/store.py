"""Read and write a directory of Parquet tables, most of which are partitioned by season."""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager, nullcontext
from dataclasses import replace
from secrets import randbelow

import pyarrow as pa
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import asc_nulls_last
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from formbook.operators.columns import select_by_name
from formbook.operators.merge import union_by_name
from formbook.session import shuffle_cleanup, holding, run_in_parallel
from formbook.sources.buckets import BucketSpec
from formbook.sources.files import HadoopDirectory
from formbook.sources.manifest import (
    Manifest,
    SeasonMetadata,
    ConditionProvider,
    ConditionObserver,
    are_schemas_compatible,
)
from formbook.sources.schemas import Table, to_ddl
from formbook.sources.scratch import new_scratch_path
from formbook.sources.snapshots import SEASON, Snapshot
from formbook.sources.versions import VersionStore

log = logging.getLogger(__name__)

Audit = Callable[[DataFrame], None]

OPEN_FILES_PER_TASK = 100
"""Maximum number of concurrent output file writers per task before Spark falls back to a sort-based write."""


def filter_partitions(
    rows: DataFrame, values: Iterable[int], column: str = SEASON
) -> DataFrame:
    """Filter to the given partition values. On a partitioned table, all other partitions are pruned."""
    in_list = ", ".join(str(value) for value in values)
    return rows.where(f"{column} IN ({in_list})" if in_list else "false")


def get_partition_values(rows: DataFrame, column: str = SEASON) -> list[int]:
    """Return the sorted distinct partition values in ``rows``, raising an error if any is null."""
    values = [value for (value,) in rows.select(column).distinct().collect()]
    if None in values:
        raise ValueError(f"some rows have no {column}")
    return sorted(values)


def create_empty_df(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create an empty DataFrame that the optimizer recognizes as an empty relation."""
    return spark.createDataFrame([], schema).limit(0)


def create_local_df(
    spark: SparkSession, rows: Sequence[tuple], schema: str
) -> DataFrame:
    """Create a small DataFrame from driver-side rows, using Arrow so Spark can read it without Python workers."""
    spark_schema = StructType.fromDDL(schema)
    records = pa.array(rows, pa.struct(to_arrow_schema(spark_schema)))
    return (
        spark.createDataFrame(pa.Table.from_struct_array(records), spark_schema)
        if rows
        else create_empty_df(spark, spark_schema)
    )


class Store:
    """Manage the Parquet tables under one root directory.

    Input and append tables are stored as the file or directory ``<root>/<name>.parquet``. Tables that are overwritten
    in full are versioned under ``<root>/<name>.versions``, and reads resolve to the current version.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.folder = HadoopDirectory(spark, root)
        self._versions: dict[str, VersionStore] = {}

    @classmethod
    def scratch(cls, spark: SparkSession, label: str) -> Store:
        """Create an empty store in the shared scratch directory."""
        return cls(spark, new_scratch_path(spark, label))

    def workspace(self) -> Store:
        """Return the store where jobs checkpoint model-fitting iterations so they can resume after an interruption."""
        return Store(self.spark, f"{self.root}/_rounds")

    @property
    def root(self) -> str:
        """The root directory of the store."""
        return self.folder.root

    def _versions_at(self, relative_path: str) -> VersionStore:
        if relative_path not in self._versions:
            self._versions[relative_path] = VersionStore(
                self.spark, f"{self.root}/{relative_path}"
            )
        return self._versions[relative_path]

    def versions(self, name: str) -> VersionStore:
        """Return the store of table versions that ``overwrite`` publishes to."""
        return self._versions_at(f"{name}.versions")

    def _place(self, name: str) -> str:
        current = self.versions(name).current()
        return f"{name}.versions/{current.folder}" if current else f"{name}.parquet"

    def _shares_seasons(self, name: str) -> bool:
        current = self.versions(name).current()
        return bool(current and current.facts.get("shared"))

    def _is_by_season(self, name: str) -> bool:
        return (self.folder.first_entry(self._place(name)) or "").startswith(
            f"{SEASON}="
        )

    def snapshot(self, name: str) -> Snapshot | None:
        """Return a snapshot of the table's current version, or None if no version has been published."""
        version_number = self.versions(name).count()
        return (
            Snapshot.of(self.versions(name), version_number) if version_number else None
        )

    def paths(self, name: str) -> list[str]:
        """Return the table's path, or one path per season if it shares partitions with earlier versions."""
        return (
            self.snapshot(name).paths()
            if self._shares_seasons(name)
            else [self.path(name)]
        )

    def superseded(self, name: str, keep: int = 1) -> list[str]:
        """Return the directories not referenced by the last ``keep`` versions. Only a restore could need them."""
        if keep < 1:
            raise ValueError("the current version must be kept")
        versions = self.versions(name)
        history = [versions.get(number) for number in range(1, versions.count() + 1)]
        referenced = {
            folder for version in history[-keep:] for folder in version.folders
        }
        return sorted(
            {
                versions.path(version)
                for version in history
                if version.folder not in referenced
            }
        )

    def path(self, name: str) -> str:
        """Return the table's current path, raising an error if its data spans several version directories."""
        if self._shares_seasons(name):
            raise ValueError(
                f"the seasons of {name} lie in several versions' folders under {self.root}"
            )
        return f"{self.root}/{self._place(name)}"

    def exists(self, name: str) -> bool:
        """Return whether any file of the table has been written."""
        return self.folder.first_entry(
            self._place(name)
        ) is not None or self._shares_seasons(name)

    def signature(self, name: str) -> str:
        """Return a fingerprint that changes whenever the table changes."""
        return f"{self.path(name)}: {self.folder.signature(self._place(name))}"

    def season_signatures(self, name: str, seasons: Iterable[int]) -> dict[int, str]:
        """Return a change-detection fingerprint for each of the given seasons that the stored table may contain."""
        if not self._is_by_season(name):
            return dict.fromkeys(seasons, self.signature(name))
        signatures = self.folder.partition_signatures(self._place(name), SEASON)
        return {
            season: signatures[season] for season in seasons if season in signatures
        }

    def _manifests(self, name: str) -> VersionStore:
        return self._versions_at(f"_manifests/{self._place(name)}")

    def buckets(self, name: str) -> BucketSpec | None:
        """Return the table's bucket spec, or None if it is not bucketed."""
        return Manifest.read(self._manifests(name)).buckets

    def keep_in_buckets(self, name: str, buckets: BucketSpec) -> None:
        """Set the bucket spec for all writes to the table's season partitions. Must be set before the first write."""
        if self.buckets(name) != buckets:
            if self.exists(name):
                raise ValueError(
                    f"{self.path(name)} has been written without {buckets}"
                )
            Manifest.update(
                self._manifests(name),
                lambda manifest: replace(manifest, buckets=buckets),
            )

    def _extents(
        self, name: str, seasons: Iterable[int] | None = None
    ) -> dict[int, tuple[int, int]]:
        """Return the file count and size in bytes of each non-empty partition in ``seasons`` (default: all)."""
        if not self._is_by_season(name):
            return {}
        table_dir = self._place(name)
        target_seasons = (
            self.folder.partitions(table_dir, SEASON) if seasons is None else seasons
        )
        file_stats = {
            season: self.folder.extent(f"{table_dir}/{SEASON}={season}")
            for season in target_seasons
        }
        return {
            season: (file_count, size)
            for season, (file_count, size) in file_stats.items()
            if size
        }

    def season_records(
        self, name: str, seasons: Iterable[int] | None = None
    ) -> dict[int, SeasonMetadata | None]:
        """Map each stored season in ``seasons`` (default: all) to its manifest entry, or None if missing or stale."""
        entries = Manifest.read(self._manifests(name)).seasons
        entries_by_stats = {
            (season, (entry.files, entry.size)): entry
            for season, entry in entries.items()
        }
        return {
            season: entries_by_stats.get((season, stats))
            for season, stats in self._extents(name, seasons).items()
        }

    def read(self, table: Table, seasons: Sequence[int] | None = None) -> DataFrame:
        """Read an input table and conform it to its declared schema, allowing for schema drift between seasons.

        Partition schemas come from the manifest; Parquet footers are read only where it has no valid entry.
        If ``seasons`` is given, all other partitions are pruned.
        """
        path = self.path(table.name)
        metadata = self.season_records(table.name, seasons) or self.season_records(
            table.name
        )

        def read_with_merged_schema(directory: str) -> DataFrame:
            return self.spark.read.option("mergeSchema", True).parquet(directory)

        untracked = [season for season, entry in metadata.items() if not entry]
        inferred_dfs = dict(
            zip(
                untracked,
                run_in_parallel(
                    self.spark,
                    read_with_merged_schema,
                    [f"{path}/{SEASON}={season}" for season in untracked],
                ),
            )
        )
        schemas = {
            season: entry.columns if entry else dict(inferred_dfs[season].dtypes)
            for season, entry in metadata.items()
        }
        scans = [
            self._scan(table.name, *group)
            for group in _group_seasons_by_schema(schemas)
        ] or [read_with_merged_schema(path)]
        df = union_by_name(map(table.conform, scans))
        return df if seasons is None else filter_partitions(df, seasons)

    def _scan(
        self, name: str, columns: Mapping[str, str], seasons: Sequence[int]
    ) -> DataFrame:
        columns = {**columns, SEASON: "int"}
        path = self.folder.absolute(self._place(name))
        if buckets := self.buckets(name):
            return filter_partitions(buckets.scan(self.spark, path, columns), seasons)
        reader = self.spark.read.schema(to_ddl(columns)).option("basePath", path)
        return reader.parquet(*(f"{path}/{SEASON}={season}" for season in seasons))

    def load(self, name: str, schema: StructType | str | None = None) -> DataFrame:
        """Read a table as it was written by a job.

        If ``schema`` is given, return only its columns, skip schema inference, and treat a missing table as empty.
        """
        if schema is None:
            return (
                self.load_version(name)
                if self.versions(name).count()
                else self.spark.read.parquet(self.path(name))
            )
        if not self.exists(name):
            return create_empty_df(self.spark, schema)
        read_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        if (buckets := self.buckets(name)) and {buckets.column, SEASON} <= set(
            read_schema.names
        ):
            df = buckets.scan(
                self.spark,
                self.folder.absolute(self._place(name)),
                _get_column_types(read_schema),
            )
        elif self._shares_seasons(name):
            df = self.snapshot(name).read(self.spark, read_schema)
        else:
            df = self.spark.read.schema(read_schema).parquet(self.path(name))
        return select_by_name(df, read_schema.names)

    def load_version(self, name: str, version_number: int | None = None) -> DataFrame:
        """Read the given version of a table, defaulting to the current one."""
        return Snapshot.of(self.versions(name), version_number).read(self.spark)

    def published_columns(
        self, name: str, version_number: int | None = None
    ) -> dict[int, dict[str, str]]:
        """Return the column names and types of each season, as recorded in the version's metadata."""
        metadata = self.versions(name).get(version_number).facts
        return dict.fromkeys(
            metadata["seasons"],
            _get_column_types(StructType.fromJson(metadata["schema"])),
        )

    def overwrite(
        self,
        name: str,
        rows: DataFrame,
        order: Sequence[str] = (),
        partition: str | None = SEASON,
        gather: bool = True,
        origin: str | None = None,
        audit: Audit | None = None,
    ) -> DataFrame:
        """Atomically publish a new table version and read it back. See ``build_parquet_writer`` for the file layout.

        Readers see the previous version until the write succeeds, so ``rows`` may be derived from the table itself.
        ``origin`` is stored in the version metadata. ``audit`` validates the written data before it is published
        (write-audit-publish) and rejects it by raising an error.
        """

        def write_version(path: str) -> dict:
            with _write_context(rows, order, gather):
                build_parquet_writer(rows, partition, order, gather).save(path)
            if audit:
                audit(self.spark.read.schema(rows.schema).parquet(path))
            seasons = self._seasons_under(path) if partition == SEASON else []
            return {
                "origin": origin,
                "seasons": seasons,
                "schema": rows.schema.jsonValue(),
            }

        return select_by_name(
            self.load_version(name, self.versions(name).publish(write_version).number),
            rows.columns,
        )

    def _seasons_under(self, path: str) -> list[int]:
        return self.folder.partitions(path.removeprefix(f"{self.root}/"), SEASON)

    def update_seasons(
        self,
        name: str,
        fingerprints: Mapping[int, str],
        build_df: Callable[[Sequence[int]], DataFrame],
        order: Sequence[str] = (),
        gather: bool = True,
    ) -> list[int]:
        """Incrementally publish a version with the seasons in ``fingerprints`` and return the stale seasons written.

        A season's fingerprint must change whenever its rows may have changed. ``build_df`` returns a DataFrame that
        is correct for the requested seasons; rows from other seasons are dropped. Partitions with an unchanged
        fingerprint are reused from the current version, unless the schema has changed. Publishing is atomic, as in
        ``overwrite``, and no version is added if there are no partitions to write or remove.
        """
        current = self.snapshot(name)
        unchanged = (
            {season for season, _ in current.origins.items() & fingerprints.items()}
            if current
            else set()
        )
        df = build_df(sorted(fingerprints.keys() - unchanged))
        if unchanged and _get_column_types(df.schema) != _get_column_types(
            current.schema
        ):
            unchanged, df = set(), build_df(sorted(fingerprints))
        stale = sorted(fingerprints.keys() - unchanged)
        shared_dirs = {
            season: current.homes[season]
            for season in sorted(unchanged)
            if season in current.homes
        }
        log.info(
            "%s: writing the seasons %s and keeping %d", name, stale, len(shared_dirs)
        )
        if stale or not current or shared_dirs != current.homes:
            self._publish_sharing(
                name,
                filter_partitions(df, stale),
                shared_dirs,
                fingerprints,
                order,
                gather,
            )
        return stale

    def replace_seasons(
        self,
        name: str,
        rows: DataFrame,
        seasons: Sequence[int],
        order: Sequence[str] = (),
    ) -> None:
        """Publish a version that replaces the given seasons with ``rows`` and reuses all other partitions.

        This is the equivalent of ``rewrite_seasons`` for versioned tables. It writes once and publishes atomically.
        """
        current = self.snapshot(name)
        if not current and self.exists(name):
            raise ValueError(f"{self.path(name)} has no versions")
        if current and not current.homes and self.exists(name):
            raise ValueError(f"{self.path(name)} is not kept by season")
        shared_dirs = (
            {
                season: folder
                for season, folder in current.homes.items()
                if season not in seasons
            }
            if current
            else {}
        )
        if shared_dirs and _get_column_types(rows.schema) != _get_column_types(
            current.schema
        ):
            raise ValueError(
                f"the new seasons of {name} must have the columns of those that stay"
            )
        fingerprints = {
            season: current.origins[season]
            for season in shared_dirs
            if season in current.origins
        }
        self._publish_sharing(
            name, filter_partitions(rows, seasons), shared_dirs, fingerprints, order
        )

    def _publish_sharing(
        self,
        name: str,
        rows: DataFrame,
        shared_dirs: Mapping[int, str],
        fingerprints: Mapping[int, str],
        order: Sequence[str],
        gather: bool = True,
    ) -> None:
        def write_version(path: str) -> dict:
            with _write_context(rows, order, gather):
                build_parquet_writer(rows, SEASON, order, gather).save(path)
            metadata = {
                "seasons": sorted([*shared_dirs, *self._seasons_under(path)]),
                "schema": rows.schema.jsonValue(),
            }
            return {
                **metadata,
                "origin": None,
                "origins": dict(fingerprints),
                "shared": dict(shared_dirs),
            }

        self.versions(name).publish(write_version)

    def append(
        self,
        name: str,
        rows: DataFrame,
        order: Sequence[str] = (),
        seasons: Sequence[int] | None = None,
        condition_provider: ConditionProvider | None = None,
        gather: bool = True,
    ) -> None:
        """Append rows to their season partitions without modifying any file. Passing ``seasons`` avoids a scan."""
        first_entry = self.folder.first_entry(self._place(name))
        if first_entry and not first_entry.startswith(f"{SEASON}="):
            raise ValueError(f"{self.path(name)} is not kept by season")
        seasons = get_partition_values(rows) if seasons is None else seasons
        old_metadata = self.season_records(name, seasons)
        # With the default attempt ID, the commit would also publish task output left behind by a killed append.
        options = {"mapreduce.job.application.attempt.id": randbelow(2**31)}
        old_stats = self._extents(name, seasons)
        build_metadata = self._write(
            name, rows, seasons, order, condition_provider, gather, "append", options
        )
        new_metadata = {
            season: build_metadata(season, stats)
            for season, stats in self._extents(name, seasons).items()
            - old_stats.items()
        }
        updated_seasons = old_metadata.keys() & new_metadata.keys()
        merged_metadata = {
            season: old_metadata[season]
            and old_metadata[season].extended_by(new_metadata[season])
            for season in updated_seasons
        }
        self._record(name, new_metadata | merged_metadata)

    def overwrite_partitions(
        self,
        name: str,
        rows: DataFrame,
        seasons: Sequence[int],
        order: Sequence[str] = (),
        condition_provider: ConditionProvider | None = None,
        gather: bool = True,
    ) -> None:
        """Overwrite the given season partitions with ``rows``, leaving all other partitions unchanged.

        This is not atomic: a failure while Spark swaps the directories can leave them incomplete, so the caller must
        be able to recompute ``rows`` without them. Otherwise use ``rewrite_seasons``.
        """
        table_dir = self._place(name)
        partition_dirs = {
            season: f"{table_dir}/{SEASON}={season}" for season in seasons
        }
        old_files = {
            season: self.folder.first_entry(folder)
            for season, folder in partition_dirs.items()
        }
        options = {"partitionOverwriteMode": "dynamic"}
        build_metadata = self._write(
            name, rows, seasons, order, condition_provider, gather, "overwrite", options
        )
        # Dynamic overwrite skips partitions that receive no rows, so clear any that still have their old files.
        empty_seasons = {
            season
            for season, old_file in old_files.items()
            if old_file and self.folder.exists(f"{partition_dirs[season]}/{old_file}")
        }
        for season in empty_seasons:
            empty_df = create_empty_df(self.spark, rows.schema)
            build_parquet_writer(empty_df, SEASON).mode("overwrite").save(
                f"{self.root}/{partition_dirs[season]}"
            )
        file_stats = self._extents(name, partition_dirs.keys() - empty_seasons)
        self._record(
            name,
            {
                season: build_metadata(season, stats)
                for season, stats in file_stats.items()
            },
        )

    def _write(
        self,
        name: str,
        rows: DataFrame,
        seasons: Sequence[int],
        order: Sequence[str],
        condition_provider: ConditionProvider | None,
        gather: bool,
        mode: str,
        options: Mapping,
    ) -> Callable[[int, tuple[int, int]], SeasonMetadata]:
        """Write to season partitions and return a function that builds a season's metadata for this write.

        The function takes the season and its current file count and size.
        """
        columns = {column: dtype for column, dtype in rows.dtypes if column != SEASON}
        observer = (
            ConditionObserver(rows, condition_provider(rows), seasons)
            if condition_provider and seasons
            else None
        )
        observed_df = observer.rows if observer else rows
        with _write_context(rows, order, gather):
            if buckets := self.buckets(name):
                buckets.write(
                    observed_df,
                    self.folder.absolute(self._place(name)),
                    order,
                    mode,
                    options,
                    gather,
                )
            else:
                build_parquet_writer(observed_df, SEASON, order, gather).options(
                    **options
                ).mode(mode).save(self.path(name))
        return lambda season, stats: SeasonMetadata(
            *stats, columns, observer and observer.findings(season)
        )

    def _record(self, name: str, metadata: Mapping[int, SeasonMetadata | None]) -> None:
        if updates := {season: entry for season, entry in metadata.items() if entry}:
            Manifest.update(
                self._manifests(name),
                lambda manifest: replace(manifest, seasons=manifest.seasons | updates),
            )

    def rewrite_seasons(
        self,
        name: str,
        rows: DataFrame,
        seasons: Sequence[int],
        order: Sequence[str] = (),
        condition_provider: ConditionProvider | None = None,
    ) -> None:
        """Overwrite season partitions with ``rows`` derived from them, without risking data loss on failure.

        The new data is staged under the store's root, where files never expire, and a marker file points to it until
        the overwrite completes. Jobs call ``finish_rewrite`` before reading the table to recover from an interrupted
        run. Only interrupted runs leave data under ``_staged``. Without ``order`` or bucketing, the staged rows are
        copied with no shuffle or sort.
        """
        with self.folder.working_folder("_staged") as staging_dir:
            with shuffle_cleanup(rows.sparkSession):
                rows.write.parquet(f"{self.root}/{staging_dir}")
            self.folder.write_text(
                f"_pending/{name}",
                "\n".join([staging_dir, ",".join(order), *map(str, seasons)]),
            )
            self.finish_rewrite(name, condition_provider)

    def finish_rewrite(
        self, name: str, condition_provider: ConditionProvider | None = None
    ) -> None:
        """Complete any pending partition overwrite staged by ``rewrite_seasons``."""
        marker = self.folder.read_text(f"_pending/{name}")
        if marker:
            staging_dir, order, *seasons = marker.splitlines()
            staged_df = self.spark.read.parquet(f"{self.root}/{staging_dir}")
            order, rebalance = order.split(",") if order else (), bool(
                order or self.buckets(name)
            )
            self.overwrite_partitions(
                name,
                staged_df,
                list(map(int, seasons)),
                order,
                condition_provider,
                rebalance,
            )
            self.folder.write_text(f"_pending/{name}", "")


def _get_column_types(schema: StructType) -> dict[str, str]:
    return {column.name: column.dataType.simpleString() for column in schema}


def _group_seasons_by_schema(
    schemas: Mapping[int, Mapping[str, str]],
) -> list[tuple[dict[str, str], list[int]]]:
    """Group seasons with compatible schemas into ``(merged schema, seasons)`` pairs, each readable in one scan."""
    groups = []
    for season, schema in sorted(schemas.items()):
        if not (
            group := next(
                (group for group in groups if are_schemas_compatible(group[0], schema)),
                None,
            )
        ):
            groups.append(group := ({}, []))
        group[0].update(schema)
        group[1].append(season)
    return groups


@contextmanager
def _write_context(
    rows: DataFrame, order: Sequence[str], gather: bool
) -> Iterator[None]:
    """Clean up a write's shuffle files, and enable concurrent writers if it neither sorts nor rebalances.

    Concurrent writers avoid Spark's implicit sort by partition column, which would spill to disk.
    """
    spark = rows.sparkSession
    concurrent_writers = holding(
        spark, "spark.sql.maxConcurrentOutputFileWriters", str(OPEN_FILES_PER_TASK)
    )
    with shuffle_cleanup(spark), (
        nullcontext() if order or gather else concurrent_writers
    ):
        yield


def build_parquet_writer(
    rows: DataFrame,
    partition: str | None,
    order: Sequence[str] = (),
    gather: bool = True,
) -> DataFrameWriter:
    """Build a Parquet writer that partitions by ``partition`` and sorts each file by ``order``, nulls last.

    ``gather`` rebalances by the partition column, so each task writes to few partitions and large partitions are
    split across tasks. It is unnecessary for data read from a table that is already partitioned this way.
    """
    partition_cols = [partition] if partition else []
    if partition and gather:
        rows = rows.hint("rebalance", partition)
    if order:
        rows = rows.sortWithinPartitions(*partition_cols, *map(asc_nulls_last, order))
    return (
        rows.write.format("parquet")
        .partitionBy(*partition_cols)
        .option("partitionOverwriteMode", "static")
    )
