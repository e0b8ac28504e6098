"""Readers that provide jobs with cleaned games, plays and player weeks."""

from abc import ABC, abstractmethod
from collections.abc import Iterable, Sequence
from copy import copy
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from formbook.features.cleaning import clean_plays, clean_schedules, clean_weekly_stats
from formbook.operators.columns import ensure_columns, existing_columns, select_by_name
from formbook.operators.dealing import SeasonPartitioner, repartition_and_deduplicate
from formbook.sources.schemas import (
    PLAYS,
    SCHEDULE_DATA,
    SCHEDULES,
    WEEKLY_STATS,
    Table,
    to_ddl,
)
from formbook.sources.snapshots import Snapshot
from formbook.sources.store import Store, create_empty_df

CLEANERS = {
    SCHEDULES.name: clean_schedules,
    WEEKLY_STATS.name: clean_weekly_stats,
    PLAYS.name: clean_plays,
}


def cleaned_table_name(table: Table) -> str:
    """Return the name under which the cleaned version of a table is published."""
    return f"clean_{table.name}"


def _prune_columns(
    df: DataFrame, table: Table, columns: Iterable[str] | None
) -> DataFrame:
    return (
        df
        if columns is None
        else select_by_name(df, existing_columns(df, [*table.key, *columns]))
    )


class Inputs(ABC):
    """Base reader for cleaned tables with one row per key.

    Passing ``columns`` limits the result to the key and those requested columns that exist.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.store = Store(spark, root)

    @abstractmethod
    def has(self, table: Table) -> bool:
        """Return whether the table exists and is not empty."""

    @abstractmethod
    def cleaned(self, table: Table, columns: Iterable[str] | None = None) -> DataFrame:
        """Return the cleaned schedules, weekly statistics or plays."""

    def optional(
        self, table: Table, columns: Iterable[str] | None = None
    ) -> DataFrame | None:
        """Return the cleaned table, or None if it is missing or empty."""
        return self.cleaned(table, columns) if self.has(table) else None

    def required(self, table: Table, columns: Iterable[str] | None = None) -> DataFrame:
        """Return the cleaned table, or raise ValueError if it is missing or empty."""
        if not self.has(table):
            raise ValueError(f"there are no {table.name} under {self.store.root}")
        return self.cleaned(table, columns)

    def _empty(self, table: Table) -> DataFrame:
        return create_empty_df(self.store.spark, to_ddl(table.columns))


class RawInputs(Inputs):
    """Reads raw tables, deduplicating and cleaning them as part of the consuming query.

    If ``schedule_root`` is set (e.g. to the output of ``align_spreads``), the schedule and its feed are read from it.
    """

    def __init__(
        self, spark: SparkSession, root: str, schedule_root: str | None = None
    ) -> None:
        super().__init__(spark, root)
        self._schedule_store = (
            Store(spark, schedule_root) if schedule_root else self.store
        )
        self._opened: dict[str, DataFrame] = {}
        self._is_by_season = False

    def by_season(self) -> Self:
        """Return a copy that partitions rows by season, so that they can be written without another shuffle."""
        partitioned_inputs = copy(self)
        partitioned_inputs._is_by_season = True
        return partitioned_inputs

    def store_of(self, table: Table) -> Store:
        """Return the store that the table is read from."""
        return (
            self._schedule_store
            if table.name in (SCHEDULES.name, SCHEDULE_DATA.feed.name)
            else self.store
        )

    def _open(self, table: Table) -> DataFrame:
        return self.store_of(table).read(table)

    def raw(self, table: Table) -> DataFrame:
        """Return the table with its declared schema, including duplicates."""
        if table.name not in self._opened:
            self._opened[table.name] = self._open(table)
        return self._opened[table.name]

    def distinct(self, table: Table, columns: Iterable[str] | None = None) -> DataFrame:
        """Return the deduplicated table. Duplicates match in all columns, so only the needed columns are shuffled.

        Plays are repartitioned by game unless bucketing already co-locates them.
        """
        df = _prune_columns(self.raw(table), table, columns)
        if self._is_by_season:
            return SeasonPartitioner.for_rows(df, table.key[:1]).distinct(df)
        repartition_by_game = table.name == PLAYS.name and not self.store_of(
            table
        ).buckets(table.name)
        return (
            repartition_and_deduplicate(df, "game_id")
            if repartition_by_game
            else df.distinct()
        )

    def findings(self, table: Table) -> set[str] | None:
        """Return the conditions that at least one row met during ingestion, or None if not all rows were observed."""
        return None

    def has(self, table: Table) -> bool:
        return self.store_of(table).exists(table.name) and not self.raw(table).isEmpty()

    def cleaned(self, table: Table, columns: Iterable[str] | None = None) -> DataFrame:
        return CLEANERS[table.name](self.distinct(table, columns))


class SeasonInputs(RawInputs):
    """Reads selected seasons from a season-partitioned store. Declared columns missing from all seasons are null.

    A store written only by ingestion is ``unique`` by key, so deduplication can be skipped.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        seasons: Sequence[int],
        unique: bool = False,
    ) -> None:
        super().__init__(spark, root)
        self.seasons = seasons
        self.unique = unique

    def _open(self, table: Table) -> DataFrame:
        stored_df = (
            self.store.read(table, self.seasons)
            if self.store.exists(table.name)
            else self._empty(table)
        )
        df = ensure_columns(stored_df, table.columns)
        return select_by_name(df, dict.fromkeys([*table.columns, *df.columns]))

    def distinct(self, table: Table, columns: Iterable[str] | None = None) -> DataFrame:
        return (
            _prune_columns(self.raw(table), table, columns)
            if self.unique
            else super().distinct(table, columns)
        )

    def findings(self, table: Table) -> set[str] | None:
        season_findings = [
            record and record.findings
            for record in self.store.season_records(table.name, self.seasons).values()
        ]
        return (
            None
            if not season_findings or None in season_findings
            else set().union(*season_findings)
        )


class PublishedInputs(Inputs):
    """Reads the tables published by the cleaning job, at either the current version or an earlier ``version``."""

    def __init__(
        self, spark: SparkSession, root: str, version: int | None = None
    ) -> None:
        super().__init__(spark, root)
        self.version = version

    def _stored(self, table: Table) -> DataFrame:
        name = cleaned_table_name(table)
        return (
            self.store.load_version(name, self.version)
            if self.version
            else self.store.load(name)
        )

    def has(self, table: Table) -> bool:
        return self.store.exists(cleaned_table_name(table))

    def season_homes(self, table: Table) -> dict[int, str]:
        """Map each season of a cleaned table to an identifier that changes whenever the season is rewritten."""
        return (
            Snapshot.of(
                self.store.versions(cleaned_table_name(table)), self.version
            ).homes
            if self.has(table)
            else {}
        )

    def cleaned(self, table: Table, columns: Iterable[str] | None = None) -> DataFrame:
        if not self.has(table):
            df = CLEANERS[table.name](self._empty(table))
        elif table is PLAYS:
            # Restore columns that were dropped for being empty, with the values that cleaning would have produced.
            df = clean_plays(ensure_columns(self._stored(table), table.columns))
        else:
            df = self._stored(table)
        return _prune_columns(df, table, columns)
