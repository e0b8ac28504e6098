"""A Parquet table that is incrementally maintained from a stream with arbitrarily late or out-of-order data.

Late rows must never be dropped, so there is no watermark that would let Spark evict state. State is therefore kept
on disk, as a narrow history table sorted by group key, rather than in the executors' state stores.

Each micro-batch writes one delta to the history and one to the output table, the latter holding the recomputed rows
of the affected groups. Readers merge on read, taking the latest data for each group. Both tables are periodically
compacted into the base of a new generation. Generations alternate between two directories, so the one being
compacted stays intact until the batch is committed.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from formbook.operators.columns import ensure_columns, select_by_name
from formbook.operators.merge import (
    only_keys,
    build_pruning_filter,
    union_by_name,
    anti_join_by_key,
)
from formbook.sources.journal import StageJournal
from formbook.sources.schemas import Table, to_ddl
from formbook.sources.store import (
    Store,
    filter_partitions,
    create_empty_df,
    build_parquet_writer,
)
from formbook.streaming.runner import StreamJob

Transformation = Callable[[DataFrame], DataFrame]

BATCHES_PER_COMPACTION = 100
"""Number of micro-batches between compactions. Must not change between restarts."""

_INITIAL_ENTRY_ID = -1


def _identity(rows: DataFrame) -> DataFrame:
    return rows


def is_compaction_due(batch_id: int) -> bool:
    """Return whether this batch triggers compaction and starts a new generation."""
    return batch_id > 0 and batch_id % BATCHES_PER_COMPACTION == 0


@dataclass(frozen=True)
class LiveTable:
    """A materialized view, ``name``, of all ``source`` rows so far, transformed by ``record`` and then ``summarize``.

    ``winners`` deduplicates or pre-aggregates the history, for example to the latest version of each row. It runs
    before every ``summarize`` and during compaction. Both functions must process each group independently and
    preserve the ``group`` key columns, the first of which is the integer partition column.
    """

    store: Store
    name: str
    source: Table
    group: tuple[str, ...]
    summarize: Transformation = _identity
    record: Transformation = _identity
    winners: Transformation = _identity

    @cached_property
    def _record_schema(self) -> StructType:
        return self.record(
            create_empty_df(self.store.spark, to_ddl(self.source.columns))
        ).schema

    @cached_property
    def _schema(self) -> StructType:
        return self._summary(
            create_empty_df(self.store.spark, self._record_schema)
        ).schema

    @property
    def _marker(self) -> str:
        return f"_journal/{self.name}/last_finished"

    def read(self) -> DataFrame:
        """Read the table as of the last completed batch."""
        return self._as_of(
            int(self.store.folder.read_text(self._marker) or _INITIAL_ENTRY_ID)
        )

    def as_job(self) -> StreamJob:
        """Return a streaming job that updates the table on every micro-batch."""
        return StreamJob(self.store, self.name, self.source, self.update, self.read)

    def seed(self, rows: DataFrame, signature: str) -> None:
        """Initialize the table from ``rows`` unless it is already seeded. Missing source columns are set to null.

        Raises an error if the table was seeded from an input with a different ``signature``.
        """
        seed_df = ensure_columns(rows, self.source.columns)
        StageJournal(self.store, self.name, [signature]).once_for_good(
            "seed", lambda: self.update(seed_df, _INITIAL_ENTRY_ID)
        )

    def update(self, batch_df: DataFrame, batch_id: int) -> None:
        """Idempotently apply the next micro-batch, writing only its records and the affected groups' output rows."""
        if is_compaction_due(batch_id):
            self._compact(
                "history",
                self.winners(self._history(batch_id - 1).drop("batch")),
                batch_id,
            )
            self._compact("rows", self._as_of(batch_id - 1), batch_id)
        self._write_entry("history", self.record(batch_df), batch_id)
        keys_df, history_df = self._touched(batch_id)
        # Write a tombstone for every affected group, so its older rows are hidden even if it now has no output rows.
        tombstones = (
            []
            if batch_id == _INITIAL_ENTRY_ID
            else [keys_df.withColumn("is_cover", lit(True))]
        )
        self._write_entry(
            "rows",
            union_by_name([self._summary(history_df.drop("batch")), *tombstones]),
            batch_id,
        )
        self.store.folder.write_text(self._marker, str(batch_id))

    def changes(self, batch_id: int) -> DataFrame:
        """Return the changelog for the latest batch's groups: current rows have ``sign`` 1 and previous rows -1."""
        history_df = self._touched(batch_id)[1]
        before_df = self._summary(
            history_df.filter(col("batch") < batch_id).drop("batch")
        )
        after_df = (
            self._entries(batch_id)
            .filter(f"batch = {batch_id} AND is_cover IS NULL")
            .select(*before_df.columns)
        )
        return after_df.withColumn("sign", lit(1)).union(
            before_df.withColumn("sign", lit(-1))
        )

    def _summary(self, records_df: DataFrame) -> DataFrame:
        return self.summarize(self.winners(records_df))

    def _generation(self, subtable: str, batch_id: int) -> str:
        return (
            f"{self.name}_{subtable}_{max(batch_id, 0) // BATCHES_PER_COMPACTION % 2}"
        )

    def _load(
        self,
        subtable: str,
        batch_id: int,
        schema: StructType,
        metadata_ddl: str = "batch bigint",
    ) -> DataFrame:
        read_schema = StructType([*schema, *StructType.fromDDL(metadata_ddl)])
        return self.store.load(
            self._generation(subtable, batch_id), read_schema
        ).filter(col("batch") <= batch_id)

    def _history(self, batch_id: int) -> DataFrame:
        return self._load("history", batch_id, self._record_schema)

    def _entries(self, batch_id: int) -> DataFrame:
        return self._load(
            "rows", batch_id, self._schema, "is_cover boolean, batch bigint"
        )

    def _as_of(self, batch_id: int) -> DataFrame:
        entries_df = self._entries(batch_id)
        base_df = entries_df.filter(col("batch") == _INITIAL_ENTRY_ID)
        delta_df = entries_df.filter(col("batch") > _INITIAL_ENTRY_ID)
        flagged_df = delta_df.withColumn(
            "is_latest",
            col("batch") == F.max("batch").over(Window.partitionBy(*self.group)),
        )
        current_dfs = anti_join_by_key(
            base_df, delta_df.filter("is_cover"), self.group
        ), flagged_df.filter("is_latest AND is_cover IS NULL")
        return union_by_name(
            select_by_name(df, self._schema.names) for df in current_dfs
        )

    def _touched(self, batch_id: int) -> tuple[DataFrame, DataFrame]:
        """Return the batch's group keys and their history, using partition pruning and row group skipping."""
        history_dir = f"{self._generation('history', batch_id)}.parquet"
        partition_col = self.group[0]
        affected_partitions = self.store.folder.partitions(
            f"{history_dir}/batch={batch_id}", partition_col
        )
        history_df = filter_partitions(
            self._history(batch_id), affected_partitions, partition_col
        )
        batch_df = history_df.filter(col("batch") == batch_id)
        keys_df = batch_df.select(*self.group).distinct()
        if self.store.folder.partitions(history_dir, "batch") == [batch_id]:
            return keys_df, batch_df
        return keys_df, only_keys(
            history_df.filter(build_pruning_filter(batch_df, self.group[-1])),
            keys_df,
            self.group,
        )

    def _write_entry(self, subtable: str, rows: DataFrame, batch_id: int) -> None:
        writer = build_parquet_writer(
            rows, self.group[0], self.group[1:], gather=subtable == "history"
        )
        writer.mode("overwrite").save(
            f"{self.store.path(self._generation(subtable, batch_id))}/batch={batch_id}"
        )

    def _compact(self, subtable: str, rows: DataFrame, batch_id: int) -> None:
        clustered_df = rows.repartitionByRange(*self.group).withColumn(
            "batch", lit(_INITIAL_ENTRY_ID)
        )
        writer = clustered_df.sortWithinPartitions(
            "batch", *self.group
        ).write.partitionBy("batch", self.group[0])
        path = self.store.path(self._generation(subtable, batch_id))
        writer.option("partitionOverwriteMode", "static").mode("overwrite").parquet(
            path
        )
