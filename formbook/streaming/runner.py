"""Run a streaming job on a landing directory of Parquet files."""

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit
from pyspark.sql.streaming import StreamingQuery

from formbook.operators.columns import existing_columns, select_by_name
from formbook.sources.journal import compute_run_id
from formbook.sources.schemas import ARRIVAL_ORDER, Table, to_ddl
from formbook.sources.store import Store


@dataclass(frozen=True)
class StreamJob:
    """A streaming job: a micro-batch handler for ``source`` rows and a reader for the result.

    Spark reprocesses a micro-batch if the query stops before it completes, so ``on_batch`` must be idempotent.
    Unless ``needs_order`` is set, the result is independent of the order in which rows arrive.
    """

    store: Store
    name: str
    source: Table
    on_batch: Callable[[DataFrame, int], object]
    result: Callable[[], DataFrame]
    needs_order: bool = False

    def start(
        self,
        landing_path: str,
        files_per_batch: int | None = None,
        interval: str | None = None,
    ) -> StreamingQuery:
        """Stream the files under ``landing_path``, oldest first, resuming from the last checkpoint.

        With a trigger ``interval`` such as ``1 minute`` the query keeps running; otherwise it stops once caught up.
        """
        reader = self.store.spark.readStream.schema(to_ddl(self.source.columns))
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        writer = self.source.conform(
            reader.parquet(landing_path)
        ).writeStream.foreachBatch(self.on_batch)
        writer = (
            writer.trigger(processingTime=interval)
            if interval
            else writer.trigger(availableNow=True)
        )
        return writer.option(
            "checkpointLocation", f"{self.store.root}/_checkpoints/{self.name}"
        ).start()

    def replay(self, input_root: str, num_batches: int = 3) -> DataFrame:
        """Backfill by streaming the source table under ``input_root`` through the job in several micro-batches.

        If the table has changed since a previous replay, only rows that have not already been landed are streamed.
        """
        source_store = Store(self.store.spark, input_root)
        landing_dir = f"_landing/{self.name}"
        source_df = source_store.read(self.source)
        df = select_by_name(source_df, existing_columns(source_df, self.source.columns))
        run_id = compute_run_id([source_store.signature(self.source.name), num_batches])
        previous_dirs = [
            name
            for name in self.store.folder.entries(landing_dir)
            if not name.startswith(run_id)
        ]
        if previous_dirs:
            paths = [
                f"{self.store.root}/{landing_dir}/{name}" for name in previous_dirs
            ]
            df = df.exceptAll(self.store.spark.read.schema(df.schema).parquet(*paths))

        (self._land_in_order if self.needs_order else self._land_at_once)(
            df, landing_dir, run_id, num_batches
        )
        return self.result()

    def _land_at_once(
        self, df: DataFrame, landing_dir: str, run_id: str, num_batches: int
    ) -> None:
        """Land all rows in a single write, then process the files in micro-batches with a single query."""
        run_dir = f"{landing_dir}/{run_id}"
        if not self.store.folder.exists(f"{run_dir}/_SUCCESS"):
            writer = df.write.option(
                "maxRecordsPerFile", math.ceil(df.count() / num_batches)
            )
            writer.mode("overwrite").parquet(f"{self.store.root}/{run_dir}")
        files_per_batch = math.ceil(
            len(self.store.folder.entries(run_dir)) / num_batches
        )
        self.start(
            f"{self.store.root}/{landing_dir}/*", files_per_batch
        ).awaitTermination()

    def _land_in_order(
        self, df: DataFrame, landing_dir: str, run_id: str, num_batches: int
    ) -> None:
        """Land slices in arrival order, processing each one before writing the next."""
        slice_number = _assign_slice_number(df, num_batches)
        slice_dirs = {i: f"{landing_dir}/{run_id}-{i}" for i in range(num_batches)}
        missing_slices = [
            i
            for i, path in slice_dirs.items()
            if not self.store.folder.exists(f"{path}/_SUCCESS")
        ]
        # A partially written slice is always overwritten before the stream next lists files.
        for i in missing_slices:
            df.filter(slice_number == i).write.mode("overwrite").parquet(
                f"{self.store.root}/{slice_dirs[i]}"
            )
            self.start(f"{self.store.root}/{landing_dir}/*").awaitTermination()
        if not missing_slices:
            self.start(f"{self.store.root}/{landing_dir}/*").awaitTermination()


def _assign_slice_number(df: DataFrame, num_slices: int) -> Column:
    """Return each row's slice number, splitting the feed's arrival order into equal-width ranges."""
    arrival = col(ARRIVAL_ORDER[0])
    min_arrival, max_arrival = (
        bound or 0 for bound in df.agg(F.min(arrival), F.max(arrival)).first()
    )
    boundaries = (
        min_arrival + (max_arrival - min_arrival) * i // num_slices
        for i in range(1, num_slices)
    )
    return sum(
        (
            coalesce(arrival > boundary, lit(False)).cast("int")
            for boundary in boundaries
        ),
        lit(0),
    )
