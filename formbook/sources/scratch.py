"""Store intermediate results in the cluster's shared directory so that they survive executor loss."""

import tempfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from formbook.sources.files import HadoopDirectory

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_WORKING_FOLDER: ContextVar[str] = ContextVar("working_folder", default="formbook")


def shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``, which checkpoints are made to go to as well.

    Only a local session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if not shared_dir:
        if sc.master.partition("[")[0] != "local":
            raise ValueError(
                f"set {SHARED_FOLDER_SETTING} to a folder that all executors can reach"
            )
        shared_dir = tempfile.mkdtemp(prefix="formbook-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in the shared directory."""
    return f"{shared_folder(spark)}/{_WORKING_FOLDER.get()}/{label}-{uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared directory, truncating the lineage."""
    shared_folder(rows.sparkSession)
    return rows.checkpoint()


def materialize(
    rows: DataFrame, label: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Materialize ``rows`` in the shared directory as Parquet, which is smaller than a checkpoint and allows pruning."""
    return _write_and_reload(
        rows, new_scratch_path(rows.sparkSession, label), partition_by
    )


def _write_and_reload(
    rows: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    rows.write.partitionBy(*partition_by).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def _temp_table_scope(shared: HadoopDirectory) -> Iterator[None]:
    """Write this thread's temporary tables to a new directory inside the block, and delete it on success."""
    with shared.working_folder(_WORKING_FOLDER.get()) as temp_dir:
        token = _WORKING_FOLDER.set(temp_dir)
        try:
            yield
        finally:
            _WORKING_FOLDER.reset(token)


def run_stages(
    rows: DataFrame, stages: Iterable[tuple[str, Callable[[DataFrame], DataFrame]]]
) -> DataFrame:
    """Apply the named stages in order, materializing each output as the next input, and return the final output.

    Once a stage's output is written, its temporary tables and the previous output are deleted. At most two outputs
    exist at a time, so a stage must not retain its input for later use. On failure, nothing further is deleted.
    """
    shared = HadoopDirectory(rows.sparkSession, shared_folder(rows.sparkSession))
    previous_path = None
    for name, stage in stages:
        output_path = shared.new_path(f"{_WORKING_FOLDER.get()}/{name}-")
        with _temp_table_scope(shared):
            rows = _write_and_reload(stage(rows), f"{shared.root}/{output_path}")
        if previous_path:
            shared.discard(previous_path)
        previous_path = output_path
    return rows
