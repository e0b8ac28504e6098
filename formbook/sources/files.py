"""File operations that Spark has no API for, on any Hadoop-compatible file system."""

from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, regexp_extract

_SIGNATURE_EXPR = "concat_ws(' ', count(*), 'files, digest', bit_xor(xxhash64(path, length, modificationTime)))"


class HadoopDirectory:
    """A directory on a Hadoop file system. Methods take paths relative to it."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.root = root.rstrip("/")
        self._spark = spark
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._system = self._hadoop_path(self.root).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )
        self._own_paths: set[str] = set()

    def _resolve(self, rel_path: str):
        return self._hadoop_path(f"{self.root}/{rel_path}")

    def absolute(self, rel_path: str) -> str:
        """Return the fully qualified path, which is independent of the working directory."""
        return self._system.makeQualified(self._resolve(rel_path)).toString()

    def exists(self, rel_path: str) -> bool:
        """Return whether a file or directory exists at the path."""
        return self._system.exists(self._resolve(rel_path))

    def _names(self, rel_path: str) -> Iterator[str]:
        statuses = (
            self._system.listStatus(self._resolve(rel_path))
            if self.exists(rel_path)
            else []
        )
        names = (status.getPath().getName() for status in statuses)
        return (name for name in names if not name.startswith(("_", ".")))

    def entries(self, rel_path: str) -> list[str]:
        """Return the sorted names under the path, skipping those Spark ignores. For a file, return its own name."""
        return sorted(self._names(rel_path))

    def first_entry(self, rel_path: str) -> str | None:
        """Return an arbitrary name from ``entries``, or None if there are none."""
        return next(self._names(rel_path), None)

    def partitions(self, rel_path: str, column: str) -> list[int]:
        """Return the sorted values of an integer partition column, parsed from the directory names under the path."""
        return sorted(
            int(name.partition("=")[2])
            for name in self._names(rel_path)
            if name.startswith(f"{column}=")
        )

    def signature(self, rel_path: str) -> str:
        """Return a fingerprint that changes when a data file anywhere under the path is added, removed or replaced."""
        return (
            self._listing(rel_path).selectExpr(_SIGNATURE_EXPR).first()[0]
            if self.exists(rel_path)
            else "absent"
        )

    def partition_signatures(self, rel_path: str, column: str) -> dict[int, str]:
        """Return the ``signature`` for each value of an integer partition column that has files under the path."""
        partition_value = regexp_extract("path", rf".*/{column}=(-?\d+)/", 1).try_cast(
            "int"
        )
        return dict(
            self._listing(rel_path)
            .groupBy(partition_value)
            .agg(expr(_SIGNATURE_EXPR))
            .collect()
        )

    def _listing(self, rel_path: str) -> DataFrame:
        reader = self._spark.read.format("binaryFile").option(
            "recursiveFileLookup", True
        )
        return reader.load(f"{self.root}/{rel_path}")

    def extent(self, rel_path: str) -> tuple[int, int]:
        """Return the recursive file count and total size in bytes, without opening any files."""
        if not self.exists(rel_path):
            return 0, 0
        summary = self._system.getContentSummary(self._resolve(rel_path))
        return summary.getFileCount(), summary.getLength()

    def new_path(self, prefix: str) -> str:
        """Generate a unique relative path starting with ``prefix``. Only these paths can be deleted by ``discard``."""
        rel_path = f"{prefix}{uuid4().hex}"
        self._own_paths.add(rel_path)
        return rel_path

    def discard(self, rel_path: str) -> None:
        """Recursively delete a path, but only if it was generated by this instance's ``new_path``."""
        if rel_path in self._own_paths:
            self._system.delete(self._resolve(rel_path), True)

    @contextmanager
    def working_folder(self, parent: str) -> Iterator[str]:
        """Yield the relative path of a temporary directory under ``parent``, deleted on success and kept on failure."""
        rel_path = self.new_path(f"{parent}/")
        yield rel_path
        self.discard(rel_path)

    def read_text(self, rel_path: str) -> str:
        """Read a small marker file, returning an empty string if it does not exist."""
        if not self.exists(rel_path):
            return ""
        stream = self._system.open(self._resolve(rel_path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, rel_path: str, text: str = "") -> None:
        """Create or overwrite a small marker file."""
        stream = self._system.create(self._resolve(rel_path), True)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def publish_text(self, rel_path: str, text: str) -> None:
        """Create a small file atomically. Raise ``FileExistsError`` if it already exists."""
        temp_path = self.new_path(f"{rel_path.rpartition('/')[0]}/_draft-")
        self.write_text(temp_path, text)
        if self.exists(rel_path) or not self._system.rename(
            self._resolve(temp_path), self._resolve(rel_path)
        ):
            self.discard(temp_path)
            raise FileExistsError(
                f"{self.root}/{rel_path} could not be created; is another writer at work?"
            )
