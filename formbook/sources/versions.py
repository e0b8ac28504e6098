"""Atomic, versioned publishing of tables and models, so readers never see missing or partial data.

Each version is written to its own directory. Once the write succeeds, a small commit record with the next version
number is published; the highest-numbered record identifies the current version. No file is overwritten and no
directory is renamed, so this is also safe on object stores. Readers keep a consistent snapshot while later versions
are published. A rollback adds a commit record that points to an earlier version's directory.
"""

import json
from collections.abc import Callable, Mapping
from dataclasses import asdict, dataclass, replace

from pyspark.sql import SparkSession

from formbook.sources.files import HadoopDirectory


@dataclass(frozen=True)
class Version:
    """A published version, with its 1-based ``number``, directory name (``folder``) and writer metadata (``facts``)."""

    number: int
    folder: str
    facts: Mapping

    @property
    def folders(self) -> set[str]:
        """All directories this version references: its own and those shared with earlier versions."""
        return {self.folder, *self.facts.get("shared", {}).values()}


class VersionStore:
    """Manage the versions of a single artifact, such as a table or model, under ``root``."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self._folder = HadoopDirectory(spark, root)
        self.root = self._folder.root

    @staticmethod
    def _record(number: int) -> str:
        return f"published/{number:06}.json"

    def count(self) -> int:
        """Return the current version number, or 0. Uses binary search, as directory listings may be large or stale."""
        low, high = 0, 1
        while self._folder.exists(self._record(high)):
            low, high = high, 2 * high
        while high - low > 1:
            mid = (low + high) // 2
            low, high = (
                (mid, high) if self._folder.exists(self._record(mid)) else (low, mid)
            )
        return low

    def get(self, number: int | None = None) -> Version:
        """Return the version with the given number, defaulting to the current one."""
        commit_json = self._folder.read_text(
            self._record(self.count() if number is None else number)
        )
        if not commit_json:
            raise FileNotFoundError(
                f"version {number or 1} has not been published under {self._folder.root}"
            )
        return Version(**json.loads(commit_json))

    def current(self) -> Version | None:
        """Return the latest version, or None if no version has been published."""
        number = self.count()
        return self.get(number) if number else None

    def path(self, version: Version) -> str:
        """Return the path of a version's directory."""
        return f"{self._folder.root}/{version.folder}"

    def publish(self, write_fn: Callable[[str], Mapping | None]) -> Version:
        """Call ``write_fn`` on a new directory and commit it as the current version, with any metadata returned.

        On failure, the partial output is deleted, the error is re-raised, and the previous version stays current.
        A killed writer leaves orphan files, but no commit record ever references them.
        """
        number = self.count() + 1
        folder = self._folder.new_path(f"{number:06}-")
        try:
            metadata = write_fn(f"{self._folder.root}/{folder}")
        except Exception:
            self._folder.discard(folder)
            raise
        return self._make_current(Version(number, folder, metadata or {}))

    def restore(self, number: int) -> Version:
        """Roll back to an earlier version by committing it under the next version number, without copying files.

        Intermediate versions remain readable and restorable. This is a no-op if the target's data is already current,
        and raises an error if any of its directories has been deleted.
        """
        target, current = self.get(number), self.get()
        if missing_dirs := sorted(
            folder for folder in target.folders if not self._folder.exists(folder)
        ):
            raise FileNotFoundError(
                f"version {number} needs {', '.join(missing_dirs)}, no longer under {self.root}"
            )
        if target.folder == current.folder:
            return current
        return self._make_current(replace(target, number=current.number + 1))

    def _make_current(self, version: Version) -> Version:
        self._folder.publish_text(
            self._record(version.number), json.dumps(asdict(version), indent=1)
        )
        return version

    def retire(self, version: Version) -> None:
        """Delete the files of a superseded version published by this instance. Files from other runs are kept."""
        self._folder.discard(version.folder)
