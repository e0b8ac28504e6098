"""Track completed stages so that a restarted run can resume where it stopped."""

import hashlib
import logging
from collections.abc import Callable, Iterable

from formbook.sources.store import Store

log = logging.getLogger(__name__)


class InputChangedError(ValueError):
    """Raised when a stage that cannot be rerun was already completed with different inputs."""


def compute_run_id(run_inputs: Iterable[object]) -> str:
    """Return a deterministic run ID by hashing ``run_inputs``, such as input signatures and settings."""
    return hashlib.sha256("\n".join(map(str, run_inputs)).encode()).hexdigest()


class StageJournal:
    """Keeps one marker file per stage under ``<root>/_journal/<job>`` with the ID of the last run to complete it.

    The same ``run_inputs`` resume a run; different ones restart from the first stage.
    """

    def __init__(
        self, store: Store, job: str, run_inputs: Iterable[object] = ()
    ) -> None:
        self._folder = store.folder
        self._job = job
        self._run = compute_run_id(run_inputs)
        self._resuming = True

    def once(self, stage: str, func: Callable[[], object]) -> None:
        """Call ``func`` unless this run already completed the stage and all earlier ones. Exceptions propagate."""
        marker_path = f"_journal/{self._job}/{stage}"
        completed_run_id = self._folder.read_text(marker_path)
        if self._resuming and completed_run_id == self._run:
            log.info("%s: stage %s has finished before", self._job, stage)
            return
        log.info("%s: stage %s starts", self._job, stage)
        self._resuming = False
        if completed_run_id:
            self._folder.write_text(marker_path, "")
        func()
        self._folder.write_text(marker_path, self._run)

    def once_for_good(self, stage: str, func: Callable[[], object]) -> None:
        """Like ``once``, for a stage that later work depends on: raise if it was completed with different inputs."""
        if self._folder.read_text(f"_journal/{self._job}/{stage}") not in (
            "",
            self._run,
        ):
            raise InputChangedError(
                f"the inputs of {self._job} have changed since its stage {stage}; start it under a new output root"
            )
        self.once(stage, func)
