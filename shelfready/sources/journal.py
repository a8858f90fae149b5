"""Run journal that lets an interrupted run restart from its original table versions."""

from typing import NamedTuple

from shelfready.sources.files import Folder


class StartingPoint(NamedTuple):
    """A run's sequence number within its journal and the table versions it started from."""

    run_no: int
    cache_version: int
    history_version: int


class RunJournal:
    """Tracks the start and completion of runs that share the same date and options."""

    def __init__(self, folder: Folder):
        self._started = folder / "started"
        self._finished = folder / "finished"

    def begin(self, cache_version: int, history_version: int) -> StartingPoint:
        """Return the unfinished run's starting point, or record a new one at the given versions."""
        run_no = len(self._finished.names()) + 1
        for marker in self._started.names():
            recorded_start = StartingPoint(*map(int, marker.split("-")))
            if recorded_start.run_no == run_no:
                return recorded_start
        start = StartingPoint(run_no, cache_version, history_version)
        self._started.mark("-".join(map(str, start)))
        return start

    def finish(self, start: StartingPoint) -> None:
        """Mark the run as complete, so the next call to ``begin`` starts a new run."""
        self._finished.mark(str(start.run_no))
