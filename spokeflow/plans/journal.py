"""Track a job's completed steps so that an interrupted run can resume."""

from __future__ import annotations

from itertools import count

from spokeflow.sources.warehouse import Warehouse

_CLOSED = "closed"


class Journal:
    """Progress log for the job's unfinished run, or for its next run if there is none.

    Steps are recorded as empty marker files alongside the tables. Markers are append-only.
    """

    def __init__(self, warehouse: Warehouse, job_name: str):
        runs_dir = warehouse.location / "journal" / job_name
        self.number = next(
            n for n in count(1) if not (runs_dir / f"{n}/{_CLOSED}").exists()
        )
        self._folder = runs_dir / str(self.number)

    def has(self, step: str) -> bool:
        """Return whether this run has completed the step."""
        return (self._folder / step).exists()

    def steps(self) -> list[str]:
        """List all steps marked in this run."""
        return self._folder.names()

    def mark(self, step: str) -> None:
        """Mark the step as completed."""
        (self._folder / step).touch()

    def close(self) -> None:
        """Close the run, so that the job's next invocation starts a new one."""
        self.mark(_CLOSED)
