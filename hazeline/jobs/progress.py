"""Progress tracking that lets an interrupted job resume from its last completed step."""

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame

from hazeline.sources.outputs import OutputFolder


class ProgressTracker:
    """Tracks the completed steps of the current run with marker files in the output folder.

    A run resumes only if it was interrupted and its `inputs` are unchanged. Otherwise a new run
    starts and every step is executed again.
    """

    def __init__(self, out: OutputFolder, inputs: str):
        self.out = out
        self.run = self._note("run")
        if self.run.rpartition(" ")[0] != inputs:
            self.run = f"{inputs} {uuid.uuid4().hex}"
            self._record("run", self.run)

    def step(self, name: str, step_fn: Callable[[], object]) -> None:
        """Call `step_fn` unless the step has already completed in this run."""
        if self._note(name) != self.run:
            step_fn()
            self._record(name, self.run)

    def table(self, name: str, write_fn: Callable[[], object]) -> DataFrame:
        """Write the table `name` as a resumable step, then read it back."""
        self.step(name, write_fn)
        return self.out.spark.read.parquet(self.out.table_path(name))

    def finish(self) -> None:
        self._record("run", "")

    def _note(self, name: str) -> str:
        marker_path = self.out.root / f"_progress/{name}"
        return marker_path.read_text() if marker_path.exists() else ""

    def _record(self, name: str, text: str) -> None:
        (self.out.root / f"_progress/{name}").write_text(text)
