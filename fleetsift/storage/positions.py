"""Read positions and checkpoints for incremental loads.

A position is a poll time and an arrival sequence number rather than an event key, so late-arriving
events are still read, even weeks later.
"""

import json
from dataclasses import dataclass
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import SparkSession

from fleetsift.storage import folders


class ReadPosition(NamedTuple):
    """A high-water mark covering all polls before ``run_at``, and that poll up to ``seq`` if set."""

    run_at: datetime
    seq: int | None = None


@dataclass(frozen=True)
class PositionCheckpoint:
    """A read position persisted in a small JSON file.

    The checkpoint is saved after its load completes. If it is lost, or left empty by an interrupted
    write, the next load just rereads data that was already processed.
    """

    spark: SparkSession
    path: str

    def load(self) -> ReadPosition | None:
        text = folders.read_text(self.spark, self.path)
        if not text:
            return None
        payload = json.loads(text)
        return ReadPosition(datetime.fromisoformat(payload["run_at"]), payload["seq"])

    def save(self, position: ReadPosition) -> None:
        text = json.dumps({"run_at": position.run_at.isoformat(), "seq": position.seq})
        folders.write_text(self.spark, self.path, text)

    def rewind(self, run_at: datetime) -> None:
        """Rewind the checkpoint so the next load reprocesses the given poll and all later ones."""
        current = self.load()
        if current is not None and run_at <= current.run_at:
            self.save(ReadPosition(run_at))
