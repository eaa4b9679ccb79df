"""Timestamps and labels that identify job runs."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column

from changeloom.functions.time import timestamp_literal

# Predefined queries report as of REPORT_TIME and replay feeds with one run per REPLAY_TIMES entry.
REPORT_TIME = datetime(2025, 7, 1)
REPLAY_TIMES = (datetime(2025, 3, 1), datetime(2025, 5, 1), REPORT_TIME)

SCHEDULED_LABEL_PREFIX = "run-"


@dataclass(frozen=True)
class Run:
    """A single job run: `at` timestamps its output rows, and `label` identifies its writes.

    A table commits each label only once, which makes reruns and restarts idempotent.
    """

    at: datetime
    label: str

    @classmethod
    def scheduled(cls, run_time: datetime) -> Run:
        """Create the run for a scheduled time. Scheduled run labels sort chronologically."""
        return cls(run_time, f"{SCHEDULED_LABEL_PREFIX}{run_time:%Y%m%dT%H%M%S}")

    def step(self, name: str) -> Run:
        """Create a step with its own label, so this run can write to the same table again."""
        return Run(self.at, f"{self.label}-{name}")

    def precedes(self, label: str | None) -> bool:
        """Whether a label is that of a scheduled run with a later time."""
        return (label or "").startswith(SCHEDULED_LABEL_PREFIX) and Run.scheduled(
            self.at
        ).label < label

    @property
    def time(self) -> Column:
        """The run timestamp as a literal column."""
        return timestamp_literal(self.at)


REPORT_RUN = Run.scheduled(REPORT_TIME)
