"""Planning configuration and default job dates."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, datetime
from enum import StrEnum

# Dates of the current term. Jobs never read the system clock, so reruns are deterministic.
RUN_DATE = date(2026, 1, 5)
RESUME_AT = datetime(2026, 1, 7)
TRAIN_UNTIL = datetime(2026, 1, 19)
REPORT_AT = datetime(2026, 2, 2)

# Priorities up to URGENT_PRIORITY are urgent; unparseable values fall back to DEFAULT_PRIORITY.
URGENT_PRIORITY = 2
DEFAULT_PRIORITY = 5


class ConflictMode(StrEnum):
    """How conflicts are detected between a booking and a shift on the same weekday."""

    ABSOLUTE = "absolute"
    """Compare full timestamps: a booking blocks its room only on its own date."""

    WEEKLY = "weekly"
    """Compare times of day only: a booking blocks its room every week."""


@dataclass(frozen=True)
class PlanConfig:
    """Configuration for an inspection plan.

    Attributes:
        check_minutes: time to check one room in the one-week plan.
        time_factor: multiplier applied to ``check_minutes`` in the two-week rota.
        buffer_minutes: time subtracted once from each shift.
        urgent_priority: the largest priority value that counts towards a zone's score.
        conflict_mode: whether bookings block rooms by date or every week.
    """

    check_minutes: int = 10
    time_factor: float = 0.5
    buffer_minutes: int = 0
    urgent_priority: int = URGENT_PRIORITY
    conflict_mode: ConflictMode = ConflictMode.ABSOLUTE

    def __post_init__(self) -> None:
        if self.check_minutes < 1:
            raise ValueError(
                f"check_minutes must be at least 1, not {self.check_minutes}"
            )
        if not 0 < self.time_factor < float("inf"):
            raise ValueError(
                f"time_factor must be a number above 0, not {self.time_factor}"
            )
        if self.buffer_minutes < 0:
            raise ValueError(
                f"buffer_minutes must not be negative, not {self.buffer_minutes}"
            )
        if self.conflict_mode not in tuple(ConflictMode):
            raise ValueError(f"unknown conflict_mode {self.conflict_mode!r}")


DEFAULT_CONFIG = PlanConfig()
