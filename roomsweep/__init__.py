"""Multi-site room inspection planning on Spark."""

from roomsweep.config import ConflictMode, PlanConfig
from roomsweep.dataset import Dataset
from roomsweep.operators.allocation import TurnRules, allocate_rooms
from roomsweep.operators.cleaning import (
    Spelling,
    clean_bookings,
    clean_rooms,
    clean_shifts,
)
from roomsweep.operators.coverage import unchecked_rooms
from roomsweep.operators.selection import allocate_next_shift
from roomsweep.plans.jobs import PlanInputs, run_one_week, run_two_week
from roomsweep.plans.publishing import Publication
from roomsweep.plans.standard import one_week_plan, two_week_rota
from roomsweep.session import build_session
from roomsweep.sources.dialects import Dialect
from roomsweep.sources.watch import FilesChanged

__all__ = [
    "ConflictMode",
    "Dataset",
    "Dialect",
    "FilesChanged",
    "PlanConfig",
    "PlanInputs",
    "Publication",
    "Spelling",
    "TurnRules",
    "allocate_next_shift",
    "allocate_rooms",
    "build_session",
    "clean_bookings",
    "clean_rooms",
    "clean_shifts",
    "one_week_plan",
    "run_one_week",
    "run_two_week",
    "two_week_rota",
    "unchecked_rooms",
]
