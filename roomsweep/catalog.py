"""Registry of jobs that run on a directory of Parquet tables, keyed by their CLI names."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from roomsweep.geography import clusters, rezoning, routes, zones
from roomsweep.learning import building_groups, check_models, priorities
from roomsweep.plans import absences, dispatch, optimal, replanning, standard, variants
from roomsweep.reports import (
    access,
    audits,
    clashes,
    coverage,
    estimates,
    inspections,
    occupancy,
    staffing,
)
from roomsweep.warehouse import cleaned, ledger, quarantine, timetable

_MODULES = (
    *(cleaned, quarantine, timetable, ledger),
    *(standard, variants, dispatch, replanning, absences, optimal),
    *(coverage, staffing, clashes, access, occupancy, inspections, audits, estimates),
    *(clusters, zones, routes, rezoning),
    *(priorities, check_models, building_groups),
)

# A job is a public function defined in these modules whose first two parameters are spark and data_dir.
TABLE_JOBS: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in _MODULES
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
}
