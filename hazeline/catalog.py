"""Registry of the queries, jobs and streams that can be run by name."""

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

from hazeline.jobs import (
    admission,
    deliveries,
    findings,
    logs,
    models,
    panel,
    state,
    study,
    updates,
    warehouse,
)
from hazeline.plans import (
    archives,
    baselines,
    dashboard,
    event_study,
    exploration,
    quality,
    stages,
    stations,
)
from hazeline.streaming import log_entries, readings, station_files


def _discover_commands(*modules: ModuleType) -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in `modules` whose first parameter is `spark`, keyed by name."""
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and next(iter(inspect.signature(function).parameters)) == "spark"
    }


QUERIES = _discover_commands(
    stations, stages, event_study, baselines, exploration, quality, archives, dashboard
)
JOBS = _discover_commands(
    study,
    deliveries,
    admission,
    logs,
    state,
    panel,
    findings,
    warehouse,
    updates,
    models,
)
STREAMS = _discover_commands(station_files, readings, log_entries)
COMMANDS = JOBS | STREAMS | QUERIES
