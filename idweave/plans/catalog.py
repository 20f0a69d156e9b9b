"""Registry of the jobs that run on a data directory, keyed by name for the CLI."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from idweave.plans import (
    activity,
    audits,
    campaigns,
    ingestion,
    learned,
    maintenance,
    policies,
    resolution,
    serving,
    streams,
    structure,
    supplied_graph,
)

_JOB_MODULES = (
    resolution,
    ingestion,
    supplied_graph,
    policies,
    maintenance,
    serving,
    activity,
    campaigns,
    audits,
    structure,
    streams,
    learned,
)


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the job modules' public functions by name. Each takes (spark, data_dir) plus optional parameters."""
    return {
        name: member
        for module in _JOB_MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
