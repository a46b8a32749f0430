"""Registry of jobs by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from dnsrollup.jobs import (
    counts,
    delivery,
    lines,
    models,
    ranges,
    reports,
    security,
    streams,
    warehouse,
)

Job = Callable[..., DataFrame]

_MODULES = (
    streams,
    counts,
    lines,
    ranges,
    delivery,
    warehouse,
    reports,
    security,
    models,
)


def all_jobs() -> dict[str, Job]:
    """Return the job modules' public functions by name, in definition order."""
    return {
        name: job
        for module in _MODULES
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and name[0] != "_"
    }
