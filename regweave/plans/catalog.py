"""Discover the available jobs by name."""

import inspect
from collections.abc import Callable

from regweave.plans import (
    databases,
    enrichment,
    genome,
    inference,
    matrices,
    networks,
    resources,
    scoring,
    topics,
)

JOB_MODULES = (
    networks,
    matrices,
    genome,
    topics,
    scoring,
    databases,
    enrichment,
    inference,
    resources,
)


def discover_jobs() -> dict[str, Callable]:
    """Map names to job module functions whose first parameters are ``spark`` and ``data_dir``."""
    return {
        name: function
        for module in JOB_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }


def get_job_summary(job: Callable) -> str:
    """Return the first line of a job's docstring."""
    return inspect.getdoc(job).splitlines()[0]
