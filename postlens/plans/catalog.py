"""Registry of all jobs, keyed by name."""

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

from postlens.plans import (
    accounts,
    activity,
    audience,
    collection,
    daily,
    estimates,
    landing,
    learning,
    master,
    report,
    scoring,
    storage,
    streams,
    terms,
    text,
    topics,
    trends,
)

MODULES = (
    daily,
    landing,
    collection,
    storage,
    text,
    scoring,
    learning,
    trends,
    activity,
    accounts,
    audience,
    terms,
    topics,
    estimates,
    streams,
    report,
    master,
)


def discover_jobs(*modules: ModuleType) -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in ``modules`` whose first parameters are ``spark`` and ``tables``."""
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "tables"]
    }


JOBS = discover_jobs(*MODULES)
