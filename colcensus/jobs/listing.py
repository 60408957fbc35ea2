"""Job lookup by name for the CLI."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from colcensus.jobs import (
    contents,
    discovery,
    history,
    previews,
    profiles,
    quality,
    statistics,
    storage,
    streams,
    tags,
)

_MODULES = (
    profiles,
    storage,
    contents,
    statistics,
    quality,
    history,
    discovery,
    previews,
    tags,
    streams,
)


def get_all_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions of the job modules, keyed by name in definition order."""
    return {
        name: member
        for module in _MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
