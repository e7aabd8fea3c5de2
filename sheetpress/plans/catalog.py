"""Registry of built-in jobs, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from sheetpress.plans import (
    contents,
    conversions,
    folders,
    layouts,
    ledger,
    sections,
    streams,
    workbooks,
)

_MODULES = (
    conversions,
    workbooks,
    sections,
    contents,
    layouts,
    folders,
    ledger,
    streams,
)

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: job
    for module in _MODULES
    for name, job in vars(module).items()
    if inspect.isfunction(job)
    and job.__module__ == module.__name__
    and not name.startswith("_")
}
