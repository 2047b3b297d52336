"""Registry that maps job names to job functions for the CLI."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from tillworks.plans import (
    batch,
    cleaning,
    customers,
    incremental,
    ingest,
    inventory,
    learning,
    legacy,
    products,
    revenue,
    streams,
    summary,
)

_MODULES = (
    batch,
    summary,
    ingest,
    cleaning,
    legacy,
    revenue,
    customers,
    products,
    inventory,
    learning,
    incremental,
    streams,
)


def _is_job(candidate: object, module_name: str) -> bool:
    """Return whether ``candidate`` is a public function defined in the module with ``spark`` as its first parameter."""
    if (
        not inspect.isfunction(candidate)
        or candidate.__module__ != module_name
        or candidate.__name__.startswith("_")
    ):
        return False
    return next(iter(inspect.signature(candidate).parameters)) == "spark"


JOBS: dict[str, Callable[..., DataFrame]] = {
    name: job
    for module in _MODULES
    for name, job in vars(module).items()
    if _is_job(job, module.__name__)
}
