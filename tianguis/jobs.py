"""Registry of jobs by name, used by the CLI."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from tianguis.plans import (
    basket,
    catalog,
    dashboard,
    grids,
    ingestion,
    learning,
    national,
    news,
    reports,
    revisions,
    series,
    staging,
    warehouse,
)
from tianguis.streaming import boards, store

JOB_MODULES = (
    *(ingestion, grids, staging, catalog, warehouse, reports, dashboard, revisions),
    *(series, national, basket, news, learning, store, boards),
)

# Every public function defined in these modules is registered as a job.
JOBS: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in JOB_MODULES
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and name[0] != "_"
}
