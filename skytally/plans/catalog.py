"""Registry of all plans by name, used by the CLI and the tests."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from skytally.plans import (
    collection,
    dashboard,
    loading,
    migration,
    monitoring,
    quality,
    reports,
    similarity,
    streams,
    warehouse,
)

_MODULES = (
    collection,
    quality,
    loading,
    migration,
    warehouse,
    reports,
    monitoring,
    dashboard,
    similarity,
    streams,
)

PLANS: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: plan
    for module in _MODULES
    for name, plan in vars(module).items()
    if inspect.isfunction(plan)
    and plan.__module__ == module.__name__
    and not name.startswith("_")
}
