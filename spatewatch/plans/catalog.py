"""Registry of all plans, keyed by name."""

from collections.abc import Callable
from inspect import getmembers, isfunction

from pyspark.sql import DataFrame, SparkSession

from spatewatch.plans import (
    evaluation,
    files,
    grid,
    models,
    rainfall,
    reports,
    storms,
    streams,
    upkeep,
)

PLANS: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: plan
    for module in (
        files,
        grid,
        rainfall,
        storms,
        models,
        evaluation,
        reports,
        upkeep,
        streams,
    )
    for name, plan in getmembers(module, isfunction)
    if plan.__module__ == module.__name__ and not name.startswith("_")
}
