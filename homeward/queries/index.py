"""Registry of all named queries, discovered by function signature."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from homeward.queries import (
    branches,
    changes,
    evaluation,
    exploration,
    features,
    models,
    quality,
    reports,
    serving,
    staging,
    star,
    streams,
    taxonomy,
)

_MODULES = (
    staging,
    quality,
    star,
    reports,
    branches,
    changes,
    taxonomy,
    exploration,
    features,
    evaluation,
    models,
    serving,
    streams,
)

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in _MODULES
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and not name.startswith("_")
    and list(inspect.signature(function).parameters)[:2] == ["spark", "folder"]
}
