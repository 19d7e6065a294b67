"""Registry of the predefined queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tapewatch.plans import (
    archive,
    batch,
    contagion,
    depth,
    history,
    learned,
    live,
    monitoring,
    serving,
    speed,
    studies,
)

# Every public function defined in these modules is registered as a query.
QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in (
        batch,
        speed,
        serving,
        monitoring,
        archive,
        history,
        depth,
        contagion,
        live,
        learned,
        studies,
    )
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}
