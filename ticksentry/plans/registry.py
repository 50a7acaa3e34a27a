"""Discovery of named queries."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from ticksentry.plans import (
    feeds,
    ingestion,
    learning,
    lists,
    live,
    market,
    monitoring,
    orders,
)

Query = Callable[[SparkSession, str], DataFrame]


def discover_queries() -> dict[str, Query]:
    """Return this package's public functions with the signature ``(spark, data_dir)``, keyed by name."""
    return {
        name: function
        for module in (
            ingestion,
            monitoring,
            feeds,
            lists,
            market,
            orders,
            learning,
            live,
        )
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and not name.startswith("_")
        and list(inspect.signature(function).parameters) == ["spark", "data_dir"]
    }
