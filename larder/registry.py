"""Registry of built-in queries. Each takes a session and a data path and returns a DataFrame."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from larder.analytics import queries as analytics
from larder.models import queries as models
from larder.plans import (
    bronze_queries,
    silver_queries,
)
from larder.quality import queries as quality
from larder.streaming import queries as streaming

_MODULES = (
    bronze_queries,
    silver_queries,
    quality,
    analytics,
    streaming,
    models,
)

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: member
    for module in _MODULES
    for name, member in vars(module).items()
    if inspect.isfunction(member)
    and inspect.getmodule(member) is module
    and name[0] != "_"
}
