"""Column expression helpers shared by the load jobs and reports."""

import operator
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

# The business's weekday names, for order_dow 0 (Sunday) to 6.
DAY_NAMES = ("domingo", "segunda", "terca", "quarta", "quinta", "sexta", "sabado")

MAX_GAP_DAYS = 365


def decode(code: Column, labels: Sequence[str]) -> Column:
    """Return the label at zero-based index ``code``, or null for a null or out-of-range code."""
    return F.get(F.lit(list(labels)), code)


def normalize_name(name: Column) -> Column:
    """Lowercase the name and trim surrounding spaces. Tabs and other whitespace are preserved."""
    return F.lower(F.trim(name))


def flag(condition: Column) -> Column:
    """Return 1 where the condition is true, and 0 where it is false or null."""
    return F.when(condition, 1).otherwise(0)


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with logical OR."""
    return reduce(operator.or_, conditions)


def any_null(columns: Iterable[str]) -> Column:
    """Check whether any of the named columns is null."""
    return any_of(F.isnull(name) for name in columns)


def total(value: Column | str) -> Column:
    """Sum the values, returning 0 instead of null for empty or all-null input."""
    return F.coalesce(F.sum(value), F.lit(0))


def valid_gap_days() -> Column:
    """Return a silver order's days since the prior one; null for first orders or out of range."""
    gap = F.col("days_since_prior_order")
    return F.when((F.col("is_first_order") == 0) & gap.between(0, MAX_GAP_DAYS), gap)
