"""Reference SQL definitions, in DuckDB's dialect, for queries with exact results.

Each is a ``.sql`` file next to its Spark implementation, written against the tables of a data
folder and not optimized for scale. They document the expected results and serve as test oracles.
Within a file, ``$name`` references another definition.
"""

import re
from functools import cache
from pathlib import Path


@cache
def _files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def has_sql(name: str) -> bool:
    return name in _files()


def sql(name: str) -> str:
    """Return the named definition as one statement that needs only the data folder's tables."""
    return expand_sql(_files()[name].read_text(encoding="utf-8"))


def expand_sql(statement: str) -> str:
    """Replace each ``$name`` in the statement with that definition, inlined as a subquery."""
    return re.sub(r"\$(\w+)", lambda match: f"(\n{sql(match[1])})", statement)
