"""Helpers for comparing results and for building small data folders."""

import math
from datetime import date
from pathlib import Path
from typing import NamedTuple

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from larder.definitions import expand_sql
from larder.entities import ENTITIES
from larder.plans import fact
from larder.plans.lakehouse import Lakehouse
from larder.sources import dataset

TABLE_SCHEMAS = {
    f"bronze_{entity.name}": entity.bronze_columns for entity in ENTITIES
} | {
    "landing_files": dataset.LANDING_FILES_SCHEMA,
    "landing_lines": dataset.LANDING_LINES_SCHEMA,
    "data_dictionaries": dataset.DATA_DICTIONARIES_SCHEMA,
    "product_repairs": dataset.PRODUCT_REPAIRS_SCHEMA,
    "erasure_requests": dataset.ERASURE_REQUESTS_SCHEMA,
}

ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}


class Crash(Exception):
    """Raised to simulate an application crash."""


def day(day_of_month: int) -> date:
    return date(2025, 1, day_of_month)


def write_text_file(path: Path, *lines: str, ending: str = "\n") -> None:
    """Write a text file, creating parent directories as needed."""
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes("".join(line + ending for line in lines).encode())


def write_data_folder(folder: Path, **tables: list[tuple]) -> str:
    """Write each table as Parquet and return the folder path. Omitted tables are written empty."""
    folder.mkdir(exist_ok=True)
    for name, columns in TABLE_SCHEMAS.items():
        schema = pa.schema(
            {column: ARROW_TYPES[sql_type] for column, sql_type in columns.items()}
        )
        records = [dict(zip(columns, row, strict=True)) for row in tables.get(name, [])]
        pq.write_table(
            pa.Table.from_pylist(records, schema), folder / f"{name}.parquet"
        )
    return str(folder)


class Outcome(NamedTuple):
    """A query's result, with the data folder it was computed from."""

    result: pa.Table
    data_dir: str

    def ask(self, statement: str) -> list[tuple]:
        """Run SQL over ``result`` and the folder's tables, expanding ``$definition`` references."""
        with self._connect() as connection:
            return connection.sql(expand_sql(statement)).fetchall()

    def assert_equals(self, statement: str) -> None:
        """Assert that schema and rows match the SQL, ignoring row order (doubles to nine digits)."""
        with self._connect() as connection:
            expected = connection.sql(expand_sql(statement)).to_arrow_table()
        assert _get_column_types(self.result) == _get_column_types(
            expected
        ), _get_column_types(self.result)
        assert self.result.num_rows == expected.num_rows, (
            self.result.num_rows,
            expected.num_rows,
        )
        for actual_row, expected_row in zip(
            _sorted_rows(self.result), _sorted_rows(expected)
        ):
            assert actual_row == expected_row or all(
                map(_same, actual_row, expected_row)
            ), f"{actual_row} != {expected_row}"

    def only(self, *columns: str) -> "Outcome":
        return self._replace(result=self.result.select(columns))

    def _connect(self):
        connection = duckdb.connect()
        connection.execute("SET memory_limit = '4GB'; SET temp_directory = ''")
        for name in TABLE_SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{self.data_dir}/{name}.parquet'"
            )
        connection.register("result", self.result)
        return connection


def assert_gold_is_current(lakehouse: Lakehouse) -> None:
    """Assert that the four stored gold tables match a rebuild from the stored silver tables."""
    rebuilt_df = lakehouse.read_silver().fact()
    assert collect_sorted_rows(
        lakehouse.gold("order_fact").read()
    ) == collect_sorted_rows(rebuilt_df)
    for aggregate in (fact.product_sales, fact.demand_by_time, fact.basket_size):
        assert collect_sorted_rows(
            lakehouse.gold(aggregate.__name__).read()
        ) == collect_sorted_rows(aggregate(rebuilt_df))


def collect_sorted_rows(df: DataFrame) -> list[tuple]:
    """Collect the rows as sorted tuples, with nulls last."""
    return sort_rows(tuple(row) for row in df.collect())


def sort_rows(rows) -> list[tuple]:
    def sort_key(value):
        return (2, 0) if value is None else (1, 0) if value != value else (0, value)

    return sorted(rows, key=lambda row: [sort_key(value) for value in row])


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def get_file_mtimes(folder) -> dict[str, int]:
    """Map each file under a local folder to its modification time, for detecting rewrites."""
    files = (path for path in Path(folder).rglob("*") if path.is_file())
    return {str(path): path.stat().st_mtime_ns for path in files}


def count_files_read(df: DataFrame) -> int:
    """Execute a simple scan and return the number of files it read."""
    df.collect()
    scan = df._jdf.queryExecution().executedPlan().collectLeaves().head()
    return scan.metrics().apply("numFiles").value()


def _get_column_types(table: pa.Table) -> list[tuple]:
    return [(field.name, field.type) for field in table.schema]


def _sorted_rows(table: pa.Table):
    fields_floats_last = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    sorted_table = table.sort_by(
        [(field.name, "ascending") for field in fields_floats_last]
    )
    return zip(*(column.to_pylist() for column in sorted_table.columns))


def _same(one, other) -> bool:
    if isinstance(one, float) and isinstance(other, float):
        both_nan = math.isnan(one) and math.isnan(other)
        return both_nan or math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-12)
    return one == other
