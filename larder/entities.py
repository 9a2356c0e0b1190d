"""Schemas for the five source entities and the gold tables derived from them."""

from collections.abc import Mapping
from dataclasses import dataclass

Columns = Mapping[str, str]
"""Column names mapped to their Spark SQL types, in table order."""

LOAD_METADATA_COLUMNS: Columns = {"load_date": "date", "batch_id": "bigint"}
"""Columns added to each row at ingestion: the load date and the batch id (higher is later)."""


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def to_ddl(columns: Columns) -> str:
    """Format the columns as a DDL schema string for Spark's readers."""
    return ", ".join(f"{quoted(name)} {sql_type}" for name, sql_type in columns.items())


@dataclass(frozen=True, eq=False)
class Entity:
    """A source record type, with its key columns and its schema in each layer."""

    name: str
    keys: tuple[str, ...]
    source_columns: Columns
    silver_columns: Columns

    @property
    def bronze_columns(self) -> Columns:
        return {**self.source_columns, **LOAD_METADATA_COLUMNS}


AISLES = Entity(
    name="aisles",
    keys=("aisle_id",),
    source_columns={"aisle_id": "bigint", "aisle": "string"},
    silver_columns={"aisle_id": "bigint", "aisle": "string", "batch_id": "bigint"},
)

DEPARTMENTS = Entity(
    name="departments",
    keys=("department_id",),
    source_columns={"department_id": "bigint", "department": "string"},
    silver_columns={
        "department_id": "bigint",
        "department": "string",
        "batch_id": "bigint",
    },
)

_PRODUCT_COLUMNS: Columns = {"product_id": "bigint", "product_name": "string"}

# Bronze keeps the two foreign keys as strings so invalid values can be inspected and repaired.
PRODUCTS = Entity(
    name="products",
    keys=("product_id",),
    source_columns={
        **_PRODUCT_COLUMNS,
        "aisle_id": "string",
        "department_id": "string",
    },
    silver_columns={
        **_PRODUCT_COLUMNS,
        "aisle_id": "bigint",
        "department_id": "bigint",
        **LOAD_METADATA_COLUMNS,
    },
)

_ORDER_COLUMNS: Columns = {
    "order_id": "bigint",
    "user_id": "bigint",
    "eval_set": "string",
    "order_number": "int",
    "order_dow": "int",
    "order_hour_of_day": "int",
    "days_since_prior_order": "double",
}

ORDERS = Entity(
    name="orders",
    keys=("order_id",),
    source_columns=_ORDER_COLUMNS,
    silver_columns={
        **_ORDER_COLUMNS,
        "is_first_order": "int",
        "day_name": "string",
        **LOAD_METADATA_COLUMNS,
    },
)

_LINE_COLUMNS: Columns = {
    "order_id": "bigint",
    "product_id": "bigint",
    "add_to_cart_order": "int",
    "reordered": "int",
}

LINES = Entity(
    name="order_products",
    keys=("order_id", "product_id"),
    source_columns=_LINE_COLUMNS,
    silver_columns={**_LINE_COLUMNS, **LOAD_METADATA_COLUMNS},
)

ENTITIES = (AISLES, DEPARTMENTS, PRODUCTS, ORDERS, LINES)

FACT_COLUMNS: Columns = {
    "order_id": "bigint",
    "user_id": "bigint",
    "product_id": "bigint",
    "product_name": "string",
    "department": "string",
    "aisle": "string",
    "order_hour_of_day": "int",
    "order_dow": "int",
    "day_name": "string",
    "reordered": "int",
}

GOLD_COLUMNS: Mapping[str, Columns] = {
    "order_fact": FACT_COLUMNS,
    "product_sales": {
        **_PRODUCT_COLUMNS,
        "total_sales": "bigint",
        "reorder_rate": "double",
    },
    "demand_by_time": {
        "order_hour_of_day": "int",
        "order_dow": "int",
        "line_count": "bigint",
    },
    "basket_size": {"order_id": "bigint", "line_count": "bigint"},
}
