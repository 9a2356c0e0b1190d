"""Readers for a data folder's tables: bronze history, archived deliveries and data dictionaries."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from larder.entities import ENTITIES, Columns, Entity, to_ddl

LANDING_FILES_SCHEMA: Columns = {
    "file_id": "bigint",
    "entity": "string",
    "file_name": "string",
    "header_line": "string",
    "batch_id": "bigint",
    "arrived_at": "timestamp_ntz",
}
LANDING_LINES_SCHEMA: Columns = {
    "line_id": "bigint",
    "file_id": "bigint",
    "line_text": "string",
}
DATA_DICTIONARIES_SCHEMA: Columns = {"file_name": "string", "json_text": "string"}
PRODUCT_REPAIRS_SCHEMA: Columns = {
    "repair_id": "bigint",
    "product_id": "bigint",
    "batch_id": "bigint",
    "aisle_id": "string",
    "department_id": "string",
}
ERASURE_REQUESTS_SCHEMA: Columns = {"request_id": "bigint", "user_id": "bigint"}


@dataclass(frozen=True)
class Dataset:
    """Reads the tables at ``<path>/<name>.parquet``, each a single file or a folder of files."""

    spark: SparkSession
    path: str

    def table(self, name: str, columns: Columns | None = None) -> DataFrame:
        """Read a table with ``columns`` as its schema, or infer the schema if omitted."""
        reader = (
            self.spark.read
            if columns is None
            else self.spark.read.schema(to_ddl(columns))
        )
        return reader.parquet(f"{self.path}/{name}.parquet")

    def bronze(self, entity: Entity) -> DataFrame:
        return self.table(f"bronze_{entity.name}", entity.bronze_columns)

    def bronze_tables(self) -> dict[Entity, DataFrame]:
        return {entity: self.bronze(entity) for entity in ENTITIES}

    def bronze_as_stored(self) -> dict[str, DataFrame]:
        """Return the bronze tables by name, with schemas inferred from their files."""
        return {entity.name: self.table(f"bronze_{entity.name}") for entity in ENTITIES}

    def landing_files(self) -> DataFrame:
        return self.table("landing_files", LANDING_FILES_SCHEMA)

    def landing_lines(self) -> DataFrame:
        return self.table("landing_lines", LANDING_LINES_SCHEMA)

    def data_dictionaries(self) -> DataFrame:
        return self.table("data_dictionaries", DATA_DICTIONARIES_SCHEMA)

    def product_repairs(self) -> DataFrame:
        return self.table("product_repairs", PRODUCT_REPAIRS_SCHEMA)

    def erasure_requests(self) -> DataFrame:
        return self.table("erasure_requests", ERASURE_REQUESTS_SCHEMA)
