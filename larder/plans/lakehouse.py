"""Storage locations and table definitions for each lakehouse layer."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from larder.entities import (
    ENTITIES,
    GOLD_COLUMNS,
    ORDERS,
    PRODUCTS,
    LOAD_METADATA_COLUMNS,
    Columns,
    Entity,
)
from larder.plans.cleaning import get_rejected_columns
from larder.plans.fact import SilverTables
from larder.sources.change_log import ChangeLog
from larder.sources.landing import FILE_STATUS_SCHEMA
from larder.sources.scratch import create_scratch_folder
from larder.sources.tables import IncompleteTableError, Table


@dataclass(frozen=True)
class Lakehouse:
    """Provides access to tables under one root path per layer, which may be in separate buckets."""

    spark: SparkSession
    bronze_root: str
    silver_root: str
    gold_root: str
    file_format: str = "parquet"

    @classmethod
    def under(
        cls, spark: SparkSession, root: str, file_format: str = "parquet"
    ) -> Lakehouse:
        """Create a lakehouse whose three layers are subfolders of ``root``."""
        return cls(
            spark, f"{root}/bronze", f"{root}/silver", f"{root}/gold", file_format
        )

    @classmethod
    def temporary(cls, spark: SparkSession) -> Lakehouse:
        """Create an empty lakehouse in scratch space."""
        return cls.under(spark, create_scratch_folder(spark, "lakehouse"))

    def bronze(self, entity: Entity) -> Table:
        """Return the bronze table of all ingested rows, partitioned by load date.

        ``file_name`` is null for imported history.
        """
        columns = {**entity.bronze_columns, "file_name": "string"}
        return self._table(f"{self.bronze_root}/{entity.name}", columns, "load_date")

    def manifest(self, entity: Entity) -> Table:
        """Return the manifest of landing files already ingested into bronze."""
        columns = {**FILE_STATUS_SCHEMA, "digest": "string", **LOAD_METADATA_COLUMNS}
        return self._table(f"{self.bronze_root}/manifest/{entity.name}", columns)

    def silver(self, entity: Entity) -> Table:
        """Return the silver table, one cleaned row per key. Orders are partitioned by load date."""
        partition_by = "load_date" if entity is ORDERS else None
        return self._table(
            f"{self.silver_root}/{entity.name}", entity.silver_columns, partition_by
        )

    def line_index(self) -> Table:
        """Return the index that maps each order to the silver loads that may contain its lines.

        Each entry also records the order's latest batch in that load.
        """
        columns = {"order_id": "bigint", "batch_id": "bigint", "load": "int"}
        return self._table(f"{self.silver_root}/state/line_index", columns)

    def withdrawals(self) -> Table:
        """Return the table of withdrawn deliveries."""
        return self._table(
            f"{self.silver_root}/state/withdrawals", {"batch_id": "bigint"}
        )

    def withdrawn_batches(self, after: int = -1) -> list[int]:
        """Return the batch ids from withdrawals with a load number greater than ``after``.

        Unlike a join with the table, filtering on these ids lets scans skip other batches' files.
        """
        return [
            batch_id
            for (batch_id,) in self.withdrawals().read(after).dropna().collect()
        ]

    def quarantine(self, entity: Entity) -> Table:
        """Return the table of bronze rows rejected from silver, with their rejection reasons."""
        return self._table(
            f"{self.silver_root}/quarantine/{entity.name}", get_rejected_columns(entity)
        )

    def released(self) -> Table:
        """Return the table of product rows released from quarantine, with their corrected keys."""
        corrected_key_columns = dict.fromkeys(
            ("new_aisle_id", "new_department_id"), "string"
        )
        columns = {**get_rejected_columns(PRODUCTS), **corrected_key_columns}
        return self._table(f"{self.silver_root}/state/released_products", columns)

    def gold(self, name: str, columns: Columns | None = None) -> Table:
        """Return a standard gold table, or a custom one with the given columns."""
        return self._table(f"{self.gold_root}/{name}", columns or GOLD_COLUMNS[name])

    def gold_log(self, name: str, columns: Columns, keys: Sequence[str]) -> ChangeLog:
        """Return a gold table backed by a change log."""
        return ChangeLog(
            self.spark, f"{self.gold_root}/{name}", columns, keys, self.file_format
        )

    def read_silver(self) -> SilverTables:
        """Read all five silver tables, raising ``IncompleteTableError`` if any is not loaded."""
        tables = [self.silver(entity) for entity in ENTITIES]
        if missing_paths := [table.path for table in tables if not table.exists()]:
            raise IncompleteTableError(f"not loaded yet: {', '.join(missing_paths)}")
        return SilverTables(*(table.read() for table in tables))

    def store(self, path: str, df: DataFrame) -> DataFrame:
        """Overwrite a standalone table, such as a report, and read it back."""
        table = self._table(path, dict(df.dtypes))
        table.overwrite(df)
        return table.read()

    def store_report(self, name: str, df: DataFrame) -> DataFrame:
        return self.store(f"{self.gold_root}/reports/{name}", df)

    def report(self, name: str) -> DataFrame:
        """Read a stored report."""
        return self._table(f"{self.gold_root}/reports/{name}", {}).read(
            merge_schema=True
        )

    def store_quarantined(self, name: str, df: DataFrame) -> DataFrame:
        return self.store(f"{self.silver_root}/quarantine/{name}", df)

    def _table(
        self, path: str, columns: Columns, partition_by: str | None = None
    ) -> Table:
        return Table(self.spark, path, columns, self.file_format, partition_by)
