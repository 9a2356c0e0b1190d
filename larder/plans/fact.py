"""DataFrame transformations for the order-line fact table and its three aggregates."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.entities import ENTITIES, FACT_COLUMNS, GOLD_COLUMNS, LINES, ORDERS, Entity
from larder.functions.values import DAY_NAMES, decode
from larder.operators.joins import fits_broadcast, join_lookup
from larder.operators.layout import cluster_and_join_lookup
from larder.operators.narrowing import KeyFilter, prefilter_by_key, filter_by_any_key
from larder.operators.packing import BitPacker, compute_column_ranges
from larder.plans.cleaning import clean, get_valid_rows

AGGREGATE_KEYS = {
    "product_sales": ["product_id", "product_name"],
    "demand_by_time": ["order_hour_of_day", "order_dow"],
    "basket_size": ["order_id"],
}


@dataclass(frozen=True)
class SilverTables:
    """The five cleaned silver tables.

    ``raw_lines`` and ``raw_orders`` are set when ``lines`` and ``orders`` are lazily derived from
    them, so that skewed keys and value ranges can be found without cleaning the data twice.
    """

    aisles: DataFrame
    departments: DataFrame
    products: DataFrame
    orders: DataFrame
    lines: DataFrame
    raw_lines: DataFrame | None = None
    raw_orders: DataFrame | None = None

    @classmethod
    def from_bronze(cls, bronze_tables: Mapping[Entity, DataFrame]) -> SilverTables:
        """Build silver as an unmaterialized view of bronze, for ad hoc queries."""
        cleaned_tables = (clean(entity, bronze_tables[entity]) for entity in ENTITIES)
        return cls(*cleaned_tables, bronze_tables[LINES], bronze_tables[ORDERS])

    def for_lines(
        self, lines_df: DataFrame, order_filter: KeyFilter | None = None
    ) -> SilverTables:
        """Return a copy with only these materialized lines, prefiltering a large orders table.

        Pass an ``order_filter`` matching all required orders to avoid building one from the lines.
        """
        if fits_broadcast(self.orders):
            orders_df = self.orders
        elif order_filter is None:
            orders_df = prefilter_by_key(self.orders, lines_df, "order_id")
        else:
            orders_df = filter_by_any_key(self.orders, {"order_id": order_filter})
        raw_tables = {"raw_lines": None, "raw_orders": self._scanned_orders()}
        return replace(self, orders=orders_df, lines=lines_df, **raw_tables)

    def catalogue(self) -> DataFrame:
        """Join products to their aisle and department names, dropping unmatched products."""
        products_df = self.products.drop("load_date", "batch_id")
        for key, dimension_df in (
            ("department_id", self.departments),
            ("aisle_id", self.aisles),
        ):
            products_df = join_lookup(
                products_df,
                dimension_df.drop("batch_id"),
                [key],
                spread_by=["product_id"],
                skew_like=self.products,
            )
        return products_df

    def with_orders(
        self, lines_df: DataFrame, *columns: str, how: str = "inner"
    ) -> DataFrame:
        """Join lines to their orders, adding the named order columns."""
        return self.look_up(
            lines_df, self.orders.select("order_id", *columns), "order_id", how
        )

    def fact(self, *columns: str, files: int | None = None) -> DataFrame:
        """Build the fact table: one row per line with a matching order and catalogue product.

        Selecting fewer columns makes the lookups smaller and more likely to be broadcast.
        If ``files`` is set, the result is clustered into that many ranges by product and order.
        """
        columns = columns or tuple(FACT_COLUMNS)
        required_columns = dict.fromkeys(
            "order_dow" if name == "day_name" else name for name in columns
        )
        lookup_columns = [
            name for name in required_columns if name not in self.lines.columns
        ]
        joined_df = self.with_orders(
            self.lines, *(c for c in lookup_columns if c in ORDERS.silver_columns)
        )
        bound = (
            self.products
            if "product_name" in columns
            else self.products.drop("product_name")
        )
        if files is None:
            enriched_df = self._with_catalogue(
                joined_df, ["order_id", *required_columns], bound
            )
        else:
            keys = ["product_id", "order_id"]
            enriched_df = cluster_and_join_lookup(
                joined_df, self.catalogue(), keys, files, self.lines, bound
            )
        return (
            with_day_name(enriched_df) if "day_name" in columns else enriched_df
        ).select(*columns)

    def per_product(self, *aggregates: Column) -> DataFrame:
        """Aggregate the fact rows by product and add the catalogue columns.

        Lines are aggregated first, so the catalogue join processes only one row per product.
        """
        totals_df = (
            self.with_orders(self.lines, "user_id")
            .groupBy("product_id")
            .agg(*aggregates)
        )
        return totals_df.join(self.catalogue(), "product_id")

    def look_up(
        self,
        lines_df: DataFrame,
        lookup_df: DataFrame,
        join_key: str,
        how: str = "inner",
        bound: DataFrame | None = None,
        spread_by: Sequence[str] = LINES.keys,
    ) -> DataFrame:
        """Apply ``join_lookup`` to rows derived from the order lines, on one of their two keys."""
        source_lines_df = self._scanned_lines()
        skew_options = {
            "spread_by": spread_by,
            "skew_like": source_lines_df,
            "by_row_count": True,
        }
        return join_lookup(
            lines_df, lookup_df, [join_key], how, bound=bound, **skew_options
        )

    def _scanned_orders(self) -> DataFrame:
        return self.orders if self.raw_orders is None else self.raw_orders

    def _scanned_lines(self) -> DataFrame:
        return (
            self.lines
            if self.raw_lines is None
            else get_valid_rows(LINES, self.raw_lines)
        )

    def _with_catalogue(
        self, lines_df: DataFrame, required_columns: Sequence[str], bound: DataFrame
    ) -> DataFrame:
        """Join the product catalogue, bit-packing ``required_columns`` if the shuffle is large."""
        source_lines_df = self._scanned_lines()
        source_orders_df = self._scanned_orders()
        if (
            lines_df.isStreaming
            or fits_broadcast(bound)
            or fits_broadcast(source_lines_df)
        ):
            return self.look_up(lines_df, self.catalogue(), "product_id", bound=bound)
        columns_to_pack = [
            name for name in dict.fromkeys(required_columns) if name != "product_id"
        ]
        order_columns = [
            name for name in columns_to_pack if name not in source_lines_df.columns
        ]
        packer = BitPacker(
            [
                *compute_column_ranges(source_lines_df, columns_to_pack),
                *compute_column_ranges(source_orders_df, order_columns),
            ]
        )
        packed_df = packer.pack(lines_df)
        spread_by = [
            name for name in packed_df.columns if name in (*packer.words, *LINES.keys)
        ]
        enriched_df = self.look_up(
            packed_df, self.catalogue(), "product_id", "inner", bound, spread_by
        )
        return packer.unpack(enriched_df)


def with_day_name(df: DataFrame) -> DataFrame:
    """Add the weekday name. Call this after the last shuffle to avoid shuffling the strings."""
    return df.withColumn("day_name", decode(F.col("order_dow"), DAY_NAMES))


def build_sales_aggregates() -> list[Column]:
    """Return aggregate expressions for the line count and the mean of non-null reorder flags."""
    return [F.count("*").alias("total_sales"), F.avg("reordered").alias("reorder_rate")]


def product_sales(fact: DataFrame) -> DataFrame:
    """Compute sales metrics for each product sold."""
    return _aggregate("product_sales", fact)


def demand_by_time(fact: DataFrame) -> DataFrame:
    """Count order lines (not orders) by hour of day and weekday."""
    return _aggregate("demand_by_time", fact)


def basket_size(fact: DataFrame) -> DataFrame:
    """Count the lines in each order."""
    return _aggregate("basket_size", fact)


def compute_aggregate_deltas(
    aggregate_name: str, fact: DataFrame, sign: Column | int = 1
) -> DataFrame:
    """Compute each fact row's delta to an aggregate's sums. A ``sign`` of -1 retracts the row."""
    sign = F.lit(sign).cast("bigint")
    reordered = F.col("reordered")
    deltas = {"line_count": sign}
    if aggregate_name == "product_sales":
        flag_count_delta = F.when(reordered.isNotNull(), sign)
        deltas = {
            "total_sales": sign,
            "flag_sum": sign * reordered,
            "flag_count": flag_count_delta,
        }
    return fact.withColumns(deltas).select(*AGGREGATE_KEYS[aggregate_name], *deltas)


def sum_aggregate_deltas(aggregate_name: str, deltas_df: DataFrame) -> DataFrame:
    """Sum deltas into an aggregate, retaining its intermediate sums.

    The input may combine ``compute_aggregate_deltas`` output with earlier results of this function.
    """
    keys = AGGREGATE_KEYS[aggregate_name]
    count_column, *other_measures = (
        column for column in deltas_df.columns if column not in keys
    )
    totals_df = deltas_df.groupBy(*keys).agg(
        *(F.sum(column).alias(column) for column in (count_column, *other_measures))
    )
    if other_measures:
        totals_df = totals_df.withColumn(
            "reorder_rate", F.try_divide("flag_sum", "flag_count")
        )
    return totals_df.filter(F.col(count_column) > 0)


def _aggregate(aggregate_name: str, fact: DataFrame) -> DataFrame:
    return sum_aggregate_deltas(
        aggregate_name, compute_aggregate_deltas(aggregate_name, fact)
    ).select(*GOLD_COLUMNS[aggregate_name])
