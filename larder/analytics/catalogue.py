"""Product catalogue history, rebuilt from bronze because silver keeps only the latest version."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from larder.entities import LINES, PRODUCTS
from larder.operators.dedup import latest_by_key
from larder.operators.joins import join_lookup
from larder.plans.cleaning import get_valid_rows
from larder.sources.scratch import materialize

_TRACKED_COLUMNS = ("product_name", "aisle_id", "department_id")


def build_product_versions(raw_products: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of product name, aisle and department, versioned by batch.

    Reverting to earlier values creates a new version. Rows are first deduplicated by product and
    batch, so no window partition has more rows than there are batches.
    """
    deduplicated = latest_by_key(
        get_valid_rows(PRODUCTS, raw_products), ["product_id", "batch_id"]
    )
    window = Window.partitionBy("product_id").orderBy("batch_id")
    values = F.struct(*_TRACKED_COLUMNS)
    changes = deduplicated.withColumn(
        "changed", ~values.eqNullSafe(F.lag(values).over(window))
    )
    return changes.filter("changed").select(
        "product_id",
        F.row_number().over(window).alias("version_no"),
        *_TRACKED_COLUMNS,
        F.col("batch_id").alias("from_batch"),
        F.lead("batch_id").over(window).alias("to_batch"),
    )


def join_lines_to_product_versions(
    raw_lines: DataFrame, raw_products: DataFrame
) -> DataFrame:
    """Join each order line to its product version as of the line's first batch.

    ``moved_since`` flags products that are now in a different aisle or department. Each product's
    versions are collected into an array, so the point-in-time lookup needs only an equi-join.
    """
    version = F.struct("from_batch", "version_no", *_TRACKED_COLUMNS)
    histories = build_product_versions(raw_products).groupBy("product_id")
    histories = materialize(histories.agg(F.collect_list(version).alias("versions")))
    lines = (
        get_valid_rows(LINES, raw_lines)
        .groupBy(*LINES.keys)
        .agg(F.expr("min(batch_id) batch_id"))
    )
    joined = join_lookup(
        lines, histories, ["product_id"], "left", skew_like=raw_lines
    ).withColumns(
        {
            "then": F.expr(
                "array_max(filter(versions, one -> one.from_batch <= batch_id))"
            ),
            "now": F.array_max("versions"),
        }
    )
    moved = F.expr(
        "`then`.aisle_id != now.aisle_id OR `then`.department_id != now.department_id"
    )
    as_of_columns = (f"then.{name}" for name in ("version_no", *_TRACKED_COLUMNS))
    return joined.select(
        *LINES.keys, "batch_id", *as_of_columns, moved.cast("int").alias("moved_since")
    )
