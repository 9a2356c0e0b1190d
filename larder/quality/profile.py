"""Profile any set of named tables: row counts, duplicates, schemas and column statistics."""

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StructField

from larder.functions.values import total
from larder.operators.combine import union_with_source_label
from larder.operators.dedup import count_duplicates
from larder.session import create_literal_df


def profile_tables(
    tables: Mapping[str, DataFrame], layer: str, run_ts: datetime
) -> DataFrame:
    """Count rows, columns and duplicates per table. Three identical rows count as two duplicates."""

    def profile_table(df: DataFrame) -> DataFrame:
        return count_duplicates(df).select(
            F.lit(layer).alias("layer"),
            F.lit(run_ts.isoformat()).cast("timestamp_ntz").alias("run_ts"),
            total("copies").alias("total_records"),
            total(F.col("copies") - 1).alias("duplicates"),
            F.lit(len(df.columns)).alias("column_count"),
        )

    return union_with_source_label(
        {name: profile_table(df) for name, df in tables.items()}
    )


def list_schemas(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per table and column, with its ``actual_type``."""
    spark = next(iter(tables.values())).sparkSession
    rows = [(name, *column) for name, df in tables.items() for column in df.dtypes]
    schema = dict.fromkeys(("table_name", "column_name", "actual_type"), "string")
    return create_literal_df(spark, rows, schema)


def describe_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute typed summary statistics for each column in a single pass over each table.

    Numeric columns get a mean, sample standard deviation, min and max. All other columns get their
    min and max as strings. Nulls are excluded from all statistics.
    """

    def describe_table(df: DataFrame) -> DataFrame:
        summary_df = df.agg(
            F.array(*map(_build_column_statistics, df.schema)).alias("columns")
        )
        return summary_df.select(F.inline("columns"))

    return union_with_source_label(
        {name: describe_table(df) for name, df in tables.items()}
    )


def _build_column_statistics(field: StructField) -> Column:
    value = F.col(f"`{field.name}`")
    numeric_stats = dict.fromkeys(
        ("mean", "stddev", "min_number", "max_number"), F.lit(None)
    )
    text_stats = dict.fromkeys(("min_text", "max_text"), F.lit(None))
    if isinstance(field.dataType, NumericType):
        numeric_stats = dict(
            zip(
                numeric_stats,
                (F.avg(value), F.stddev(value), F.min(value), F.max(value)),
            )
        )
    else:
        text_stats = dict(zip(text_stats, (F.min(value), F.max(value))))
    return F.struct(
        F.lit(field.name).alias("column_name"),
        F.count(value).alias("value_count"),
        *(stat.cast("double").alias(name) for name, stat in numeric_stats.items()),
        *(stat.cast("string").alias(name) for name, stat in text_stats.items()),
    )
