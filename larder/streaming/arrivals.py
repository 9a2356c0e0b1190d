"""Hourly monitoring of ingestion volume."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from larder.functions.parsing import is_blank
from larder.operators.joins import join_lookup
from larder.plans.lakehouse import Lakehouse
from larder.sources.archive import filter_csv_files
from larder.sources.tables import Table
from larder.streaming.increments import for_each_increment


def get_arrivals_table(lakehouse: Lakehouse) -> Table:
    """Return the table of line, blank line and byte counts per entity and hourly window."""
    count_columns = dict.fromkeys(("line_count", "blank_lines", "byte_count"), "bigint")
    return lakehouse.gold(
        "arrivals",
        {"entity": "string", "window_start": "timestamp_ntz", **count_columns},
    )


def start_arrivals_stream(
    lakehouse: Lakehouse,
    files_df: DataFrame,
    lines_df: DataFrame,
    checkpoint: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Update the arrivals table from a stream of lines, using file arrival time as event time.

    The state is one row per entity and hour, small enough to retain indefinitely. No watermark is
    used, so late lines are always counted and the current hour is always included.
    """
    arrival_times_df = filter_csv_files(files_df).select(
        "file_id", "entity", "arrived_at"
    )
    timestamped_df = join_lookup(
        lines_df, arrival_times_df, ["file_id"], spread_by=["line_id"]
    )
    counts_df = timestamped_df.groupBy("entity", F.window("arrived_at", "1 hour")).agg(
        F.count("*").alias("line_count"),
        F.count_if(is_blank(F.col("line_text"))).alias("blank_lines"),
        F.sum(F.octet_length("line_text")).alias("byte_count"),
    )
    table = get_arrivals_table(lakehouse)
    hourly_df = counts_df.withColumn("window_start", F.col("window.start")).select(
        *table.columns
    )
    return for_each_increment(
        hourly_df, table.overwrite, checkpoint, trigger_interval, "complete"
    )
