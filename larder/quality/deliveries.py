"""Pre-ingestion checks on the raw text of archived deliveries.

Each check takes the archive's files and lines tables and considers only ``.csv`` files.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.entities import ENTITIES
from larder.functions.parsing import (
    csv_fields,
    fits_integer_type,
    is_blank,
    is_csv_record,
    parse_as,
)
from larder.functions.values import any_of, decode
from larder.operators.joins import join_lookup
from larder.sources.archive import filter_csv_files

# Ordered from narrowest to widest: each type accepts every value of the preceding types.
WIDENING_TYPES = ("int", "bigint", "double", "string")
_NUMERIC_TYPES = WIDENING_TYPES[:-1]


def infer_types(files_df: DataFrame, lines_df: DataFrame) -> DataFrame:
    """Infer the narrowest type that fits all non-empty values, per file and header column.

    This shows where one bad value would change the schema if loads used schema inference. Each task
    partially aggregates by file and position, so one huge file costs no more than many small ones.
    """
    line_text = F.col("line_text")
    value = F.col("value")
    string_rank = F.lit(len(_NUMERIC_TYPES))
    type_rank = F.coalesce(
        (~fits_integer_type(parse_as(value, "bigint"), "int")).cast("int"),
        F.when(parse_as(value, "double").isNotNull(), WIDENING_TYPES.index("double")),
        string_rank,
    )
    column_stats_df = (
        lines_df.filter(~is_blank(line_text))
        .select(
            "file_id", F.posexplode(csv_fields(line_text)).alias("position", "value")
        )
        .filter(value != "")
        .groupBy("file_id", "position")
        .agg(F.max(type_rank).alias("width"), F.count("*").alias("values"))
    )
    header_columns_df = filter_csv_files(files_df).select(
        "file_id",
        F.posexplode(csv_fields(F.col("header_line"))).alias("position", "column_name"),
    )
    return header_columns_df.join(
        column_stats_df, ["file_id", "position"], "left"
    ).select(
        "file_id",
        (F.col("position") + 1).alias("column_position"),
        "column_name",
        decode(F.coalesce("width", string_rank), WIDENING_TYPES).alias("inferred_type"),
        F.coalesce("values", F.lit(0)).alias("value_count"),
    )


def find_malformed_lines(files_df: DataFrame, lines_df: DataFrame) -> DataFrame:
    """Return lines that do not match their header or declared types, with the first ``reason``.

    The reasons are ``broken_quotes``, ``too_few_fields``, ``too_many_fields`` and ``bad_number``.
    """
    line_text = F.col("line_text")
    fields = F.col("fields")
    types = F.col("types")
    file_schemas_df = filter_csv_files(files_df).select(
        "file_id", "entity", "file_name", _get_declared_types().alias("types")
    )
    reason = (
        F.when(~is_csv_record(line_text), "broken_quotes")
        .when(F.size(fields) < F.size(types), "too_few_fields")
        .when(F.size(fields) > F.size(types), "too_many_fields")
        .when(
            F.array_contains(F.zip_with(fields, types, _is_invalid_number), True),
            "bad_number",
        )
    )
    return (
        join_lookup(
            lines_df.filter(~is_blank(line_text)),
            file_schemas_df,
            ["file_id"],
            spread_by=["line_id"],
        )
        .withColumn("fields", csv_fields(line_text))
        .select("line_id", "entity", "file_name", reason.alias("reason"), "line_text")
        .filter(F.col("reason").isNotNull())
    )


def find_resent_files(files_df: DataFrame, lines_df: DataFrame) -> DataFrame:
    """Return files that duplicate an earlier file of the same entity, with the original's name.

    Ingestion tracks files by name, so it loads these again. Duplicates have the same header and the
    same non-blank lines in any order, compared using the sums of two 64-bit line hashes.
    """
    line_hashes = [
        F.xxhash64(F.lit(seed), "line_text").cast("decimal(20)") for seed in (1, 2)
    ]
    digests_df = (
        lines_df.filter(~is_blank(F.col("line_text")))
        .groupBy("file_id")
        .agg(
            F.count("*").alias("line_count"),
            F.array(*map(F.sum, line_hashes)).alias("digest"),
        )
    )
    hashed_files_df = filter_csv_files(files_df).join(digests_df, "file_id")
    dedup_keys = ["entity", "header_line", "line_count", "digest"]
    first_file = F.min(F.struct("arrived_at", "file_id", "file_name")).alias("first")
    matched_df = hashed_files_df.join(
        hashed_files_df.groupBy(*dedup_keys).agg(first_file), dedup_keys
    )
    return matched_df.filter(F.col("file_id") != F.col("first.file_id")).select(
        "file_id",
        "entity",
        "file_name",
        F.col("first.file_name").alias("original_file_name"),
        "line_count",
    )


def _get_declared_types() -> Column:
    """Return the declared type of each column in a file's header, or null for unknown columns."""
    declared_types = {
        f"{entity.name}/{name}": sql_type
        for entity in ENTITIES
        for name, sql_type in entity.bronze_columns.items()
    }
    type_map = F.map_from_arrays(
        F.lit(list(declared_types)), F.lit(list(declared_types.values()))
    )
    return F.transform(
        csv_fields(F.col("header_line")),
        lambda name: type_map[F.concat_ws("/", "entity", name)],
    )


def _is_invalid_number(field: Column, declared: Column) -> Column:
    parse_failures = (
        (declared == t) & parse_as(field, t).isNull() for t in _NUMERIC_TYPES
    )
    return (field != "") & any_of(parse_failures)
