"""Validate tables against their data dictionaries.

A dictionary is a JSON document with the table (``tabela``), its layer (``camada``), a description
(``descricao``) and columns (``colunas``), each of which has a name (``nome``), a type (``tipo``)
and a description. Dictionaries are passed as a DataFrame of ``file_name`` and ``json_text``.
"""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from larder.entities import quoted
from larder.functions.parsing import (
    INTEGER_RANGES,
    fits_integer_type,
    parse_padded_integer,
)
from larder.operators.combine import union_all, union_with_source_label
from larder.quality.profile import list_schemas
from larder.session import create_literal_df

# Parse column entries individually so that one malformed entry does not invalidate the rest.
_DOCUMENT_SCHEMA = (
    "tabela string, camada string, descricao string, colunas array<string>"
)
_COLUMN_ENTRY_SCHEMA = "nome string, tipo string, descricao string"
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

_CHECK_KEYS = ["table_name", "column_name", "documented_type"]


def read_dictionaries(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively read the ``.json`` files in a folder, one row per file."""
    reader = spark.read.options(pathGlobFilter="*.json", recursiveFileLookup=True)
    return reader.text(folder, wholetext=True).select(
        F.col("_metadata.file_path").alias("file_name"),
        F.col("value").alias("json_text"),
    )


def find_malformed_dictionaries(dictionaries_df: DataFrame) -> DataFrame:
    """Return the dictionaries that are not a single well-formed JSON object."""
    return dictionaries_df.filter(~_is_json_object(F.col("json_text")))


def detect_schema_drift(
    dictionaries_df: DataFrame, tables: Mapping[str, DataFrame], layer: str
) -> DataFrame:
    """Classify each column as ok, missing, undocumented or a type mismatch, per dictionary."""
    documents_df = _parse_documents(dictionaries_df, tables, layer)
    actual_df = list_schemas(tables).join(documents_df.drop("colunas"), "table_name")
    return _compare_schemas(_extract_column_entries(documents_df), actual_df)


def count_type_mismatches(
    dictionaries_df: DataFrame, tables: Mapping[str, DataFrame], layer: str
) -> DataFrame:
    """Count nulls and type mismatches in each column documented as int, bigint or boolean.

    All checks on a table share one scan, regardless of how many dictionaries describe it.
    """
    return _run_type_checks(
        _extract_column_entries(_parse_documents(dictionaries_df, tables, layer)),
        tables,
    )


def audit_renamed_tables(
    dictionaries_df: DataFrame,
    tables: Mapping[str, DataFrame],
    layer: str,
    table_names: Mapping[str, str],
    column_names: Mapping[str, str],
) -> DataFrame:
    """Report schema drift for renamed tables, with ``value_count`` and ``misfit_count`` per column.

    Statuses match ``detect_schema_drift``. Dictionaries may use either the old or the new names.
    A table without a dictionary is reported as undocumented, with a null ``file_name``.
    """
    documents_df = _parse_documents(dictionaries_df, [*tables, *table_names], layer)
    documents_df = documents_df.replace(dict(table_names), subset=["table_name"])
    entries_df = _extract_column_entries(documents_df, column_names)
    actual_df = list_schemas(tables).join(
        documents_df.drop("colunas"), "table_name", "left"
    )

    def count_non_null_values(df: DataFrame) -> DataFrame:
        counts_df = df.agg(*(F.count(quoted(name)).alias(name) for name in df.columns))
        return counts_df.unpivot([], None, "column_name", "value_count")

    value_counts_df = union_with_source_label(
        {name: count_non_null_values(df) for name, df in tables.items()}
    )
    mismatches_df = _run_type_checks(entries_df, tables).select(
        "file_name", "column_name", "misfit_count"
    )
    result_columns = (
        "documented_type",
        "actual_type",
        "status",
        "value_count",
        "misfit_count",
    )
    return (
        _compare_schemas(entries_df, actual_df)
        .join(value_counts_df, ["table_name", "column_name"], "left")
        .join(mismatches_df, ["file_name", "column_name"], "left")
        .select("table_name", "file_name", "column_name", *result_columns)
    )


def _compare_schemas(entries_df: DataFrame, actual_df: DataFrame) -> DataFrame:
    status = (
        F.when(F.isnull("actual_type"), "missing")
        .when(F.isnull("listed"), "undocumented")
        .when(F.col("documented_type") == F.col("actual_type"), "ok")
        .otherwise("type_differs")
    )
    join_keys = ["file_name", "column_name", "table_name"]
    joined_df = entries_df.withColumn("listed", F.lit(True)).join(
        actual_df, join_keys, "full"
    )
    return joined_df.select(
        *join_keys, "documented_type", "actual_type", status.alias("status")
    )


def _run_type_checks(
    entries_df: DataFrame, tables: Mapping[str, DataFrame]
) -> DataFrame:
    entries_df = (
        entries_df.join(list_schemas(tables), ["table_name", "column_name"])
        .filter(F.col("documented_type").isin(*INTEGER_RANGES))
        .filter(
            F.col("actual_type").isin("tinyint", "smallint", "int", "bigint", "string")
        )
    )
    # Safe to collect: there are at most three distinct checks per table column.
    checks = entries_df.select(*_CHECK_KEYS, "actual_type").distinct().collect()
    schema = dict.fromkeys(_CHECK_KEYS, "string") | {
        "null_count": "long",
        "misfit_count": "long",
    }
    count_dfs = [create_literal_df(entries_df.sparkSession, [], schema)]
    for name, df in tables.items():
        if aggregates := [
            _build_type_check_aggregate(check)
            for check in checks
            if check.table_name == name
        ]:
            count_dfs.append(
                df.agg(F.array(*aggregates).alias("checks")).select(F.inline("checks"))
            )
    return entries_df.join(union_all(count_dfs), _CHECK_KEYS).select(
        "file_name",
        "column_name",
        "table_name",
        "documented_type",
        "null_count",
        "misfit_count",
    )


def _is_json_object(text: Column) -> Column:
    """Check that the text is exactly one JSON object.

    Spark's parser ignores trailing content, so the text is parsed inside an array, followed by a
    sentinel. The sentinel is the text's own digest, which the text itself cannot contain.
    """
    digest = F.sha2(text, 256)
    elements = F.from_json(
        F.format_string('[%s, "%s"]', text, digest),
        "array<string>",
        _STRICT_JSON_OPTIONS,
    )
    return F.get(elements, 1).eqNullSafe(digest) & text.rlike(r"\A\s*\{").eqNullSafe(
        True
    )


def _parse_documents(
    dictionaries_df: DataFrame, table_names: Iterable[str], layer: str
) -> DataFrame:
    parsed_df = dictionaries_df.filter(_is_json_object(F.col("json_text"))).select(
        "file_name", F.from_json("json_text", _DOCUMENT_SCHEMA).alias("document")
    )
    return parsed_df.filter(
        (F.col("document.camada") == layer)
        & F.col("document.tabela").isin(*table_names)
    ).select(
        "file_name", F.col("document.tabela").alias("table_name"), "document.colunas"
    )


def _extract_column_entries(
    documents_df: DataFrame, column_names: Mapping[str, str] | None = None
) -> DataFrame:
    """Extract each document's named column entries, keeping the first entry for duplicate names."""
    exploded_df = documents_df.select(
        "file_name", "table_name", F.posexplode("colunas")
    )
    entry = F.from_json("col", _COLUMN_ENTRY_SCHEMA)
    entries_df = exploded_df.withColumns(
        {"column_name": entry["nome"], "type": entry["tipo"]}
    )
    if column_names:
        entries_df = entries_df.replace(dict(column_names), subset=["column_name"])
    return (
        entries_df.dropna(subset=["column_name"])
        .groupBy("file_name", "table_name", "column_name")
        .agg(F.lower(F.min_by("type", "pos")).alias("documented_type"))
    )


def _build_type_check_aggregate(check: Row) -> Column:
    value = F.col(f"`{check.column_name}`")
    numeric_value = (
        parse_padded_integer(value, "bigint")
        if check.actual_type == "string"
        else value
    )
    valid_count = F.count_if(fits_integer_type(numeric_value, check.documented_type))
    return F.struct(
        *(F.lit(check[key]).alias(key) for key in _CHECK_KEYS),
        F.count_if(value.isNull()).alias("null_count"),
        (F.count(value) - valid_count).alias("misfit_count"),
    )
