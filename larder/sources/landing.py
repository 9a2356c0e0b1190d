"""Discovery and parsing of source CSV files in the landing folder.

Each entity has a subfolder, in which files may be nested at any depth::

    orders/batch_id=13/load_date=2025-12-11/orders_01.csv
    aisles/aisles.csv

A file is identified by its path relative to the landing folder and a digest of its lines. A touched
or re-copied file is therefore not treated as new, but different content at the same path is.

Load metadata supplied by the caller takes precedence. Otherwise it comes from the ``batch_id=...``
and ``load_date=...`` partition folders, falling back to the file's modification time (the UTC date
as the load date, and epoch milliseconds as the batch ID).

Files of the same entity may have different schemas. They are read as lines of text in splittable
scans, and each file's own header maps its fields to columns.
"""

from __future__ import annotations

import csv
import re
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import UTC, date, datetime
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from larder.entities import LOAD_METADATA_COLUMNS, Columns, Entity
from larder.functions.parsing import csv_fields, is_blank, parse_as
from larder.operators.joins import join_lookup
from larder.session import create_literal_df
from larder.sources.files import UNLIMITED_FILE_AGE, FileSystem
from larder.sources.tables import RESERVED_NAMES

SUFFIX = ".csv"
FILES_PER_LOAD = 10_000
FILE_STATUS_SCHEMA: Columns = {
    "path": "string",
    "size": "bigint",
    "modified_ms": "bigint",
}
"""Schema of a file listing. ``path`` is percent-encoded and relative to the landing folder."""

_CSV_LISTING_OPTIONS = {"pathGlobFilter": f"*{SUFFIX}", "recursiveFileLookup": True}


class LoadMetadata(NamedTuple):
    """Metadata added to each loaded row. Fields left as None are derived per file."""

    load_date: date | None = None
    batch_id: int | None = None


@dataclass(frozen=True)
class LandingFile:
    """Metadata for a CSV file in the landing folder."""

    path: str
    size: int
    modified_ms: int
    digest: str
    header_line: str
    header_is_unique: bool
    load_date: date
    batch_id: int

    @classmethod
    def of(cls, summary: Row, load_metadata: LoadMetadata) -> LandingFile:
        """Build an instance from a ``summarize_files`` row, resolving its load metadata."""
        folders = unquote(summary.path).split("/")[:-1]
        modified_at = datetime.fromtimestamp(summary.modified_ms / 1000, UTC)
        resolved = (
            {"load_date": modified_at.date(), "batch_id": summary.modified_ms}
            | dict(folder.split("=", 1) for folder in folders if "=" in folder)
            | {
                name: value
                for name, value in load_metadata._asdict().items()
                if value is not None
            }
        )
        load_date = date.fromisoformat(str(resolved["load_date"]))
        batch_id = int(resolved["batch_id"])
        return cls(**summary.asDict(), load_date=load_date, batch_id=batch_id)

    @property
    def name(self) -> str:
        """The original file name, decoded twice as the stored name may also be percent-encoded."""
        return unquote(unquote(self.path.rpartition("/")[2]))

    @property
    def header(self) -> list[str]:
        return next(csv.reader([self.header_line]), [])


class LandingFolder:
    """Lists and reads the ``.csv`` files under ``root``, ignoring other file extensions."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.storage = FileSystem(spark, root)

    def listing(self, entity: Entity) -> DataFrame:
        """List the entity's files as ``FILE_STATUS_SCHEMA`` rows, without opening them."""
        if not self.storage.exists(folder := self._folder(entity)):
            return create_literal_df(self.spark, [], FILE_STATUS_SCHEMA)
        return self._sighted(
            self.spark.read.load(folder, "binaryFile", **_CSV_LISTING_OPTIONS)
        )

    def scan(self, paths: Sequence[str]) -> DataFrame:
        """Read each ``line`` with its position (``place``) and ``FILE_STATUS_SCHEMA`` columns."""
        full_paths = (f"{self.root}/{unquote(path)}" for path in paths)
        escaped = [
            re.sub(r"([\\*?\[\]{}])", r"\\\1", full_path) for full_path in full_paths
        ]
        return with_line_positions(
            self._lines(self.spark.read.text(escaped, recursiveFileLookup=True))
        )

    def stream(self, entity: Entity) -> DataFrame:
        """Stream the lines of the entity's existing and newly arriving files.

        Unlike with ``scan``, the caller must apply ``with_line_positions`` to each micro-batch.
        """
        self.storage.make_folder(folder := self._folder(entity))
        limits = {
            "maxFilesPerTrigger": FILES_PER_LOAD,
            "maxFileAge": UNLIMITED_FILE_AGE,
        }
        return self._lines(
            self.spark.readStream.options(**_CSV_LISTING_OPTIONS, **limits).text(folder)
        )

    def _folder(self, entity: Entity) -> str:
        if not self.storage.exists(self.root):
            raise FileNotFoundError(f"there is no landing folder at {self.root}")
        return f"{self.root}/{entity.name}"

    def _lines(self, text_df: DataFrame) -> DataFrame:
        return self._sighted(
            text_df, "value AS line", "_metadata.file_block_start AS split"
        )

    def _sighted(self, df: DataFrame, *columns: str) -> DataFrame:
        prefix = f"{self.storage.uri(self.root).rstrip('/')}/"
        return df.selectExpr(
            *columns,
            f"substring(_metadata.file_path, {len(prefix) + 1}) AS path",
            "_metadata.file_size AS size",
            "unix_millis(_metadata.file_modification_time) AS modified_ms",
        )


def with_line_positions(lines_df: DataFrame) -> DataFrame:
    """Add ``place``, a sort key for lines within a file. Input must come directly from a scan."""
    return lines_df.withColumn(
        "place", F.struct("split", F.monotonically_increasing_id())
    )


def summarize_files(lines_df: DataFrame, entity: Entity) -> DataFrame:
    """Return one row per scanned file, with its ``digest`` and (possibly blank) ``header_line``.

    The digest is a sum of line hashes, so a large file can be split across tasks.
    ``header_is_unique`` is true if only the header contains the entity's first key column name,
    in which case no record can equal the header.
    """
    key_column = entity.keys[0]
    header = F.min_by("line", "place")
    key_appears_once = F.count_if(F.col("line").contains(key_column)) == 1
    return lines_df.groupBy(*FILE_STATUS_SCHEMA).agg(
        F.sum(F.xxhash64("line").cast("decimal(28, 0)")).cast("string").alias("digest"),
        header.alias("header_line"),
        (header.contains(key_column) & key_appears_once).alias("header_is_unique"),
    )


def find_undeclared_columns(files: Sequence[LandingFile], entity: Entity) -> Columns:
    """Return the header columns missing from the entity's schema, typed as strings."""
    known_names = (
        *entity.bronze_columns,
        *entity.silver_columns,
        *RESERVED_NAMES,
        "file_name",
    )
    seen_names = {name.lower() for name in known_names}
    columns = {}
    for name in (name for file in files for name in file.header):
        if name.strip() and name.lower() not in seen_names:
            seen_names.add(name.lower())
            columns[name] = "string"
    return columns


def parse_records(
    lines_df: DataFrame, files: Sequence[LandingFile], columns: Columns
) -> DataFrame:
    """Parse the given files' lines into ``columns``, adding load metadata and ``file_name``.

    No record is dropped: a field that is empty, missing or invalid for its type becomes null.
    """

    def build_metadata_row(file: LandingFile) -> tuple:
        header = file.header
        positions = (header.index(name) if name in header else -1 for name in columns)
        return (
            file.path,
            file.header_line,
            file.name,
            file.load_date,
            file.batch_id,
            *positions,
        )

    position_columns = {f"position_{index}": "int" for index in range(len(columns))}
    metadata_schema = {
        "path": "string",
        "header_line": "string",
        "file_name": "string",
        **LOAD_METADATA_COLUMNS,
    } | position_columns
    metadata_df = create_literal_df(
        lines_df.sparkSession, list(map(build_metadata_row, files)), metadata_schema
    )
    non_blank_df = lines_df.select("path", "line").filter(~is_blank(F.col("line")))
    records_df = _drop_headers(join_lookup(non_blank_df, metadata_df, ["path"]), files)

    raw_fields = {
        position: F.expr(f"nullif(get(fields, {position}), '')")
        for position in position_columns
    }
    typed_columns = [
        parse_as(F.col(raw_field), sql_type).alias(name)
        for raw_field, (name, sql_type) in zip(raw_fields, columns.items())
    ]
    fields_df = records_df.withColumn("fields", csv_fields(F.col("line"))).withColumns(
        raw_fields
    )
    return fields_df.select(*typed_columns, *LOAD_METADATA_COLUMNS, "file_name")


def _drop_headers(lines_df: DataFrame, files: Sequence[LandingFile]) -> DataFrame:
    """Drop one header line per file, keeping any later identical lines as records.

    Counting those lines requires an extra scan, which is skipped if every header is unique.
    """
    non_header_df = lines_df.filter("line != header_line")
    if all(file.header_is_unique for file in files):
        return non_header_df
    header_counts = (
        lines_df.filter("line = header_line").groupBy(*lines_df.columns).count()
    )
    repeated_headers = header_counts.withColumn(
        "copy", F.expr("explode(array_repeat(0, int(count) - 1))")
    )
    return non_header_df.union(repeated_headers.select(*lines_df.columns))
