"""Reconstruction of archived deliveries from their file metadata and line tables."""

from collections.abc import Iterable
from concurrent.futures import ThreadPoolExecutor
from itertools import accumulate
from urllib.parse import quote

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from larder.operators.joins import join_lookup, get_shuffle_partitions
from larder.session import create_literal_df
from larder.sources.files import FileSystem
from larder.sources.landing import SUFFIX, LandingFolder
from larder.sources.scratch import create_scratch_folder

CHUNK_BYTES = 128 * 2**20

UnpackedFile = dict[str, str]
"""A staged file, as a mapping from each chunk's staging path to its relative landing path."""


def filter_csv_files(files_df: DataFrame) -> DataFrame:
    """Keep the archived files that ingestion would read, excluding others such as ``.tmp``."""
    return files_df.filter(F.col("file_name").endswith(SUFFIX))


def unpack(
    files_df: DataFrame, lines_df: DataFrame, piece_bytes: int = CHUNK_BYTES
) -> list[UnpackedFile]:
    """Write the archived files to scratch space, header first, and return them in arrival order.

    A file larger than ``piece_bytes`` is written by multiple tasks, as chunks that each have the
    original file name and header.
    """
    sizes_df = lines_df.groupBy("file_id").agg(
        F.sum(F.octet_length("line_text") + 1).alias("size")
    )
    num_chunks = F.ceil(F.coalesce("size", F.lit(1)) / piece_bytes)
    manifest_df = files_df.join(sizes_df, "file_id", "left").withColumn(
        "pieces", num_chunks
    )
    manifest = sorted(
        manifest_df.collect(), key=lambda file: (file.arrived_at, file.file_id)
    )

    staging_path = f"{create_scratch_folder(files_df.sparkSession, 'unpacked')}/files"
    _write_chunks(manifest, lines_df, staging_path)
    storage = FileSystem(files_df.sparkSession, staging_path)

    def get_chunk_paths(file: Row) -> UnpackedFile:
        staged_paths = storage.walk(f"{staging_path}/file_id={file.file_id}")
        return {
            path: _build_landing_path(file, index)
            for index, path in enumerate(staged_paths)
        }

    return [get_chunk_paths(file) for file in manifest]


def deliver_files(files: Iterable[UnpackedFile], landing: LandingFolder) -> None:
    """Move unpacked files into a landing folder by renaming, so readers never see partial files.

    The landing folder must be on the same file system as the scratch space.
    """
    moves = {
        staged: f"{landing.root}/{path}"
        for file in files
        for staged, path in file.items()
    }
    with ThreadPoolExecutor() as pool:
        list(pool.map(landing.storage.move, moves, moves.values()))


def _write_chunks(manifest: list[Row], lines_df: DataFrame, staging_path: str) -> None:
    """Write one text file per chunk, assigning chunks to partitions round-robin."""
    offsets = [0, *accumulate(file.pieces for file in manifest)]
    manifest_df = create_literal_df(
        lines_df.sparkSession,
        [
            (file.file_id, file.header_line, file.pieces, offset)
            for file, offset in zip(manifest, offsets)
        ],
        {
            "file_id": "bigint",
            "header_line": "string",
            "pieces": "int",
            "first_task": "int",
        },
    )
    num_partitions = max(1, min(offsets[-1], get_shuffle_partitions(lines_df)))
    (
        _assign_lines_to_chunks(manifest_df, lines_df)
        .repartitionById(num_partitions, F.col("first_task") + F.col("piece"))
        .sortWithinPartitions("file_id", "piece", F.asc_nulls_first("line_id"))
        .drop("line_id", "first_task")
        .write.option("maxRecordsPerFile", 0)
        .partitionBy("file_id", "piece")
        .text(staging_path)
    )


def _assign_lines_to_chunks(manifest_df: DataFrame, lines_df: DataFrame) -> DataFrame:
    """Return every output line with its file and chunk. Headers have a null ``line_id``."""
    headers_df = manifest_df.select(
        "file_id",
        "first_task",
        F.explode(F.sequence(F.lit(0), F.col("pieces") - 1)).alias("piece"),
        F.col("header_line").alias("text"),
    )
    body_df = join_lookup(
        lines_df, manifest_df, ["file_id"], spread_by=["line_id"]
    ).select(
        "file_id",
        "first_task",
        F.pmod(F.hash("line_id"), "pieces").alias("piece"),
        F.col("line_text").alias("text"),
        "line_id",
    )
    return headers_df.unionByName(body_df, allowMissingColumns=True)


def _build_landing_path(file: Row, chunk_index: int) -> str:
    partition_path = f"batch_id={file.batch_id}/load_date={file.arrived_at.date()}"
    folder = f"{_encode_path_segment(file.entity)}/{partition_path}"
    if chunk_index:
        folder += f"/piece={chunk_index}"
    return f"{folder}/{_encode_path_segment(file.file_name)}"


def _encode_path_segment(name: str) -> str:
    """Percent-encode an untrusted name to prevent path traversal and hidden file names."""
    encoded = quote(name, safe="")
    return (
        f"%{ord(encoded[0]):02X}{encoded[1:]}"
        if encoded.startswith(("_", "."))
        else encoded
    )
