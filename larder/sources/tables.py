"""Parquet (or ORC) tables with atomic commits, so an interrupted job can safely resume.

Each write goes to an unused subfolder and is then committed in a marker file. Until the commit,
readers see the previous version. The marker also records the progress of each source, so data and
progress are committed atomically. Each table must have only one writer at a time.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Sequence
from dataclasses import asdict, dataclass, field
from itertools import count
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.entities import Columns, to_ddl, quoted
from larder.operators.merge import is_added
from larder.operators.narrowing import join_few
from larder.session import create_literal_df, run_concurrently
from larder.sources.files import FileSystem
from larder.sources.scratch import scratch_scope

# Commits alternate between two markers, so one stays valid if a write to the other is interrupted.
COMMIT_MARKER_FILES = ("_COMPLETE.0.json", "_COMPLETE.1.json")
FILE, LOAD, _FOLDER = "_file", "_load", "write"
RESERVED_NAMES = (FILE, LOAD, _FOLDER)
# The tables are mostly 64-bit IDs, which Snappy compresses poorly.
_CODEC = "zstd"


class IncompleteTableError(RuntimeError):
    """Raised when a required table has never been fully written."""


class Increment(NamedTuple):
    """A unit of incremental input, such as a micro-batch, numbered from 0 within its source."""

    source: str
    number: int


@dataclass
class _CommitMarker:
    """Metadata for one version of a table.

    Attributes:
        folders: active subfolders, each mapped to the first and last load ID it contains.
        retired: files in those subfolders that have been superseded.
    """

    serial: int = -1
    last_load: int = -1
    folders: dict[str, list[int]] = field(default_factory=dict)
    retired: list[str] = field(default_factory=list)
    columns: dict[str, str] = field(default_factory=dict)
    progress: dict[str, int] = field(default_factory=dict)


class Table:
    """A table with a path, a declared schema and per-source progress. Reads as empty if missing.

    Each data write is a load, numbered from 0, and records the increments passed to it. Columns
    outside the declared schema are stored too. ``partition_by`` must name a non-null date or
    integer column.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        columns: Columns,
        file_format: str = "parquet",
        partition_by: str | None = None,
    ):
        self.spark = spark
        self.path = path.rstrip("/")
        self.columns = columns
        self.file_format = file_format
        self.partition_by = partition_by
        self._files = FileSystem(spark, path)

    def exists(self) -> bool:
        return self.last_load() >= 0

    def last_load(self) -> int:
        return self._marker().last_load

    def version(self) -> int:
        """Return the table version, which increases with every commit."""
        return self._marker().serial

    def sources(self) -> set[str]:
        return set(self._marker().progress)

    def progress(self, source: str) -> int:
        """Return the number of the last increment committed from this source, or -1."""
        return self._marker().progress.get(source, -1)

    def needs(self, *increments: Increment) -> bool:
        """Return whether any increment is uncommitted. Writers check this before starting."""
        progress = self._marker().progress
        return any(progress.get(source, -1) < number for source, number in increments)

    def read(self, after: int = -1, merge_schema: bool = False) -> DataFrame:
        """Read the rows whose load ID is greater than ``after``.

        With ``merge_schema``, include every column ever stored, not just the declared ones.
        """
        marker = self._marker()
        folders = [name for name, (_, last) in marker.folders.items() if last > after]
        df = self._scan(marker, folders)
        df = df.filter(F.col(LOAD) > after) if after >= 0 else df
        return df.selectExpr(
            *map(quoted, self._all(marker) if merge_schema else self.columns)
        )

    def locate(self, load_ids: Collection[int] | None = None) -> DataFrame:
        """Read all columns plus each row's ``FILE`` for at least the given loads (default: all)."""
        marker = self._marker()
        folders = [
            name
            for name, (first, last) in marker.folders.items()
            if load_ids is None or any(first <= load_id <= last for load_id in load_ids)
        ]
        return self._scan(marker, folders).drop(LOAD)

    def arrange(self, df: DataFrame) -> DataFrame:
        """Rebalance by the partition column to avoid one small file per task in each partition.

        Spark splits a partition that is too large for one task.
        """
        return df.hint("rebalance", self.partition_by) if self.partition_by else df

    def append(
        self, df: DataFrame, *increments: Increment, alongside: Sequence[Callable] = ()
    ) -> None:
        """Append rows, committing only after the concurrent ``alongside`` jobs also succeed."""
        self._write(self._marker(), df, increments, alongside=alongside)

    def overwrite(self, df: DataFrame, *increments: Increment) -> None:
        """Overwrite the whole table. ``df`` may be derived from the table itself."""
        marker = self._marker()
        marker.folders, marker.retired, marker.columns = {}, [], {}
        self._write(marker, df, increments)

    def overwrite_partitions(self, df: DataFrame) -> None:
        """Overwrite the partitions present in ``df``, leaving all other files untouched."""
        partition_values = [
            value for (value,) in df.select(self.partition_by).distinct().collect()
        ]
        marker = self._marker()
        outdated_df = self.locate().filter(
            F.col(self.partition_by).isin(partition_values)
        )
        self._take_out(marker, _collect_file_paths(outdated_df))
        self._write(marker, df, ())

    def apply(
        self,
        changes_df: DataFrame,
        keys: Sequence[str],
        *increments: Increment,
        is_outdated: Column | None = None,
    ) -> None:
        """Apply a materialized change set whose outdated rows come from ``locate``.

        Only files containing outdated rows are rewritten, so pure inserts rewrite nothing.
        If given, ``is_outdated`` must match exactly those rows; a filter then replaces the join.
        """
        if not (files := _collect_file_paths(changes_df)):
            self.skip(*increments)
            return
        marker = self._marker()
        affected_df, load_ids = self._take_out(marker, files - {None})
        added_df = self.arrange(changes_df.filter(is_added()).drop("change_type", FILE))
        with scratch_scope():
            if is_outdated is None:
                unchanged_df = join_few(
                    affected_df,
                    changes_df.filter(~is_added()).select(*keys),
                    keys,
                    "left_anti",
                )
            else:
                unchanged_df = affected_df.filter(~is_outdated.eqNullSafe(True))
            self._write(marker, added_df, increments, unchanged_df, load_ids)

    def remove(self, flag_rows: Callable[[DataFrame], DataFrame]) -> None:
        """Delete the rows for which ``flag_rows`` sets an ``_unwanted`` column to true."""
        # Hash the file paths: they compress so well in a shuffle that too few tasks sort them.
        hashed_df = self.locate().withColumn(FILE, F.xxhash64(FILE))
        if hashes := _collect_file_paths(flag_rows(hashed_df).filter("_unwanted")):
            marker = self._marker()
            affected_df, load_ids = self._take_out(
                marker, self._files_with(marker, hashes)
            )
            remaining_df = (
                flag_rows(affected_df).filter("_unwanted IS NOT TRUE").drop("_unwanted")
            )
            self._put_back(marker, remaining_df, load_ids)

    def skip(self, *increments: Increment) -> None:
        """Commit the increments as processed without changing any data."""
        self._mark(self._marker(), increments)

    def forget_loads(self, after: int) -> None:
        """Roll back the appends whose load ID is greater than ``after``."""
        marker = self._marker()
        if marker.last_load > after:
            marker.folders = {
                name: bounds
                for name, bounds in marker.folders.items()
                if bounds[0] <= after
            }
            marker.last_load = after
            self._mark(marker, ())

    def compact(self, most_folders: int) -> None:
        """Compact the table into one folder if it spans more than ``most_folders`` folders."""
        marker = self._marker()
        if len(marker.folders) > most_folders:
            self._move_out_of(marker, list(marker.folders))

    def purge(self) -> list[str]:
        """Delete files containing superseded rows, which are otherwise retained for readers.

        Only folders written by this application are deleted. Unused folders from earlier
        applications are returned for their owner to delete.
        """
        marker = self._marker()
        if marker.retired:
            self._move_out_of(
                marker, sorted(set(map(_get_top_level_folder, marker.retired)))
            )
        unused_folders = set(self._files.children(self.path)) - marker.folders.keys()
        paths = (f"{self.path}/{name}" for name in sorted(unused_folders))
        return [path for path in paths if not self._files.remove_own(path)]

    def _scan(self, marker: _CommitMarker, relative_paths: Sequence[str]) -> DataFrame:
        """Read the given folders or files, excluding rows from retired files."""
        columns = self._all(marker) | {LOAD: "int"}
        if not relative_paths:
            return create_literal_df(self.spark, [], columns | {FILE: "string"})
        options = {"basePath": self.path} if self.partition_by else {}
        paths = [f"{self.path}/{relative_path}" for relative_path in relative_paths]
        file = f"concat('{_FOLDER}=', substring_index(_metadata.file_path, '/{_FOLDER}=', -1))"
        df = self.spark.read.load(paths, self.file_format, to_ddl(columns), **options)
        df = df.selectExpr(*map(quoted, columns), f"{file} AS {FILE}")
        return df.filter(~F.col(FILE).isin(marker.retired)) if marker.retired else df

    def _take_out(
        self, marker: _CommitMarker, files: set[str]
    ) -> tuple[DataFrame, list[int]]:
        """Retire files in the marker and return their rows and load ID bounds."""
        folders = sorted(set(map(_get_top_level_folder, files)))
        retired = files.union(marker.retired)
        df = self._scan(marker, sorted(files)).drop(FILE)
        load_ids = [load_id for name in folders for load_id in marker.folders[name]]
        for name in folders:
            if self._files_in(marker, [name]) <= retired:
                del marker.folders[name]
        marker.retired = sorted(
            file for file in retired if _get_top_level_folder(file) in marker.folders
        )
        return df, load_ids

    def _put_back(
        self, marker: _CommitMarker, df: DataFrame, load_ids: list[int]
    ) -> None:
        marker.folders[self._save(df)] = [min(load_ids), max(load_ids)]
        self._mark(marker, ())

    def _move_out_of(self, marker: _CommitMarker, folders: list[str]) -> None:
        df = self._scan(marker, folders).drop(FILE)
        load_ids = [load_id for name in folders for load_id in marker.folders.pop(name)]
        marker.retired = [
            file
            for file in marker.retired
            if _get_top_level_folder(file) in marker.folders
        ]
        self._put_back(marker, df, load_ids)

    def _files_in(self, marker: _CommitMarker, folders: list[str]) -> set[str]:
        paths = self._scan(marker, folders).inputFiles()
        return {path[path.rindex(f"/{_FOLDER}=") + 1 :] for path in paths}

    def _files_with(self, marker: _CommitMarker, hashes: set[int]) -> set[str]:
        """Return the files with these path hashes. A collision only causes an extra rewrite."""
        files = self._files_in(marker, list(marker.folders)).difference(marker.retired)
        files_df = create_literal_df(
            self.spark, [(file,) for file in files], {FILE: "string"}
        )
        return {
            file for (file,) in files_df.filter(F.xxhash64(FILE).isin(hashes)).collect()
        }

    def _write(
        self,
        marker: _CommitMarker,
        df: DataFrame,
        increments: Sequence[Increment],
        unchanged_df: DataFrame | None = None,
        unchanged_load_ids: Sequence[int] = (),
        alongside: Sequence[Callable] = (),
    ) -> None:
        marker.last_load = load_id = marker.last_load + 1
        marker.columns |= dict(df.dtypes)
        df = df.withColumn(LOAD, F.lit(load_id))
        if unchanged_df is not None:
            df = unchanged_df.unionByName(df, allowMissingColumns=True)
        folder, *_ = run_concurrently(self.spark, lambda: self._save(df), *alongside)
        marker.folders[folder] = [min([load_id, *unchanged_load_ids]), load_id]
        self._mark(marker, increments)

    def _save(self, df: DataFrame) -> str:
        """Write to the first unused folder, replacing any failed write or old version in it."""
        active_folders = self._marker().folders
        names = (f"{_FOLDER}={number:06d}" for number in count())
        name = next(name for name in names if name not in active_folders)
        writer = df.write.format(self.file_format).partitionBy(
            *filter(None, [self.partition_by])
        )
        self._files.write_folder(
            writer.option("compression", _CODEC), f"{self.path}/{name}"
        )
        return name

    def _all(self, marker: _CommitMarker) -> dict[str, str]:
        return {**self.columns, **marker.columns, **self.columns}

    def _marker(self) -> _CommitMarker:
        payloads = (
            self._files.read_note(f"{self.path}/{name}") or {}
            for name in COMMIT_MARKER_FILES
        )
        return max(
            (_CommitMarker(**payload) for payload in payloads),
            key=lambda marker: marker.serial,
        )

    def _mark(self, marker: _CommitMarker, increments: Sequence[Increment]) -> None:
        marker.serial += 1
        marker.progress |= dict(increments)
        self._files.write_note(
            f"{self.path}/{COMMIT_MARKER_FILES[marker.serial % 2]}", asdict(marker)
        )


def _collect_file_paths(df: DataFrame) -> set:
    return {file for (file,) in df.select(FILE).distinct().collect()}


def _get_top_level_folder(file: str) -> str:
    return file.partition("/")[0]
