"""Landing to bronze: append every file exactly once, unchanged except for added load metadata.

Each bronze table has a manifest of ingested files. An entry is committed only once the bronze
table's progress marker acknowledges it, so an interrupted load leaves its files pending.
"""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame

from larder.entities import Entity
from larder.plans.lakehouse import Lakehouse
from larder.session import create_literal_df
from larder.sources.landing import (
    FILES_PER_LOAD,
    FILE_STATUS_SCHEMA,
    LandingFile,
    LandingFolder,
    LoadMetadata,
    summarize_files,
    parse_records,
    find_undeclared_columns,
)
from larder.sources.tables import Increment, Table

_HISTORY_INCREMENT = Increment("history", 0)
_MANIFEST = "manifest"
_MANIFEST_FOLDERS = 32


def import_history(lakehouse: Lakehouse, entity: Entity, df: DataFrame) -> None:
    """Bootstrap a bronze table from rows that have load metadata, unless already imported."""
    table = lakehouse.bronze(entity)
    if table.needs(_HISTORY_INCREMENT):
        table.append(
            table.arrange(df.select(*entity.bronze_columns)), _HISTORY_INCREMENT
        )


def ingest(
    lakehouse: Lakehouse,
    landing: LandingFolder,
    entity: Entity,
    load_metadata: LoadMetadata = LoadMetadata(),
    files_per_load: int = FILES_PER_LOAD,
    before_load: Callable[[], None] = lambda: None,
) -> None:
    """Append the entity's pending files to bronze.

    Files whose size and modification time match the manifest are skipped without being opened.
    """
    changed_files_df = _anti_join_manifest(
        lakehouse, entity, landing.listing(entity), list(FILE_STATUS_SCHEMA)
    )
    paths = sorted(path for (path,) in changed_files_df.select("path").collect())
    for start in range(0, len(paths), files_per_load):
        lines_df = landing.scan(paths[start : start + files_per_load])
        if files := get_pending_files(lakehouse, entity, lines_df, load_metadata):
            before_load()
            append_files(lakehouse, entity, files, lines_df)


def get_pending_files(
    lakehouse: Lakehouse,
    entity: Entity,
    lines_df: DataFrame,
    load_metadata: LoadMetadata = LoadMetadata(),
) -> list[LandingFile]:
    """Return the files in one load's scanned lines that have not been ingested yet."""
    pending_files = _anti_join_manifest(
        lakehouse, entity, summarize_files(lines_df, entity), ["path", "digest"]
    ).collect()
    return [
        LandingFile.of(row, load_metadata)
        for row in sorted(pending_files, key=lambda row: row.path)
    ]


def append_files(
    lakehouse: Lakehouse,
    entity: Entity,
    files: Sequence[LandingFile],
    lines_df: DataFrame,
) -> None:
    """Append the files' scanned lines as a single load and record the files in the manifest.

    Columns outside the entity's schema are stored as strings. They are only visible when the
    table is read with ``merge_schema``.
    """
    manifest = _get_manifest_table(lakehouse, entity)
    manifest.compact(_MANIFEST_FOLDERS)
    entries = [[getattr(file, name) for name in manifest.columns] for file in files]
    entries_df = create_literal_df(lakehouse.spark, entries, manifest.columns).coalesce(
        1
    )
    records_df = parse_records(
        lines_df,
        files,
        {**entity.source_columns, **find_undeclared_columns(files, entity)},
    )
    manifest_increment = Increment(_MANIFEST, manifest.last_load() + 1)
    lakehouse.bronze(entity).append(
        records_df, manifest_increment, alongside=[partial(manifest.append, entries_df)]
    )


def _anti_join_manifest(
    lakehouse: Lakehouse, entity: Entity, files_df: DataFrame, keys: list[str]
) -> DataFrame:
    manifest = _get_manifest_table(lakehouse, entity)
    return (
        files_df.join(manifest.read(), keys, "left_anti")
        if manifest.exists()
        else files_df
    )


def _get_manifest_table(lakehouse: Lakehouse, entity: Entity) -> Table:
    manifest = lakehouse.manifest(entity)
    manifest.forget_loads(after=lakehouse.bronze(entity).progress(_MANIFEST))
    return manifest
