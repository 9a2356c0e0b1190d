"""Tests for table storage, scratch space and file layout."""

import random
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from larder.operators.joins import estimate_size_bytes
from larder.operators.layout import cluster_by_range, repartition_evenly
from larder.operators.merge import diff, upsert_changes
from larder.sources import change_log, files
from larder.sources.scratch import materialize, release, get_scratch_root, scratch_scope
from larder.sources.tables import COMMIT_MARKER_FILES, Increment, Table
from tests.support import Crash, day, get_file_mtimes, collect_sorted_rows

COLUMNS = {"id": "int", "load_date": "date"}
FIRST = Increment("feed", 0)
SECOND = Increment("feed", 1)


@pytest.fixture
def dated(spark, table, tmp_path):
    partitioned_table = Table(
        spark, str(tmp_path / "dated"), COLUMNS, partition_by="load_date"
    )
    partitioned_table.overwrite(
        table([(1, day(1)), (2, day(2)), (3, day(3))], COLUMNS), FIRST
    )
    return partitioned_table


@pytest.mark.parametrize("file_format", ["parquet", "orc"])
def test_append_accumulates_rows_and_supports_schema_evolution(
    spark, table, tmp_path, file_format
):
    log = Table(spark, str(tmp_path), {"id": "int"}, file_format)
    assert not log.exists() and collect_sorted_rows(log.read()) == []
    log.append(table([(1,)], "id int"), FIRST, Increment("input", 7))
    initial_mtimes = get_file_mtimes(tmp_path)
    log.append(table([(2, "x")], "id int, extra string"), SECOND)

    assert initial_mtimes.items() <= get_file_mtimes(tmp_path).items()
    assert collect_sorted_rows(log.read()) == [(1,), (2,)]
    assert collect_sorted_rows(log.read(after=0)) == [(2,)]
    assert collect_sorted_rows(log.read(merge_schema=True)) == [(1, None), (2, "x")]
    assert (log.progress("input"), log.progress("other input")) == (7, -1)
    assert not log.needs(SECOND) and log.needs(Increment("other feed", 0))

    log.compact(most_folders=1)
    assert collect_sorted_rows(log.read(after=0, merge_schema=True)) == [(2, "x")]


def test_uncommitted_append_is_ignored_and_replaced(
    spark, table, tmp_path, crash_before_marker
):
    log = Table(spark, str(tmp_path / "log"), {"id": "int"})
    log.append(table([(1,)], "id int"), FIRST)
    crash_before_marker("log/")
    with pytest.raises(Crash):
        log.append(table([(2,)], "id int"), SECOND)
    assert collect_sorted_rows(log.read()) == [(1,)] and log.needs(SECOND)
    log.append(table([(3,)], "id int"), SECOND)
    assert collect_sorted_rows(log.read()) == [(1,), (3,)]


def test_failed_overwrite_leaves_existing_rows_readable(
    dated, tmp_path, crash_before_marker
):
    original_rows = collect_sorted_rows(dated.read())
    with pytest.raises(Exception, match="no good"):
        dated.overwrite(
            dated.read().withColumn("id", F.raise_error("no good").cast("int"))
        )
    crash_before_marker("dated/")
    with pytest.raises(Crash):
        dated.overwrite(dated.read().withColumn("id", F.col("id") + 10), SECOND)
    (tmp_path / "dated" / COMMIT_MARKER_FILES[1]).write_text('{"seri')
    assert collect_sorted_rows(dated.read()) == original_rows and dated.needs(SECOND)


def test_overwrites_alternate_between_two_directories(dated, tmp_path):
    for _ in range(3):
        dated.overwrite(dated.read().withColumn("id", F.col("id") + 10))
    assert collect_sorted_rows(dated.read()) == [
        (31, day(1)),
        (32, day(2)),
        (33, day(3)),
    ]
    assert len(list(tmp_path.glob("dated/write=*"))) == 2


def test_partition_overwrite_preserves_files_in_other_partitions(dated, table):
    unchanged_rows = collect_sorted_rows(dated.locate().filter("id != 2"))
    dated.overwrite_partitions(table([(20, day(2)), (40, day(4))], COLUMNS))
    assert collect_sorted_rows(dated.read()) == [
        (1, day(1)),
        (3, day(3)),
        (20, day(2)),
        (40, day(4)),
    ]
    assert collect_sorted_rows(dated.locate().filter("id < 10")) == unchanged_rows


def test_upsert_rewrites_only_files_with_updated_rows(dated, table):
    unchanged_rows = collect_sorted_rows(dated.locate().filter("id != 2"))
    incoming_df = table([(2, day(3)), (4, day(1))], COLUMNS)
    dated.apply(
        materialize(upsert_changes(dated.locate(), incoming_df, ["id"])), ["id"], SECOND
    )
    assert collect_sorted_rows(dated.read()) == [
        (1, day(1)),
        (2, day(3)),
        (3, day(3)),
        (4, day(1)),
    ]
    assert collect_sorted_rows(dated.read(after=0)) == collect_sorted_rows(incoming_df)
    assert collect_sorted_rows(dated.locate().filter("id IN (1, 3)")) == unchanged_rows


def test_purge_deletes_only_files_written_by_current_application(
    dated, tmp_path, monkeypatch
):
    def delete_and_purge(row_id):
        dated.remove(lambda df: df.withColumn("_unwanted", F.col("id") == row_id))
        return dated.purge()

    def read_ids_on_disk():
        id_columns = (
            pq.ParquetFile(path).read()["id"] for path in tmp_path.rglob("*.parquet")
        )
        return {value for column in id_columns for value in column.to_pylist()}

    assert delete_and_purge(1) == [] and read_ids_on_disk() == {2, 3}
    monkeypatch.setattr(files, "_own_folders", set())
    (unpurged_path,) = delete_and_purge(2)
    assert Path(unpurged_path).exists() and read_ids_on_disk() == {2, 3}
    assert collect_sorted_rows(dated.read()) == [(3, day(3))]


def test_scratch_data_is_deleted_on_release_or_scope_exit(spark):
    def exists_on_disk(df):
        return Path(df.inputFiles()[0].removeprefix("file://")).exists()

    with scratch_scope() as keep:
        intermediate_df = materialize(spark.range(3))
        result_df = keep(intermediate_df)
    assert not exists_on_disk(intermediate_df) and result_df.count() == 3
    release(result_df)
    assert not exists_on_disk(result_df)


def test_overwrite_replaces_all_partitions_even_in_dynamic_mode(
    dated, table, configure
):
    configure({"spark.sql.sources.partitionOverwriteMode": "dynamic"})
    dated.overwrite(table([(9, day(9))], COLUMNS))
    assert collect_sorted_rows(dated.read()) == [(9, day(9))]


def test_change_log_reads_are_consistent_across_compaction(
    spark, table, tmp_path, monkeypatch
):
    monkeypatch.setattr(change_log, "MAX_CHANGE_SETS", 3)
    log = change_log.ChangeLog(
        spark, str(tmp_path), {"id": "int", "name": "string"}, ["id"]
    )
    states = [
        [(1, "a"), (2, "b")],
        [(1, None)],
        [(1, "c"), (2, "back")],
        [(2, "d"), (3, "e")],
    ]
    for batch_id, state in enumerate(states):
        increment = Increment("feed", batch_id)
        log.apply(diff(log.read(), table(state, log.columns), ["id"]), increment)
        assert collect_sorted_rows(log.read()) == state and not log.needs(increment)
    assert (
        collect_sorted_rows(
            Table(spark, str(tmp_path / "snapshot"), log.columns).read()
        )
        == states[2]
    )
    last_changes = [(1, "c", "deleted"), (2, "d", "updated"), (3, "e", "inserted")]
    assert collect_sorted_rows(log.changes(after=2)) == last_changes


def test_repartition_evenly_balances_identical_rows_across_files(spark, tmp_path):
    date_col = F.when(F.col("id") < 27_000, day(1)).otherwise(day(2))
    source_df = materialize(
        spark.range(30_000).select(F.lit(1).alias("id"), date_col.alias("load_date"))
    )
    compacted_table = Table(
        spark, str(tmp_path / "compact"), COLUMNS, partition_by="load_date"
    )
    compacted_table.overwrite(
        repartition_evenly(source_df, "load_date", estimate_size_bytes(source_df) // 8)
    )

    rows_per_file = collect_sorted_rows(
        compacted_table.locate().groupBy("load_date", "_file").count()
    )
    assert [count for date, _, count in rows_per_file if date == day(2)] == [3000]
    assert [
        count for date, _, count in rows_per_file if date == day(1)
    ] == pytest.approx([3375] * 8, rel=0.1)


def test_cluster_by_range_writes_sorted_files(spark, tmp_path):
    df = spark.range(2000).selectExpr("pmod(hash(id), 3) AS a", "-id AS b")
    Table(spark, str(tmp_path), dict(df.dtypes)).overwrite(
        cluster_by_range(df, ["a", "b"], 6)
    )
    parts = [
        pq.ParquetFile(path).read().to_pylist()
        for path in sorted(tmp_path.rglob("part-*"))
    ]
    keys = [(row["a"], row["b"]) for part in parts for row in part]
    assert len(parts) == 6 and keys == collect_sorted_rows(df)


def test_scratch_root_uses_checkpoint_dir_and_requires_it_on_cluster(spark):
    assert (
        get_scratch_root(spark).removeprefix("file:")
        in materialize(spark.range(1)).inputFiles()[0]
    )
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    configured_session = SimpleNamespace(
        conf={"spark.checkpoint.dir": "hdfs:///work/"}, sparkContext=context
    )
    assert get_scratch_root(configured_session) == "hdfs:///work"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_scratch_root(SimpleNamespace(conf={}, sparkContext=context))
