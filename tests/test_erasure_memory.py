"""Tests that erasure limits task memory by holding only a small number of narrow rows."""

from larder.definitions import sql
from larder.session import clone_session
from larder.sources.tables import FILE, Table
from tests.support import day, collect_sorted_rows


def test_remove_tracks_files_by_numeric_id_instead_of_path(spark, table, tmp_path):
    schema = {"id": "int", "load_date": "date"}
    file_column_types = set()
    target_table = Table(
        spark, str(tmp_path / "a table"), schema, partition_by="load_date"
    )

    def remove_by_id(row_id):
        def mark_for_deletion(df):
            file_column_types.update(dtype for name, dtype in df.dtypes if name == FILE)
            return df.selectExpr("*", f"id = {row_id} AS _unwanted")

        target_table.remove(mark_for_deletion)

    remove_by_id(1)
    rows = [(1, day(1)), (1, day(1)), (2, day(1)), (None, day(1)), (3, day(2))]
    target_table.append(table(rows, schema).coalesce(1))
    original_locations = collect_sorted_rows(target_table.locate().filter("id = 3"))
    remove_by_id(1)
    remove_by_id(2)
    assert collect_sorted_rows(target_table.read()) == [(3, day(2)), (None, day(1))]
    assert (
        collect_sorted_rows(target_table.locate().filter("id = 3"))
        == original_locations
    )
    assert file_column_types == {"bigint"}


def test_cloned_session_inherits_config_and_isolates_overrides(spark, configure):
    max_writers_key = "spark.sql.maxConcurrentOutputFileWriters"
    configure({"spark.sql.shuffle.partitions": 7})
    cloned_session = clone_session(spark, {max_writers_key: "2"})
    assert cloned_session.conf.get("spark.sql.shuffle.partitions") == "7"
    assert (
        cloned_session.conf.get(max_writers_key),
        spark.conf.get(max_writers_key),
    ) == ("2", "0")
