"""Landing to bronze, silver and gold loads, including replays, interruptions and late data."""

import math
import os
import shutil
from datetime import date, datetime
from itertools import pairwise

import pytest

from larder.__main__ import main
from larder.entities import AISLES, LINES, ORDERS, PRODUCTS
from larder.plans import bronze, line_index, silver
from larder.plans.cleaning import clean, get_rejected_rows
from larder.plans.fact import product_sales
from larder.quality.rules import count_violations
from larder.sources.archive import deliver_files, unpack
from larder.sources.dataset import LANDING_FILES_SCHEMA, LANDING_LINES_SCHEMA, Dataset
from larder.sources.files import FileSystem
from larder.sources.landing import LoadMetadata, parse_records
from larder.sources.tables import Increment
from tests.awkward import SAMPLE_CSV_LINES, make_non_finite_gap_orders
from tests.support import (
    day,
    get_file_mtimes,
    get_physical_plan,
    write_text_file,
    collect_sorted_rows,
)


def test_plain_file_gets_load_metadata_from_mtime_and_is_ingested_once(
    house, landing, tmp_path
):
    path = tmp_path / "landing/aisles/aisles [new].csv"
    write_text_file(path, "\N{BYTE ORDER MARK}aisle,aisle_id", "Tea,1", ending="\r\n")
    os.utime(path, (0, 86_400))
    bronze.ingest(house, landing, AISLES)
    bronze.ingest(house, landing, AISLES)
    write_text_file(path, "aisle_id,aisle", "1,Coffee")
    os.utime(path, (0, 2 * 86_400))
    bronze.ingest(house, landing, AISLES)
    assert collect_sorted_rows(house.bronze(AISLES).read()) == [
        (1, "Coffee", date(1970, 1, 3), 172_800_000, "aisles [new].csv"),
        (1, "Tea", date(1970, 1, 2), 86_400_000, "aisles [new].csv"),
    ]


@pytest.mark.parametrize("header", ["", "  "])
def test_blank_first_line_is_treated_as_header(house, landing, tmp_path, header):
    write_text_file(
        tmp_path / "landing/aisles/a.csv", header, "aisle_id,aisle", "1,Tea"
    )
    bronze.ingest(house, landing, AISLES, LoadMetadata(day(1), 1))
    assert (
        collect_sorted_rows(house.bronze(AISLES).read())
        == [(None, None, day(1), 1, "a.csv")] * 2
    )


@pytest.mark.parametrize(
    ("lines", "records", "scans"),
    [
        (["aisle_id,aisle", "1,Tea"], [(1, "Tea")], 1),
        (["aisle_id,aisle", "1,aisle_id"], [(1, "aisle_id")], 2),
        (["aisle_id,aisle"] * 3, [(None, "aisle")] * 2, 2),
        (["aisle", "aisle", "aisle_id"], [(None, "aisle"), (None, "aisle_id")], 2),
    ],
)
def test_file_is_rescanned_only_when_header_may_be_duplicated(
    house, landing, tmp_path, lines, records, scans
):
    write_text_file(tmp_path / "landing/aisles/a.csv", *lines)
    scanned = landing.scan(["aisles/a.csv"])
    df = parse_records(
        scanned, bronze.get_pending_files(house, AISLES, scanned), AISLES.source_columns
    )
    assert (
        df._jdf.queryExecution().sparkPlan().toString().count("FileScan text") == scans
    )
    assert collect_sorted_rows(df.select(*AISLES.source_columns)) == records


def test_filesystem_calls_per_load_do_not_grow_with_history(
    house, landing, land, monkeypatch
):
    calls = []
    for name in ("exists", "children", "read_note"):
        method = getattr(FileSystem, name)
        monkeypatch.setattr(
            FileSystem, name, lambda *a, method=method: calls.append(a) or method(*a)
        )

    def count_ingest_calls(batch_id):
        calls.clear()
        land(batch_id, {"aisles": [f"{batch_id},shelf"]})
        bronze.ingest(house, landing, AISLES)
        return len(calls)

    counts = [count_ingest_calls(batch_id) for batch_id in range(1, 7)]
    assert counts[1] == counts[-1] > 0


def test_large_archived_file_is_split_into_chunks(house, landing, table, tmp_path):
    arrived_at = datetime(2025, 1, 2)
    files = table(
        [(1, "aisles", "a.csv", "aisle_id,aisle", 4, arrived_at)], LANDING_FILES_SCHEMA
    )
    lines = table(
        [(-number, 1, f"{number},shelf") for number in range(400)], LANDING_LINES_SCHEMA
    )
    deliver_files(unpack(files, lines, piece_bytes=1000), landing)

    chunks = [path.read_text().splitlines() for path in tmp_path.rglob("a.csv")]
    assert len(chunks) == 4
    for header, *records in chunks:
        assert header == "aisle_id,aisle"
        assert records == sorted(records, key=lambda record: -int(record.split(",")[0]))
    bronze.ingest(house, landing, AISLES)
    expected = [(number, "shelf", day(2), 4, "a.csv") for number in range(400)]
    assert collect_sorted_rows(house.bronze(AISLES).read()) == expected


def test_multi_partition_read_drops_only_the_header(house, landing, land, configure):
    configure({"spark.sql.files.maxPartitionBytes": 900})
    land(1, {"aisles": [f"{number},shelf" for number in range(400)]})
    bronze.ingest(house, landing, AISLES)
    assert [row[0] for row in collect_sorted_rows(house.bronze(AISLES).read())] == list(
        range(400)
    )


def test_deduplication_prefers_non_finite_gap_over_null(table):
    orders = table(make_non_finite_gap_orders(), ORDERS.bronze_columns)
    cleaned = sorted(clean(ORDERS, orders).collect())
    assert [row.is_first_order for row in cleaned] == [0] * 4
    assert math.isnan(cleaned[0].days_since_prior_order)
    assert (
        dict(count_violations(ORDERS, orders).collect())["days_since_prior_order"] == 3
    )


def test_silver_load_is_idempotent(spark, house, folders):
    tables = Dataset(spark, folders["awkward"]).bronze_tables()
    silver.load(house, tables, Increment("feed", 0))
    mtimes = get_file_mtimes(house.silver_root)
    silver.load(house, tables, Increment("feed", 0))
    assert get_file_mtimes(house.silver_root) == mtimes

    for increment in (
        Increment("feed", 1),
        Increment("another feed", 0),
        Increment("feed", 1),
    ):
        silver.load(house, tables, increment)
    bronze.import_history(house, PRODUCTS, tables[PRODUCTS])
    silver.promote(house, PRODUCTS)
    for entity, df in tables.items():
        assert collect_sorted_rows(house.silver(entity).read()) == collect_sorted_rows(
            clean(entity, df)
        )
        assert collect_sorted_rows(
            house.quarantine(entity).read()
        ) == collect_sorted_rows(get_rejected_rows(entity, df))


def test_upsert_moves_order_to_new_load_date_without_rewriting_others(house, table):
    def make_orders(*rows):
        records = [
            (order_id, 7, "prior", 1, 0, hour, None, day(n), n)
            for order_id, hour, n in rows
        ]
        return {ORDERS: table(records, ORDERS.bronze_columns)}

    silver.load(house, make_orders((1, 8, 1), (2, 8, 2)), Increment("feed", 0))
    unchanged_rows = collect_sorted_rows(
        house.silver(ORDERS).locate().filter("order_id = 2")
    )
    silver.load(house, make_orders((1, 9, 3), (3, 8, 2)), Increment("feed", 1))
    stored_df = (
        house.silver(ORDERS).read().select("order_id", "order_hour_of_day", "load_date")
    )
    assert collect_sorted_rows(stored_df) == [
        (1, 9, day(3)),
        (2, 8, day(2)),
        (3, 8, day(2)),
    ]
    assert (
        collect_sorted_rows(house.silver(ORDERS).locate().filter("order_id = 2"))
        == unchanged_rows
    )


def test_loading_lines_of_new_orders_does_not_scan_existing_lines(
    house, table, as_if_large
):
    def make_lines(batch_id, *order_ids):
        rows = [(order_id, 1, 1, 0, day(batch_id), batch_id) for order_id in order_ids]
        return table(rows, LINES.bronze_columns)

    silver.store(house, LINES, make_lines(1, 1, 2), Increment("feed", 0))
    silver.store(house, LINES, make_lines(2, 3), Increment("feed", 1))
    assert "FileScan" not in get_physical_plan(house.silver(LINES).locate([]))
    assert line_index.look_up(house, make_lines(3, 4, 5)).loads == []
    matches = line_index.look_up(house, make_lines(3, 3, 4))
    assert matches.loads == [1] and [
        row.order_id for row in matches.rows.collect()
    ] == [3]
    assert "hashpartitioning" not in get_physical_plan(matches.rows)


def test_cli_watch_run_withdraw_and_list(house, landing, land, tmp_path, capsys):
    land(1, SAMPLE_CSV_LINES)
    path_args = ["--landing", landing.root, "--bronze", house.bronze_root]
    path_args += ["--silver", house.silver_root, "--gold", house.gold_root]
    main(["watch", *path_args, "--state", str(tmp_path / "state")])
    assert collect_sorted_rows(house.gold("basket_size").read()) == [(100, 1)]
    land(2, {"orders": ["101,8,prior,1,0,9,"]})
    main(["run", *path_args, "--load-date", "2025-01-09", "--batch-id", "9"])
    assert house.bronze(LINES).read().count() == 3
    assert collect_sorted_rows(house.gold("basket_size").read()) == [(100, 1), (101, 1)]
    main(["withdraw", *path_args[2:], "--batch-id", "9"])
    assert collect_sorted_rows(house.gold("basket_size").read()) == [(100, 1)]
    main(["list"])
    assert "gold_product_sales: How often" in capsys.readouterr().out
