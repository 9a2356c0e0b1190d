"""Test data quality checks on inputs not covered by the test datasets."""

import json
from datetime import datetime

from larder.plans.lakehouse import Lakehouse
from larder.quality import dictionaries, queries
from larder.quality.deliveries import find_malformed_lines
from larder.sources.dataset import (
    DATA_DICTIONARIES_SCHEMA,
    LANDING_FILES_SCHEMA,
    LANDING_LINES_SCHEMA,
)
from tests.support import write_text_file, collect_sorted_rows


def test_broken_quotes_take_precedence_over_other_errors(table):
    arrived_at = datetime(2025, 1, 2)
    files = table(
        [(1, "aisles", "a.csv", "aisle_id,aisle", 1, arrived_at)], LANDING_FILES_SCHEMA
    )
    # Includes intentionally malformed CSV lines.
    csv_lines = ['x,"open', '1,in"side', '1,"fine, really"', '"x",a', "x"]
    lines = table(
        [(number, 1, text) for number, text in enumerate(csv_lines)],
        LANDING_LINES_SCHEMA,
    )
    assert dict(
        find_malformed_lines(files, lines).select("line_id", "reason").collect()
    ) == {
        0: "broken_quotes",
        1: "broken_quotes",
        3: "bad_number",
        4: "too_few_fields",
    }


def test_reads_dictionary_files_and_reports_malformed_json(spark, table, tmp_path):
    document = {
        "tabela": "t",
        "camada": "silver",
        "colunas": [{"nome": "id", "tipo": "INT"}],
    }
    write_text_file(tmp_path / "good.json", json.dumps(document, indent=2))
    # Intentionally truncated JSON.
    write_text_file(tmp_path / "old/cut.json", json.dumps(document)[:30])
    documents = dictionaries.read_dictionaries(spark, str(tmp_path))

    (malformed,) = dictionaries.find_malformed_dictionaries(documents).collect()
    assert malformed.file_name.endswith("old/cut.json")
    drift = dictionaries.detect_schema_drift(
        documents, {"t": table([], "id int, name string")}, "silver"
    )
    statuses = collect_sorted_rows(drift.select("column_name", "status"))
    assert statuses == [("id", "ok"), ("name", "undocumented")]


def test_persists_schema_listing_and_unreadable_dictionary_reports(
    spark, house, folders, monkeypatch
):
    monkeypatch.setattr(Lakehouse, "temporary", lambda _: house)
    queries.bronze_profile_report(spark, folders["awkward"])
    columns = collect_sorted_rows(house.report("bronze_columns"))
    assert (
        len(columns) == 19 and ("orders", "days_since_prior_order", "double") in columns
    )

    queries.dictionary_drift(spark, folders["awkward"])
    malformed = [
        name for name, _ in collect_sorted_rows(house.report("unreadable_dictionaries"))
    ]
    expected = ("blank", "closed", "cut", "forged", "list", "quotes", "trailing")
    assert malformed == [f"{name}.json" for name in expected]
