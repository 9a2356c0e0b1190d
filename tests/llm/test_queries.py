"""Tests for corpus queries on generated, edge-case and empty tables, against any reference SQL."""

import zlib

import duckdb
import pytest

from larder.definitions import sql
from larder.llm import queries
from tests.llm.corpus import read_column, write_edge_case_corpus
from tests.support import sort_rows, collect_sorted_rows

EXACT_QUERIES = [
    queries.nearest_embeddings,
    queries.benchmark_contamination,
    queries.near_duplicate_groups,
    queries.deduplicated_lines,
    queries.url_verdicts,
]


def up_to_rounding(value):
    return pytest.approx(value, rel=1e-12) if isinstance(value, float) else value


@pytest.fixture(scope="module", params=["generated", "odd", "empty"])
def corpus(request, folders, tmp_path_factory):
    if request.param == "generated":
        return folders["small"]
    return write_edge_case_corpus(
        tmp_path_factory.mktemp("corpus"), empty=request.param == "empty"
    )


@pytest.mark.parametrize("query", EXACT_QUERIES)
def test_query_matches_reference_sql(spark, corpus, query):
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark", "pages", "embeddings"):
            connection.execute(f"CREATE VIEW {name} AS FROM '{corpus}/{name}.parquet'")
        expected = connection.sql(sql(query.__name__))
        result_df = query(spark, corpus)
        assert result_df.columns == expected.columns
        expected_rows = [
            tuple(map(up_to_rounding, row)) for row in sort_rows(expected.fetchall())
        ]
    assert collect_sorted_rows(result_df) == expected_rows


@pytest.mark.parametrize(
    ("query", "table", "key"),
    [
        (queries.page_main_text, "pages", "page_id"),
        (queries.document_licenses, "documents", "doc_id"),
        (queries.document_languages, "documents", "doc_id"),
        (queries.document_tokens, "documents", "doc_id"),
    ],
)
def test_query_returns_one_row_per_input_row(spark, corpus, query, table, key):
    actual_keys = [row[key] for row in query(spark, corpus).collect()]
    assert sorted(actual_keys) == sorted(read_column(corpus, table, key))


def test_shard_manifest_records_size_and_checksum_per_document(spark, corpus):
    ids, texts = (read_column(corpus, "documents", name) for name in ("doc_id", "text"))
    contents = {doc_id: (text or "").encode() for doc_id, text in zip(ids, texts)}
    rows = queries.document_shards(spark, corpus).collect()
    manifest = {row.doc_id: (row.size, row.text_crc32) for row in rows}
    assert manifest == {
        key: (len(data) + 1, zlib.crc32(data)) for key, data in contents.items()
    }
    assert all(row.grown_shard in (row.shard, 8) and 0 <= row.shard < 8 for row in rows)
