"""Tests for the documents-to-tokens pipeline on injected defects, edge cases and empty tables."""

import shutil

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from larder.sources.dataset import Dataset
from larder.sources.scratch import materialize
from tests.llm.corpus import (
    assert_clashing_columns_survive,
    read_column,
    with_clashing_columns,
    write_edge_case_corpus,
)


def test_stages_remove_injected_defects_and_keep_clean_documents(
    spark, folders, tmp_path
):
    source_table = pq.read_table(f"{folders['small']}/documents.parquet")
    english_words = " ".join(
        row["text"] for row in source_table.to_pylist() if row["lang"] == "en"
    ).split()
    # Take every seventh word to get English-looking text that duplicates no existing document.
    unique_texts = [
        " ".join(english_words[start : start + 700 : 7])
        for start in range(0, 7000, 700)
    ]
    injected = {
        1000: "404 -- 500",
        1001: "\n".join(unique_texts[:4]),
        1002: "\n".join([unique_texts[4], *unique_texts[:3], unique_texts[5]]),
        1003: "\n".join(unique_texts[:4]),
        1004: unique_texts[6],
        1005: f"{unique_texts[6]} and the end",
        1006: f"{unique_texts[7]} {read_column(folders['small'], 'benchmark', 'text')[0]}",
    }
    rows = [
        {"doc_id": key, "text": text, "n_chars": len(text)}
        for key, text in injected.items()
    ]
    documents = pa.concat_tables(
        [source_table, pa.Table.from_pylist(rows, source_table.schema)]
    )
    pq.write_table(documents, tmp_path / "documents.parquet")
    shutil.copy(f"{folders['small']}/benchmark.parquet", tmp_path)

    result = corpus_pipeline.run(spark, str(tmp_path)).collect()
    retained = {row.doc_id: row.text for row in result if row.doc_id in injected}
    assert retained == {
        1001: injected[1001],
        1002: f"{unique_texts[4]}\n{unique_texts[5]}",
        1004: unique_texts[6],
    }
    assert len(result) > 0.8 * source_table.num_rows
    for row in result:
        assert (row.n_chars, row.n_tokens) == (len(row.text), len(row.token_ids))


@pytest.mark.parametrize("empty", [False, True])
def test_stages_handle_edge_case_rows_and_preserve_schema(spark, tmp_path, empty):
    data_dir = write_edge_case_corpus(tmp_path, empty)
    raw_df = Dataset(spark, data_dir).table("documents")
    null_id_df = raw_df.withColumn("doc_id", F.lit(None).cast("bigint"))
    df = source_df = with_clashing_columns(
        raw_df.union(raw_df).union(null_id_df), "score", "n_words"
    )
    for _, stage in corpus_pipeline.STAGES:
        assert df.dtypes == source_df.dtypes
        df = materialize(stage(spark, df, data_dir))
    assert df.count() == df.select("text").distinct().count()
    if not empty:
        assert_clashing_columns_survive(df, "score", "n_words")
