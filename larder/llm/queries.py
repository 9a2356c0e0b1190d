"""Predefined queries that apply the corpus operators to the tables in a data directory.

The tables are ``documents`` (doc_id, text, lang), ``pages`` (page_id, url, html), ``embeddings``
(vec_id, embedding) and ``benchmark`` (item_id, text).
"""

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.llm.decontamination import measure_contamination
from larder.llm.language_id import fit_language_model, identify_languages
from larder.llm.licenses import scan_licenses
from larder.llm.line_dedup import remove_repeated_lines
from larder.llm.main_text import extract_main_text
from larder.llm.near_duplicates import group_near_duplicates
from larder.llm.sharding import assign_shards, shard_for_key
from larder.llm.tasks import repartition_single_file
from larder.llm.tokenization import Tokenizer
from larder.llm.url_filter import Rule, classify_urls
from larder.llm.vector_search import build_index, search_index
from larder.sources.dataset import Dataset

SHARDS = 8
VOCABULARY_FILE = "word_bpe_49k.json"
URL_RULES = (
    Rule("net", "/", allow=False),
    Rule("example.net", "/en/", allow=True),
    Rule("example.com", "/de/", allow=False),
    Rule("org", "/fr/", allow=True),
)


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the main text of each web page and its length in characters."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url", "html")
    length = F.length("text").cast("bigint")
    return extract_main_text(pages).select(
        "page_id", "url", "text", length.alias("n_chars")
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five neighbors by inner product of every 50th embedding, excluding itself.

    Components are first scaled by 256 and floored, so every score is an exact integer.
    """

    def quantize(component: Column) -> Column:
        return F.when(F.abs(component) < math.inf, F.floor(component * 256))

    quantized = F.transform(F.col("embedding").cast("array<double>"), quantize)
    vectors = (
        Dataset(spark, data_dir).table("embeddings").withColumn("embedding", quantized)
    )
    return search_index(
        build_index(vectors), vectors.filter("vec_id % 50 = 0"), count=5
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each document's overlap with benchmark items and flag contaminated documents."""
    benchmark = Dataset(spark, data_dir).table("benchmark")
    return measure_contamination(_read_texts(spark, data_dir), benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group and whether it is the group's representative."""
    return group_near_duplicates(_read_texts(spark, data_dir))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the best-matching license and all detected licenses for each document."""
    license_names = F.sort_array(F.array_distinct("license_matches.license"))
    return scan_licenses(_read_texts(spark, data_dir)).select(
        "doc_id",
        "license",
        "dice",
        F.array_join(license_names, ",").alias("all_licenses"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out 20% of the documents from training."""
    model = fit_language_model(
        Dataset(spark, data_dir).table("documents").filter(~is_held_out())
    )
    return identify_languages(_read_texts(spark, data_dir), model).select(
        "doc_id",
        is_held_out().alias("held_out"),
        "lang_pred",
        "score",
        F.size("lang_spans").alias("n_spans"),
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard and slot for eight shards, and its shard for nine."""
    content = F.coalesce("text", F.lit("")).cast("binary")
    docs = Dataset(spark, data_dir).table("documents")
    manifest = docs.select(
        "doc_id",
        (F.octet_length(content).cast("bigint") + 1).alias("size"),
        F.crc32(content).alias("text_crc32"),
        F.lit("key").alias("law"),
    )
    new_shard = shard_for_key(F.col("doc_id"), SHARDS + 1)
    return assign_shards(manifest, SHARDS).withColumn("grown_shard", new_shard)


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated spans of three lines or over 50 words, keeping the first occurrence."""
    cleaned = remove_repeated_lines(_read_texts(spark, data_dir))
    return cleaned.select("doc_id", "text", "n_lines", "n_removed")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each page is allowed by the URL rules, falling back to its host's links."""
    classified = classify_urls(Dataset(spark, data_dir).table("pages"), URL_RULES)
    return classified.select(
        "page_id", "host", "path", "rule", "verdict", "trust", "distrust"
    )


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    return (
        Tokenizer(spark, VOCABULARY_FILE)
        .round_trip(_read_texts(spark, data_dir))
        .select(
            "doc_id",
            F.size("token_ids").cast("bigint").alias("n_tokens"),
            F.sha2(F.concat_ws(" ", "token_ids"), 256).alias("ids_sha256"),
            F.sha2("decoded", 256).alias("decoded_sha256"),
        )
    )


def is_held_out() -> Column:
    """Return whether a document is in the 20% evaluation holdout. Null ids are never held out."""
    bucket = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5
    return bucket.eqNullSafe(0)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table, repartitioning single-file input to parallelize expensive per-row work."""
    return repartition_single_file(Dataset(spark, data_dir).table(name))


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents").select("doc_id", "text")
