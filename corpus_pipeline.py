"""Turn raw documents into training token ids: filter, deduplicate, decontaminate and tokenize.

Each stage consumes the previous stage's output, and all but the last preserve the input schema.
Every stage accepts null and duplicate keys, null, empty and very long texts, extra columns and
empty tables; see each stage's operator for how they are handled.

Stages that run Python lower the session's Arrow batch size, which does not affect results.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.llm.decontamination import decontaminate
from larder.llm.language_id import fit_language_model, filter_by_language
from larder.llm.line_dedup import drop_repeated_lines
from larder.llm.near_duplicates import drop_near_duplicates
from larder.llm.queries import VOCABULARY_FILE, is_held_out, read_table
from larder.llm.tokenization import Tokenizer
from larder.session import create_cluster_session, create_local_session
from larder.sources.dataset import Dataset
from larder.sources.scratch import materialize, release

ARROW_BATCH_BYTES = 2**22


def filter_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts that are null, have no letters, or have no detected language for half their words.

    The language model is trained on the labelled documents that are not held out.
    """
    _use_small_batches(spark)
    return filter_by_language(docs, fit_language_model(docs.filter(~is_held_out())))


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate passages, keeping the first occurrence, and drop documents this leaves empty.

    A passage is three lines, or fewer with over 50 words. Null and empty input texts are kept.
    ``n_chars`` is recomputed if present.
    """
    deduplicated = drop_repeated_lines(docs)
    if "n_chars" not in docs.columns:
        return deduplicated
    return deduplicated.withColumn("n_chars", F.length("text").cast("bigint"))


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest-id row of each near-duplicate cluster. Texts without words are all kept."""
    _use_small_batches(spark)
    return drop_near_duplicates(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with at least 5% of their words in passages that match the benchmark."""
    _use_small_batches(spark)
    return decontaminate(docs, Dataset(spark, sf_dir).table("benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add ``token_ids``, the token count ``n_tokens``, and a SHA-256 digest of the decoded text.

    A null text has no tokens. The new columns replace any of the same name.
    """
    _use_small_batches(spark)
    encoded = Tokenizer(spark, VOCABULARY_FILE).round_trip(docs)
    summary_columns = {
        "n_tokens": F.size("token_ids").cast("bigint"),
        "decoded_sha256": F.sha2("decoded", 256),
    }
    return encoded.withColumns(summary_columns).drop("decoded")


def _use_small_batches(spark: SparkSession) -> None:
    """Cap Arrow batch size: tasks hold several off-heap copies, and executors retain the memory."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", ARROW_BATCH_BYTES)


STAGES = [
    ("language_id", filter_languages),
    ("line_dedup", deduplicate_lines),
    ("near_dedup", deduplicate_documents),
    ("decontamination", remove_contaminated),
    ("bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on a data folder's ``documents``, materializing each output as Parquet."""
    docs = source = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        stage_input = docs
        docs = materialize(stage(spark, docs, sf_dir))
        if stage_input is not source:
            release(stage_input)
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn raw documents into token ids for training."
    )
    parser.add_argument(
        "--data", required=True, help="the folder with documents and benchmark"
    )
    parser.add_argument("--output", required=True, help="a new folder for the result")
    parser.add_argument(
        "--cores", type=int, help="run on this many local cores, not on a cluster"
    )
    options = parser.parse_args()
    spark = (
        create_local_session(options.cores)
        if options.cores
        else create_cluster_session()
    )
    run(spark, options.data).write.parquet(options.output)


if __name__ == "__main__":
    main()
