"""Detect benchmark contamination in a training corpus using suffix arrays.

Each task splits its documents into shards, builds a suffix array per shard, and binary-searches it
for every suffix of every benchmark item to locate the longest exact matches. A benchmark within
the size limit is broadcast to avoid shuffling the corpus. A larger one is processed in blocks.

Words are runs of ASCII letters, digits and non-ASCII characters, with A to Z lowercased. Null text
has no words. An item's n-grams are its runs of ``window`` words, or the whole item if it is
shorter. A word in a document is a hit if it lies within an occurrence of one of these n-grams.

A benchmark has the columns ``item_id`` and ``text``. Rows with the same ID count as one item. Items
with a null ID still produce hits, but are omitted from ``item_ids``.
"""

import math
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.entities import Columns
from larder.llm.frames import (
    SPANS_TYPE,
    pack_rows,
    rename_columns_by_position,
    total_span_length,
    complement_spans,
    unpack_rows,
)
from larder.llm.suffix_array import SuffixArray
from larder.llm.tasks import (
    iter_chunks,
    cross_apply_blocks,
    to_strings,
    with_computed_columns,
)
from larder.llm.words import Words, all_but_punctuation, concat_ranges, split_words
from larder.sources.scratch import materialize

NGRAM_SIZE = 13
BLOCK_BYTES = 2**22
_SHARDS_PER_BLOCK = 8
_ROW_BYTES = 32
_OVERLAP_COLUMNS = {
    "n_words": "bigint",
    "longest_match": "bigint",
    "hit_spans": SPANS_TYPE,
    "item_ids": "array<string>",
}


class _Items(NamedTuple):
    ids: list[str | None]
    words: Words

    @classmethod
    def of(cls, table: pa.Table) -> "_Items":
        return cls(table["item_id"].to_pylist(), _words(table["text"]))


def measure_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    text: str = "text",
    window: int = NGRAM_SIZE,
    min_hit_percent: int = 5,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Add contamination metrics to each document, replacing any columns of the same name.

    - ``n_words`` and ``n_hit``: the total number of words and the number of hits.
    - ``hit_spans``: the word ranges covered by hits.
    - ``longest_match``: the length in words of the longest match with one item; 0 without hits.
    - ``item_ids``: the IDs of items with an n-gram in the text, sorted as strings.
    - ``contaminated``: true if there are hits and the hit rate is at least ``min_hit_percent``.

    Each row is evaluated independently on its full text, so null IDs, duplicate IDs and empty
    tables need no special handling. ``block_bytes`` limits the benchmark text per broadcast or
    task and does not affect the result.
    """
    items = _select_benchmark_items(benchmark)
    if _estimate_text_bytes(items) <= block_bytes:
        items_bc = docs.sparkSession.sparkContext.broadcast(_Items.of(items.toArrow()))
        overlap = with_computed_columns(
            docs,
            text,
            lambda texts: _compute_overlap(texts, items_bc.value, window),
            _OVERLAP_COLUMNS,
        )
    else:
        overlap = _compute_overlap_in_blocks(docs, text, items, window, block_bytes)
    hits, words = F.col("n_hit"), F.col("n_words")
    metrics = overlap.withColumn("n_hit", total_span_length(F.col("hit_spans")))
    return metrics.withColumn(
        "contaminated", (hits > 0) & (100 * hits >= min_hit_percent * words)
    )


def decontaminate(
    docs: DataFrame, benchmark: DataFrame, text: str = "text", **kwargs
) -> DataFrame:
    """Drop the documents flagged by ``measure_contamination``, preserving the input schema."""
    renamed, text = rename_columns_by_position(docs, text)
    clean = measure_contamination(renamed, benchmark, text, **kwargs).filter(
        "NOT contaminated"
    )
    return clean.select(*renamed.columns).toDF(*docs.columns)


def find_longest_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    min_words: int = NGRAM_SIZE,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Find the longest exact match in the corpus for each suffix of each benchmark item.

    Returns ``item_id``, the suffix's start offset ``item_word``, the match ``length``, and its
    location as ``doc_id`` and ``doc_word``. Ties resolve to the smallest location. Word offsets
    are zero-based. Suffixes that match fewer than ``min_words`` words are omitted.
    """

    def search(shard: pa.RecordBatch, items: _Items) -> Iterator[dict]:
        index = SuffixArray(_words(shard["text"]))
        length, low, high = np.zeros((3, len(items.words.ids)), np.int64)
        for result in index.search(items.words):
            length[result.starts] = result.length
            low[result.starts], high[result.starts] = result.low, result.high
        starts = np.flatnonzero(length >= max(min_words, 1))
        first_positions = [
            index.order[low[start] : high[start]].min() for start in starts
        ]
        rows, word_offsets = index.locate(np.array(first_positions, np.int64))
        item_indices = items.words.owners[starts]
        yield {
            "item_id": [items.ids[item_idx] for item_idx in item_indices],
            "item_word": starts - items.words.bounds[item_indices],
            "length": length[starts],
            "doc_id": shard["id"].take(rows),
            "doc_word": word_offsets,
        }

    texts = docs.select(
        F.col(key).cast("bigint").alias("id"), F.col(text).alias("text")
    ).distinct()
    numeric_columns = dict.fromkeys(
        ("item_word", "length", "doc_id", "doc_word"), "bigint"
    )
    schema = {"item_id": "string", **numeric_columns}
    matches = _search_in_blocks(
        texts, _select_benchmark_items(benchmark), block_bytes, search, schema
    )
    longest_first = F.struct(-F.col("length"), "length", "doc_id", "doc_word")
    best = matches.groupBy("item_id", "item_word").agg(
        F.min(longest_first).alias("best")
    )
    return best.select(
        "item_id", "item_word", "best.length", "best.doc_id", "best.doc_word"
    )


def _compute_overlap(texts: pa.Array, items: _Items, window: int) -> dict:
    """Compute the ``_OVERLAP_COLUMNS`` for the texts in one shard."""
    words = _words(texts)
    index = SuffixArray(words)
    item_indices = items.words.owners
    min_lengths = _get_required_match_lengths(items.words, window)
    match_lengths = np.zeros(len(index.order), np.int64)
    item_ids = [set() for _ in texts]
    for length, starts, low, high in index.search(items.words):
        hits = min_lengths[starts] <= length
        lows, unique_idx = np.unique(low[hits], return_index=True)
        match_lengths[
            index.order[concat_ranges(lows, high[hits][unique_idx] - lows)]
        ] = length

        is_new = min_lengths[starts] == length
        for item, start, end in set(
            zip(item_indices[starts[is_new]], low[is_new], high[is_new])
        ):
            for row in set(index.locate(index.order[start:end])[0].tolist()):
                item_ids[row].add(items.ids[item])
    return {
        "n_words": words.counts,
        "longest_match": np.maximum.reduceat(match_lengths, index.text_starts),
        "hit_spans": _find_covered_spans(index, match_lengths),
        "item_ids": [sorted(ids - {None}) for ids in item_ids],
    }


def _get_required_match_lengths(items: Words, window: int) -> np.ndarray:
    """Return the minimum match length, in words, that counts as a hit for each item suffix."""
    min_lengths = np.full(len(items.ids), window)
    is_short = (items.counts > 0) & (items.counts < window)
    min_lengths[items.bounds[:-1][is_short]] = items.counts[is_short]
    return min_lengths


def _find_covered_spans(
    index: SuffixArray, match_lengths: np.ndarray
) -> list[list[tuple[int, int]]]:
    positions = np.arange(len(match_lengths))
    covered = np.maximum.accumulate(positions + match_lengths) > positions
    rows, offsets = index.locate(np.flatnonzero(np.diff(covered, prepend=False)))
    spans = [[] for _ in index.text_starts]
    for row, start, end in zip(
        rows[0::2], offsets[0::2].tolist(), offsets[1::2].tolist()
    ):
        spans[row].append((start, end))
    return spans


def _compute_overlap_in_blocks(
    docs: DataFrame, text: str, items: DataFrame, window: int, block_bytes: int
) -> DataFrame:
    def search(shard: pa.RecordBatch, block: _Items) -> Iterator[dict]:
        yield {"id": shard["id"], **_compute_overlap(shard["text"], block, window)}

    with_ids = materialize(pack_rows(docs, id=F.monotonically_increasing_id()))
    texts = with_ids.select("id", F.col("row")[text].alias("text"))
    per_block = _search_in_blocks(
        texts, items, block_bytes, search, {"id": "bigint", **_OVERLAP_COLUMNS}
    )
    clean_spans = complement_spans(
        F.flatten(F.collect_list("hit_spans")), F.max("n_words")
    )
    merged = per_block.groupBy("id").agg(
        F.max("n_words").alias("n_words"),
        F.max("longest_match").alias("longest_match"),
        complement_spans(clean_spans, F.max("n_words")).alias("hit_spans"),
        F.sort_array(F.array_distinct(F.flatten(F.collect_list("item_ids")))).alias(
            "item_ids"
        ),
    )
    return unpack_rows(
        with_ids.join(merged, "id"), **{name: F.col(name) for name in _OVERLAP_COLUMNS}
    )


def _search_in_blocks(
    texts: DataFrame,
    items: DataFrame,
    block_bytes: int,
    search: Callable[[pa.RecordBatch, _Items], Iterator[dict]],
    schema: Columns,
) -> DataFrame:
    """Run ``search`` on every pair of corpus shard and benchmark block.

    ``texts`` must contain distinct (id, text) rows. Each shard is sorted by ID.
    """

    def search_block(table: pa.Table, block: pa.Table) -> Iterator[dict]:
        block_items = _Items.of(block)
        for batch in table.sort_by("id", null_placement="at_start").to_batches():
            for shard in iter_chunks(batch, "text"):
                yield from search(shard, block_items)

    def bucketize(
        df: DataFrame, bucket_col: str, bucket_bytes: int
    ) -> tuple[DataFrame, int]:
        n_buckets = max(math.ceil(_estimate_text_bytes(df) / bucket_bytes), 1)
        return (
            df.withColumn(bucket_col, F.pmod(F.hash(*df.columns), F.lit(n_buckets))),
            n_buckets,
        )

    shards = bucketize(texts, "shard", _SHARDS_PER_BLOCK * block_bytes)
    return cross_apply_blocks(
        *shards,
        *bucketize(items.distinct(), "block", block_bytes),
        search_block,
        schema
    )


def _select_benchmark_items(benchmark: DataFrame) -> DataFrame:
    return benchmark.select(
        F.col("item_id").cast("string"), F.col("text").cast("string")
    )


def _estimate_text_bytes(df: DataFrame) -> int:
    row_bytes = F.coalesce(F.octet_length("text"), F.lit(0)) + _ROW_BYTES
    return df.agg(F.sum(row_bytes)).first()[0] or 0


def _words(texts: pa.Array) -> Words:
    return split_words(to_strings(texts), all_but_punctuation())
