"""Deduplicate passages across a corpus using sliding windows of consecutive lines.

Every run of ``window`` lines is hashed as a window, as is every shorter run with more than
``PASSAGE_WORDS`` words. The first occurrence of a duplicate window is kept, ordered by document key
and then by position. Lines covered by later occurrences are merged into ranges and removed. This
removes a duplicate passage of any length in full, but keeps short lines that only repeat in
isolation. The first occurrence of every line is always kept.

Text is split on line feeds, and lines are trimmed before comparison. Blank lines do not count
towards a window and are only removed when inside one. Words are separated by ASCII whitespace.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.llm.frames import (
    pack_rows,
    span,
    total_span_length,
    complement_spans,
    unpack_rows,
)
from larder.operators.joins import join_lookup
from larder.operators.narrowing import KeyFilter, prefilter_by_key
from larder.sources.scratch import materialize, scratch_scope

WINDOW = 3
PASSAGE_WORDS = 50
_WHITE_SPACE = " \t\r\v\f"


def remove_repeated_lines(
    docs: DataFrame, key: str = "doc_id", text: str = "text", window: int = WINDOW
) -> DataFrame:
    """Remove duplicate passages and add these columns, replacing any of the same name:

    - ``n_lines``: the original line count; 0 for null or empty text, which is left unchanged.
    - ``n_removed`` and ``removed_spans``: the number of removed lines and their zero-based ranges.

    All rows are returned. Null keys sort last, and different texts with the same key are ordered by
    hash. Rows with the same key and text count as one document and get the same result.
    """
    deduped = _remove_duplicate_spans(docs, key, text, window)
    metrics = {name: F.col(name) for name in ("n_lines", "n_removed", "removed_spans")}
    return unpack_rows(deduped, **{text: F.col("text")}, **metrics)


def drop_repeated_lines(
    docs: DataFrame, key: str = "doc_id", text: str = "text", window: int = WINDOW
) -> DataFrame:
    """Like ``remove_repeated_lines``, but add no columns and drop documents that become blank."""
    deduped = _remove_duplicate_spans(docs, key, text, window)
    filtered = deduped.filter((F.col("n_removed") == 0) | F.col("text").rlike(r"\S"))
    return unpack_rows(filtered, **{text: F.col("text")})


def _remove_duplicate_spans(
    docs: DataFrame, key: str, text: str, window: int
) -> DataFrame:
    doc_key = F.struct(
        F.col(key).isNull().alias("unnamed"),
        F.col(key).alias("key"),
        F.xxhash64(text).alias("version"),
    )
    df = pack_rows(docs, doc=doc_key)
    text_expr = F.col("row")[text].cast("string")
    with scratch_scope() as keep:
        windows = materialize(
            _hash_line_windows(df.withColumn("text", text_expr), window)
        )
        duplicate_spans = keep(_find_duplicate_spans(windows))

    # Most documents have nothing to remove; prefiltering lets nearly all of them skip the shuffle.
    df = KeyFilter(duplicate_spans.select("doc")).flag(df, "doc", "suspect")
    candidates = df.filter("suspect").join(duplicate_spans, "doc", "left")
    df = candidates.unionByName(df.filter("NOT suspect"), allowMissingColumns=True)
    # Extract the text from the row struct after the join to avoid shuffling it twice.
    df = df.withColumn("text", text_expr)

    lines = F.col("lines")
    n_lines = F.size("lines")
    kept_spans = F.col("kept")
    df = df.withColumn("lines", F.split("text", "\n"))
    df = df.withColumn(
        "kept", complement_spans(F.coalesce("covered", F.array()), n_lines)
    )
    segments = F.transform(
        kept_spans, lambda x: F.slice(lines, x["start"] + 1, _span_length(x))
    )
    removed_spans = F.when(
        F.col("covered").isNotNull(), complement_spans(kept_spans, n_lines)
    ).otherwise(F.array())
    return df.select(
        "row",
        F.when(F.col("covered").isNull(), F.col("text"))
        .otherwise(F.array_join(F.flatten(segments), "\n"))
        .alias("text"),
        F.when(F.col("text") != "", n_lines)
        .otherwise(0)
        .cast("bigint")
        .alias("n_lines"),
        total_span_length(removed_spans).alias("n_removed"),
        removed_spans.alias("removed_spans"),
    )


def _hash_line_windows(df: DataFrame, window: int) -> DataFrame:
    """Return one row per window, with its ``doc``, line ``span`` and ``hash``."""

    def parse_line(line: Column, number: Column) -> Column:
        trimmed = F.btrim(line, F.lit(_WHITE_SPACE))
        # Limit the split, since the exact count is irrelevant once it exceeds PASSAGE_WORDS.
        n_words = F.size(F.split(trimmed, f"[{_WHITE_SPACE}]+", PASSAGE_WORDS + 1))
        return F.struct(
            trimmed.alias("text"), number.alias("number"), n_words.alias("words")
        )

    def hash_window(run: list[Column]) -> Column:
        # The sum is null if the window extends past the last line.
        n_words = sum(line["words"] for line in run)
        passage = F.concat_ws("\n", *(line["text"] for line in run))
        hashed = F.struct(
            span(run[0]["number"], run[-1]["number"] + 1).alias("span"),
            F.unhex(F.md5(passage)).alias("hash"),
        )
        return F.when(n_words > (0 if len(run) == window else PASSAGE_WORDS), hashed)

    lines = F.filter(
        F.transform(F.split("text", "\n"), parse_line), lambda x: x["text"] != ""
    )
    n_lines = F.size("lines")
    names = [f"line_{shift}" for shift in range(window)]
    shifted = (
        F.slice("lines", shift + 1, n_lines).alias(name)
        for shift, name in enumerate(names)
    )
    runs = df.select("doc", lines.alias("lines")).select(
        "doc", F.inline(F.arrays_zip(*shifted))
    )
    hashes = (
        hash_window([*map(F.col, names[:length])]) for length in range(1, window + 1)
    )
    windows = runs.select("doc", F.explode(F.array(*hashes)).alias("found"))
    return windows.filter("found IS NOT NULL").select("doc", "found.*")


def _find_duplicate_spans(windows: DataFrame) -> DataFrame:
    """Collect the spans that duplicate an earlier window into ``covered``, grouped by ``doc``."""
    position = F.struct("doc", "span")
    stats = windows.groupBy("hash").agg(
        F.min(position).alias("first"), F.count("*").alias("times")
    )
    duplicate_hashes = materialize(stats.filter("times > 1").drop("times"))
    candidates = prefilter_by_key(windows, duplicate_hashes, "hash")
    occurrences = join_lookup(candidates, duplicate_hashes, ["hash"])
    duplicates = occurrences.filter(~position.eqNullSafe(F.col("first")))
    return duplicates.groupBy("doc").agg(F.collect_set("span").alias("covered"))


def _span_length(line_span: Column) -> Column:
    return line_span["end"] - line_span["start"]
