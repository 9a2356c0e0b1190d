"""Word-level language identification, with support for code-switched text.

A ``WordTagger`` is fitted on a bounded sample of labelled documents and broadcast (one megabyte per
language). Every word of every document is then labelled without shuffling the documents.
"""

from collections.abc import Collection

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.llm.frames import rename_columns_by_position
from larder.llm.tasks import CHUNK_SIZE, to_strings, with_computed_columns
from larder.llm.word_tagger import WordTagger
from larder.llm.words import Words, letters, split_words
from larder.operators.joins import join_lookup
from larder.sources.scratch import materialize, scratch_scope

UNDETERMINED = "und"
_OUTPUT_COLUMNS = {
    "lang_pred": "string",
    "score": "double",
    "lang_spans": "array<struct<start: int, end: int, lang: string>>",
}


def fit_language_model(
    docs: DataFrame,
    text: str = "text",
    label: str = "lang",
    sample_size: int = 8000,
    excerpt_chars: int = 600,
) -> WordTagger:
    """Fit a language tagger on labelled documents that contain at least one letter.

    Args:
        sample_size: maximum number of training documents, split evenly across languages. Sampling
            is by text hash, so duplicates count once and the result is independent of partitioning.
        excerpt_chars: maximum number of characters per document, taken at a hash-derived offset.
    """
    labelled = docs.select(
        F.col(text).alias("text"), F.col(label).cast("string").alias("label")
    )
    labelled = labelled.filter(
        F.col("label").isNotNull() & F.col("text").rlike(r"\p{L}")
    )
    labelled = labelled.withColumn("draw", F.pmod(F.xxhash64("text"), F.lit(2**53)))
    with scratch_scope():
        counts = labelled.groupBy("label").agg(
            F.approx_count_distinct("draw").alias("texts")
        )
        counts = materialize(counts)
        quota = sample_size / max(counts.count(), 1)
        # Approximate rank of each text within its language, ordered by hash.
        rank = F.col("draw") / 2**53 * F.col("texts")
        max_offset = F.greatest(F.length("text") - excerpt_chars, F.lit(0))
        start = F.pmod(F.hash("draw"), max_offset + 1) + 1
        excerpt = F.substring("text", start, excerpt_chars)
        sampled = join_lookup(labelled, counts, ["label"], spread_by=["draw"]).filter(
            rank <= quota
        )
        excerpts = sampled.select(
            rank.alias("turn"), "label", excerpt.alias("text")
        ).distinct()
        sample = excerpts.orderBy("turn", "label", "text").limit(sample_size).toArrow()
    words = split_words(to_strings(sample["text"]), letters())
    return WordTagger.fit(words, to_strings(sample["label"]))


def identify_languages(
    docs: DataFrame, model: WordTagger, text: str = "text"
) -> DataFrame:
    """Add language predictions to each document, replacing any columns of the same name.

    - ``lang_pred``: the language with the most words, with ties broken alphabetically.
    - ``score``: the expected fraction of words in that language, from 0 to 1.
    - ``lang_spans``: zero-based character ranges, split wherever the language changes.

    Each row is classified independently on its full text. Text that is null or has no letters gets
    ``und``, score 0 and no spans. So does every text if the model had no training data.
    """
    model_bc = docs.sparkSession.sparkContext.broadcast(model)
    # Memory per chunk scales with the number of words times the number of languages.
    chunk_size = CHUNK_SIZE * 4 // max(len(model.languages), 4)
    return with_computed_columns(
        docs,
        text,
        lambda texts: _predict_languages(model_bc.value, texts),
        _OUTPUT_COLUMNS,
        chunk_size,
    )


def filter_by_language(
    docs: DataFrame,
    model: WordTagger,
    languages: Collection[str] | None = None,
    min_score: float = 0.5,
    text: str = "text",
) -> DataFrame:
    """Keep documents predicted to be in one of ``languages`` with at least ``min_score``.

    Rows are returned unchanged. ``languages`` defaults to all of the model's languages, which drops
    only texts with no letters or no dominant language. If the model has no languages, the default
    drops only texts with no letters.
    """
    if languages is None and not model.languages:
        return docs.filter(F.col(text).rlike(r"\p{L}"))
    renamed, text = rename_columns_by_position(docs, text)
    is_allowed = F.col("lang_pred").isin(
        list(model.languages if languages is None else languages)
    )
    filtered = identify_languages(renamed, model, text).filter(
        is_allowed & (F.col("score") >= min_score)
    )
    return filtered.select(*renamed.columns).toDF(*docs.columns)


def _predict_languages(model: WordTagger, values: pa.Array) -> dict:
    texts = [text if any(map(str.isalpha, text)) else "" for text in to_strings(values)]
    words = split_words(texts, letters())
    preds = np.full(len(texts), UNDETERMINED, object)
    scores = np.zeros(len(texts))
    spans = [[] for _ in texts]
    if model.languages and len(words.ids):
        languages = np.array(model.languages, object)
        marginals = model.marginals(words)
        has_words = words.counts > 0
        totals = np.add.reduceat(marginals, words.bounds[:-1][has_words])
        # Round so that floating-point summation order, and hence batching, cannot affect results.
        probs = np.round(totals / words.counts[has_words, None], 9)
        preds[has_words], scores[has_words] = languages[
            probs.argmax(axis=1)
        ], probs.max(axis=1)
        spans = _build_language_spans(texts, words, marginals.argmax(axis=1), languages)
    return {"lang_pred": preds, "score": scores, "lang_spans": spans}


def _build_language_spans(
    texts: list[str], words: Words, labels: np.ndarray, languages: np.ndarray
) -> list[list[dict]]:
    doc_indices = words.owners
    spans = [[] for _ in texts]
    changes = np.flatnonzero(
        np.diff(labels, prepend=-1) | np.diff(doc_indices, prepend=-1)
    )
    for doc, offset, label in zip(
        doc_indices[changes], words.offsets[changes], labels[changes]
    ):
        doc_spans = spans[doc]
        if doc_spans:
            doc_spans[-1]["end"] = offset
        start = offset if doc_spans else 0
        doc_spans.append(
            {"start": start, "end": len(texts[doc]), "lang": languages[label]}
        )
    return spans
