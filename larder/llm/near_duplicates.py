"""Grouping and deduplication of exact and near-duplicate documents.

Text is split into words on ASCII whitespace, with A to Z lowercased. Each document is represented
by its set of shingles; a text shorter than one shingle counts as a single shingle. Two documents
match if their Jaccard similarity is at least ``percent`` / 100, and groups are the connected
components of those matches. A text that is null or has no words has an empty set and never matches.

Exact duplicates are first collapsed into one node. An LSH forest generates candidate pairs, which
are verified against the full shingle sets. Pairs already in the same group need no verification,
so candidates are processed in three passes: each node's lowest candidate, its remaining candidates,
and finally an exact search of the oversized LSH buckets that still span multiple groups.
"""

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.llm.components import ConnectedComponents
from larder.llm.frames import pack_rows, unpack_rows
from larder.llm.lsh_forest import LABEL_COLUMNS, LSHForest
from larder.llm.minhash import build_shingle_sets
from larder.llm.prefix_filter import find_cross_group_candidates
from larder.llm.tasks import to_strings, with_computed_columns
from larder.operators.joins import join_lookup
from larder.operators.narrowing import KeyFilter, prefilter_by_key
from larder.sources.scratch import materialize, scratch_scope


def group_near_duplicates(
    docs: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    shingle_words: int = 5,
    percent: int = 75,
    forest: LSHForest = LSHForest(),
) -> DataFrame:
    """Assign documents to duplicate groups, returning one row per input row with only:

    - ``doc_id``: the document's key.
    - ``n_shingles``: its number of distinct shingles.
    - ``component_id``: the smallest key in its group. Rows with null keys are grouped too, but
      never supply the group's id.
    - ``kept``: whether the two ids are equal. Identical rows all get the same value.
    """
    with scratch_scope() as persist_result:
        rows, duplicates = _find_duplicates(
            docs, key, text, shingle_words, percent, forest
        )
        joined = join_lookup(rows, duplicates, ["digest"], "left", spread_by=["id"])
        component_id = F.coalesce("keeper.id", "id")
        return persist_result(
            joined.select(
                F.col("id").alias("doc_id"),
                F.col("size").alias("n_shingles"),
                component_id.alias("component_id"),
                component_id.eqNullSafe(F.col("id")).alias("kept"),
            )
        )


def drop_near_duplicates(
    docs: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    shingle_words: int = 5,
    percent: int = 75,
    forest: LSHForest = LSHForest(),
) -> DataFrame:
    """Keep exactly one unchanged row per group: the one with the smallest key, nulls last.

    Ties between different texts go to the smaller SHA-256 digest. All rows without words are kept.
    Documents that the key filter rules out as duplicates are not shuffled.
    """
    with scratch_scope() as persist_result:
        duplicates = persist_result(
            _find_duplicates(docs, key, text, shingle_words, percent, forest)[1]
        )
    rows = pack_rows(docs, id=F.col(key), digest=_text_digest(text))
    rows = KeyFilter(duplicates.select("digest")).flag(rows, "digest", "suspect")
    candidates = join_lookup(
        rows.filter("suspect"), duplicates, ["digest"], "left", spread_by=["id"]
    )
    representative = F.col("keeper")
    should_keep = representative.isNull() | representative.eqNullSafe(
        F.struct("id", "digest")
    )
    deduplicated = candidates.filter(should_keep).dropDuplicates(["digest"])
    return unpack_rows(rows.filter("NOT suspect")).union(unpack_rows(deduplicated))


def _find_duplicates(
    docs: DataFrame,
    key: str,
    text: str,
    shingle_words: int,
    percent: int,
    forest: LSHForest,
) -> tuple[DataFrame, DataFrame]:
    """Return each row's ``id``, ``digest`` and ``size``, and a lookup table of duplicates.

    The lookup table maps each digest in a duplicate group to the group's representative, ``keeper``.
    """

    def compute_lsh_columns(values: pa.Array) -> dict:
        shingle_sets = build_shingle_sets(to_strings(values), shingle_words)
        return {"size": list(map(len, shingle_sets)), **forest.label(shingle_sets)}

    texts = docs.select(
        F.col(key).alias("id"),
        _text_digest(text).alias("digest"),
        F.col(text).alias("text"),
    )
    labeled = with_computed_columns(
        texts, "text", compute_lsh_columns, {"size": "bigint", **LABEL_COLUMNS}
    )
    rows = materialize(labeled.drop("text"))
    distinct_texts = (
        rows.filter("size > 0")
        .groupBy("digest")
        .agg(
            F.min("id").alias("id"),
            F.count("*").alias("copies"),
            *(F.first(name).alias(name) for name in ("size", *LABEL_COLUMNS)),
        )
    )
    nodes = materialize(
        distinct_texts.withColumn("node", F.monotonically_increasing_id())
    )

    neighbors = materialize(forest.neighbours(nodes, percent).distinct())
    shingle_sets = _build_candidate_shingle_sets(neighbors, nodes, texts, shingle_words)
    members = _build_components(neighbors, shingle_sets, percent).name(
        nodes.select("node", "digest", "id", "copies")
    )
    return rows.select("id", "digest", "size"), _assign_representatives(
        materialize(members)
    )


def _build_candidate_shingle_sets(
    neighbors: DataFrame, nodes: DataFrame, texts: DataFrame, shingle_words: int
) -> DataFrame:
    """Compute ``shingles`` for the LSH candidate nodes. No other text is shuffled or stored."""

    def compute_shingles(values: pa.Array) -> dict:
        return {"shingles": build_shingle_sets(to_strings(values), shingle_words)}

    candidate_ids = neighbors.select(
        F.explode(F.array("node", "other")).alias("node")
    ).distinct()
    candidates = materialize(
        nodes.select("node", "digest", "size").join(candidate_ids, "node", "left_semi")
    )
    distinct_texts = prefilter_by_key(
        texts.drop("id"), candidates, "digest"
    ).dropDuplicates(["digest"])
    candidate_texts = distinct_texts.join(candidates, "digest").drop("digest")
    shingle_sets = with_computed_columns(
        candidate_texts, "text", compute_shingles, {"shingles": "array<bigint>"}
    )
    return materialize(shingle_sets.drop("text"))


def _build_components(
    neighbors: DataFrame, shingle_sets: DataFrame, percent: int
) -> ConnectedComponents:
    components = ConnectedComponents()

    def verify_and_link(pairs: DataFrame) -> None:
        pairs = materialize(pairs)
        if pairs.count():
            components.link(_filter_similar_pairs(pairs, shingle_sets, percent))

    candidates = neighbors.filter("other IS NOT NULL").select("node", "other")
    min_candidates = candidates.groupBy("node").agg(F.min("other").alias("other"))
    verify_and_link(min_candidates)
    verify_and_link(
        components.apart(candidates).join(
            min_candidates, ["node", "other"], "left_anti"
        )
    )

    oversized_buckets = materialize(
        components.name(neighbors.filter("root IS NOT NULL").select("root", "node"))
    )
    bucket_flags = oversized_buckets.groupBy("root").agg(
        (F.min("group") < F.max("group")).alias("mixed")
    )
    unresolved = join_lookup(
        oversized_buckets, bucket_flags.filter("mixed"), ["root"]
    ).select("node", "group")
    unresolved = materialize(unresolved.distinct())
    if unresolved.count():
        unresolved_sets = prefilter_by_key(shingle_sets, unresolved, "node").join(
            unresolved, "node"
        )
        pairs = find_cross_group_candidates(unresolved_sets, percent)
        verify_and_link(pairs.join(candidates, ["node", "other"], "left_anti"))
    return components


def _filter_similar_pairs(
    pairs: DataFrame, shingle_sets: DataFrame, percent: int
) -> DataFrame:
    shingle_sets = shingle_sets.select("node", "size", "shingles")
    other_sets = prefilter_by_key(
        shingle_sets.toDF("other", "other_size", "other_shingles"), pairs, "other"
    )
    joined = join_lookup(
        pairs,
        prefilter_by_key(shingle_sets, pairs, "node"),
        ["node"],
        bound=shingle_sets,
    )
    joined = join_lookup(
        joined,
        other_sets,
        ["other"],
        bound=shingle_sets,
        spread_by=["node"],
        skew_like=pairs,
    )
    overlap = F.size(F.array_intersect("shingles", "other_shingles")).cast("bigint")
    return joined.filter(
        (100 + percent) * overlap >= percent * (F.col("size") + F.col("other_size"))
    )


def _assign_representatives(members: DataFrame) -> DataFrame:
    min_member = F.min(
        F.struct(F.col("id").isNull(), F.struct("id", "digest").alias("row"))
    )
    groups = members.groupBy("group").agg(
        min_member["row"].alias("keeper"), F.sum("copies").alias("rows")
    )
    return join_lookup(members, groups.filter("rows > 1"), ["group"]).select(
        "digest", "keeper"
    )


def _text_digest(text: str) -> Column:
    """Return the SHA-256 digest of the text column, or null if the text has no words."""
    return F.when(F.col(text).rlike(r"[^ \t-\r]"), F.unhex(F.sha2(F.col(text), 256)))
