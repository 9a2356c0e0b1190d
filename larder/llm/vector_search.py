"""Exact top-k inner product search over a forest of M-trees.

Vectors are hash-partitioned by id into shards of bounded size. Each shard becomes one tree, stored
as a table of pages. Queries run against each tree in blocks, and the per-tree results are merged.

Rows are dropped if the id or vector is null, or if any component is null or non-finite. Rows are
deduplicated by id, keeping the lexicographically greatest vector. Vectors may differ in length:
missing components are treated as 0.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import IntegralType, StructType

from larder.llm.mtree import MTree, Page
from larder.llm.tasks import cross_apply_blocks, ship_package
from larder.operators.ordered import top_n_per_group
from larder.sources.scratch import materialize

_INT64_INFO = np.iinfo(np.int64)


def build_index(
    df: DataFrame,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    page_size: int = 256,
    shard_size: int = 32_768,
) -> DataFrame:
    """Build one M-tree per shard and return the pages as a table that can be saved and reused.

    Args:
        id_col: the name of an integer id column.
        page_size: the maximum number of entries per page, at least 2.
        shard_size: an upper bound on the average number of vectors per tree, and so per task.
    """
    spark = df.sparkSession
    ship_package(spark)
    row_count = df.count()
    parallelism = min(spark.sparkContext.defaultParallelism, row_count // page_size)
    num_shards = max(math.ceil(row_count / shard_size), parallelism, 1)
    schema = StructType.fromDDL(
        "shard int, reach double, page int, is_leaf boolean, targets array<bigint>, "
        f"vectors array<{_get_element_type(df, vector_col)}>, radii array<double>, "
        "parent_distances array<double>"
    )
    arrow_schema = to_arrow_schema(schema)

    def build_shard(group_key: tuple, shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("id")
        tree = MTree.build(
            shard["id"].to_numpy(), _to_matrix(shard["vector"]), page_size
        )
        metadata = {"shard": group_key[0].as_py(), "reach": tree.reach}
        pages = [
            metadata
            | page._asdict()
            | {"page": page_id, "vectors": page.vectors.ravel()}
            for page_id, page in enumerate(tree.pages)
        ]
        return pa.Table.from_pylist(pages, arrow_schema)

    vectors = _prepare_vectors(df, id_col, vector_col).withColumn(
        "shard", _hash_partition_id(num_shards)
    )
    return materialize(vectors.groupBy("shard").applyInArrow(build_shard, schema))


def search_index(
    index: DataFrame,
    queries: DataFrame,
    count: int,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    exclude_self: bool = True,
    block_size: int = 4096,
) -> DataFrame:
    """Return up to ``count`` top-scoring vectors per query, breaking ties by the smaller id.

    The result has columns ``query_id``, ``rank`` (starting at 1), ``vec_id`` and ``score``. If both
    sides are integer vectors, the score is an exact long, clamped to the int64 range; otherwise it
    is a double. The result is empty if the index or the query set is empty.

    Args:
        exclude_self: whether to skip the indexed vector with the same id as the query.
        block_size: an upper bound on the average number of queries a task runs against a tree.
    """
    element_types = {
        _get_element_type(index, "vectors"),
        _get_element_type(queries, vector_col),
    }
    is_integer = element_types == {"bigint"}
    num_shards = (index.agg(F.max("shard")).first()[0] or 0) + 1
    num_blocks = max(math.ceil(queries.count() / block_size), 1)

    def search_shard(pages: pa.Table, block: pa.Table) -> Iterator[dict[str, list]]:
        tree = _deserialize_tree(pages)
        results = {"query_id": [], "vec_id": [], "score": []}
        query_vectors = _to_matrix(
            block["vector"], width=tree.pages[0].vectors.shape[1]
        )
        for query_id, query in zip(block["id"].to_pylist(), query_vectors):
            for vec_id, score in tree.search(
                query, count, query_id if exclude_self else None
            ):
                results["query_id"].append(query_id)
                results["vec_id"].append(vec_id)
                results["score"].append(
                    min(max(score, _INT64_INFO.min), _INT64_INFO.max)
                    if is_integer
                    else score
                )
        yield results

    query_blocks = _prepare_vectors(queries, id_col, vector_col).withColumn(
        "block", _hash_partition_id(num_blocks)
    )
    columns = {
        "query_id": "bigint",
        "vec_id": "bigint",
        "score": "bigint" if is_integer else "double",
    }
    candidates = cross_apply_blocks(
        index, num_shards, query_blocks, num_blocks, search_shard, columns
    )
    top_k = top_n_per_group(
        candidates, ["query_id"], [F.desc("score"), "vec_id"], count, "rank"
    )
    return top_k.select("query_id", "rank", "vec_id", "score")


def _get_element_type(df: DataFrame, vector_col: str) -> str:
    is_integer = isinstance(df.schema[vector_col].dataType.elementType, IntegralType)
    return "bigint" if is_integer else "double"


def _prepare_vectors(df: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    vectors = df.select(
        F.col(id_col).cast("bigint").alias("id"),
        F.col(vector_col)
        .cast(f"array<{_get_element_type(df, vector_col)}>")
        .alias("vector"),
    )
    is_finite = F.forall("vector", lambda x: F.abs(x.cast("double")) < math.inf)
    valid_df = vectors.where(F.col("id").isNotNull() & is_finite)
    return valid_df.groupBy("id").agg(F.max("vector").alias("vector"))


def _hash_partition_id(num_partitions: int) -> Column:
    return F.pmod(F.xxhash64("id"), F.lit(num_partitions)).cast("int")


def _to_matrix(vectors: pa.ChunkedArray, width: int | None = None) -> np.ndarray:
    """Stack vectors as matrix rows, zero-padded or truncated to ``width`` components."""
    lengths = pc.list_value_length(vectors).to_numpy()
    components = vectors.combine_chunks().flatten().to_numpy()
    matrix = np.zeros((len(lengths), max(lengths.max(), width or 0)), components.dtype)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = components
    return matrix[:, :width]


def _deserialize_tree(table: pa.Table) -> MTree:
    table, pages = table.sort_by("page"), []
    for is_leaf, *list_fields in zip(*(table[name] for name in Page._fields)):
        targets, vectors, radii, distances = (
            field.values.to_numpy() for field in list_fields
        )
        vectors = vectors.reshape(len(targets), len(vectors) // len(targets))
        pages.append(Page(is_leaf.as_py(), targets, vectors, radii, distances))
    return MTree(pages, table["reach"][0].as_py())
