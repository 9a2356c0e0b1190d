"""Skew-aware joins of a large DataFrame to a lookup table.

A lookup within the session's ``spark.sql.autoBroadcastJoinThreshold`` is broadcast to avoid a
shuffle. A larger one uses a shuffle join with the hot keys salted. Adaptive query execution alone
is not enough: it does not split a skewed partition when the lookup comes directly from an
aggregation or the result feeds one on the same key, which is how most joins here are used.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field
from functools import lru_cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.entities import quoted

SAMPLE_FRACTION = 0.02
STREAM_SALT_BUCKETS = 32
ROWS_PER_TASK = 1_000_000
_PARTS_PER_TASK = 4
_SALT = "_salt"
_SALT_SHIFT = 44


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimiser's size estimate: measured for stored data, too high after a join."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def fits_broadcast(df: DataFrame) -> bool:
    sql_conf = df.sparkSession._jsparkSession.sessionState().conf()
    return estimate_size_bytes(df) <= sql_conf.autoBroadcastJoinThreshold()


def join_lookup(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    bound: DataFrame | None = None,
    spread_by: Sequence[str] | None = None,
    skew_like: DataFrame | None = None,
    by_row_count: bool = False,
) -> DataFrame:
    """Join a possibly skewed DataFrame to a lookup table with few rows per key.

    Args:
        keys: the join keys, which must have the same types on both sides.
        how: ``inner``, ``left``, ``left_semi`` or ``left_anti``.
        bound: a table with a row for each lookup row, used as a proxy for the lookup's size.
            Needed when the lookup is itself a join, whose size Spark cannot estimate.
        spread_by: columns hashed to salt the rows within a key; all columns by default.
        skew_like: a DataFrame with the same hot keys that is cheaper to scan than ``df``.
        by_row_count: set the task count of a large join by calling ``estimate_task_count`` on
            ``skew_like``, or on ``df`` if that is omitted.
    """
    size_proxy = lookup if bound is None else bound
    return make_lookup_joiner(df, keys, size_proxy, spread_by, skew_like, by_row_count)(
        lookup, how
    )


def make_lookup_joiner(
    df: DataFrame,
    keys: Sequence[str],
    bound: DataFrame,
    spread_by: Sequence[str] | None = None,
    skew_like: DataFrame | None = None,
    by_row_count: bool = False,
) -> Callable[[DataFrame, str], DataFrame]:
    """Plan ``join_lookup`` once and return a reusable function that joins ``df`` to a lookup."""
    keys = list(keys)
    if fits_broadcast(bound):
        return lambda lookup, how: df.join(F.broadcast(lookup), keys, how)

    skew_proxy = df if skew_like is None else skew_like
    use_row_count = (
        by_row_count and not skew_proxy.isStreaming and not fits_broadcast(skew_proxy)
    )
    num_tasks = estimate_task_count(skew_proxy) if use_row_count else None

    def maybe_repartition(side: DataFrame, join_keys: list[str]) -> DataFrame:
        return side.repartition(num_tasks, *join_keys) if num_tasks else side

    if num_tasks and not _get_hot_key_salt_counts(skew_proxy, keys, num_tasks):
        # Skip salting, so that data already partitioned by these keys is not shuffled again.
        return lambda lookup, how: maybe_repartition(df, keys).join(
            maybe_repartition(lookup, keys), keys, how
        )

    # A stream's hot keys cannot be known in advance, so all of its keys are salted.
    num_salts = (
        F.lit(STREAM_SALT_BUCKETS)
        if skew_proxy.isStreaming
        else _salts_per_key(skew_proxy, keys, num_tasks)
    )
    row_hash = F.hash(*map(quoted, spread_by or df.columns))
    salted = df.withColumn(_SALT, F.pmod(row_hash, num_salts))
    exploded_salts = F.explode(F.sequence(F.lit(0), num_salts - 1))

    def join(lookup: DataFrame, how: str) -> DataFrame:
        join_keys = [*keys, _SALT]
        replicated = lookup.withColumn(_SALT, exploded_salts)
        if num_tasks and [dict(df.dtypes).get(key) for key in keys] == ["bigint"]:
            return _join_on_salted_id(salted, replicated, keys[0], how, num_tasks)
        return (
            maybe_repartition(salted, join_keys)
            .join(maybe_repartition(replicated, join_keys), join_keys, how)
            .drop(_SALT)
        )

    return join


def get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def estimate_task_count(df: DataFrame, count: int | None = None) -> int:
    """Estimate a task count that uses every core and keeps each task within ``ROWS_PER_TASK``.

    Spark sizes tasks by compressed bytes, but narrow rows take twenty times that in a sort or a
    hash table. If ``count`` is omitted, ``df`` is counted, so it should be cheap to scan.
    """
    cores = min(
        df.sparkSession.sparkContext.defaultParallelism, get_shuffle_partitions(df)
    )
    count = df.count() if count is None else count
    return max(1, math.ceil(count / ROWS_PER_TASK / cores)) * cores


def repartition_for_aggregation(
    df: DataFrame, keys: Sequence[str], like: DataFrame | None = None
) -> DataFrame:
    """Repartition by key into bounded partitions before a high-cardinality aggregation.

    Map-side aggregation would hold a whole file split in memory, spill, and barely reduce the data.
    ``df`` is returned unchanged if it is small or streaming, or if one key alone would fill a task.
    ``like`` is a DataFrame with the same keys, used as a proxy to estimate size and skew.
    """
    like = df if like is None else like
    if like.isStreaming or fits_broadcast(like):
        return df
    num_tasks = estimate_task_count(like)
    if any(
        num_salts > _PARTS_PER_TASK
        for num_salts in _get_hot_key_salt_counts(like, keys, num_tasks).values()
    ):
        return df
    return df.repartition(num_tasks, *keys)


def salt_bucket_count(df: DataFrame, keys: Sequence[str], num_tasks: int) -> Column:
    """Return the number of salt buckets each key needs to balance the tasks: 1 unless it is hot."""
    return _salts_per_key(df, keys, num_tasks)


def _join_on_salted_id(
    df: DataFrame, replicated_lookup: DataFrame, key: str, how: str, num_tasks: int
) -> DataFrame:
    """Join on an ID and its salt combined into one bigint, so that Spark can use radix sort.

    With two join keys, the sort would fall back to row-by-row comparisons within a hot ID.
    """
    # XOR is its own inverse, so applying this a second time restores the ID.
    xor_key = F.col(key).bitwiseXOR(
        F.shiftleft(F.col(_SALT).cast("bigint"), _SALT_SHIFT)
    )
    left = df.withColumn(key, xor_key).repartition(num_tasks, key)
    right = replicated_lookup.withColumn(key, xor_key).withColumnsRenamed(
        {key: "_salted", _SALT: "_copy"}
    )
    # An equality predicate would make the salt a second join key again.
    same_salt = F.col(_SALT).between(F.col("_copy"), F.col("_copy"))
    join_condition = (F.col(key) == F.col("_salted")) & same_salt
    joined = left.join(right.repartition(num_tasks, "_salted"), join_condition, how)
    unsalted = joined.select(xor_key.alias("_unsalted"), "*").drop(
        key, _SALT, "_salted", "_copy"
    )
    return unsalted.withColumnRenamed("_unsalted", key)


def _get_hot_key_salt_counts(
    df: DataFrame, keys: Sequence[str], num_tasks: int | None
) -> dict[int, int]:
    key_hashes = df.select(F.xxhash64(*keys).alias("key"))
    num_buckets = _PARTS_PER_TASK * (num_tasks or get_shuffle_partitions(df))
    return _find_hot_keys(
        _PlanCacheKey(key_hashes.semanticHash(), key_hashes), num_buckets
    )


def _salts_per_key(
    df: DataFrame, keys: Sequence[str], num_tasks: int | None = None
) -> Column:
    """Return each key's salt count, so that no bucket exceeds a quarter of an average partition.

    Key frequencies are estimated from a sample, which affects only how rows are distributed,
    never the join result.
    """
    key_hash = F.xxhash64(*keys)
    salt_counts = _get_hot_key_salt_counts(df, keys, num_tasks)
    if not salt_counts:
        return F.lit(1)
    salt_count_map = F.expr(
        f"map({', '.join(f'{key}L, {num_salts}' for key, num_salts in salt_counts.items())})"
    )
    return F.when(key_hash.isin(list(salt_counts)), salt_count_map[key_hash]).otherwise(
        1
    )


@dataclass(frozen=True)
class _PlanCacheKey:
    """Cache key for a DataFrame of key hashes, compared by the semantic hash of its plan."""

    plan: int
    rows: DataFrame = field(compare=False)


@lru_cache(maxsize=64)
def _find_hot_keys(keys: _PlanCacheKey, parts: int) -> dict[int, int]:
    """Return the salt count of each key that holds more than ``1 / parts`` of the sampled rows.

    There are always fewer than ``parts`` such keys. Results are cached, so each table and key is
    sampled once, however many joins use it.
    """
    sample = keys.rows.sample(SAMPLE_FRACTION, seed=0)
    counts = dict(sample.rollup("key").count().orderBy(F.desc("count")).take(parts + 1))
    bucket_size = max(counts.pop(None, 0) / parts, 2)
    return {
        key: math.ceil(count / bucket_size)
        for key, count in counts.items()
        if count > bucket_size
    }
