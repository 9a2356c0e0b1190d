"""Partitioning and clustering before a write, for evenly sized files and effective data skipping.

The layout functions partition and sort their output so that each task writes one file.
"""

import math
from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from larder.operators.joins import estimate_size_bytes, fits_broadcast, join_lookup
from larder.operators.packing import BitPacker, compute_column_ranges
from larder.session import create_literal_df
from larder.sources.scratch import materialize

TARGET_FILE_BYTES = 128 * 2**20
# A task sorts its file in memory, where a row takes many times its compressed size.
FILE_ROWS = 2_000_000
_SAMPLES_PER_FILE = 200
_RUNS_PER_FILE = 10_000


def estimate_file_count(
    stored_df: DataFrame, min_files: int = 1, file_bytes: int = TARGET_FILE_BYTES
) -> int:
    """Estimate how many files a stored table needs, each within ``file_bytes`` and ``FILE_ROWS``."""
    by_size = estimate_size_bytes(stored_df) / file_bytes
    by_rows = stored_df.count() / FILE_ROWS
    return max(min_files, math.ceil(by_size), math.ceil(by_rows))


def repartition_evenly(
    stored_df: DataFrame, partition_col: str, file_bytes: int = TARGET_FILE_BYTES
) -> DataFrame:
    """Distribute the rows of each partition value evenly across files of the target size.

    No file greatly exceeds ``FILE_ROWS``. Rows are assigned by scan position, so that duplicates
    are distributed too, and in short runs, so that adjacent rows still compress well. This is
    deterministic only for a DataFrame read directly from files.
    """
    counts = stored_df.groupBy(partition_col).count().collect()
    if not counts:
        return stored_df
    row_bytes = estimate_size_bytes(stored_df) / sum(count for _, count in counts)
    allocations, total_files = [], 0
    for value, count in counts:
        num_files = math.ceil(max(count * row_bytes / file_bytes, count / FILE_ROWS))
        allocations.append(
            (
                value,
                total_files,
                num_files,
                math.ceil(count / num_files / _RUNS_PER_FILE),
            )
        )
        total_files += num_files
    schema = {
        partition_col: dict(stored_df.dtypes)[partition_col],
        "_first": "int",
        "_files": "int",
        "_run": "int",
    }
    numbered = stored_df.withColumn("_position", F.monotonically_increasing_id())
    allocated = join_lookup(
        numbered,
        create_literal_df(stored_df.sparkSession, allocations, schema),
        [partition_col],
    )
    file_index = F.col("_first") + F.pmod(
        F.hash(F.expr("_position div _run")), "_files"
    )
    return allocated.repartitionById(total_files, file_index).select(*stored_df.columns)


def cluster_by_range(df: DataFrame, keys: Sequence[str], num_files: int) -> DataFrame:
    """Range-partition and sort by ``keys``. A unique key lets a hot leading value span files."""
    return df.repartitionByRange(num_files, *keys).sortWithinPartitions(*keys)


def cluster_and_join_lookup(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    num_files: int,
    like: DataFrame,
    bound: DataFrame,
) -> DataFrame:
    """Range-partition by two integer keys, then join and sort on the first, in one shuffle.

    ``df`` is shuffled without the lookup's columns, and each lookup row is replicated to the
    partitions that its key spans. Keys must not be null.

    Args:
        like: a stored table with a similar key distribution, sampled for the range boundaries.
        bound: see ``join_lookup``.
    """
    first_key, second_key = keys
    boundaries = _compute_range_boundaries(like, keys, num_files)
    partitioned = _with_range_index(
        df, boundaries, first_key, F.col(second_key), "_range"
    )
    partitioned = partitioned.repartitionById(len(boundaries) + 1, "_range")
    if fits_broadcast(bound):
        return (
            partitioned.join(F.broadcast(lookup), first_key)
            .drop("_range")
            .sortWithinPartitions(first_key)
        )
    lookup_ranges = _with_range_index(
        lookup, boundaries, first_key, F.lit(-(2**63)), "_from"
    )
    lookup_ranges = _with_range_index(
        lookup_ranges, boundaries, first_key, F.lit(2**63 - 1), "_to"
    )
    replicated = lookup_ranges.withColumn(
        "_range", F.explode(F.sequence("_from", "_to"))
    )
    replicated = replicated.drop("_from", "_to").repartitionById(
        len(boundaries) + 1, "_range"
    )
    # A sort-merge join also provides the sort order, and sorts while the rows are still narrow.
    return partitioned.join(replicated.hint("merge"), [first_key, "_range"]).drop(
        "_range"
    )


def cluster_by_two_keys(
    df: DataFrame,
    first_key: str,
    second_key: str,
    unique_cols: Sequence[str],
    num_files: int,
) -> DataFrame:
    """Cluster by two integer columns, so that a filter on either one skips most files.

    Quantiles of the first key split the rows into about ``sqrt(num_files)`` bands. Bands are sorted
    by the second key, alternately ascending and descending, so that a file spanning two bands
    covers a narrow range. That ordering is range-partitioned into equal files, with ``unique_cols``
    splitting hot values. A large table's integer columns are bit-packed for the shuffle and sort.
    """
    num_bands = math.isqrt(num_files)
    quantiles = df.approxQuantile(
        first_key,
        [band / num_bands for band in range(1, num_bands + 1)],
        0.02 / num_bands,
    )
    bucketizer = Bucketizer(
        splits=[-math.inf, *sorted(set(quantiles[:-1]) or {0.0}), math.inf],
        inputCol="_first",
        outputCol="_band",
        handleInvalid="keep",
    )
    first_as_double = F.coalesce(F.col(first_key).cast("double"), F.lit(math.nan))
    banded = bucketizer.transform(df.withColumn("_first", first_as_double))
    cols_to_pack = (
        [] if fits_broadcast(df) else [name for name in df.columns if name != first_key]
    )
    packer = BitPacker(compute_column_ranges(df, cols_to_pack))
    second_value = packer.column(second_key)
    tiebreakers = map(packer.column, unique_cols)
    band_sort_key = F.when(F.col("_band") % 2 == 0, second_value).otherwise(
        F.bitwise_not(second_value)
    )
    packed = packer.pack(banded.drop("_first"))
    partitioned = packed.repartitionByRange(
        num_files, "_band", band_sort_key, first_key, *tiebreakers
    )
    return packer.unpack(
        partitioned.sortWithinPartitions(first_key, second_value)
    ).select(*df.columns)


def with_file_numbers(stored_df: DataFrame) -> DataFrame:
    """Add ``file_no``, numbering a stored table's non-empty files from 1 in write order."""
    task_id = F.regexp_extract("_metadata.file_name", r"^part-(\d+)", 1).cast("int")
    with_file_name = stored_df.withColumn("_file", F.col("_metadata.file_name"))
    file_names = with_file_name.select("_file", task_id.alias("_task")).distinct()
    file_numbers = file_names.withColumn(
        "file_no", F.row_number().over(Window.orderBy("_task", "_file"))
    )
    numbered = join_lookup(
        with_file_name, materialize(file_numbers.drop("_task")), ["_file"]
    )
    return numbered.drop("_file")


def _compute_range_boundaries(
    stored_df: DataFrame, keys: Sequence[str], num_files: int
) -> list[tuple[int, int]]:
    """Estimate the lower-bound key of each file except the first from a sample."""
    fraction = min(1.0, _SAMPLES_PER_FILE * num_files / max(stored_df.count(), 1))
    sample = sorted(
        map(tuple, stored_df.select(*keys).sample(fraction, seed=0).collect())
    )
    return sorted(
        {
            sample[len(sample) * index // num_files]
            for index in range(1, num_files)
            if sample
        }
    )


def _with_range_index(
    df: DataFrame,
    boundaries: Sequence[tuple[int, int]],
    first_key: str,
    second_value: Column,
    name: str,
) -> DataFrame:
    """Add a column counting the boundaries at or below each row's key, using binary search."""
    df = df.withColumn(name, F.lit(0))
    boundary_arrays = [
        F.expr(f"array({', '.join(f'{key}L' for key in keys)})")
        for keys in zip(*boundaries)
    ]
    for power in reversed(range(len(boundaries).bit_length())):
        first_bound, second_bound = (
            F.get(keys, F.col(name) + (2**power - 1)) for keys in boundary_arrays
        )
        is_at_or_above = (first_bound < F.col(first_key)) | (
            (first_bound == F.col(first_key)) & (second_bound <= second_value)
        )
        df = df.withColumn(
            name, F.col(name) + F.when(is_at_or_above, 2**power).otherwise(0)
        )
    return df
