"""Helpers for running NumPy and Python code in Spark tasks on chunks of bounded size."""

import io
import zipfile
from collections.abc import Callable, Iterator, Mapping
from functools import cache
from itertools import pairwise
from pathlib import Path
from typing import Any
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from larder.entities import Columns, to_ddl
from larder.llm.frames import rename_columns_by_position
from larder.operators.joins import estimate_size_bytes
from larder.sources.files import FileSystem
from larder.sources.scratch import create_scratch_folder

CHUNK_SIZE = 2**21
_REPARTITION_BYTES_RANGE = range(2**21, 2**27)

_contexts_with_package: WeakSet[SparkContext] = WeakSet()


def with_computed_columns(
    df: DataFrame,
    input_col: str,
    compute: Callable[[pa.Array], Mapping[str, Any]],
    columns: Columns,
    chunk_size: int = CHUNK_SIZE,
) -> DataFrame:
    """Add ``columns`` without a shuffle, replacing existing columns of the same name.

    ``compute`` receives the values of ``input_col`` one chunk at a time (see ``iter_chunks``) and
    returns the new values keyed by column name.
    """
    ship_package(df.sparkSession)
    # Spark cannot pass a column to Python if its name contains a dot or is duplicated.
    renamed_df, input_col = rename_columns_by_position(df, input_col)
    passthrough = {
        new: old
        for new, old in zip(renamed_df.columns, df.columns)
        if old.lower() not in columns
    }
    added_schema = StructType.fromDDL(to_ddl(columns))
    schema = StructType(
        [*(renamed_df.schema[name] for name in passthrough), *added_schema]
    )
    added_fields = to_arrow_schema(added_schema)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in iter_chunks(batch, input_col, chunk_size):
                values = compute(chunk[input_col])
                added = [
                    pa.array(values[field.name], field.type) for field in added_fields
                ]
                yield pa.record_batch(
                    [*map(chunk.column, passthrough), *added], names=schema.names
                )
        # Workers are reused and would otherwise retain the peak memory of every operator they ran.
        pa.default_memory_pool().release_unused()
        pa.system_memory_pool().release_unused()

    return renamed_df.mapInArrow(process_batches, schema).toDF(
        *passthrough.values(), *columns
    )


def repartition_single_file(df: DataFrame) -> DataFrame:
    """Repartition a small single-file table across all cores, as its scan may use only one."""
    if (
        len(df.inputFiles()) != 1
        or estimate_size_bytes(df) not in _REPARTITION_BYTES_RANGE
    ):
        return df
    return df.repartition(df.sparkSession.sparkContext.defaultParallelism)


def iter_chunks(
    batch: pa.RecordBatch, column: str, size: int = CHUNK_SIZE
) -> Iterator[pa.RecordBatch]:
    """Yield slices of whole rows, each with about ``size`` bytes or array elements in ``column``."""
    values = batch.column(column)
    if pa.types.is_list(values.type):
        lengths = pc.list_value_length(values)
    else:
        lengths = pc.binary_length(values.cast(pa.large_binary()))
    chunk_ids = np.cumsum(lengths.fill_null(0).to_numpy()) // size
    starts = np.flatnonzero(np.diff(chunk_ids, prepend=-1))
    for start, end in pairwise([*starts, len(values)]):
        yield batch.slice(start, end - start)


def to_strings(values: pa.Array) -> list[str]:
    """Decode values to strings, replacing nulls with empty strings and invalid UTF-8 with U+FFFD."""
    encoded = values.cast(pa.large_binary()).to_pylist()
    return [text.decode(errors="replace") if text else "" for text in encoded]


def cross_apply_blocks(
    data: DataFrame,
    num_shards: int,
    queries: DataFrame,
    num_blocks: int,
    func: Callable[[pa.Table, pa.Table], Iterator[Mapping[str, Any]]],
    columns: Columns,
) -> DataFrame:
    """Apply ``func`` to every (data shard, query block) pair, one pair at a time per task.

    ``data`` needs a ``shard`` column and ``queries`` a ``block`` column, both zero-based integers.
    ``func`` receives the rows of one shard and one block, and yields values for ``columns``.
    """
    ship_package(data.sparkSession)
    schema = StructType.fromDDL(to_ddl(columns))
    arrow_schema = to_arrow_schema(schema)

    def process_pair(shard: pa.Table, block: pa.Table) -> pa.Table:
        results = func(shard, block) if shard.num_rows and block.num_rows else ()
        return pa.Table.from_batches(
            [pa.record_batch(result, arrow_schema) for result in results], arrow_schema
        )

    data = data.withColumn(
        "block", F.explode(F.sequence(F.lit(0), F.lit(num_blocks - 1)))
    )
    queries = queries.withColumn(
        "shard", F.explode(F.sequence(F.lit(0), F.lit(num_shards - 1)))
    )
    cogrouped = data.groupBy("shard", "block").cogroup(
        queries.groupBy("shard", "block")
    )
    return cogrouped.applyInArrow(process_pair, schema)


def ship_package(spark: SparkSession) -> None:
    """Distribute this package so that executors can import it without having it installed."""
    if spark.sparkContext not in _contexts_with_package:
        folder = create_scratch_folder(spark, "code")
        path = f"{folder}/{folder.rpartition('/')[2]}.zip"
        FileSystem(spark, path).write_bytes(path, _build_package_archive())
        spark.sparkContext.addPyFile(path)
        _contexts_with_package.add(spark.sparkContext)


@cache
def _build_package_archive() -> bytes:
    package_dir = Path(__file__).parents[1]
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module in sorted(package_dir.rglob("*.py")):
            name = module.relative_to(package_dir.parent).as_posix()
            archive.writestr(name, module.read_bytes())
    return buffer.getvalue()
