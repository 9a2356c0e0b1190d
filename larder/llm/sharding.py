"""Shard assignment using jump consistent hashing (Lamping and Veach, 2014).

A row's shard depends only on its key and the shard count, with no hash ring or lookup table.
Adding a shard moves only the rows assigned to it, one in ``num_shards + 1``. The implementation
uses only built-in Spark functions.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.llm.frames import pack_rows, unpack_rows
from larder.operators.ordered import add_window_columns

# The multiplier of the published algorithm's linear congruential generator.
_LCG_MULTIPLIER = 2862933555777941757
# A key needs about ln(num_shards) jumps. The probability of exceeding this limit is below 1e-50.
_MAX_JUMPS = 128


def jump_hash(seed: Column, num_shards: int) -> Column:
    """Return the zero-based shard for a long, interpreted as an unsigned 64-bit key."""
    if not 0 < num_shards < 2**31:
        raise ValueError("the number of shards must be a positive 32-bit integer")

    def make_state(rng_state: Column, shard: Column, target: Column) -> Column:
        return F.struct(
            rng_state.cast("decimal(20, 0)").alias("random"),
            shard.cast("bigint").alias("shard"),
            target.cast("bigint").alias("target"),
        )

    def jump(state: Column, _: Column) -> Column:
        rng_state = _next_random(state["random"])
        jump_factor = 2.0**31 / (_integer_divide(rng_state, 2**33) + 1)
        next_state = make_state(
            rng_state, state["target"], F.floor((state["target"] + 1) * jump_factor)
        )
        return F.when(state["target"] < num_shards, next_state).otherwise(state)

    initial_state = make_state(
        F.pmod(seed.cast("decimal(20, 0)"), _decimal_literal(2**64)), F.lit(0), F.lit(0)
    )
    jumps = F.sequence(F.lit(1), F.lit(min(num_shards, _MAX_JUMPS)))
    return F.aggregate(jumps, initial_state, jump)["shard"].cast("int")


def shard_for_key(key: Column, num_shards: int) -> Column:
    """Return the shard for a key of any type.

    The key is hashed as a string, so widening the column type does not change shard assignments.
    """
    return jump_hash(F.xxhash64(key.cast("string")), num_shards)


def assign_shards(df: DataFrame, num_shards: int, key: str = "doc_id") -> DataFrame:
    """Add ``shard`` and ``slot`` (position in the shard) columns, replacing any existing ones.

    Slots are zero-based, contiguous and ordered by key. No single task has to process a whole
    shard. Rows with equal keys, including null, share a shard and get consecutive slots in
    arbitrary order. Empty input produces empty output.
    """
    sharded = pack_rows(
        df,
        shard=shard_for_key(F.col(key), num_shards),
        key=F.col(key),
        # Tiebreaker that allows the rows of a single hot key to be split across slices too.
        origin=F.spark_partition_id(),
    )
    numbered = add_window_columns(
        sharded, ["shard"], ["key", "origin"], running={"nth": F.lit(1)}
    )
    return unpack_rows(numbered, shard=F.col("shard"), slot=F.col("nth") - 1)


def find_moved_rows(
    df: DataFrame, num_shards: int, new_num_shards: int, key: str = "doc_id"
) -> DataFrame:
    """Return the rows that move from ``shard`` to ``new_shard`` when the shard count changes."""
    old_shard = shard_for_key(F.col(key), num_shards)
    new_shard = shard_for_key(F.col(key), new_num_shards)
    return df.withColumns({"shard": old_shard, "new_shard": new_shard}).filter(
        "shard != new_shard"
    )


def write_shards(
    df: DataFrame, path: str, num_shards: int, key: str = "doc_id"
) -> None:
    """Write a new Parquet table partitioned by shard. Large shards are split into multiple files."""
    sharded = df.withColumn("shard", shard_for_key(F.col(key), num_shards))
    sharded.hint("rebalance", "shard").write.partitionBy("shard").parquet(path)


def _next_random(rng_state: Column) -> Column:
    """Return ``rng_state * _LCG_MULTIPLIER + 1`` modulo 2**64.

    The multiplier is split into 32-bit halves because decimal precision is limited to 38 digits.
    """
    high, low = divmod(_LCG_MULTIPLIER, 2**32)
    high_product = (
        rng_state
        * _decimal_literal(high)
        % _decimal_literal(2**32)
        * _decimal_literal(2**32)
    )
    return (rng_state * _decimal_literal(low) + high_product + 1) % _decimal_literal(
        2**64
    )


def _integer_divide(value: Column, divisor: int) -> Column:
    return F.call_function("div", value, _decimal_literal(divisor))


def _decimal_literal(value: int) -> Column:
    return F.expr(f"{value}BD")
