"""Tests for jump consistent hashing: parity with the published algorithm and sharding properties."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from larder.llm.sharding import assign_shards, jump_hash, find_moved_rows, write_shards
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_clashing_columns_survive,
    with_clashing_columns,
)
from tests.support import get_physical_plan, collect_sorted_rows


def reference_jump_hash(key, num_shards):
    shard, next_shard = -1, 0
    while next_shard < num_shards:
        shard = next_shard
        key = (key * 2862933555777941757 + 1) % 2**64
        next_shard = int((shard + 1) * (2.0**31 / ((key >> 33) + 1)))
    return shard


@pytest.mark.parametrize("shards", [1, 8, 1000, 2**31 - 1])
def test_jump_hash_matches_reference_implementation(table, shards):
    rng = random.Random(1)
    keys = [
        0,
        -1,
        2**63 - 1,
        -(2**63),
        *(rng.getrandbits(64) - 2**63 for _ in range(500)),
    ]
    result_df = table(zip(keys), "key bigint").select(
        "key", jump_hash(F.col("key"), shards)
    )
    assert dict(result_df.collect()) == {
        key: reference_jump_hash(key, shards) for key in keys
    }


def test_adding_a_shard_moves_rows_evenly_and_only_to_the_new_shard(spark):
    moved_rows = find_moved_rows(spark.range(18_000), 8, 9, key="id").collect()
    assert {row.new_shard for row in moved_rows} == {8}
    assert list(Counter(row.shard for row in moved_rows).values()) == pytest.approx(
        [250] * 8, rel=0.2
    )


def test_slots_are_contiguous_and_skewed_key_is_split_across_tasks(spark, as_if_large):
    skewed_key = F.expr("CASE id % 4 WHEN 0 THEN id WHEN 1 THEN NULL ELSE 7 END")
    sharded_df = assign_shards(
        spark.range(4000, numPartitions=10).withColumn("doc_id", skewed_key), 3
    )
    rows = sharded_df.withColumn("task", F.spark_partition_id()).collect()
    for shard, count in Counter(row.shard for row in rows).items():
        assert sorted(row.slot for row in rows if row.shard == shard) == list(
            range(count)
        )
    assert sorted(row.id for row in rows) == list(range(4000))
    assert len({(row.doc_id, row.shard) for row in rows}) == 1002
    assert max(Counter(row.task for row in rows).values()) < 1400
    assert not any(
        name in get_physical_plan(sharded_df) for name in ("Python", "Arrow", "Pandas")
    )


def test_write_shards_handles_edge_case_rows_and_clashing_columns(
    spark, docs, tmp_path
):
    corpus = with_clashing_columns(
        docs([*EDGE_CASE_TEXTS, "x" * 10**6, (0, None)]), "shard"
    )
    sharded_df = assign_shards(corpus, 4)
    assert_clashing_columns_survive(sharded_df)
    write_shards(corpus, str(tmp_path / "shards"), 4)
    stored_df = spark.read.parquet(str(tmp_path / "shards"))
    columns = ("doc_id", "text", "shard")
    assert collect_sorted_rows(stored_df.select(*columns)) == collect_sorted_rows(
        sharded_df.select(*columns)
    )
