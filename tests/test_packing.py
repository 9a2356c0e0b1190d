"""Test that bit packing round-trips column values and preserves sort order."""

import random
from datetime import date

import pytest

from larder.operators.packing import BitPacker, compute_column_ranges
from tests.support import sort_rows, collect_sorted_rows


def test_packing_preserves_values_types_and_sort_order(table):
    choices = {
        "flag int": [None, -1, 0, 1],
        "day date": [None, date(1950, 1, 1), date(2025, 1, 1)],
        "lowest bigint": [None, -(2**63), -(2**63) + 6],
        "highest bigint": [None, 2**63 - 1, 2**63 - 8],
        "unknown int": [None],
        "any int": [None, -(2**31), 2**31 - 1],
        "wide bigint": [None, 0, 2**63 - 2],
    }
    rng = random.Random(4)
    values = [tuple(map(rng.choice, choices.values())) for _ in range(300)]
    df = table(values, ",".join(choices))
    packer = BitPacker(compute_column_ranges(df, df.columns))
    packed_df = packer.pack(df)
    assert len(packed_df.columns) == 2
    unpacked_df = packer.unpack(packed_df.orderBy(*packed_df.columns)).select(
        *df.columns
    )
    assert unpacked_df.dtypes == df.dtypes
    assert [tuple(row) for row in unpacked_df.collect()] == sort_rows(values)


def test_strings_and_wide_range_ids_are_not_packed(table):
    df = table(
        [(-(2**63), "a", 1), (2**63 - 1, None, 2)], "id bigint, name string, small int"
    )
    packer = BitPacker(compute_column_ranges(df, df.columns))
    assert list(packer.values) == ["small"]
    assert collect_sorted_rows(packer.unpack(packer.pack(df))) == collect_sorted_rows(
        df
    )


def test_packing_out_of_range_value_raises(spark):
    packer = BitPacker(compute_column_ranges(spark.range(4), ["id"]))
    with pytest.raises(Exception, match="outside its measured span"):
        packer.pack(spark.range(5)).collect()
