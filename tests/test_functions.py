import csv
import random
from datetime import date

import pytest
from pyspark.sql import functions as F

from larder.functions.parsing import (
    csv_fields,
    is_csv_record,
    parse_as,
    parse_padded_integer,
)
from larder.functions.profiles import cpf, generate_profile_columns
from larder.functions.values import DAY_NAMES, decode, normalize_name
from tests.support import collect_sorted_rows


@pytest.fixture
def apply(table):
    def evaluate(column_fn, values, sql_type="string"):
        df = table([(value,) for value in values], f"value {sql_type}")
        return dict(df.select("value", column_fn(F.col("value"))).collect())

    return evaluate


@pytest.mark.parametrize(
    ("sql_type", "expected"),
    [
        ("int", {"12": 12, "+012": 12, "-2147483648": -(2**31), "2147483648": None}),
        (
            "int",
            dict.fromkeys(
                ["", " 1", "1\n", "1.0", "1e2", "+", "\N{DEVANAGARI DIGIT ONE}"]
            ),
        ),
        ("bigint", {"2147483648": 2**31, "9" * 21: None, None: None}),
        ("double", {"7": 7.0, "-2.5": -2.5, "1E+2": 100.0}),
        ("double", dict.fromkeys(["NaN", "Infinity", "1d", " 1.0", "0x10"])),
        ("string", {" NULL ": " NULL "}),
    ],
)
def test_parse_as_accepts_only_well_formed_values(apply, sql_type, expected):
    assert apply(lambda text: parse_as(text, sql_type), expected) == expected


def test_parse_padded_integer_accepts_padding_and_rejects_fractions(apply):
    expected = {" 12 ": 12, "\t+012\r\n": 12} | dict.fromkeys(
        ["12.7", "1 2", "\x0112", "9" * 11]
    )
    assert apply(parse_padded_integer, expected) == expected


def test_csv_fields_match_standard_library(apply):
    rng = random.Random(1)
    lines = {"".join(rng.choices('a ,,""\\', k=rng.randint(1, 9))) for _ in range(3000)}
    records = [
        line for line, is_record in apply(is_csv_record, lines).items() if is_record
    ]
    assert len(records) > 300
    assert apply(csv_fields, records) == {
        line: next(csv.reader([line])) for line in records
    }


def test_is_csv_record_rejects_malformed_quoting(apply):
    assert not any(
        apply(is_csv_record, ['a"b', '"a', '"a"b', '"a" ,b', ' "a"', "a\nb"]).values()
    )


def test_long_csv_record_is_parsed_without_truncation(apply):
    line = '"' + 'x""' * 50_000 + '"' + ",y" * 50_000
    assert apply(is_csv_record, [line])[line]
    assert apply(csv_fields, [line])[line] == ['x"' * 50_000] + ["y"] * 50_000


def test_decode_maps_only_valid_weekday_codes(apply):
    expected = {0: "domingo", 6: "sabado", 7: None, -1: None, None: None}
    assert apply(lambda code: decode(code, DAY_NAMES), expected, "int") == expected


def test_normalize_name_lowercases_and_trims_spaces_but_not_tabs(apply):
    expected = {"  CAFÉ  bar ": "café  bar", "Tea\t": "tea\t", None: None}
    assert apply(normalize_name, expected) == expected


def test_cpf_check_digits(apply):
    # Fictitious CPF numbers that are commonly used as examples.
    expected = {
        111444777: "111.444.777-35",
        123456789: "123.456.789-09",
        1: "000.000.001-91",
    }
    assert apply(cpf, expected, "int") == expected


def test_profiles_depend_on_the_seed_but_not_on_partitioning(spark):
    def generate_profiles(seed, partitions):
        users = spark.range(-5, 60, numPartitions=partitions)
        return collect_sorted_rows(
            users.withColumns(
                generate_profile_columns(F.col("id"), seed, date(2026, 1, 2))
            )
        )

    assert (
        generate_profiles(1, partitions=1)
        == generate_profiles(1, partitions=8)
        != generate_profiles(2, partitions=1)
    )


def test_birth_dates_span_exactly_the_allowed_age_range(spark):
    birth_date = generate_profile_columns(F.col("id"), 42, date(2024, 2, 29))[
        "dt_nascimento"
    ]
    bounds = spark.range(300_000).agg(F.min(birth_date), F.max(birth_date)).first()
    assert tuple(bounds) == ("1953-03-01", "2006-02-28")
