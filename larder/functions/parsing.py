"""Strict parsing of raw source text.

Spark's casts accept values that the source format disallows (padding, ``NaN``, ``1d``) and, in
ANSI mode, fail the job on other invalid input. These expressions return null for anything that is
not strictly valid for the type, regardless of session configuration.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

INTEGER_RANGES = {
    "boolean": (0, 1),
    "int": (-(2**31), 2**31 - 1),
    "bigint": (-(2**63), 2**63 - 1),
}

_INTEGER_PATTERN = r"[+-]?[0-9]+"
_NUMBER_PATTERNS = {
    "int": _INTEGER_PATTERN,
    "bigint": _INTEGER_PATTERN,
    "double": _INTEGER_PATTERN + r"(\.[0-9]+)?([eE][+-]?[0-9]+)?",
}

# One RFC 4180 field. The quantifiers are possessive, so a long line needs no backtracking stack.
_CSV_FIELD_PATTERN = r'"[^"]*+(?:""[^"]*+)*+"|[^",\r\n]*+'


def parse_as(text: Column, sql_type: str) -> Column:
    """Parse text as ``sql_type``, or return null. Numbers must be unpadded and fit the type."""
    if sql_type in _NUMBER_PATTERNS:
        text = F.when(text.rlike(rf"\A{_NUMBER_PATTERNS[sql_type]}\z"), text)
    return text.try_cast(sql_type)


def parse_padded_integer(text: Column, sql_type: str = "int") -> Column:
    """Parse text as an integer type, ignoring surrounding ASCII whitespace, or return null."""
    return F.when(text.rlike(rf"\A\s*{_INTEGER_PATTERN}\s*\z"), text.try_cast(sql_type))


def fits_integer_type(number: Column, sql_type: str) -> Column:
    """Check that an integer is in the type's range, avoiding a failed cast's exception overhead."""
    return number.between(*INTEGER_RANGES[sql_type])


def is_blank(line: Column) -> Column:
    """Check whether the line is empty or all spaces."""
    return F.trim(line) == ""


def is_csv_record(line: Column) -> Column:
    """Check whether the line is exactly one comma-separated record with RFC 4180 quoting."""
    return line.rlike(rf"\A(?:{_CSV_FIELD_PATTERN})(?:,(?:{_CSV_FIELD_PATTERN}))*+\z")


def csv_fields(line: Column) -> Column:
    """Split a well-formed CSV record of any width into an array of unquoted fields."""

    def unquote(field: Column) -> Column:
        inner = F.substr(field, F.lit(2), F.length(field) - 2)
        unescaped = F.replace(inner, F.lit('""'), F.lit('"'))
        return F.when(field.startswith('"'), unescaped).otherwise(field)

    raw = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(rf"\G({_CSV_FIELD_PATTERN}),")
    )
    return F.when(line.contains('"'), F.transform(raw, unquote)).otherwise(
        F.split(line, ",")
    )
