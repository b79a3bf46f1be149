"""Strict parsing and validation of a single CSV line.

Spark's CSV parser tolerates stray quotes, accepts ``Infinity`` or a date without a time, and does
not report which field failed. It is therefore used only to parse values; regexes validate them.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import from_csv, when
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DoubleType,
    LongType,
    StringType,
    StructType,
    TimestampNTZType,
)

WRONG_FIELD_COUNT = "field_count"

# As in RFC 4180, a quote is escaped by doubling it and no other character is special.
QUOTE_OPTIONS = {"escape": '"', "charToEscapeQuoteEscaping": '"'}

# Possessive quantifiers prevent backtracking, keeping matching linear in the line length.
_ANY_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^",]*+)'
_MISSING_PATTERN = "NaN|"
_VALUE_PATTERNS = {
    TimestampNTZType(): r"(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d(?:\.\d{1,9})?",
    DoubleType(): r"[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?",
    LongType(): r"[+-]?\d++",
    BooleanType(): "(?i:true|false)",
}
_FAILED = "_failed"


def parse_record(line: Column, schema: StructType) -> Column:
    """Parse a line into a struct for use with ``first_parse_error`` and ``missing_to_null``.

    Return null unless the line has the expected number of well-formed fields. Other lines never
    reach the parser, because a line with thousands of commas would fail the whole job.
    """
    options = QUOTE_OPTIONS | {"columnNameOfCorruptRecord": _FAILED}
    parsed = from_csv(line, f"{schema.toDDL()}, {_FAILED} string", options)
    return when(
        _matches_field_patterns(line, [_ANY_FIELD_PATTERN] * len(schema)), parsed
    )


def missing_to_null(value: Column, data_type: DataType) -> Column:
    """Convert empty strings, NaN and infinity in a parsed value to null."""
    if data_type == StringType():
        return when(~value.isin("", "NaN"), value)
    if data_type == DoubleType():
        return when(F.abs(value) < float("inf"), value)
    return value


def first_parse_error(line: Column, record: Column, schema: StructType) -> Column:
    """Return ``field_count`` or the first unparseable column's name, or null for a valid line.

    Valid lines are accepted by a single regex; only the others are checked field by field.
    """
    patterns = [_field_pattern(field.dataType) for field in schema]
    is_valid = _matches_field_patterns(line, patterns) & record[_FAILED].isNull()
    error = when(record.isNull(), WRONG_FIELD_COUNT)

    def field_matches(index: int, pattern: str) -> Column:
        return _matches_field_patterns(
            line,
            [pattern if i == index else _ANY_FIELD_PATTERN for i in range(len(schema))],
        )

    for index, field in enumerate(schema):
        if field.dataType == StringType():
            continue
        value = record[field.name]
        has_valid_value = missing_to_null(
            value, field.dataType
        ).isNotNull() & field_matches(index, patterns[index])
        error = error.when(
            ~(
                has_valid_value
                | field_matches(index, _optionally_quoted(_MISSING_PATTERN))
            ),
            field.name,
        )
        if field.dataType == DoubleType():
            is_valid &= ~F.abs(value).eqNullSafe(float("inf"))
    return when(~is_valid, error)


def _field_pattern(data_type: DataType) -> str:
    return (
        _ANY_FIELD_PATTERN
        if data_type == StringType()
        else _optionally_quoted(f"{_VALUE_PATTERNS[data_type]}|{_MISSING_PATTERN}")
    )


def _optionally_quoted(pattern: str) -> str:
    return f'(?:{pattern}|"(?:{pattern})")'


def _matches_field_patterns(line: Column, patterns: Sequence[str]) -> Column:
    return line.rlike(rf"\A{','.join(patterns)}\z")
