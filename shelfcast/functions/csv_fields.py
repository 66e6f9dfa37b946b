"""Column expressions for strict CSV field parsing.

Spark's CSV reader applies one column order to all files, repairs unclosed quotes and parses
numbers leniently. Delivered files need line-by-line validation, which these expressions provide.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    when,
)
from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
)

# Tokens that represent a missing value in delivered files.
MISSING_VALUES = ["", "NA", "N/A", "NULL", "NaN"]

# Possessive quantifiers keep matching linear and avoid stack overflows on very long fields.
_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^",][^,]*+)?+'
_INTEGER_PATTERN = r"-?[0-9]+"
_NUMBER_PATTERN = r"-?[0-9]+(\.[0-9]+)?"
_PATTERNS_BY_TYPE = {
    IntegerType: _INTEGER_PATTERN,
    LongType: _INTEGER_PATTERN,
    DoubleType: _NUMBER_PATTERN,
    DecimalType: _NUMBER_PATTERN,
    DateType: r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}",
}


def split_fields(line: Column) -> Column:
    """Split a CSV line into fields, preserving their quotes.

    Returns null if a quote is unclosed or a field has text after its closing quote.
    """
    return when(~line.contains('"'), split(line, ",")).when(
        line.rlike(rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z"),
        regexp_extract_all(concat(line, lit(",")), lit(f"({_FIELD_PATTERN}),")),
    )


def unquote(field: Column) -> Column:
    """Strip a quoted field's enclosing quotes and unescape its doubled quotes."""
    inner = field.substr(lit(2), length(field) - 2)
    return when(field.startswith('"'), replace(inner, lit('""'), lit('"'))).otherwise(
        field
    )


def null_if_missing(text: Column) -> Column:
    """Replace missing-value tokens with null."""
    return when(~text.isin(MISSING_VALUES), text)


def strict_cast(text: Column, data_type: DataType) -> Column:
    """Cast text to ``data_type``, returning null for malformed or out-of-range values.

    Decimals are rounded to their scale, with ties rounded away from zero.
    """
    if isinstance(data_type, StringType):
        return text
    value = when(
        text.rlike(rf"\A{_PATTERNS_BY_TYPE[type(data_type)]}\z"),
        text.try_cast(data_type),
    )
    if isinstance(data_type, DoubleType):
        return when(F.abs(value) < float("inf"), value)
    return value


def cast_sales_cell(text: Column, data_type: DataType = LongType()) -> Column:
    """Cast like ``strict_cast``, but also accept integer counts written as ``3.0``.

    This format is common in exports with missing cells.
    """
    normalized = regexp_replace(text, r"\.0+\z", "")
    return coalesce(strict_cast(text, data_type), strict_cast(normalized, data_type))
