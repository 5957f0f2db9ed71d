"""Strict string parsing. Malformed values become null instead of raising."""

from pyspark.sql import Column
from pyspark.sql import functions as F

INTEGER_PATTERN = r"[+-]?[0-9]++"
DECIMAL_PATTERN = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"
TIMESTAMP = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}"

# Matches one CSV field and its trailing comma. Possessive quantifiers prevent backtracking and
# stack overflow on long quoted fields.
_CSV_FIELD_PATTERN = r'( *+"(?:[^"]++|"")*+" *+|[^,]*+),'


def is_full_match(text: Column, pattern: str) -> Column:
    return text.rlike(rf"\A(?:{pattern})\z")


def extract_or_null(text: Column | str, pattern: str, group: int) -> Column:
    """Extract a capture group from the first match; null if there is no match or it is empty."""
    return F.nullif(F.regexp_extract(text, pattern, group), F.lit(""))


def to_integer(text: Column) -> Column:
    return F.when(is_full_match(text, INTEGER_PATTERN), text.try_cast("long"))


def to_decimal(text: Column) -> Column:
    """Parse a decimal as a double. A plain cast would also accept 'NaN', '1d' and '0x1p3'."""
    return F.when(is_full_match(text, DECIMAL_PATTERN), text.try_cast("double"))


def to_timestamp_ntz(text: Column) -> Column:
    """A real yyyy-MM-dd HH:mm:ss as TIMESTAMP_NTZ."""
    return F.when(is_full_match(text, TIMESTAMP), text.try_cast("timestamp_ntz"))


def finite_or_null(number: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return F.when(F.abs(number) < float("inf"), number)


def split_csv_line(line: Column) -> Column:
    """Split a CSV line into fields, preserving quotes and whitespace."""
    fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(_CSV_FIELD_PATTERN), 1
    )
    return F.when(line.contains('"'), fields).otherwise(F.split(line, ","))


def unquote(field: Column) -> Column:
    """Strip a field's enclosing double quotes, if any, and unescape doubled quotes."""
    unquoted = F.regexp_replace(field, r'(?s)\A *"(.*)" *\z', "$1")
    return F.when(
        field.contains('"'), F.replace(unquoted, F.lit('""'), F.lit('"'))
    ).otherwise(field)
