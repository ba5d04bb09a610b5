"""Strict parsers for raw string fields. Malformed input returns null instead of raising an error."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, regexp_count, regexp_replace, when

# Spark's casts also accept forms such as "2024-1-5T07", "NaN", "1d" and "0x1p3", so the format is validated first.
TIMESTAMP_PATTERN = r"^(?!0000)\d\d\d\d-\d\d-\d\d \d\d:\d\d:\d\d\z"
NON_DECIMAL_PATTERN = r"[^0-9.eE +-]"
QUOTED_FIELD_PATTERN = r'(?<![^,])(?:"[^"]*+")++(?![^,])'


def empty_to_null(text: Column) -> Column:
    """Replace the empty string, which represents null in CSV, with null."""
    return when(text != "", text)


def is_null_or_empty(text: Column) -> Column:
    """Return true for null or the empty string."""
    return text.isNull() | (text == "")


def parse_time(text: Column) -> Column:
    """Parse a valid timestamp formatted exactly as ``yyyy-MM-dd HH:mm:ss`` into a ``timestamp_ntz``."""
    return when(text.rlike(TIMESTAMP_PATTERN), text.try_cast("timestamp_ntz"))


def parse_number(text: Column) -> Column:
    """Parse a decimal string into a finite double, allowing a sign, an exponent and surrounding spaces.

    Adding zero normalizes -0.0 to 0.0.
    """
    value = text.try_cast("double")
    return when(
        ~text.rlike(NON_DECIMAL_PATTERN) & (F.abs(value) < math.inf), value + 0.0
    )


def field_count(line: Column) -> Column:
    """Count the comma-separated fields in a line, ignoring commas inside fully quoted fields."""
    return regexp_count(regexp_replace(line, QUOTED_FIELD_PATTERN, ""), lit(",")) + 1
