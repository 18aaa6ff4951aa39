"""Column expressions for splitting text lines and parsing fields."""

import re

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    regexp_extract,
    regexp_extract_all,
    replace,
    split,
    substring_index,
    when,
)

# A decimal number with optional sign and exponent, such as +1, .5, 2. or 1E-2.
DECIMAL = r"[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+"

# Limited to 18 digits so that an id always fits in a bigint.
ID = "[0-9]{1,18}"


def split_fields(line: Column | str, sep: str | None = None) -> Column:
    """Split on a literal separator, keeping empty fields, or on whitespace runs by default."""
    if sep is None:
        return regexp_extract_all(line, lit(r"\P{IsWhite_Space}++"), 0)
    return split(line, re.escape(sep))


def split_outer_fields(line: Column | str) -> tuple[Column, Column, Column]:
    """Split a line into three fields at its first and last commas."""
    return (
        substring_index(line, ",", 1),
        regexp_extract(line, r"(?s)\A[^,]*+,(.*),", 1),
        substring_index(line, ",", -1),
    )


def unquote(field: Column) -> Column:
    """Strip enclosing double quotes and unescape doubled quotes. Unquoted fields are unchanged."""
    inner = field.substr(lit(2), length(field) - 2)
    return when(field.like('"%"'), replace(inner, lit('""'), lit('"'))).otherwise(field)


def parse_id(field: Column) -> Column:
    """Parse a field of 1 to 18 ASCII digits as a bigint; return null for any other input."""
    return when(field.rlike(rf"\A{ID}\z"), field.try_cast("bigint"))


def parse_doubles(fields: Column) -> Column:
    """Cast an array of strings to doubles. Non-numeric elements become null."""
    return fields.try_cast("array<double>")


def suffix_label(label: Column | str, suffix: str = ":") -> Column:
    """Append a suffix to a label for display."""
    return concat(label, lit(suffix))
