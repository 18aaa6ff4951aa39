"""Build large literals as SQL strings to avoid one JVM call per element."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import expr


def double_array(values: Sequence) -> Column:
    """Build a literal array of doubles with the same nesting as ``values``."""
    return expr(_double_literal_sql(values))


def not_in(name: str, values: Iterable[str]) -> str:
    """Build a SQL ``name NOT IN (...)`` predicate over strings, or ``true`` if there are none."""
    values_sql = ", ".join(map(_string_literal_sql, sorted(values)))
    return f"{name} NOT IN ({values_sql})" if values_sql else "true"


def _double_literal_sql(value: Sequence | float) -> str:
    if isinstance(value, Sequence):
        return f"array({', '.join(map(_double_literal_sql, value))})"
    return f"double('{float(value)!r}')"


def _string_literal_sql(value: str) -> str:
    # Hex-encode so that the SQL parser does not interpret quotes, backslashes or ${...}.
    return f"'{value}'" if value.isalnum() else f"string(X'{value.encode().hex()}')"
