"""Parse raw strings entered by facilities into numeric values."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, expr, when

ValueRules = Mapping[str, Callable[[str], Column]]

DIGITS_PATTERN = r"^\d+\z"
DECIMAL_PATTERN = r"^-?\d+(\.\d+)?\z"


def read_boolean(raw: str) -> Column:
    """Parse the accepted boolean literals as 1 or 0."""
    return expr(
        f"CASE WHEN {raw} IN ('true', 'True', '1') THEN 1D WHEN {raw} IN ('false', 'False', '0') THEN 0D END"
    )


def read_count(raw: str) -> Column:
    """Parse a digits-only string that fits in a 32-bit integer."""
    return expr(
        f"IF({raw} RLIKE r'{DIGITS_PATTERN}', CAST(try_cast({raw} AS INT) AS DOUBLE), NULL)"
    )


def read_decimal(raw: str) -> Column:
    """Parse a decimal number, rejecting plus signs, exponents, whitespace and leading or trailing decimal points."""
    return expr(
        f"IF({raw} RLIKE r'{DECIMAL_PATTERN}', try_cast({raw} AS DOUBLE), NULL)"
    )


# Parser for each value type that yields a number.
VALUE_RULES: ValueRules = {
    "BOOLEAN": read_boolean,
    "INTEGER_ZERO_OR_POSITIVE": read_count,
    "NUMBER": read_decimal,
    "PERCENTAGE": read_decimal,
}


def typed_value(raw: str, value_type: str, rules: ValueRules = VALUE_RULES) -> Column:
    """Parse the raw value using the rule for its type; return null if there is no rule or parsing fails."""
    type_col = col(value_type)
    return coalesce(
        *(when(type_col == name, parse(raw)) for name, parse in rules.items())
    )


def is_explicit_zero(raw: str) -> Column:
    """Return whether the raw value is exactly `0`. Never null."""
    return expr(f"{raw} <=> '0'")


def is_missing(raw: str) -> Column:
    """Return whether the value is null, empty or only spaces. Never null."""
    return expr(f"coalesce(trim({raw}), '') = ''")
