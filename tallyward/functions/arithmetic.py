"""Ratios and totals for published metrics that avoid floating-point rounding errors."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr, zeroifnull

EXACT_DECIMAL_TYPE = "DECIMAL(38, 15)"
INTEGRAL_DECIMAL_TYPE = "DECIMAL(38, 0)"

# Below these magnitudes, the sum of ten trillion values fits in a long and INTEGRAL_DECIMAL_TYPE respectively.
_SMALL, _OUTSIZED = 100_000, "1e24"


def percent(numerator: str, denominator: str) -> Column:
    """Return the unrounded percentage, or null if the denominator is null or 0."""
    return expr(f"try_divide(100D * {numerator}, {denominator})")


def percent_change(value: str, previous: str) -> Column:
    """Return the percentage change from `previous`, or null if `previous` is null or 0."""
    return expr(f"try_divide({value} - {previous}, {previous}) * 100")


def _divide_tenths_half_up(tenths: str, divisor: str) -> Column:
    return expr(f"((2 * {tenths} + {divisor}) DIV nullif(2 * {divisor}, 0)) / 10")


def rounded_percent(numerator: str, denominator: str) -> Column:
    """Return a count ratio as a percentage, rounded half up to one decimal in integer arithmetic (23/80 gives 28.8)."""
    return _divide_tenths_half_up(f"1000L * {numerator}", denominator)


def rounded_mean(value: str) -> Column:
    """Aggregate non-negative one-decimal values to their exact mean, rounded half up to one decimal."""
    return _divide_tenths_half_up(
        f"sum(CAST(rint({value} * 10) AS BIGINT))", f"count({value})"
    )


def decimal_if_fractional(value: str) -> Column:
    """Cast a fractional value to decimal for exact summation; return null for an integral value."""
    return expr(
        f"IF({value} = rint({value}), NULL, CAST({value} AS {EXACT_DECIMAL_TYPE}))"
    )


def decimal_if_integral(value: str, above: int = -1) -> Column:
    """Cast an integral value to decimal if its magnitude exceeds `above` without risking overflow; otherwise null."""
    is_integral_in_range = f"abs({value}) > {above} AND abs({value}) < {_OUTSIZED} AND {value} = rint({value})"
    return expr(
        f"IF({is_integral_in_range}, CAST({value} AS {INTEGRAL_DECIMAL_TYPE}), NULL)"
    )


def value_if_overflow_risk(value: str) -> Column:
    """Return the value if it is large enough to risk overflowing a decimal sum; otherwise null."""
    return expr(f"IF(abs({value}) >= {_OUTSIZED}, {value}, NULL)")


def rounded_sum(value: str, decimals: int) -> Column:
    """Aggregate to an exact decimal sum, rounded half away from zero; null if all values are null.

    Nearly all values are small integers, which are summed as longs for speed. Only values of 25 digits or
    more are summed as doubles, in a separate subtotal.
    """
    small_integer_sum = expr(
        f"sum(IF(abs({value}) > {_SMALL} OR {value} != rint({value}), 0, bigint({value})))"
    )
    integral_sum = small_integer_sum + zeroifnull(
        F.sum(decimal_if_integral(value, above=_SMALL))
    )
    decimal_sum = F.round(
        integral_sum.try_cast("DECIMAL(21, 0)") + F.sum(decimal_if_fractional(value)),
        decimals,
    )
    return coalesce(
        decimal_sum.cast("double"), integral_sum.cast("double")
    ) + zeroifnull(F.sum(value_if_overflow_risk(value)))
