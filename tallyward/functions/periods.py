"""Parse, format and index monthly reporting periods."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import expr

_MONTHS = ", ".join(f"'{month:02d}'" for month in range(1, 13))


def period_start(code: str) -> Column:
    """Parse a code's `yyyyMM` prefix to the first day of the month; null if invalid, e.g. `202413` or `2024Q1`."""
    year = f"substring({code}, 1, 4)"
    month = f"substring({code}, 5, 2)"
    # The cast requires four ASCII digits for the year, but would accept year 0 and a one-digit month.
    is_plausible = f"{month} IN ({_MONTHS}) AND NOT startswith({code}, '0000')"
    return expr(
        f"IF({is_plausible}, try_cast(concat({year}, '-', {month}) AS DATE), NULL)"
    )


def year_month(date_col: str) -> Column:
    """Format a date as a month label such as `2024-04`."""
    return expr(f"substring(CAST({date_col} AS STRING), 1, 7)")


def quarter_label(date_col: str) -> Column:
    """Format a date as a quarter label such as `2024-Q2`."""
    return expr(
        f"concat(lpad(CAST(year({date_col}) AS STRING), 4, '0'), '-Q', CAST(quarter({date_col}) AS STRING))"
    )


def month_index(date_col: str) -> Column:
    """Return months since January 1970, so that consecutive months differ by one across year boundaries."""
    return expr(f"(year({date_col}) - 1970) * 12 + month({date_col}) - 1")


def date_to_month_index(day: date) -> int:
    """Return the `month_index` of a Python date."""
    return (day.year - 1970) * 12 + day.month - 1


def month_start(index: str) -> Column:
    """Convert a `month_index` to the first day of that month."""
    return expr(f"add_months(DATE '1970-01-01', {index})")
