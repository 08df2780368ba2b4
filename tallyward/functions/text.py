"""Normalize manually entered names."""

from pyspark.sql import Column
from pyspark.sql.functions import expr


def normalize_account_name(stored_by: str) -> Column:
    """Lowercase and trim an account name; return null if the result is empty."""
    return expr(f"nullif(lower(trim({stored_by})), '')")


def normalize_unit_name(name: str) -> Column:
    """Lowercase and trim a unit name and collapse repeated spaces; return null if the result is empty."""
    return expr(f"nullif(lower(trim(regexp_replace({name}, ' +', ' '))), '')")
