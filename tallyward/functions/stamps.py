"""Parse and format edit timestamps: ISO dates and datetimes, in UTC unless they specify an offset."""

from pyspark.sql import Column
from pyspark.sql.functions import expr

_DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
_TIME_PATTERN = r"[T ]\d\d:\d\d(:\d\d(\.\d+)?)?"
_UTC_OFFSET_PATTERN = r"(Z|[+-]\d\d(:?\d\d)?)"


def parse_timestamp(text: str) -> Column:
    """Parse an ISO string to a timestamp, or return null if it is malformed.

    The patterns reject partial values that Spark's lenient cast would accept, such as a bare year or time of day.
    """
    # Fast path: nearly all timestamps look like 2024-01-31T09:30:00.000, which is much cheaper to detect without a regex.
    is_common_format = f"octet_length({text}) = 23 AND endswith({text}, '.000') AND instr({text}, '-') = 5 AND {text} > '1'"
    # Spark only parses an offset if it follows a seconds field.
    with_seconds = f"IF(substring({text}, 17, 1) = ':', {text}, overlay({text} PLACING ':00' FROM 17 FOR 0))"
    return expr(rf"""CASE
            WHEN {is_common_format} OR {text} RLIKE r'^{_DATE_PATTERN}({_TIME_PATTERN})?\z' THEN {_build_utc_cast_sql(text)}
            WHEN {text} RLIKE r'^{_DATE_PATTERN}{_TIME_PATTERN}{_UTC_OFFSET_PATTERN}\z' THEN try_cast({with_seconds} AS TIMESTAMP)
        END""")


def _build_utc_cast_sql(text: str) -> str:
    """Build a UTC cast, since a plain cast uses the session time zone. The optimizer prunes the unused branch."""
    epoch_seconds = f"CAST(try_cast({text} AS TIMESTAMP_NTZ) - TIMESTAMP_NTZ '1970-01-01 00:00:00' AS DECIMAL(18, 6))"
    is_utc_session = "current_timezone() IN ('UTC', 'Etc/UTC')"
    return f"IF({is_utc_session}, try_cast({text} AS TIMESTAMP), timestamp_seconds({epoch_seconds}))"


def to_utc_date(timestamp: str) -> Column:
    """Return the UTC date of a timestamp."""
    return expr(
        f"date_from_unix_date(CAST(floor(unix_seconds({timestamp}) / 86400) AS INT))"
    )


def format_utc_timestamp(timestamp: str) -> Column:
    """Format a timestamp as an ISO datetime in UTC, regardless of the session time zone."""
    utc_ntz = f"TIMESTAMP_NTZ '1970-01-01 00:00:00' + unix_micros({timestamp}) * INTERVAL '0.000001' SECOND"
    return expr(f"concat(replace(string({utc_ntz}), ' ', 'T'), 'Z')")
