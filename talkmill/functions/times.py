"""Date and local time expressions, computed from epoch time to ignore the session time zone."""

from datetime import date

DEFAULT_HOUR_OFFSET = -4

# Epoch seconds of 0001-01-01T00:00:00Z and 9999-12-31T23:59:59Z.
MIN_EPOCH_SECONDS = -62_135_596_800
MAX_EPOCH_SECONDS = 253_402_300_799

_FIRST_MONTH = date(2000, 1, 1)
_LAST_MONTH = date(2099, 12, 1)


def to_utc_date(timestamp: str) -> str:
    """Convert a timestamp to its UTC calendar date."""
    return f"date_from_unix_date(CAST(floor(unix_seconds({timestamp}) / 86400) AS INT))"


def to_local_time(timestamp: str, hour_offset: int) -> str:
    """Convert a timestamp to a local ``TIMESTAMP_NTZ`` at a fixed whole-hour offset from UTC."""
    if hour_offset != int(hour_offset):
        raise ValueError(
            f"The offset must be a whole number of hours, not {hour_offset!r}"
        )
    micros = f"unix_micros({timestamp}) + {int(hour_offset) * 3_600_000_000}"
    return f"timestampadd(MICROSECOND, {micros}, TIMESTAMP_NTZ '1970-01-01 00:00:00')"


def truncate_epoch_seconds(epoch: str) -> str:
    """Truncate epoch seconds to an integer, returning null outside the years 1 to 9999."""
    in_range = (
        f"{epoch} > {MIN_EPOCH_SECONDS - 1} AND {epoch} < {MAX_EPOCH_SECONDS + 1}"
    )
    return f"CASE WHEN {in_range} THEN CAST({epoch} AS BIGINT) END"


def to_partition_month(date_expr: str) -> str:
    """Convert a date to its partition month.

    Dates outside 2000-2099 are clamped to the first or last month, so corrupt timestamps cannot
    create thousands of partitions. Ordering is preserved, so date ranges still prune partitions.
    """
    min_month = f"DATE '{_FIRST_MONTH}'"
    max_month = f"DATE '{_LAST_MONTH}'"
    return (
        f"CASE WHEN {date_expr} < {min_month} THEN {min_month} WHEN {date_expr} > {max_month} THEN {max_month}"
        f" ELSE trunc({date_expr}, 'month') END"
    )


def get_partition_month(day: date) -> date:
    """Return the partition month of a Python date, matching :func:`to_partition_month`."""
    return min(max(day.replace(day=1), _FIRST_MONTH), _LAST_MONTH)
