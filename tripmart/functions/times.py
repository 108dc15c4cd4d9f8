"""Date and time key expressions for wall-clock (``TIMESTAMP_NTZ``) timestamps.

These never convert to a timezone-aware timestamp, so results are independent of the session time
zone and daylight saving time. That rules out ``date_format`` and ``timestampdiff``.
"""

from tripmart.functions.expressions import literal

SLOT_MINUTES = 15

_TIMESTAMP_TEXT = r"\A(?!0000)\d{4}-\d\d-\d\d[ T]\d\d:\d\d:\d\d\z"


def month_key(ts: str) -> str:
    """Convert a date or timestamp to an integer yyyyMM key."""
    return f"(year({ts}) * 100 + month({ts}))"


def date_key(ts: str) -> str:
    """Convert a date or timestamp to an integer yyyyMMdd key."""
    return f"({month_key(ts)} * 100 + day({ts}))"


def time_key(ts: str) -> str:
    """Convert a timestamp to the integer HHMM key of its 15-minute slot."""
    return f"int(hour({ts}) * 100 + minute({ts}) div {SLOT_MINUTES} * {SLOT_MINUTES})"


def slot_start(day: str, key: str) -> str:
    """Build the start timestamp of the 15-minute slot with time key ``key`` on ``day``."""
    time_of_day = f"make_dt_interval(0, {hour_from_time_key(key)}, {key} % 100)"
    return f"(CAST({day} AS TIMESTAMP_NTZ) + {time_of_day})"


def month_from_date_key(key: str) -> str:
    """Extract yyyyMM from a date key without checking that the key is a valid date."""
    return f"int({key} div 100)"


def hour_from_time_key(key: str) -> str:
    """Extract the hour from an HHMM time key."""
    return f"int({key} div 100)"


def parse_date_key(key: str) -> str:
    """Parse an eight-digit date key into a date; null if the date is invalid."""
    parts = (
        f"string({key} div 10000)",
        f"string({key} div 100 % 100)",
        f"string({key} % 100)",
    )
    date_str = f"concat_ws('-', {', '.join(parts)})"
    return (
        f"if({key} BETWEEN 10000101 AND 99991231, try_cast({date_str} AS DATE), NULL)"
    )


def minutes_between(start: str, end: str) -> str:
    """Compute the wall-clock minutes from ``start`` to ``end``, rounded half to even."""
    return f"int(rint(double(CAST({end} - {start} AS DECIMAL(18, 6))) / 60))"


def parse_timestamp(text: str) -> str:
    """Strictly parse ``yyyy-MM-dd HH:mm:ss`` (space or ``T`` separator); null if invalid."""
    return f"if({text} RLIKE {literal(_TIMESTAMP_TEXT)}, try_cast({text} AS TIMESTAMP_NTZ), NULL)"


def to_utc_timestamp_ntz(ts: str) -> str:
    """Convert a timezone-aware timestamp to a ``TIMESTAMP_NTZ`` in UTC."""
    return (
        f"(TIMESTAMP_NTZ '1970-01-01' + unix_micros({ts}) * INTERVAL '0.000001' SECOND)"
    )
