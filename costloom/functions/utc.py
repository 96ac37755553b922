"""UTC calendar arithmetic on epoch offsets.

Task times must align with billing dates, which are UTC. These expressions are independent of the
session time zone and avoid the per-row time zone lookup in `date_trunc`.
"""

from datetime import date

MS_PER_SECOND = 1_000
MS_PER_MINUTE = 60_000
MS_PER_HOUR = 3_600_000
MS_PER_DAY = 86_400_000
MINUTES_PER_DAY = 1_440


def midnight_millis(day: date) -> int:
    return (day - date(1970, 1, 1)).days * MS_PER_DAY


def _cut(millis: str, interval_ms: int) -> str:
    return f"timestamp_millis({millis} - pmod({millis}, {interval_ms}))"


def date_of_day_number(epoch_days: str) -> str:
    return f"date_from_unix_date(CAST({epoch_days} AS INT))"


def date_of_millis(millis: str) -> str:
    return date_of_day_number(f"floor({millis} / {MS_PER_DAY})")


def millis_to_timestamp(millis: str) -> str:
    """Convert epoch milliseconds to a timestamp, truncated to the second."""
    return _cut(millis, MS_PER_SECOND)


def date_of(timestamp: str) -> str:
    return date_of_millis(f"unix_millis({timestamp})")


def month_of(timestamp: str) -> str:
    """Return the first day of the timestamp's month."""
    return f"trunc({date_of(timestamp)}, 'month')"


def truncate_to_hour(timestamp: str) -> str:
    return _cut(f"unix_millis({timestamp})", MS_PER_HOUR)


def truncate_to_minute(timestamp: str) -> str:
    return _cut(f"unix_millis({timestamp})", MS_PER_MINUTE)


def hour_number(timestamp: str) -> str:
    """Return whole hours since the Unix epoch."""
    return f"floor(unix_millis({timestamp}) / {MS_PER_HOUR})"


def epoch_minutes(timestamp: str) -> str:
    """Return whole minutes since the Unix epoch."""
    return f"floor(unix_millis({timestamp}) / {MS_PER_MINUTE})"


def hour_of_day(timestamp: str) -> str:
    return (
        f"CAST(pmod(unix_millis({timestamp}), {MS_PER_DAY}) div {MS_PER_HOUR} AS INT)"
    )


def minute_of_hour(timestamp: str) -> str:
    return f"CAST(pmod(unix_millis({timestamp}), {MS_PER_HOUR}) div {MS_PER_MINUTE} AS INT)"
