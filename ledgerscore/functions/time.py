"""Event time helpers: epoch milliseconds to instants and UTC calendar days.

Dates are derived with integer arithmetic on the epoch value, never through
the session time zone, so results do not depend on ``spark.sql.session.timeZone``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MS_PER_DAY = 86_400_000
MS_PER_HOUR = 3_600_000


def event_time(ts_ms: Column) -> Column:
    """The instant ``ts_ms`` milliseconds after the Unix epoch (a timestamp)."""
    return F.timestamp_millis(ts_ms)


def epoch_day(ts_ms: Column) -> Column:
    """floor(ts_ms / 86400000) as a long, exact for negative values too."""
    return F.floor(ts_ms / F.lit(MS_PER_DAY)).cast("long")


def event_date(ts_ms: Column) -> Column:
    """UTC calendar day of an epoch-millisecond value; null stays null."""
    return F.date_from_unix_date(epoch_day(ts_ms).try_cast("int"))


def whole_days_between(later_ms: Column, earlier_ms: Column) -> Column:
    """Whole 24-hour periods from ``earlier_ms`` to ``later_ms`` (floored)."""
    return F.floor((later_ms - earlier_ms) / F.lit(MS_PER_DAY)).cast("long")
