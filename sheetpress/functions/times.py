"""Arithmetic on UTC ``TIMESTAMP_NTZ`` values, independent of the session time zone.

``date_format``, ``date_trunc`` and ``timestampdiff`` cast through the session time zone, which
shifts timestamps that fall in a daylight saving gap. These expressions avoid that cast.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
MICROS_PER_DAY = 86_400_000_000


def utc_time(timestamp: str) -> Column:
    """Convert a time-zone-aware timestamp to a ``TIMESTAMP_NTZ`` in UTC."""
    return F.expr(f"timestampadd(MICROSECOND, unix_micros({timestamp}), {EPOCH})")


def seconds_between(start: str, end: str) -> Column:
    """Return the exact number of seconds from ``start`` to ``end`` as a ``decimal(18, 6)``."""
    return F.expr(f"CAST({end} - {start} AS decimal(18, 6))")


def epoch_micros(timestamp: str) -> Column:
    """Return the number of microseconds since the Unix epoch."""
    return (seconds_between(EPOCH, timestamp) * 1_000_000).cast("bigint")
