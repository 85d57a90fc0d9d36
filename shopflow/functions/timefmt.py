"""Time labels shared by window summaries and landings (sessions run in UTC)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DATETIME_FORMAT = "yyyy-MM-dd HH:mm:ss"


def epoch_window(ts: Column, seconds: int) -> Column:
    """Epoch-aligned, half-open tumbling window [start, end) of ``seconds``."""
    return F.window(ts, f"{seconds} seconds")


def label(ts: Column) -> Column:
    """'yyyy-MM-dd HH:mm:ss' text of a timestamp."""
    return F.date_format(ts, DATETIME_FORMAT)


def day_of(ts: Column) -> Column:
    """UTC calendar day of a timestamp."""
    return F.to_date(ts)


# The first and the last second of the years 1 to 9999.
FIRST_SECOND, LAST_SECOND = -62_135_596_800, 253_402_300_799


def from_seconds(epoch: Column) -> Column:
    """Timestamp of epoch seconds; NULL outside the years 1 to 9999, as when a sender mistakes the unit."""
    return F.when(epoch.between(FIRST_SECOND, LAST_SECOND), F.timestamp_seconds(epoch))


def from_millis(epoch: Column) -> Column:
    """Timestamp of epoch milliseconds, likewise."""
    return F.when(epoch.between(FIRST_SECOND * 1000, LAST_SECOND * 1000 + 999), F.timestamp_millis(epoch))
