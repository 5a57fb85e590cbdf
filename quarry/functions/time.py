"""Time expressions: fixed ``as_of`` instants and whole elapsed days."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000


def instant(value: str | datetime | Column) -> Column:
    """A timestamp literal (UTC) from text, a datetime or an existing Column."""
    if isinstance(value, Column):
        return value
    if isinstance(value, datetime):
        value = value.strftime("%Y-%m-%d %H:%M:%S.%f")
    return F.lit(value).cast("timestamp")


def token_age_days(created: Column, as_of: str | Column) -> Column:
    """Whole 24-hour periods from an ISO-8601 time string to ``as_of``.

    The floor of elapsed seconds over 86,400, negative for future times; NULL or
    unparsable text gives NULL. Not a count of midnights crossed.
    """
    ts = F.try_to_timestamp(created)
    elapsed = F.unix_micros(instant(as_of)) - F.unix_micros(ts)
    return F.floor(elapsed / F.lit(MICROS_PER_DAY)).cast("bigint")


# Epoch seconds of 0001-01-01 and 9999-12-31 23:59:59 UTC, the range a timestamp holds.
MIN_EPOCH_SECONDS = -62_135_596_800
MAX_EPOCH_SECONDS = 253_402_300_799


def epoch_seconds(seconds: Column) -> Column:
    """Epoch seconds as a UTC timestamp; NULL outside the representable range instead
    of failing the query on one bad value."""
    return F.when(seconds.between(MIN_EPOCH_SECONDS, MAX_EPOCH_SECONDS), F.timestamp_seconds(seconds))
