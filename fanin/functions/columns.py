"""Column expressions shared by batch and streaming jobs.

All of them are built-in Spark expressions, so they stay inside whole-stage code
generation. Time arithmetic works on microseconds since the epoch, which makes it
independent of the session time zone and exact before 1970.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND
MICROS_PER_DAY = 86_400 * MICROS_PER_SECOND

# timestampType values of a broker record.
CREATE_TIME = 0
LOG_APPEND_TIME = 1
NO_TIMESTAMP = -1


def col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def decode_utf8(c: Column | str) -> Column:
    """Bytes to text as UTF-8; each ill-formed subsequence becomes one U+FFFD; null stays null."""
    return F.make_valid_utf8(col(c).cast("string"))


def is_valid_utf8(c: Column | str) -> Column:
    """True when non-null bytes are well-formed UTF-8 (null for null input)."""
    return F.is_valid_utf8(col(c).cast("string"))


def group_key(topic: Column | str = "topic", partition: Column | str = "partition") -> Column:
    """The grouping key of a record: topic, underscore, partition in decimal."""
    return F.concat(col(topic), F.lit("_"), col(partition).cast("string"))


def has_event_time(
    timestamp_type: Column | str = "timestampType", timestamp: Column | str = "timestamp"
) -> Column:
    """Event time is the producer's create time: type 0 with a timestamp present."""
    return (col(timestamp_type) == F.lit(CREATE_TIME)) & col(timestamp).isNotNull()


def has_append_time(
    timestamp_type: Column | str = "timestampType", timestamp: Column | str = "timestamp"
) -> Column:
    """The broker stamped the record on append: type 1 with a timestamp present."""
    return (col(timestamp_type) == F.lit(LOG_APPEND_TIME)) & col(timestamp).isNotNull()


def floor_micros(ts: Column | str, unit_micros: int) -> Column:
    """Round a timestamp down to a whole multiple of ``unit_micros`` since the epoch."""
    us = F.unix_micros(col(ts))
    return F.timestamp_micros(us - F.pmod(us, F.lit(unit_micros)))


def window_start(ts: Column | str, size_micros: int = MICROS_PER_SECOND) -> Column:
    """Start of the epoch-aligned tumbling window holding ``ts`` (half-open windows)."""
    return floor_micros(ts, size_micros)


def plus_micros(ts: Column | str, micros: int) -> Column:
    return F.timestamp_micros(F.unix_micros(col(ts)) + F.lit(micros))


def utc_date(ts: Column | str) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(col(ts)) / F.lit(MICROS_PER_DAY)).cast("int"))


def seconds_between(later: Column | str, earlier: Column | str) -> Column:
    """``later - earlier`` in seconds with fractions."""
    return (F.unix_micros(col(later)) - F.unix_micros(col(earlier))) / F.lit(float(MICROS_PER_SECOND))


def ts_from_micros(us: int | None) -> Column:
    """A timestamp literal from microseconds since the epoch (null for None)."""
    return F.timestamp_micros(F.lit(us).cast("long"))


def report_line(key: Column | str, size: Column | str) -> Column:
    """The group report line: key and size, no window."""
    return F.format_string("Entry with key %s has %d elements.", col(key), col(size))
