"""Convert between strings, epoch values and UTC timestamps, ignoring the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_TIMESTAMP_PATTERN = r"^(?!0000)\d{4}-\d\d-\d\d[ T]\d\d:\d\d:\d\d(?:\.\d{1,6})?\z"


def parse_utc(text: Column) -> Column:
    """Parse ``yyyy-MM-dd HH:mm:ss`` (space or ``T``, up to six decimals) as UTC; null if invalid."""
    return F.when(
        text.rlike(_TIMESTAMP_PATTERN), F.concat(text, F.lit("Z")).try_cast("timestamp")
    )


def parse_epoch_seconds(text: Column) -> Column:
    """Parse epoch seconds (up to ten digits and six decimals) to the microsecond; null if invalid."""
    seconds = F.when(
        text.rlike(r"^\d{1,10}(?:\.\d{1,6})?\z"), text.try_cast("decimal(16, 6)")
    )
    return F.timestamp_seconds(seconds)


def format_utc(timestamp: Column | str, pattern: str) -> Column:
    """Format a timestamp in UTC. ``pattern`` is a ``printf`` format string that receives year,
    month, day, hour, minute, second and microsecond, in that order; unused ones are ignored.
    """
    epoch = F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    micros = F.unix_micros(timestamp)
    utc_ntz = F.timestamp_add("MICROSECOND", micros, epoch)
    fields = [
        extract(utc_ntz)
        for extract in (F.year, F.month, F.day, F.hour, F.minute, F.second)
    ]
    formatted = F.format_string(pattern, *fields, F.pmod(micros, F.lit(1_000_000)))
    return F.when(F.isnotnull(timestamp), formatted)
