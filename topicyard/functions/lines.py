"""Column expressions that format report lines for on-call engineers."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    format_string,
    lit,
    lpad,
    pmod,
    timestamp_add,
    unix_millis,
    when,
)

from topicyard.functions.times import floor_to_multiple

# Report line templates.
VERDICT_LINE = "Topic %s is %s at %s"
THROUGHPUT_LINE = "Avg throughput of %d messages: %s %s/second"


def verdict_time(ts: Column | str) -> Column:
    """Format ``ts`` in UTC, truncated to milliseconds, e.g. ``2025-03-04 17:05:09.040``.

    Avoids ``date_format`` because it depends on the session time zone.
    """
    millis = unix_millis(ts)
    seconds = (floor_to_multiple(millis, 1000) / 1000).cast("bigint")
    utc_ntz = timestamp_add("SECOND", seconds, lit("1970-01-01").cast("timestamp_ntz"))
    fraction = lpad(pmod(millis, lit(1000)).cast("string"), 3, "0")
    return concat(utc_ntz.cast("string"), lit("."), fraction)


def format_verdict_line(
    topic: Column | str, verified: Column, ts: Column | str
) -> Column:
    """A line like ``Topic random1 is NOT VERIFIED at 2025-03-04 17:05:09.040``."""
    status = when(verified, "VERIFIED").otherwise("NOT VERIFIED")
    return format_string(VERDICT_LINE, topic, status, verdict_time(ts))


def format_throughput_line(n_messages: Column | str, rate: Column, unit: str) -> Column:
    """A line like ``Avg throughput of 2 messages: 20.0 bytes/second``; no rate reads ``n/a``."""
    rate_text = coalesce(rate.cast("string"), lit("n/a"))
    return format_string(THROUGHPUT_LINE, n_messages, rate_text, lit(unit))
