"""Epoch arithmetic and UTC date helpers. All results are independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    col,
    date_from_unix_date,
    expr,
    lit,
    ltrim,
    pmod,
    replace,
    timestamp_add,
)

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR
MILLIS = 1000

# Maximum absolute epoch seconds for each use, with headroom for adding a window or timeout.
# A timestamp mistakenly sent in a finer unit exceeds some of these bounds.
MAX_ABS_ARITHMETIC_TIME = 1 << 61
MAX_ABS_SECONDS_FOR_MILLIS = 9_220_000_000_000_000
MAX_ABS_SECONDS_FOR_DATE = ((1 << 31) - 1) * DAY
MAX_ABS_SECONDS_FOR_TIMESTAMP = 9_220_000_000_000


def _to_column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value


def floor_to(time: Column | str, step: int) -> Column:
    """Round ``time`` down to a multiple of ``step``, including for pre-epoch values."""
    time = _to_column(time)
    return time - pmod(time, step)


def window_end(time: Column | str, size: int) -> Column:
    """Return the end of the epoch-aligned tumbling window ``[end - size, end)`` containing ``time``."""
    return floor_to(time, size) + size


def window_end_ms(seconds: Column | str, size_s: int) -> Column:
    """Return the window end in milliseconds for a time in epoch seconds, aliased as ``window_end_ms``."""
    return (window_end(seconds, size_s) * MILLIS).alias("window_end_ms")


def to_epoch_units(time: Column | str, unit: int) -> Column:
    """Floor-divide the epoch value ``time`` by ``unit`` using exact integer arithmetic."""
    time = _to_column(time)
    return call_function("div", time, lit(unit)) - (time % unit < 0).cast("int")


def day_no(seconds: Column | str) -> Column:
    """Convert epoch seconds to UTC epoch days, aliased as ``day_no``."""
    return to_epoch_units(seconds, DAY).alias("day_no")


def epoch_days_to_date(days: Column | str) -> Column:
    """Convert epoch days to a date, aliased as ``utc_day``. Out-of-range values become null."""
    return date_from_unix_date(_to_column(days).try_cast("int")).alias("utc_day")


def utc_day(seconds: Column | str) -> Column:
    """Convert epoch seconds to a UTC date, aliased as ``utc_day``."""
    return epoch_days_to_date(day_no(seconds))


def format_utc(seconds: Column | str) -> Column:
    """Format epoch seconds as UTC ``yyyy-MM-dd HH:mm:ss``."""
    timestamp = timestamp_add(
        "SECOND", _to_column(seconds), expr("TIMESTAMP_NTZ '1970-01-01'")
    )
    # The cast prefixes years after 9999 with "+", which happens when milliseconds are sent by mistake.
    return ltrim(timestamp.cast("string"), lit("+"))


def window_label(seconds: Column | str) -> Column:
    """Format a window boundary in epoch seconds as UTC ``yyyy/MM/dd-HH:mm:ss``."""
    return replace(replace(format_utc(seconds), lit("-"), lit("/")), lit(" "), lit("-"))
