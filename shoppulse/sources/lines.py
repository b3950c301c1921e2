"""Parsers for space-delimited log lines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    expr,
    get,
    lit,
    split,
    substring,
    try_make_timestamp,
    unix_seconds,
    when,
)

from shoppulse.functions.text import matches, parse_unsigned
from shoppulse.plans.lineage import with_columns_no_pushdown

# dd/MM/yyyy:HH:mm:ss. Invalid calendar dates are rejected later by try_make_timestamp.
_LOG_TIME = (
    "[0-9]{2}/[0-9]{2}/(?!0000)[0-9]{4}:([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"
)
# 1-based start position and length of the year, month, day, hour, minute and second fields.
_LOG_TIME_PARTS = ((7, 4), (4, 2), (1, 2), (12, 2), (15, 2), (18, 2))
# Signed HHmm offset from -1800 to +1800.
_UTC_OFFSET = "[+-]((0[0-9]|1[0-7])[0-5][0-9]|1800)"


def _parse_log_timestamp(text: Column) -> Column:
    parts = [
        substring(text, start, length).cast("int") for start, length in _LOG_TIME_PARTS
    ]
    return when(
        matches(text, _LOG_TIME), unix_seconds(try_make_timestamp(*parts, lit("UTC")))
    )


def parse_requests(lines_df: DataFrame) -> DataFrame:
    """Parse access log lines of the form ``ip - user dd/MM/yyyy:HH:mm:ss offset method url ...``.

    Adds ``ip``, ``user_name``, ``ts_s``, ``http_method``, ``url``, ``is_static`` for CSS and JavaScript
    requests, and ``is_valid`` for lines with a valid timestamp and a non-empty URL. The timestamp is
    parsed as UTC and the offset is ignored.
    """
    tokens = col("_tokens")
    parsed_df = with_columns_no_pushdown(
        lines_df.withColumn("_tokens", split("line", " ", 8)),
        ip=get(tokens, 0),
        user_name=get(tokens, 2),
        ts_s=_parse_log_timestamp(get(tokens, 3)),
        http_method=get(tokens, 5),
        url=get(tokens, 6),
    )
    return parsed_df.drop("_tokens").selectExpr(
        "*",
        "endswith(url, '.css') OR endswith(url, '.js') AS is_static",
        "ts_s IS NOT NULL AND url IS NOT NULL AND url != '' AS is_valid",
    )


def parse_request_times(lines_df: DataFrame) -> DataFrame:
    """Add each access log line's unadjusted timestamp ``ts_s`` and UTC offset ``offset_s``, each null if malformed."""
    tokens = col("_tokens")
    hhmm = when(matches(get(tokens, 4), _UTC_OFFSET), get(tokens, 4).cast("int"))
    tokenized_df = lines_df.withColumn("_tokens", split("line", " ", 6))
    parsed_df = with_columns_no_pushdown(
        tokenized_df, ts_s=_parse_log_timestamp(get(tokens, 3)), _hhmm=hhmm
    )
    return parsed_df.withColumn(
        "offset_s", expr("_hhmm DIV 100 * 3600 + _hhmm % 100 * 60")
    ).drop("_tokens", "_hhmm")


def parse_key_times(lines_df: DataFrame) -> DataFrame:
    """Parse lines of the form ``key epoch_milliseconds ...`` into ``event_key`` and ``ts_ms``, null if malformed."""
    tokens = split("line", " ", 3)
    return with_columns_no_pushdown(
        lines_df,
        event_key=get(tokens, 0),
        ts_ms=parse_unsigned(get(tokens, 1), max_digits=15),
    )
