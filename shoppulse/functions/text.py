"""Column expressions for tokenizing text and for parsing and formatting numbers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    concat,
    greatest,
    length,
    lit,
    overlay,
    printf,
    regexp_extract_all,
    repeat,
    replace,
    rtrim,
    sequence,
    split,
    substring_index,
    when,
)

DECIMAL_PATTERN = r"-?[0-9]+(\.[0-9]+)?"


def space_separated(line: Column) -> Column:
    """Split ``line`` on single spaces into an array of tokens.

    Leading and interior empty tokens are kept; trailing ones are dropped. An empty line yields one
    empty token, and a line containing only spaces yields an empty array.
    """
    trimmed = rtrim(line)
    is_all_spaces = (trimmed == "") & (line != "")
    return when(is_all_spaces, array().cast("array<string>")).otherwise(
        split(trimmed, " ")
    )


def words(line: Column) -> Column:
    """Split ``line`` on ASCII whitespace into non-empty tokens. Other Unicode spaces are not delimiters."""
    return regexp_extract_all(line, lit(r"\S+"), 0)


def matches(text: Column, pattern: str) -> Column:
    """Check whether ``text`` fully matches ``pattern``. Unlike ``$``, this does not ignore a trailing newline."""
    return text.rlike(rf"\A(?:{pattern})\z")


def parse_unsigned(text: Column, max_digits: int) -> Column:
    """Parse ``text`` as a bigint, or return null unless it consists of 1 to ``max_digits`` ASCII digits."""
    return when(matches(text, f"[0-9]{{1,{max_digits}}}"), text.cast("bigint"))


def plain_decimal(text: Column) -> Column:
    """Parse ``text`` as a double, or return null unless it is digits with an optional minus sign and fraction."""
    return when(matches(text, DECIMAL_PATTERN), text.cast("double"))


def shortest_decimal(number: Column) -> Column:
    """Format a double as the shortest fixed-point string that round-trips, e.g. 65 as ``65.0``.

    Non-finite values return null. A cast is enough for typical values, but it uses scientific notation
    outside 0.001 to 10^7, and before Java 19 it sometimes emits more digits than needed. In those
    cases, the precision is increased until the string round-trips.
    """

    def keep_first_round_trip(acc: Column, precision: Column) -> Column:
        formatted = printf(concat(lit("%."), precision, lit("e")), F.abs(number))
        return coalesce(acc, when(formatted.cast("double") == F.abs(number), formatted))

    def to_fixed_point(scientific: Column) -> Column:
        digits = replace(substring_index(scientific, "e", 1), lit("."), lit(""))
        exponent = substring_index(scientific, "e", -1).cast("int")
        zero = lit("0")
        point_pos = greatest(exponent, lit(0)) + 2
        padded = concat(
            repeat(zero, -exponent), digits, repeat(zero, exponent + 2 - length(digits))
        )
        return concat(
            when(number < 0, "-").otherwise(""), overlay(padded, lit("."), point_pos, 0)
        )

    text = number.cast("string")
    fallback = aggregate(
        sequence(lit(0), lit(17)),
        lit(None).cast("string"),
        keep_first_round_trip,
        to_fixed_point,
    )
    # Distinct decimals of up to 15 digits never parse to the same double.
    return when(matches(text, "-?[0-9.]{1,16}"), text).when(
        F.abs(number) < float("inf"), fallback
    )
