"""Polynomial hashes of text and ids, implemented as native Spark expressions that run in the JVM."""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import expr

# Splitting on the empty pattern yields code points. Those above U+FFFF are hashed as a high and low
# surrogate pair. The accumulator stays unsigned and is converted to a signed 32-bit integer at the end.
_TEXT_HASH_SQL = """
    aggregate(
        transform(split(text, ''), letter -> ascii(letter)),
        0L,
        (h, code) -> IF(
            code < 65536,
            h * 31 + code,
            (h * 31 + 55296 + shiftright(code - 65536, 10)) * 31 + 56320 + (code & 1023)
        ) & 4294967295,
        h -> CAST(shiftright(shiftleft(h * factor, 32), 32) AS INT)
    )
"""

_BIGINT_DIGITS = 19


def register_text_hash(
    spark: SparkSession, name: str = "text_hash", factor: int = 1
) -> None:
    """Register ``name(text [, factor])`` as a temporary SQL function.

    It folds ``h * 31 + c`` over the UTF-16 code units of the text and multiplies by the factor,
    with signed 32-bit wraparound. As a SQL function, it is inlined into the calling query.
    """
    spark.sql(
        f"CREATE OR REPLACE TEMPORARY FUNCTION `{name}`(text STRING, factor INT DEFAULT {factor:d}) "
        f"RETURNS INT RETURN {_TEXT_HASH_SQL}"
    )


def decimal_text_hash(col_name: str, seed: int, bits: int) -> Column:
    """Hash an integer column by folding ``(h * seed + c) mod 2^bits`` over its decimal string.

    The fold is unrolled into a weighted sum of the digits, so it compiles to plain arithmetic.
    """
    if not 1 <= bits <= 32:
        raise ValueError(f"bits must be between 1 and 32, not {bits}")
    quoted_col = f"`{col_name}`"
    weights = [
        f"{pow(seed, position, 1 << bits)}L" for position in range(_BIGINT_DIGITS + 1)
    ]
    terms = [f"({ord('0')} + abs({quoted_col} % 10)) * {weights[0]}"]
    for position in range(1, _BIGINT_DIGITS):
        quotient = f"({quoted_col} div {10**position}L)"
        terms.append(
            f"IF({quotient} = 0, 0, {ord('0')} + abs({quotient} % 10)) * {weights[position]}"
        )
    sign_weight = (
        f"element_at(array({', '.join(weights)}), length(CAST({quoted_col} AS STRING)))"
    )
    terms.append(f"IF({quoted_col} < 0, {ord('-')} * {sign_weight}, 0)")
    return expr(f"({' + '.join(terms)}) & {(1 << bits) - 1}")
