"""Message payloads: UTF-8 repair, strict 32-bit integer parsing, wrapped
multiplication.

A payload is valid when it is an optional sign followed by ASCII digits and
nothing else, within the signed 32-bit range. Leading zeros are allowed.
Multiplying wraps around at 32 bits, as JVM ``int`` arithmetic does.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INT_TEXT_PATTERN = r"\A[+-]?[0-9]+\z"
INT32_MIN = -(2**31)
INT32_MAX = 2**31 - 1


def decode_utf8(raw: Column) -> Column:
    """Bytes to text; each maximal invalid UTF-8 sequence becomes U+FFFD.
    Null stays null, empty bytes give an empty string."""
    return F.make_valid_utf8(raw.cast("string"))


def encode_utf8(text: Column) -> Column:
    """Text to UTF-8 bytes, for sinks that store binary cells or messages."""
    return F.encode(text, "UTF-8")


def parse_int32(text: Column) -> Column:
    """Struct ``(value BIGINT, reason STRING)``.

    ``value`` is the parsed integer when valid, else null. ``reason`` is null
    when valid, ``'null'`` for a null payload, ``'overflow'`` for a signed digit
    string outside the 32-bit range and ``'not_integer'`` for anything else.
    """
    shaped = text.rlike(INT_TEXT_PATTERN)
    value = F.when(shaped, text.try_cast("int")).cast("bigint")
    reason = (F.when(text.isNull(), F.lit("null"))
              .when(~shaped, F.lit("not_integer"))
              .when(value.isNull(), F.lit("overflow")))
    return F.struct(value.alias("value"), reason.alias("reason"))


def wrap_int32(product: Column) -> Column:
    """Reduce a BIGINT to the signed 32-bit value with the same low 32 bits."""
    return F.pmod(product + F.lit(2**31), F.lit(2**32)) - F.lit(2**31)


def scale_int32(value: Column, multiplier: Column) -> Column:
    """``value * multiplier`` with 32-bit wrap, as BIGINT (null stays null)."""
    return wrap_int32(value.cast("bigint") * multiplier.cast("bigint"))
