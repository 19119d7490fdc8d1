"""Readings that arrive as text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NUMBER_PATTERN = r"\A-?[0-9]+(\.[0-9]+)?\z"


def number(text: Column) -> Column:
    """``text`` as a double, null unless it is wholly a decimal number.

    That is an optional minus and ASCII digits, with or without a point and
    further digits.
    """
    return F.when(text.rlike(NUMBER_PATTERN), text.try_cast("double"))
