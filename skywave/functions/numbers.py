"""Typing of the unit-carrying value texts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from skywave.functions.text import strip_unit

RANGE_TYPE = DecimalType(18, 6)
TEMPERATURE_TYPE = DecimalType(4, 1)

# Whole string of digits and dots, at least one character.  ``\z`` is used
# rather than ``$`` because Java's ``$`` also matches before a final newline.
DIGITS_AND_DOTS = r"^[0-9.]+\z"


def parse_range_km(value: Column, unit: str = " km") -> Column:
    """Distance from a Range text, or NULL when the text is not a plain number.

    Every ``unit`` is removed; the rest must be only digits and dots and read as
    a decimal, so ``'1.2.3'``, ``'.'``, ``'-5'``, ``'12 mi'`` and ``'nan'`` are NULL.
    """
    bare = strip_unit(value, unit)
    return F.when(bare.rlike(DIGITS_AND_DOTS), bare.try_cast(RANGE_TYPE))


def parse_temperature_f(value: Column, unit: str = " F") -> Column:
    """Fahrenheit value to one decimal, or NULL when the reading is not usable.

    Only texts ending in ``unit`` count.  The cast rounds the exact text half
    away from zero straight to tenths (one rounding step) and gives NULL for
    unreadable text, NaN and anything beyond +-999.9.
    """
    bare = strip_unit(value, unit)
    return F.when(value.endswith(unit), bare.try_cast(TEMPERATURE_TYPE))


def round_half_away_div(numerator: Column, denominator: Column) -> Column:
    """Integer quotient rounded half away from zero, exact for longs.

    ``sign(n) * ((2|n| + d) div 2d)`` for ``d > 0``; NULL when ``d`` is 0.
    """
    n = numerator.cast("long")
    d = denominator.cast("long")
    mag = F.abs(n) * 2 + d
    return F.when(d > 0, F.signum(n).cast("long") * F.call_function("div", mag, d * 2))
