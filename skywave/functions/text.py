"""Text cleaning expressions used by the parsers and the insert-style jobs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def trim_spaces(c: Column) -> Column:
    """Strip U+0020 only from both ends; tabs, CR and inner runs stay."""
    return F.trim(c, F.lit(" "))


def strip_unit(c: Column, unit: str) -> Column:
    """Remove every occurrence of ``unit`` (for example ``' km'``)."""
    return F.replace(c, F.lit(unit), F.lit(""))


def key_of(c: Column) -> Column:
    """Text before the first space, or the whole text when there is none."""
    return F.substring_index(c, " ", 1)


def value_of(c: Column) -> Column:
    """Text after the first space, or the whole text when there is none."""
    pos = F.instr(c, " ")
    return F.when(pos == 0, c).otherwise(F.substr(c, pos + 1))


def squeeze_blanks(c: Column) -> Column:
    """Collapse each run of spaces and tabs to one space, then trim spaces."""
    return trim_spaces(F.regexp_replace(c, r"[ \t]+", " "))


def drop_first_percent(c: Column) -> Column:
    """Remove the first ``%`` only."""
    return F.regexp_replace(c, r"^([^%]*)%", "$1")


def slice_fixed(c: Column, offset: int, length: int) -> Column:
    """Characters at a zero-based offset, trimmed of spaces; past the end is ''."""
    return trim_spaces(F.coalesce(F.substring(c, offset + 1, length), F.lit("")))
