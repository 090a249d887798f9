"""Column expressions shared by the jobs.  All are Spark built-ins, so they run
inside whole-stage code generation and never leave the JVM."""

from skywave.functions.text import (drop_first_percent, key_of, slice_fixed, squeeze_blanks,
                                    strip_unit, trim_spaces, value_of)
from skywave.functions.numbers import parse_range_km, parse_temperature_f, round_half_away_div
from skywave.functions.clock import (at_date, bucket_start, clock_text_to_interval,
                                     months_before, minute_12h_text, weekday_number,
                                     weekday_of_time)

__all__ = [
    "drop_first_percent", "key_of", "slice_fixed", "squeeze_blanks", "strip_unit", "trim_spaces",
    "value_of", "parse_range_km", "parse_temperature_f", "round_half_away_div", "at_date",
    "bucket_start", "clock_text_to_interval", "months_before", "minute_12h_text",
    "weekday_number", "weekday_of_time",
]
