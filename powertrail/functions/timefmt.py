"""Strict date-time parsing to timestamp_ntz, independent of the session zone.

A date-time is accepted only when it is real (no 2015-02-30, hours 0-23,
minutes and seconds 0-59) and has a four-digit year with one- or two-digit
other parts. Anything else gives NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from powertrail.functions.text import col_or

MINUTE_PATTERN = r"^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2}) ([0-9]{1,2}):([0-9]{1,2})\z"
SECOND_PATTERN = r"^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2}) ([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})\z"


def _parsed(c: Column, pattern: str) -> Column:
    # The cast checks the ranges; the shape must be checked first, as it also takes other forms.
    return F.when(c.rlike(pattern), c.try_cast("timestamp_ntz"))


def parse_minute(c: Column | str) -> Column:
    """'year-month-day hour:minute' (no seconds) to timestamp_ntz, else NULL."""
    return _parsed(col_or(c), MINUTE_PATTERN)


def parse_second(c: Column | str) -> Column:
    """'year-month-day hour:minute:second' to timestamp_ntz, else NULL."""
    return _parsed(col_or(c), SECOND_PATTERN)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """end - start in whole seconds (timestamp_ntz inputs), whatever the session's time zone."""
    return (col_or(end) - col_or(start)).cast("interval second").cast("bigint")


def minutes_between(start: Column | str, end: Column | str) -> Column:
    """end - start in whole minutes, rounded toward zero."""
    return F.call_function("div", seconds_between(start, end), F.lit(60))
