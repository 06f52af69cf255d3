"""Parsing and formatting of delivered text values.

All of these are built-in Spark expressions, so they stay inside whole-stage
code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A trailing unit word, with any white space around it, as written by manual feeds.
UNIT_SUFFIX = r"\s*UNITS\s*$"


def parse_quantity(raw: Column) -> Column:
    """'9 units', ' 4UNITS', '7 Units ' -> 9, 4, 7; anything that is not a whole
    number after removing the suffix ('many', '1.5e2', empty) -> NULL.

    Most quantities are plain numbers, and only the others are searched for a suffix."""
    return F.coalesce(raw.try_cast("bigint"), F.regexp_replace(F.trim(F.upper(raw)), UNIT_SUFFIX, "").try_cast("bigint"))


def parse_decimal_comma(raw: Column) -> Column:
    """Every comma becomes a point, then a standard numeric cast: '1,23' -> 1.23,
    '1.234,56' -> NULL, 'NaN' -> NaN."""
    return F.translate(raw, ",", ".").try_cast("double")


def is_number_text(raw: Column) -> Column:
    """True when the text reads as a double by a standard cast, as given."""
    return raw.try_cast("double").isNotNull()


def timestamp_text(ts: Column) -> Column:
    """'YYYY-MM-DD HH:MM:SS' plus '.fraction' without trailing zeros when non-zero."""
    return ts.cast("string")


def row_hash(event_id: Column, node_id: Column, product_id: Column, ts: Column) -> Column:
    """First 16 hex digits of MD5 over 'event_id|node_id|product_id|time', NULL parts empty."""
    parts = [F.coalesce(c, F.lit("")) for c in (event_id, node_id, product_id, timestamp_text(ts))]
    return F.substring(F.md5(F.concat_ws("|", *parts)), 1, 16)


def seconds_of_day(ts: Column) -> Column:
    """Whole seconds since midnight of a timestamp (fraction dropped)."""
    return F.hour(ts) * 3600 + F.minute(ts) * 60 + F.second(ts)


def clock_seconds(hhmm: str) -> int:
    """'06:00' -> 21600."""
    hours, minutes = hhmm.split(":")
    return int(hours) * 3600 + int(minutes) * 60


def false_if_null(cond: Column) -> Column:
    """A flag is never NULL: an unknown condition counts as not flagged."""
    return F.coalesce(cond, F.lit(False))


def ntz(value) -> Column:
    """A timestamp_ntz literal from a datetime or text."""
    return F.lit(str(value)).cast("timestamp_ntz")


def date_lit(value) -> Column:
    return F.lit(str(value)[:10]).cast("date")
