"""Strict parsing of manually entered dates, and date part helpers."""

import re
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyhouse.functions.columns import ColumnOrName, as_column
from tallyhouse.functions.text import anchor_pattern

_MONTHS = "january february march april may june july august september october november december"
_MONTH_NAME = "|".join(f"{name[:3]}(?:{name[3:]})?" for name in _MONTHS.split())

# Regex for each date pattern field. Each has exactly one capture group.
_FIELD_PATTERNS = {
    "yyyy": "(?!0000)([0-9]{4})",
    "yy": "([0-9]{2})",
    "MMM": f"(?i:(?=(?:{_MONTH_NAME})(?![a-z]))([a-z]{{3}})[a-z]*+)",
    "M": "([0-9]{1,2})",
    "d": "([0-9]{1,2})",
    "H": "(2[0-3]|[01]?[0-9])",
    "m": "([0-5]?[0-9])",
    "s": "([0-5]?[0-9])",
}

# Two-digit years 69-99 map to 1969-1999.
_WRONG_CENTURY = r"\A20(?=69|[7-9])"


def parse_date(text: ColumnOrName, pattern: str) -> Column:
    """Parse a date using `pattern`, returning null for a format mismatch or an invalid date.

    Zero-padding is optional for days and months. `MMM` matches short and full English month names,
    ignoring case. Time fields are validated and then dropped. The day defaults to 1 if the pattern
    has none.
    """
    tokens = re.findall(r"[A-Za-z]+|.", pattern)
    fields = [token for token in tokens if token.isalpha()]
    group_refs = {field[0]: f"${index}" for index, field in enumerate(fields, start=1)}
    if not _FIELD_PATTERNS.keys() >= set(fields) or not group_refs.keys() >= {"y", "M"}:
        raise ValueError(f"The date pattern {pattern!r} is not supported.")

    # Rewrite as year-month-day. Non-matching input leaves the groups empty and parses to null.
    regex = anchor_pattern(
        "".join(_FIELD_PATTERNS.get(token, re.escape(token)) for token in tokens)
    )
    century = "20" if "yy" in fields else ""
    replacement = (
        f"{century}{group_refs['y']}-{group_refs['M']}-{group_refs.get('d', '1')}"
    )
    date_str = F.regexp_replace(text, f"{regex}|(?s)^.*", replacement)
    if century:
        date_str = F.regexp_replace(date_str, _WRONG_CENTURY, "19")
    return (
        F.try_to_date(date_str, "yyyy-MMM-d")
        if "MMM" in fields
        else date_str.try_cast("date")
    )


def iso_weekday(date_col: ColumnOrName) -> Column:
    """Return the ISO weekday, from 1 (Monday) to 7 (Sunday)."""
    return (F.weekday(date_col) + 1).cast("bigint")


def month_label(date_col: ColumnOrName) -> Column:
    """Format a date as `yyyy-MM` without timestamp or time zone conversion."""
    return F.substring_index(as_column(date_col).cast("string"), "-", 2)


def timestamp_ntz_literal(value: date) -> Column:
    """Convert a date or datetime to `timestamp_ntz`. Plain `lit` would use the local time zone."""
    return F.lit(value.isoformat()).cast("timestamp_ntz")
