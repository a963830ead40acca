"""Parsing of manually entered cells as strings, numbers and booleans."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyhouse.functions.columns import ColumnOrName

# The characters with the Unicode White_Space property.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

_NUMBER_PATTERN = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"


def anchor_pattern(regex: str) -> str:
    """Anchor `regex` to match a whole cell, ignoring leading and trailing whitespace."""
    return rf"\A\p{{IsWhite_Space}}*+{regex}\p{{IsWhite_Space}}*+\z"


def trim_whitespace(text: ColumnOrName) -> Column:
    """Strip Unicode whitespace from both ends. Spark's built-in `trim` strips only ASCII spaces."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def normalise_text(text: ColumnOrName) -> Column:
    """Trim and lowercase text for comparison. Null becomes an empty string."""
    return F.coalesce(F.lower(trim_whitespace(text)), F.lit(""))


def ascii_upper(code: ColumnOrName) -> Column:
    """Uppercase an ASCII code or keyword. Unlike `upper`, this avoids loading Unicode case maps."""
    return F.translate(code, ascii_lowercase, ascii_uppercase)


def is_blank(text: ColumnOrName) -> Column:
    """Check whether a cell is null, empty or whitespace-only."""
    return F.coalesce(_is_full_match(text, ""), F.lit(True))


def parse_number(text: ColumnOrName) -> Column:
    """Parse a number in decimal or scientific notation, returning null for anything else.

    A plain cast is too permissive for money: it accepts `12d`, `NaN` and `Infinity`.
    """
    return F.when(
        _is_full_match(text, _NUMBER_PATTERN), trim_whitespace(text).cast("double")
    )


def parse_flag(text: ColumnOrName) -> Column:
    """Parse `true` or `false`, ignoring case. Other values, such as `yes` or `1`, become null."""
    return F.when(
        _is_full_match(text, "(?i:true|false)"), trim_whitespace(text).cast("boolean")
    )


def is_unreadable(text: ColumnOrName, parsed: ColumnOrName) -> Column:
    """Check whether a non-null cell failed to parse."""
    return F.isnotnull(text) & F.isnull(parsed)


def _is_full_match(text: ColumnOrName, regex: str) -> Column:
    return F.rlike(text, F.lit(anchor_pattern(regex)))
