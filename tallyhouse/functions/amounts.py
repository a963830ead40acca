"""Column expressions for parsing bank amount formats and debit/credit sign conventions."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyhouse.functions.money import zero_if_null
from tallyhouse.functions.text import ascii_upper


def normalise_decimal_notation(
    text: Column, decimal_sep: Column, thousands_sep: Column
) -> Column:
    """Normalise a locale-formatted number, for example `1.234,56` to `1234.56`."""
    return F.replace(F.replace(text, thousands_sep), decimal_sep, F.lit("."))


def extract_numeric_text(text: Column) -> Column:
    """The number within a text such as `SGD 1,200.50 DR`."""
    return F.regexp_replace(text, "[^0-9.]", "")


def suffix_sign(text: Column) -> Column:
    """Return 1 for a ` CR` suffix, -1 for a ` DR` suffix, and null otherwise."""
    return F.when(text.endswith(" CR"), 1.0).when(text.endswith(" DR"), -1.0)


def direction_sign(direction: Column) -> Column:
    """Return 1 for `in`, -1 for `out` (case-insensitive), and null otherwise."""
    keyword = ascii_upper(direction)
    return F.when(keyword == "IN", 1.0).when(keyword == "OUT", -1.0)


def net_debit_credit(credit: Column, debit: Column, is_debit_signed: Column) -> Column:
    """Return credit minus debit, or their sum if the debit is signed. Nulls are treated as 0."""
    return zero_if_null(credit) + zero_if_null(
        F.when(is_debit_signed, debit).otherwise(-debit)
    )
