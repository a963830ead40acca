"""Rounding and summation of monetary amounts, with results independent of partitioning."""

import math

import numpy as np
from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F

from tallyhouse.functions.columns import ColumnOrName, as_column

# As a double, 1.005 is slightly below its decimal value. Increasing each value's magnitude by a
# few ULPs plus half a millionth of a cent makes such ties round away from zero.
_CENTS_PER_UNIT = 100 + 3 * math.ulp(100.0)
_TOLERANCE_IN_CENTS = 5e-7


def to_cents(amount: ColumnOrName) -> Column:
    """Convert an amount to whole cents, rounding half away from zero."""
    amount = as_column(amount)
    return F.rint(amount * _CENTS_PER_UNIT + F.signum(amount) * _TOLERANCE_IN_CENTS)


def from_cents(cents: ColumnOrName) -> Column:
    """Convert cents to an amount in currency units."""
    return normalise_negative_zero(as_column(cents) / 100.0)


def round_to_cents(amount: ColumnOrName) -> Column:
    """Round to two decimals, half away from zero, avoiding the decimal arithmetic of `round`."""
    return from_cents(to_cents(amount))


def round_array_to_cents(amounts: np.ndarray) -> np.ndarray:
    """Round a NumPy array within a task, with results bit-identical to `round_to_cents`."""
    return (
        np.rint(amounts * _CENTS_PER_UNIT + np.sign(amounts) * _TOLERANCE_IN_CENTS)
        / 100.0
        + 0.0
    )


def normalise_negative_zero(amount: Column) -> Column:
    """Convert -0.0 to 0.0, leaving other values unchanged."""
    return amount + 0.0


def zero_if_null(amount: ColumnOrName) -> Column:
    """Replace null with zero."""
    return F.coalesce(amount, F.lit(0))


def money_sum(amount: ColumnOrName, window: WindowSpec | None = None) -> Column:
    """Sum the non-null amounts over a group or `window`, returning null if there are none.

    Integer and fractional parts are summed separately. The integer sum is exact, so order-dependent
    floating-point error stays far below a cent even in a very large group.
    """
    amount = as_column(amount)
    int_sum = F.sum(F.rint(amount))
    frac_sum = F.sum(amount - F.rint(amount))
    return (
        int_sum + frac_sum
        if window is None
        else int_sum.over(window) + frac_sum.over(window)
    )


def rounded_sum(amount: ColumnOrName) -> Column:
    """Sum a group's amounts and round to cents only at the end."""
    return round_to_cents(money_sum(amount))
