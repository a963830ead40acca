"""Processing statuses of a raw row, as recorded in its `outcome` column."""

from pyspark.sql import Column
from pyspark.sql import functions as F

BOOKED = "booked"
FILTERED = "filtered"

# Reasons for rejecting a row.
BAD_DATE = "unreadable_date"
BAD_AMOUNT = "unreadable_amount"
UNKNOWN_LAYOUT = "unknown_layout"
NO_TEXT = "no_text"


def has_outcome(outcome: str) -> Column:
    """Return whether the row has the given outcome."""
    return F.col("outcome") == outcome


def is_rejected() -> Column:
    """Return whether the row failed validation, i.e. was neither booked nor filtered out."""
    return ~F.col("outcome").isin(BOOKED, FILTERED)
