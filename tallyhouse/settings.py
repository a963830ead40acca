"""The reporting period, supported currencies and sizing settings read from the Spark config."""

from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import SparkSession

# The quote feed prices these currencies against the euro.
FEED_CURRENCY = "EUR"
QUOTED_CURRENCIES = ("CHF", "GBP", "HKD", "HUF", "MYR", "SGD", "USD")
CURRENCIES = tuple(sorted((FEED_CURRENCY, *QUOTED_CURRENCIES)))

# Investment costs are recorded in the home currency; marts exist in each reporting currency.
HOME_CURRENCY = "SGD"
REPORTING_CURRENCIES = (HOME_CURRENCY, FEED_CURRENCY)

CALENDAR_START = date(2018, 1, 1)

# 100 years. This limit keeps tables with one row per day and currency small enough to broadcast.
MAX_CALENDAR_DAYS = 36_525

GROUP_ROWS_SETTING = "spark.tallyhouse.maxGroupRows"
LOOKUP_ROWS_SETTING = "spark.tallyhouse.maxLookupRows"
TRAINING_ROWS_SETTING = "spark.tallyhouse.maxTrainingRows"


@dataclass(frozen=True)
class Period:
    """The reporting period, from `start` (inclusive) to `as_of` (exclusive)."""

    as_of: date
    start: date = CALENDAR_START

    def __post_init__(self) -> None:
        if not 0 < (self.as_of - self.start).days <= MAX_CALENDAR_DAYS:
            raise ValueError(
                f"The as-of date {self.as_of} must lie 1 to {MAX_CALENDAR_DAYS} days "
                f"after the calendar's start, {self.start}."
            )

    @property
    def last_day(self) -> date:
        """The last complete day, used as the closing date for balances."""
        return self.as_of - timedelta(days=1)

    @property
    def year_start(self) -> date:
        """The first day of the year containing the closing date."""
        return self.last_day.replace(month=1, day=1)


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def max_group_rows(spark: SparkSession) -> int:
    """Return the row count above which a group is split across tasks."""
    return int(spark.conf.get(GROUP_ROWS_SETTING, "200000"))


def max_lookup_rows(spark: SparkSession) -> int:
    """Return the maximum row count for broadcasting a lookup table derived from the data."""
    return int(spark.conf.get(LOOKUP_ROWS_SETTING, "500000"))


def max_training_rows(spark: SparkSession) -> float:
    """Return the maximum number of labelled training rows per classifier. Unlimited by default."""
    return float(spark.conf.get(TRAINING_ROWS_SETTING, "inf"))
