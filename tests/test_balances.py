"""Tests for daily account balances and balance reports."""

from datetime import date

import pytest

from tallyhouse.operators.timeline import ReportingDates
from tallyhouse.settings import Period
from tests.builders import january, values, make_warehouse

FOUR_DAY_PERIOD = Period(as_of=january(5), start=january(1))


@pytest.fixture
def warehouse(spark, tmp_path):
    """Return a warehouse with USD rates for the first three days and a null rate on the fourth."""
    test_warehouse = make_warehouse(spark, tmp_path, FOUR_DAY_PERIOD)
    rates = [
        (january(day), "USD", rate)
        for day, rate in enumerate([0.8, 0.8, 0.5, None], start=1)
    ]
    schema = "local_date DATE, currency STRING, exchange_rate DOUBLE"
    test_warehouse["sgd_daily_rates"] = spark.createDataFrame(rates, schema)
    return test_warehouse


def test_month_ends_stop_at_the_last_complete_month():
    dates = ReportingDates.month_ends(
        Period(as_of=date(2024, 3, 31), start=date(2023, 12, 15))
    )
    assert (dates.count, dates.last) == (3, date(2024, 2, 29))
    assert ReportingDates.month_ends(FOUR_DAY_PERIOD).count == 0
