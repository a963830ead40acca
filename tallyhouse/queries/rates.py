"""Jobs that build and audit exchange rates."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators.rates import rates_by_reporting_currency
from tallyhouse.quality import rate_audits
from tallyhouse.queries.context import warehouse_from_ledger, warehouse_from_statements
from tallyhouse.settings import REPORTING_CURRENCIES


def eur_daily_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish daily EUR rates, backward-filling gaps from the next available quotes."""
    return warehouse_from_statements(spark, data_dir).publish("eur_daily_rates")


def sgd_daily_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish daily rates rebased to SGD, forward-filling short gaps."""
    return warehouse_from_statements(spark, data_dir).publish("sgd_daily_rates")


def sheet_rates_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the manual rate sheet to one rate per row, and quarantine unparseable lines."""
    warehouse = warehouse_from_statements(spark, data_dir)
    warehouse.publish("rejected_rate_lines")
    return warehouse["sheet_rates"]


def rate_feed_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the manual rate sheet with the feed to find mistyped and missing rates."""
    warehouse = warehouse_from_statements(spark, data_dir)
    return rate_audits.rate_feed_differences(
        warehouse["sgd_daily_rates"], warehouse["sheet_rates"]
    )


def rate_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find date ranges with no usable rate, and count the transactions affected by each."""
    warehouse = warehouse_from_ledger(spark, data_dir)
    quotes = warehouse["eur_quotes"]
    rates = rates_by_reporting_currency(quotes, warehouse.period, REPORTING_CURRENCIES)
    return rate_audits.find_rate_gaps(rates, warehouse["ledger"])
