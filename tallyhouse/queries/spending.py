"""Jobs that convert transactions to the reporting currencies and build spending reports."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators import transfers
from tallyhouse.operators.rates import rates_by_reporting_currency
from tallyhouse.operators.transactions import enrich_categories
from tallyhouse.plans import loading
from tallyhouse.queries.context import warehouse_from_ledger, warehouse_from_statements
from tallyhouse.reports import spending
from tallyhouse.settings import CURRENCIES, REPORTING_CURRENCIES


def category_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate and publish the manually maintained category list."""
    return loading.load_categories(warehouse_from_statements(spark, data_dir))


def sgd_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each ledger entry converted to SGD at the daily rate, with its category hierarchy."""
    return loading.publish_transactions(warehouse_from_ledger(spark, data_dir), "SGD")[
        0
    ]


def eur_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each ledger entry converted to EUR at the daily rate, with its category hierarchy."""
    return loading.publish_transactions(warehouse_from_ledger(spark, data_dir), "EUR")[
        0
    ]


def stacked_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish one row per transaction and reporting currency, so reports can switch currency."""
    return warehouse_from_ledger(spark, data_dir).publish(
        "eur_transactions", "stacked_transactions"
    )


def monthly_spending(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each household's expenses by month and category group, in SGD."""
    transactions = warehouse_from_ledger(spark, data_dir)["sgd_transactions"]
    return spending.monthly_spending(transactions).drop("n_transactions")


def spending_hierarchy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up each household's cash flows by class, group and category, with subtotals."""
    return spending.spending_hierarchy(
        warehouse_from_ledger(spark, data_dir)["sgd_transactions"]
    )


def fixed_vs_variable_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare fixed and variable expenses by month and by quarter."""
    return spending.fixed_vs_variable_trend(
        warehouse_from_ledger(spark, data_dir)["sgd_transactions"]
    )


def currency_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum local, SGD and EUR transaction amounts by household and original currency."""
    entries = warehouse_from_ledger(spark, data_dir)["translated_entries"]
    return spending.currency_breakdown(entries, REPORTING_CURRENCIES)


def spending_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the date dimension and join expenses to it, to show weekly and monthly patterns."""
    warehouse = warehouse_from_ledger(spark, data_dir)
    date_dimension = warehouse.publish("date_dimension")
    return spending.spending_calendar(warehouse["sgd_transactions"], date_dimension)


def spending_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare monthly expenses month over month, year over year and with a 12-month average."""
    warehouse = warehouse_from_ledger(spark, data_dir)
    return spending.spending_trend(warehouse["sgd_transactions"], warehouse.period)


def monthly_cash_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each household's monthly cash flow by class and its savings rate, in SGD and EUR."""
    warehouse = warehouse_from_ledger(spark, data_dir)
    entries = enrich_categories(
        warehouse["translated_entries"], warehouse["category_dimension"]
    )
    return spending.monthly_cash_flow(entries, REPORTING_CURRENCIES)


def spending_in_every_currency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each household's yearly expenses in every supported currency."""
    warehouse = warehouse_from_ledger(spark, data_dir)
    entries = enrich_categories(warehouse["ledger"], warehouse["category_dimension"])
    rates = rates_by_reporting_currency(
        warehouse["eur_quotes"], warehouse.period, CURRENCIES
    )
    return spending.yearly_spending(entries, rates, warehouse.period, CURRENCIES)


def approx_spending_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles per expense category, to show typical and unusually large payments."""
    return spending.spending_quantiles(
        warehouse_from_ledger(spark, data_dir)["sgd_transactions"]
    )


def match_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each outgoing transfer to its incoming leg in another household account, if any."""
    return transfers.match_transfers(
        warehouse_from_ledger(spark, data_dir)["sgd_transactions"]
    )
