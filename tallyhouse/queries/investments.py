"""Jobs for investment snapshots, movements, balances and reports."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.functions.frames import union_all
from tallyhouse.operators import holdings
from tallyhouse.operators.balances import investment_balances
from tallyhouse.operators.timeline import ReportingDates
from tallyhouse.plans.loading import quarantine_snapshots
from tallyhouse.queries.context import warehouse_from_statements
from tallyhouse.reports import investments


def stage_plain_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage SGD and USD fund snapshots in a common typed schema."""
    warehouse = warehouse_from_statements(spark, data_dir)
    quarantine_snapshots(warehouse, holdings.SGD_FUNDS, holdings.USD_FUNDS)
    return union_all([warehouse["foreign_positions"], warehouse["home_positions"]])


def stage_priced_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage snapshots of listed securities, valued from unit price and quantity."""
    warehouse = warehouse_from_statements(spark, data_dir)
    quarantine_snapshots(warehouse, holdings.SECURITIES)
    return warehouse["priced_positions"].drop("sheet")


def stage_lending_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage lending account snapshots, valued as cash plus outstanding loans plus interest due."""
    warehouse = warehouse_from_statements(spark, data_dir)
    quarantine_snapshots(warehouse, holdings.LENDING)
    return warehouse["lending_positions"].drop("sheet")


def allocate_dual_currency_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split dual-currency snapshots into HKD and USD legs, allocating the SGD cost between them."""
    warehouse = warehouse_from_statements(spark, data_dir)
    quarantine_snapshots(warehouse, holdings.DUAL_CURRENCY)
    return warehouse["dual_positions"].drop("sheet")


def valued_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish all snapshots in SGD, with gains split into price gain and FX gain."""
    return warehouse_from_statements(spark, data_dir).publish(
        "rejected_snapshots", "valued_positions"
    )


def sgd_position_movements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the changes in value and gains between consecutive snapshots, in SGD."""
    return warehouse_from_statements(spark, data_dir).publish("sgd_position_movements")


def eur_position_movements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the changes in value and gains between consecutive snapshots, in EUR."""
    return warehouse_from_statements(spark, data_dir).publish("eur_position_movements")


def sgd_investment_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each position's daily value and cumulative gains, in SGD."""
    return warehouse_from_statements(spark, data_dir).publish("sgd_investment_balances")


def eur_investment_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each position's daily value and cumulative gains, in EUR."""
    return warehouse_from_statements(spark, data_dir).publish("eur_investment_balances")


def investment_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each investment's closing value, price gain and FX gain, in SGD."""
    warehouse = warehouse_from_statements(spark, data_dir)
    closing_dates = ReportingDates.closing(warehouse.period)
    balances = investment_balances(
        warehouse["sgd_position_movements"], "SGD", closing_dates
    )
    return investments.investment_summary(balances)


def gains_by_currency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return value, cost, price gain and FX gain by currency and open or redeemed status."""
    warehouse = warehouse_from_statements(spark, data_dir)
    return investments.gains_by_currency(
        warehouse.stored("valued_positions"), warehouse.period
    )


def realised_gains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each redemption with its realised gains."""
    return investments.realised_gains(
        warehouse_from_statements(spark, data_dir).stored("valued_positions")
    )


def portfolio_value_vs_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each household's portfolio value with its cost at every month end."""
    warehouse = warehouse_from_statements(spark, data_dir)
    return investments.portfolio_value_vs_cost(
        warehouse["valued_positions"], warehouse.period
    )


def money_weighted_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each open position's annualised money-weighted return, in SGD."""
    warehouse = warehouse_from_statements(spark, data_dir)
    return investments.money_weighted_returns(
        warehouse["valued_positions"], warehouse.period
    )
