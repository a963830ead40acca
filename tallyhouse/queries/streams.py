"""Streaming jobs that run until all available input has been processed."""

from contextlib import closing

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.functions.frames import union_all
from tallyhouse.operators.balances import account_totals
from tallyhouse.plans.classify import train_and_save
from tallyhouse.queries.context import (
    as_of_timestamp,
    warehouse_from_ledger,
    warehouse_from_statements,
)
from tallyhouse.streaming import jobs


def stream_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the ledger incrementally from a stream of statement rows."""
    ledger, _ = jobs.ledger_job(warehouse_from_statements(spark, data_dir)).catch_up()
    return ledger


def stream_statement_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest a stream of CSV exports, deduplicating re-sent files, and return account totals."""
    *_, subtotals = jobs.statement_files_job(
        warehouse_from_statements(spark, data_dir)
    ).catch_up()
    return account_totals(subtotals)


def stream_monthly_spending(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update monthly spending per category group from a stream of ledger entries."""
    return jobs.monthly_spending_job(
        warehouse_from_statements(spark, data_dir)
    ).catch_up()[0]


def stream_account_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update each account's closing balance and FX gain from a stream of ledger entries."""
    return jobs.account_balances_job(
        warehouse_from_statements(spark, data_dir)
    ).catch_up()[0]


def stream_latest_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update each investment's latest valued snapshot from the five investment sheets."""
    return jobs.latest_positions_job(
        warehouse_from_statements(spark, data_dir)
    ).catch_up()[0]


def stream_load_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report date and category violations in incoming statement rows, by load date and layout."""
    return jobs.load_checks_job(warehouse_from_statements(spark, data_dir)).catch_up()[
        0
    ]


def stream_category_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a saved model's predictions for unlabelled statement rows, with their destinations."""
    warehouse = warehouse_from_ledger(spark, data_dir)
    with closing(train_and_save(warehouse, as_of_timestamp(warehouse))) as classifier:
        return union_all(jobs.predictions_job(warehouse, classifier).catch_up())
