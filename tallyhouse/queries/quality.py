"""Data quality checks and audits for the input tables."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators.exports import check_headers
from tallyhouse.quality import audits, checks
from tallyhouse.quality.suite import results_to_dataframe
from tallyhouse.queries.context import warehouse_from_ledger, warehouse_from_statements


def warehouse_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all warehouse checks and return their status with samples of invalid values."""
    return results_to_dataframe(spark, warehouse_from_ledger(spark, data_dir).check())


def check_file_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each CSV export's header against its layout."""
    return check_headers(warehouse_from_statements(spark, data_dir)["statement_files"])


def check_date_formats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find raw statement rows whose date doesn't match their layout's date format."""
    return checks.check_statement_dates(
        warehouse_from_statements(spark, data_dir)["statement_rows"]
    )


def check_unknown_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find manually entered categories missing from the category list, with counts per layout."""
    warehouse = warehouse_from_statements(spark, data_dir)
    return checks.check_statement_categories(
        warehouse["statement_rows"], warehouse["categories"]
    )


def check_missing_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find records with a missing category, an unparsed amount or a failed currency conversion."""
    warehouse = warehouse_from_ledger(spark, data_dir)
    return audits.find_missing_values(
        warehouse["statement_rows"],
        warehouse["translated_entries"],
        warehouse["valued_positions"],
    )


def check_unique_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate keys in the category list, FX quotes and investment snapshots."""
    warehouse = warehouse_from_statements(spark, data_dir)
    return audits.find_duplicate_keys(
        warehouse["categories"], warehouse["eur_quotes"], warehouse["snapshots"]
    )


def silent_zero_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find unparseable debit and credit cells that were coerced to zero."""
    return audits.silent_zero_amounts(
        warehouse_from_statements(spark, data_dir)["statement_rows"]
    )


def duplicate_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely duplicate ledger entries caused by overlapping exports."""
    return audits.duplicate_transactions(
        warehouse_from_ledger(spark, data_dir)["ledger"]
    )


def reconcile_stated_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find statement balances that don't reconcile with the posted amounts."""
    return audits.reconcile_stated_balances(
        warehouse_from_statements(spark, data_dir)["statement_rows"]
    )
