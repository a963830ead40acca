"""Jobs that load, normalise and correct bank statements."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.functions.frames import union_all
from tallyhouse.operators import statements
from tallyhouse.operators.cells import has_layout
from tallyhouse.plans import loading, refresh, sheets
from tallyhouse.queries.context import (
    warehouse_before_date,
    as_of_timestamp,
    create_replay_warehouse,
    warehouse_from_statements,
)
from tallyhouse.sources import backups
from tallyhouse.sources.banks import LAYOUTS, get_layouts

_CORRECTED_ROW_COLUMNS = ("row_id", "household_id", "layout", "cells", "n_cells_edited")


def _stage(spark: SparkSession, data_dir: str, *layouts: str) -> DataFrame:
    return loading.stage_statements(
        warehouse_from_statements(spark, data_dir), get_layouts(layouts)
    )


def stage_signed_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage entries from statements with a single signed amount column."""
    return _stage(spark, data_dir, "b05", "b15", "b17", "b18", "b23")


def stage_decimal_comma_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage processed entries from card statements that use a comma as the decimal separator."""
    return _stage(spark, data_dir, "b01", "b02", "b03", "b04")


def stage_debit_credit_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage entries from statements with separate debit and credit columns."""
    return _stage(spark, data_dir, "b07", "b10", "b11", "b16", "b19", "b22")


def stage_wallet_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage multi-currency wallet entries, using the wallet-level or row-level currency."""
    return _stage(spark, data_dir, "b06", "b08", "b12", "b13", "b20", "b24")


def stage_direction_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage entries from transfer histories where a direction column determines the sign."""
    return _stage(spark, data_dir, "b09", "b25")


def stage_drcr_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage entries from card statements whose amounts have a DR or CR suffix."""
    return _stage(spark, data_dir, "b21")


def stage_month_end_adjustments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage manual monthly adjustments, posted on the last day of the month."""
    return _stage(spark, data_dir, "b14")


def mirror_card_repayments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the repayments that a card's statement omits from its funding account."""
    funding_layouts = [layout for layout in LAYOUTS if layout.mirror]
    funding_rows = warehouse_from_statements(spark, data_dir)["statement_rows"].filter(
        has_layout(funding_layouts)
    )
    return statements.mirror_transfers(
        statements.normalise_statements(funding_rows, funding_layouts)
    )


def build_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish statements from all layouts as one ledger, and quarantine unparseable rows."""
    return loading.build_ledger(warehouse_from_statements(spark, data_dir))


def statement_load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count posted, excluded and rejected raw rows by household and layout."""
    return statements.build_load_audit(
        warehouse_from_statements(spark, data_dir)["normalised_statements"]
    )


def rejected_statement_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish rejected statement rows with their cells and rejection reason."""
    return warehouse_from_statements(spark, data_dir).publish("rejected_statement_rows")


def ingest_statement_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest CSV export files and store their records as raw rows."""
    return loading.ingest_exports(warehouse_from_statements(spark, data_dir))


def ledger_from_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish a ledger from deduplicated CSV exports, with each entry's source file and record."""
    return loading.book_exports(warehouse_from_statements(spark, data_dir))


def backup_and_restore_sheets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Back up every statement sheet as CSV, and return the rows restored from the backup alone."""
    warehouse = warehouse_from_statements(spark, data_dir)
    backup_dir = f"{warehouse.folder}/backups"
    backup_timestamp = backups.stamp_of(as_of_timestamp(warehouse))
    backups.back_up_sheets(warehouse["statement_rows"], backup_dir, backup_timestamp)
    return backups.restore_sheets(spark, backup_dir, backup_timestamp)


def apply_cell_edits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the latest manual edit of each cell into the statement rows and store the result."""
    return sheets.merge_cell_edits(warehouse_from_statements(spark, data_dir)).select(
        *_CORRECTED_ROW_COLUMNS
    )


def maintain_sheets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load prior years' rows, exports and edits, then the rest. Return each run's sheets."""
    warehouse = create_replay_warehouse(spark, data_dir)
    source_tables = ["statement_rows", "export_files", "cell_edits"]
    historical_warehouse = warehouse_before_date(
        warehouse, warehouse.period.year_start, source_tables
    )
    warehouse["cell_edits"] = warehouse["cell_edits"].subtract(
        historical_warehouse["cell_edits"]
    )
    return union_all(
        sheets.take_in_everything(run_warehouse).selectExpr(
            f"{run_number} AS run",
            "if(file_id IS NULL, 'statement_rows', 'statement_files') AS source",
            "coalesce(file_id, row_id) AS source_id",
            "record_no",
            *_CORRECTED_ROW_COLUMNS,
        )
        for run_number, run_warehouse in enumerate(
            (historical_warehouse, warehouse), start=1
        )
    )


def refresh_ledger_after_edits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the uncorrected ledger, merge in the changes from cell edits, and return them."""
    warehouse = warehouse_from_statements(spark, data_dir)
    warehouse.publish("ledger")
    return refresh.refresh_ledger(warehouse)
