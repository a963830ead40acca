"""Ingestion jobs for CSV exports, investment snapshots, categories and the ledger."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from tallyhouse.functions.frames import materialise_lookup_table
from tallyhouse.operators import exports, holdings, statements
from tallyhouse.operators.cells import has_layout
from tallyhouse.plans.warehouse import DataQualityError, Warehouse
from tallyhouse.quality.suite import select_checks
from tallyhouse.session import side_by_side
from tallyhouse.sources.inputs import HOLDING_CELLS
from tallyhouse.sources.layouts import Layout
from tallyhouse.sources.scratch import materialise_to_scratch
from tallyhouse.sources.tables import Table

log = logging.getLogger(__name__)


def quarantine_table(warehouse: Warehouse, name: str) -> Table:
    """Return the quarantine table for the rejected rows of the named source."""
    return warehouse.side_table(
        f"quarantine/rejected_{name}", "Rows that were set aside, and why."
    )


def exported_rows_table(warehouse: Warehouse) -> Table:
    """Return the table of raw rows ingested from CSV exports."""
    return warehouse.side_table(
        "raw/exported_rows", "The records of CSV exports, as text."
    )


def build_ledger(warehouse: Warehouse, strict: bool = False) -> DataFrame:
    """Overwrite the ledger and the statement quarantine table, and return the ledger.

    If `strict`, any rejected row fails the job and leaves the existing ledger unchanged.
    """
    if not strict:
        return warehouse.publish("rejected_statement_rows", "ledger")
    if rejected_count := warehouse.publish("rejected_statement_rows").count():
        path = warehouse.table("rejected_statement_rows").path
        raise DataQualityError(
            f"{rejected_count} statement rows could not be booked; see {path}."
        )
    return warehouse.publish("ledger")


def stage_statements(warehouse: Warehouse, layouts: Sequence[Layout]) -> DataFrame:
    """Quarantine unparseable rows of the given layouts and return a view of the booked entries."""
    raw_df = warehouse["statement_rows"].filter(has_layout(layouts))
    normalised_df = statements.normalise_statements(raw_df, layouts)
    quarantine = quarantine_table(
        warehouse, "_".join(layout.name for layout in layouts)
    )
    quarantine.replace(statements.rejected_rows(normalised_df))
    return statements.booked_entries(normalised_df)


def quarantine_snapshots(warehouse: Warehouse, *sheets: holdings.HoldingSheet) -> None:
    """Quarantine unparseable investment snapshots from the given sheets."""
    rejected = holdings.rejected_snapshots(
        {sheet: warehouse[sheet.name] for sheet in sheets}
    )
    quarantine_table(warehouse, "_".join(sheet.name for sheet in sheets)).replace(
        rejected
    )


def load_categories(warehouse: Warehouse) -> DataFrame:
    """Overwrite and return the category dimension, logging a warning for duplicate categories."""
    dimension_df, _ = side_by_side(
        warehouse.spark,
        [
            lambda: warehouse.publish("category_dimension"),
            lambda: warehouse.check(select_checks(["unique:category"])),
        ],
    )
    return dimension_df


def publish_transactions(warehouse: Warehouse, currency: str) -> tuple[DataFrame, int]:
    """Overwrite one currency's transaction mart and return it with the unconverted entry count.

    The count is collected as an observed metric during the write.
    """
    name = f"{currency.lower()}_transactions"
    observation = Observation()
    metric = F.count_if(F.isnull(f"{currency.lower()}_amount")).alias("untranslated")
    mart_df = warehouse.table(name).replace(
        warehouse[name].observe(observation, metric)
    )
    if unconverted_count := observation.get["untranslated"]:
        log.warning(
            "%d transactions have no amount in %s.", unconverted_count, currency
        )
    return mart_df, unconverted_count


def ingest_exports(warehouse: Warehouse) -> DataFrame:
    """Merge the CSV export records into the raw table and return the full table.

    Reloading a file replaces all of its existing rows, even if it now has fewer rows or none.
    """
    files_df = warehouse["export_files"]
    table = exported_rows_table(warehouse)
    raw_df = exports.parse_raw_rows(warehouse["export_records"])
    if not table.exists():
        return table.replace(raw_df)
    changes_df = raw_df.unionByName(
        files_df.select("file_id"), allowMissingColumns=True
    )
    table.merge(changes_df, ["file_id"], deleted="record_no IS NULL")
    return table.read()


def book_exports(warehouse: Warehouse) -> DataFrame:
    """Overwrite the CSV export ledger and its quarantine table, deduplicating re-sent files."""
    files_df = warehouse.stored("export_files")
    deduped_df = materialise_lookup_table(exports.deduplicate_files(files_df))
    normalised_df = exports.normalise_exports(
        warehouse["export_records"], deduped_df, files_df
    )
    normalised_df = materialise_to_scratch(
        statements.without_spare_cells(normalised_df), "records"
    )
    rejected_df = statements.rejected_rows(normalised_df, exports.RECORD_IDS)
    quarantine_table(warehouse, "records").replace(rejected_df)
    ledger = warehouse.side_table(
        "facts/exported_ledger", "The transactions of all CSV exports."
    )
    return ledger.replace(statements.ledger_entries(normalised_df, exports.RECORD_IDS))


def holdings_from_records(records_df: DataFrame) -> dict[str, DataFrame]:
    """Split exported records into snapshot input tables, using `layout` as the table name.

    Snapshot IDs derive from the file ID and record number, so they are stable across loads and
    increase within a file.
    """
    return {
        table: records_df.filter(
            (F.col("layout") == table) & (F.col("record_no") > 0)
        ).select(
            (F.shiftright("file_id", 1) + F.col("record_no")).alias("snapshot_id"),
            "household_id",
            *(
                F.get("fields", position).alias(name)
                for position, name in enumerate(cell_names)
            ),
            "loaded_at",
        )
        for table, cell_names in HOLDING_CELLS.items()
    }
