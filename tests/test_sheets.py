"""Tests that sheet rows keep their ids, corrections and predictions across incremental loads."""

from datetime import datetime

import pytest

from tallyhouse.operators.balances import account_subtotals, account_totals
from tallyhouse.queries import definitions, statements, streams
from tallyhouse.sources.tables import Table
from tests.builders import (
    statement,
    values,
)
from tests.compare import assert_same_rows, run_sql

NOON = datetime(2024, 1, 15, 12)


def make_export(file_id, *records, household_id=1):
    """A card statement from records of (description, amount, category)."""
    lines = "".join(
        f"2-Jan-24,,{text},,,,{amount},{label}\n" for text, amount, label in records
    )
    content = {
        "household_id": household_id,
        "layout": "b23",
        "csv_text": f"header\n{lines}",
    }
    return {"file_id": file_id, **content}


def make_edit(row_id, cell_name, new_value):
    return {"row_id": row_id, "cell_name": cell_name, "new_value": new_value}


def index_by_record(df):
    return {(row.file_id, row.record_no): row for row in df.collect()}


def test_sheets_match_reference_sql_and_keep_row_ids_across_runs(spark, medium_data):
    runs_df = statements.maintain_sheets(spark, medium_data)
    sheet_df, export_df = (
        runs_df.filter(f"run = 2 AND record_no IS {x} NULL") for x in ("", "NOT")
    )
    corrected = run_sql(medium_data, definitions.statement("apply_cell_edits"))
    assert_same_rows(sheet_df.select(*corrected.column_names), corrected)
    booked = run_sql(medium_data, definitions.statement("booked_records")).drop_columns(
        "n_fields"
    )
    renamed_df = export_df.withColumnRenamed("source_id", "file_id")
    assert_same_rows(renamed_df.select(*booked.column_names), booked)

    first_run_keys, second_run_keys = (
        set(
            values(
                runs_df.filter(f"run = {run}"),
                "row_id",
                "source",
                "source_id",
                "record_no",
            )
        )
        for run in (1, 2)
    )
    assert set() < first_run_keys < second_run_keys
    assert len({row_id for row_id, *_ in second_run_keys}) == len(second_run_keys)


def test_batch_and_streaming_ingestion_produce_same_totals(spark, medium_data):
    batch_df = account_totals(
        account_subtotals(statements.ledger_from_exports(spark, medium_data))
    )
    assert_same_rows(batch_df, streams.stream_statement_files(spark, medium_data))
