"""Tests for exports, backups, corrections and the category list. Malformed inputs are synthetic."""

import csv

import pytest
from tallyhouse.operators import exports
from tallyhouse.plans import loading
from tallyhouse.plans.warehouse import DataQualityError
from tests.builders import (
    make_entry,
    make_input_df,
    january,
    statement,
    values,
    make_warehouse,
)

BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"
HEADER = "date,description,amount,category\n"
RUN_TIMESTAMP = "2024-01-15_00-00-00"


def make_export(file_id, csv_text, layout="b17"):
    return {"file_id": file_id, "layout": layout, "csv_text": csv_text}


def test_header_check_reports_first_failure(spark):
    cases = {
        None: (0, None, "unreadable"),
        "\r\n\n": (0, None, "unreadable"),
        "date,description,amount": (3, None, "no_category"),
        f"{BYTE_ORDER_MARK}Date, DESCRIPTION ,amount,category": (4, 4, "ok"),
        "date,description,amount,category,": (5, 4, "extra_columns"),
        "category,date,description,amount,category": (5, 1, "mismatch"),
    }
    files_df = make_input_df(
        spark, "statement_files", [make_export(*pair) for pair in enumerate(cases)]
    )
    assert [row[3:] for row in values(exports.check_headers(files_df))] == list(
        cases.values()
    )


def test_reingesting_file_replaces_its_rows(spark, tmp_path):
    initial_files = [
        make_export(1, HEADER + "a\nb\n"),
        make_export(2, HEADER + "c\n"),
        make_export(3, HEADER + "d,,,,e"),
    ]
    warehouse = make_warehouse(spark, tmp_path, statement_files=initial_files)
    loading.ingest_exports(warehouse)
    updated_files = [make_export(1, HEADER + "f"), make_export(2, HEADER)]
    warehouse["statement_files"] = make_input_df(
        spark, "statement_files", updated_files
    )
    stored_df = loading.ingest_exports(warehouse)
    assert values(stored_df, "file_id", "record_no", "n_fields", "cells") == [
        (1, 1, 1, ["f", None, None, None]),
        (3, 1, 5, ["d", None, None, None]),
    ]


def test_failed_strict_build_preserves_existing_ledger(spark, tmp_path):
    warehouse = make_warehouse(spark, tmp_path, statement_rows=[statement("b17", 1)])
    loading.build_ledger(warehouse, strict=True)
    new_rows = [statement("b17", 2), statement("b17", 3, date="soon")]
    warehouse["statement_rows"] = make_input_df(spark, "statement_rows", new_rows)
    with pytest.raises(DataQualityError, match="1 statement rows"):
        loading.build_ledger(warehouse, strict=True)
    assert values(warehouse.table("ledger").read(), "row_id") == [(1,)]
    assert values(loading.build_ledger(warehouse), "row_id") == [(2,)]
    assert values(warehouse.table("rejected_statement_rows").read(), "row_id") == [(3,)]


def test_counts_transactions_without_currency_conversion(spark, tmp_path):
    warehouse = make_warehouse(spark, tmp_path)
    entries = [
        make_entry(None, 1),
        make_entry(january(1), 1, "USD"),
        make_entry(january(1), None),
    ]
    warehouse["ledger"] = make_input_df(spark, "ledger_entries", entries)
    mart_df, n_unconverted = loading.publish_transactions(warehouse, "SGD")
    assert (mart_df.count(), n_unconverted) == (3, 2)
