"""Tests for the jobs that predict missing categories in sheets and the ledger."""

import csv

import pytest
from tallyhouse.queries import categories, definitions
from tallyhouse.queries.context import WAREHOUSE_SETTING
from tallyhouse.sources.tables import Table
from tests.builders import (
    REPAYMENT,
    append_input_rows,
    make_entry,
    statement,
    values,
    make_warehouse,
)
from tests.compare import run_sql

RUN_TIMESTAMP = "2024-01-15_00-00-00"


def make_card_row(row_id, description, category):
    return statement(
        "b23",
        row_id,
        description=description,
        transaction_amount_local="5",
        category=category,
    )


LABELLED_ROWS = [
    row
    for _ in range(30)
    for row in (
        make_card_row(None, "Tea Shop", "Drinks"),
        make_card_row(None, "Bus Fare", "Travel"),
        statement("b05", **REPAYMENT),
    )
]
OTHER_ROWS = [
    make_card_row(1, " TEA shop", "\t"),
    make_card_row(2, "never seen", None),
    make_card_row(3, "Tea Shop", "Misspelt"),
    statement("b23", 4) | {"cells": ["bad date", None, "Bus Fare"]},
    statement("b05", 5, **REPAYMENT | {"category": None}),
    statement("b17", 6, description="Tea Shop"),
]


@pytest.fixture(scope="module")
def warehouse(spark, tmp_path_factory):
    """Return a shared warehouse. Its tests use the same run timestamp, and so the same model."""
    return make_warehouse(
        spark,
        tmp_path_factory.mktemp("sheets"),
        statement_rows=LABELLED_ROWS + OTHER_ROWS,
    )


def test_rerun_retrains_on_updated_ledger(spark, tmp_path, configure):
    warehouse = make_warehouse(spark, tmp_path)
    configure(WAREHOUSE_SETTING, warehouse.folder)
    for new_labels, expected_labels in (("AB", "AB"), ("C", "ABC")):
        entries = [
            make_entry(None, 1, description=label * 2, category=label)
            for label in new_labels * 2
        ]
        append_input_rows(warehouse, "ledger_entries", entries)
        weights_df = categories.fit_classifier(spark, warehouse.inputs.folder)
        assert set(values(weights_df, "category")) == set(zip(expected_labels))


def test_predicts_majority_category_for_frequent_descriptions(
    spark, medium_data, tmp_path, configure
):
    frequent_pdf = run_sql(
        medium_data,
        f"""
        SELECT description, mode(category) AS category
        FROM ({definitions.statement("training_set")})
        GROUP BY description
        HAVING count(*) >= 5 AND list_max(map_values(histogram(category))) >= 0.8 * count(*)
        """,
    ).to_pandas()
    configure(WAREHOUSE_SETTING, tmp_path)
    scored_pdf = categories.predict_categories(spark, medium_data).toArrow().to_pandas()
    matched_pdf = scored_pdf.merge(frequent_pdf, on="description")
    assert len(matched_pdf) > 100
    assert (matched_pdf["predicted_category"] == matched_pdf["category"]).mean() > 0.98
    assert (matched_pdf["confidence"] >= 0.8).mean() > 0.9

    totals_pdf = (
        categories.spending_with_predictions(spark, medium_data).toArrow().to_pandas()
    )
    (n_entries,) = run_sql(medium_data, "SELECT count(*) FROM ledger_entries")[
        0
    ].to_pylist()
    assert totals_pdf.groupby("origin")["n_transactions"].sum().to_dict() == {
        "labelled": n_entries - len(scored_pdf),
        "predicted": (scored_pdf["confidence"] >= 0.8).sum(),
        "blank": (scored_pdf["confidence"] < 0.8).sum(),
    }
