"""Tests for warehouse builds and data quality checks."""

import pytest

from tallyhouse.functions.frames import create_literal_df
from tallyhouse.plans.models import Layer
from tallyhouse.plans.warehouse import Warehouse
from tallyhouse.quality import checks
from tallyhouse.quality.suite import CHECKS, select_checks
from tallyhouse.sources.inputs import Inputs
from tallyhouse.sources.tables import Table
from tests.builders import (
    TWO_WEEK_PERIOD,
    append_input_rows,
    january,
    quotes,
    reopen_warehouse,
    statement,
    values,
    make_warehouse,
)

FOOD_CATEGORY = {"category": "Food", "category3": "Expense"}


@pytest.fixture(scope="module")
def built(spark, tmp_path_factory):
    """Build a warehouse from valid inputs in strict mode and return it with its build report."""
    warehouse = make_warehouse(
        spark,
        tmp_path_factory.mktemp("built"),
        statement_rows=[
            statement("b05", 1, date="2/1/2024", amount_eur="-10", category="Food")
        ],
        sgd_holdings=[
            {"snapshot_date": "2/1/2024", "market_sgd": "60", "base_sgd": "50"}
        ],
        eur_quotes=quotes(january(2), SGD=2),
        categories=[FOOD_CATEGORY],
    )
    return warehouse, warehouse.build(strict=True)


def test_build_writes_every_layer_with_descriptions(built):
    warehouse, report = built
    assert (report.passed, len(report.checks), report.skipped) == (True, 22, [])
    layers = [warehouse.models[name].layer for name in report.written]
    assert [
        layers.count(layer) for layer in (Layer.DIMENSIONS, Layer.FACTS, Layer.MARTS)
    ] == [2, 6, 9]
    for name in report.written:
        table = warehouse.table(name)
        assert table.version().description
        assert all(field.metadata.get("comment") for field in table.read().schema), name


def test_staging_results_and_tables_can_be_queried_in_sql(spark, built):
    warehouse, _ = built
    assert spark.table("staging_snapshots").count() == 1
    reopen_warehouse(warehouse).create_views()
    query = "SELECT sum(eur_balance) FROM eur_consolidated_balances WHERE local_date = '2024-01-02'"
    assert values(spark.sql(query)) == [(20,)]


def test_strict_build_skips_only_tables_downstream_of_failed_check(spark, tmp_path):
    row = statement("b05", 1, date="2/1/2024", amount_eur="-10", category="Food")
    warehouse = make_warehouse(
        spark,
        tmp_path,
        statement_rows=[row],
        categories=[FOOD_CATEGORY],
        eur_quotes=quotes(january(2), SGD=2),
    )
    warehouse.build(["stacked_transactions"], strict=True)
    row_without_rate = statement(
        "b05", 2, date="14/1/2024", amount_eur="-1", category="Food"
    )
    append_input_rows(warehouse, "statement_rows", [row_without_rate])

    report = warehouse.build(["stacked_transactions"], strict=True)
    assert [result.target for result in report.checks if not result.passed] == [
        "sgd_amount"
    ]
    assert sorted(report.skipped) == ["sgd_transactions", "stacked_transactions"]
    assert warehouse.table("eur_transactions").read().count() == 2
    assert warehouse.table("stacked_transactions").read().count() == 2
    assert not warehouse.table("valued_positions").exists()

    assert warehouse.build(["stacked_transactions"]).skipped == []
    assert warehouse.table("stacked_transactions").read().count() == 4


def test_unknown_tables_and_checks_raise_value_error(built):
    with pytest.raises(ValueError, match="nothing"):
        built[0].build(["nothing"])
    with pytest.raises(ValueError, match="nothing"):
        select_checks(["nothing"])


def test_select_checks_filters_by_type_or_target():
    assert len(select_checks(["b05", "unique", "not_null:eur_amount"])) == 5


def test_missing_table_fails_only_its_own_checks(spark, tmp_path):
    warehouse = Warehouse(
        Inputs(spark, str(tmp_path)), TWO_WEEK_PERIOD, str(tmp_path / "warehouse")
    )
    append_input_rows(warehouse, "categories", [FOOD_CATEGORY])
    results = warehouse.check()
    assert len(results) == len(CHECKS)
    assert [result.check_name for result in results if result.passed] == ["unique"]
    assert {result.n_violations for result in results if not result.passed} == {None}


def test_violation_samples_are_first_twenty_distinct_values(spark, tmp_path):
    invalid_values = [f"x{i:02}" for i in range(25)]
    rows = [
        statement("b02", datum=value, category=value) for value in invalid_values * 2
    ] + [statement("b02")]
    warehouse = make_warehouse(
        spark, tmp_path, statement_rows=rows, categories=[{}, {}]
    )
    expected_samples = "|".join(invalid_values[:20])
    assert warehouse.check(select_checks(["b02", "unique"])) == [
        ("date_format", "b02", 50, False, expected_samples),
        ("not_null", "b02", 1, False, None),
        ("relationship", "b02", 25, False, expected_samples),
        ("unique", "category", 0, True, None),
    ]


def test_checks_run_on_arbitrary_dataframes(spark):
    child_df = create_literal_df(
        spark, zip(["A", "X", "X", "1/2/2024", None, None]), "value STRING"
    )
    parent_df = create_literal_df(spark, zip(["A", "A", None]), "name STRING")
    unmatched_df = checks.check_relationship(child_df, "value", parent_df, "name")
    assert unmatched_df.columns == ["unrecognised_value", "occurrences"]
    assert values(unmatched_df) == [("1/2/2024", 1), ("X", 2)]
    assert values(checks.check_unique(child_df, ["value"])) == [("X", 2)]
    assert values(checks.check_not_null(child_df, ["value"])) == [(None, "value")] * 2
    invalid_dates_df = checks.check_date_format(child_df, "value", "d/M/yyyy")
    assert values(invalid_dates_df)[0] == ("INVALID_DATE_FORMAT", "A", "d/M/yyyy", "A")
    assert invalid_dates_df.count() == 3
