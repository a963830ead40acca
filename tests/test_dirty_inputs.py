"""Tests that models match their reference SQL and totals reconcile when many cells are corrupt."""

import random
from datetime import date

import pyarrow.parquet as pq
import pytest

from tallyhouse.functions.text import parse_number
from tallyhouse.operators.statements import build_load_audit
from tallyhouse.queries import definitions
from tallyhouse.settings import Period
from tallyhouse.sources.inputs import HOLDING_CELLS, SCHEMAS
from tests.builders import make_warehouse
from tests.compare import assert_same_rows, run_sql

# Synthetic boundary values, just inside or just outside what the parsers accept.
EDGE_CASE_CELLS = [
    *(
        None,
        "",
        " ",
        "\xa0",
        "\x85x\N{IDEOGRAPHIC SPACE}",
        "a\x00b",
        "'",
        '"',
        "\\",
        "x\r\ny",
        "🎁",
    ),
    *(
        "NaN",
        "1e5",
        "-0",
        "+.5",
        "1.",
        "1e-400",
        "\x1c5",
        "１２",
        "1,5",
        "1 000,5",
        "5 DR",
        ". CR",
    ),
    *(
        "1/1/0001",
        "31/12/9999",
        "10/10/1582",
        "29/2/1900",
        "1/1/2020\n",
        "1/1/2020 24:00",
    ),
    *(
        "1-Jan-69",
        "1-MAY-00",
        "Sep 9, 2020",
        "Sept 9, 2020",
        "2020-2",
        "2020-02-30 1:1:1",
    ),
    *("TRUE ", "eur", "in", "OUT", "Transfer"),
]


@pytest.fixture(scope="module")
def warehouse(spark, small_data, tmp_path_factory):
    generator = random.Random(5)

    def maybe_corrupt(cell):
        return generator.choice(EDGE_CASE_CELLS) if generator.random() < 0.1 else cell

    tables = {
        name: pq.read_table(f"{small_data}/{name}.parquet").to_pylist()
        for name in SCHEMAS
    }
    for row in tables["statement_rows"] + tables["sgd_rate_sheet"]:
        row["cells"] = [maybe_corrupt(cell) for cell in row["cells"]]
    for name, columns in HOLDING_CELLS.items():
        for row in tables[name]:
            row.update({column: maybe_corrupt(row[column]) for column in columns})
    folder = tmp_path_factory.mktemp("dirty")
    return make_warehouse(spark, folder, Period(date(2022, 7, 1)), **tables)


@pytest.mark.parametrize(
    ("model", "stated_as"),
    [
        ("ledger", "build_ledger"),
        ("rejected_statement_rows", "rejected_statement_rows"),
        ("sheet_rates", "sheet_rates_long"),
        ("valued_positions", "valued_positions"),
        ("eur_investment_balances", "eur_investment_balances"),
    ],
)
def test_models_match_reference_sql(warehouse, model, stated_as):
    expected = run_sql(warehouse.inputs.folder, definitions.statement(stated_as))
    assert_same_rows(warehouse[model], expected)


def test_load_audit_row_counts_reconcile(warehouse):
    audit_pdf = (
        build_load_audit(warehouse["normalised_statements"]).toArrow().to_pandas()
    )
    totals = audit_pdf.drop(columns=["household_id", "layout"]).sum()
    n_rejected = warehouse["rejected_statement_rows"].count()
    assert totals.n_bad_date + totals.n_bad_amount == n_rejected
    assert (
        totals.n_filtered + n_rejected + totals.n_booked
        == warehouse["statement_rows"].count()
    )
    assert totals.n_booked + totals.n_mirrored == warehouse["sgd_transactions"].count()


def test_open_position_gains_sum_to_market_value_minus_cost(warehouse):
    open_positions_pdf = (
        warehouse["valued_positions"]
        .where("NOT is_redeemed")
        .fillna(0)
        .toArrow()
        .to_pandas()
    )
    gains = open_positions_pdf.sgd_invm_gain_loss + open_positions_pdf.sgd_fx_gain_loss
    assert list(gains) == pytest.approx(
        list(open_positions_pdf.sgd_market - open_positions_pdf.sgd_base), abs=1e-6
    )


def test_allocated_leg_costs_sum_to_snapshot_cost(warehouse):
    pooled_df = warehouse["dual_holdings"].select(
        "snapshot_id", parse_number("base_sgd")
    )
    allocated_df = (
        warehouse["dual_positions"].groupBy("snapshot_id").sum("sgd_base").dropna()
    )
    _, allocated_costs, pooled_costs = zip(
        *allocated_df.join(pooled_df, "snapshot_id").collect(), strict=True
    )
    assert allocated_costs == pytest.approx(pooled_costs)
