"""Tests that approximate aggregations stay within their error bounds of the exact results."""

from collections import defaultdict
from datetime import date

from tallyhouse.functions.frames import create_literal_df
from tallyhouse.functions.text import WHITE_SPACE
from tallyhouse.queries import categories, definitions, spending
from tallyhouse.reports.descriptions import distinct_descriptions
from tallyhouse.reports.spending import spending_quantiles
from tests.builders import make_entry, make_input_df, january, values
from tests.compare import run_sql


def test_quantile_rank_error_is_within_one_percent(spark, medium_data):
    expenses = defaultdict(list)
    for row in run_sql(
        medium_data, definitions.statement("sgd_transactions")
    ).to_pylist():
        if row["category3"] == "Expense" and (row["sgd_amount"] or 0) < 0:
            expenses[row["category"]].append(round(1e-9 - row["sgd_amount"], 2))

    actual = spending.approx_spending_quantiles(spark, medium_data).collect()
    assert sorted(row[:2] for row in actual) == [
        (c, q) for c in sorted(expenses) for q in (0.5, 0.9, 0.99)
    ]
    for category, quantile, n, estimate in actual:
        assert n == len(expenses[category])
        assert estimate in expenses[category]
        assert (
            sum(amount < estimate for amount in expenses[category])
            <= (quantile + 0.01) * n
        )
        assert (
            sum(amount <= estimate for amount in expenses[category])
            >= (quantile - 0.01) * n - 1
        )


def test_distinct_counts_are_within_five_percent(spark, medium_data):
    groups = defaultdict(list)
    for row in run_sql(medium_data, "FROM ledger_entries").to_pylist():
        description = (row["description"] or "").lower().strip(WHITE_SPACE)
        if (
            description
            and row["local_date"]
            and (row["category"] or "").strip(WHITE_SPACE)
        ):
            for year in (row["local_date"].year, None):
                groups[row["category"], year].append((description, row["household_id"]))

    actual = categories.approx_distinct_descriptions(spark, medium_data).collect()
    assert len(actual) == len(groups)
    for category, year, n_entries, *estimates in actual:
        assert n_entries == len(groups[category, year])
        columns = zip(*groups[category, year], strict=True)
        for estimate, column in zip(estimates, columns, strict=True):
            assert abs(estimate - len(set(column))) <= max(2, 0.05 * len(set(column)))


def test_quantiles_include_only_expense_outflows(spark):
    amounts = [-1.004, -2.0, -2.0, -2.0, -30.005, 0.0, 99.0, None]
    rows = [*(("Food", "Expense", amount) for amount in amounts), ("Loan", None, -5.0)]
    transactions_df = create_literal_df(
        spark, rows, "category STRING, category3 STRING, sgd_amount DOUBLE"
    )
    assert values(spending_quantiles(transactions_df, [0.1, 0.5, 0.99])) == [
        ("Food", 0.1, 5, 1),
        ("Food", 0.5, 5, 2),
        ("Food", 0.99, 5, 30.01),
    ]


def test_descriptions_are_deduplicated_across_case_whitespace_and_years(spark):
    valid_rows = [
        (january(1), " CAFÉ\t"),
        (january(2), "café"),
        (date(2023, 1, 1), "Café"),
    ]
    invalid_rows = [(None, "undated"), (january(1), " "), (january(1), None)]
    entries = [
        make_entry(day, 1, description=text, category="Food")
        for day, text in valid_rows + invalid_rows
    ]
    entries.append(make_entry(january(1), 1, description="inn", category=" "))
    assert values(
        distinct_descriptions(make_input_df(spark, "ledger_entries", entries))
    ) == [
        ("Food", None, 3, 1, 1),
        ("Food", 2023, 1, 1, 1),
        ("Food", 2024, 2, 1, 1),
    ]
