"""Tests that streams match batch results regardless of batching, arrival order and restarts."""

import random
from datetime import date

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from tallyhouse.classifier.training import training_set
from tallyhouse.operators.balances import account_totals
from tallyhouse.operators.holdings import HOLDING_SHEETS
from tallyhouse.queries import definitions
from tallyhouse.settings import Period
from tallyhouse.sources.inputs import Inputs
from tallyhouse.streaming import jobs
from tallyhouse.streaming.runner import Sink
from tests.builders import (
    append_input_rows,
    make_entry,
    simulate_interruption,
    reopen_warehouse,
    values,
    make_warehouse,
)
from tests.compare import assert_same_rows, run_sql


@pytest.fixture
def warehouse(spark, tmp_path, small_data):
    """Build a warehouse containing only the sample rates and categories."""
    static_inputs = ("eur_quotes", "sgd_rate_sheet", "categories")
    tables = {
        name: pq.read_table(f"{small_data}/{name}.parquet") for name in static_inputs
    }
    return make_warehouse(spark, tmp_path, Period(date(2022, 7, 1)), **tables)


@pytest.fixture
def run_with_a_crash(warehouse, small_data, monkeypatch):
    """Run a job on two shuffled halves of its inputs, crashing and restarting it on the second.

    The crash occurs after the first sink is written and before Spark commits the micro-batch.
    """

    def append_half(sources, half):
        for name in sources:
            table = pq.read_table(f"{small_data}/{name}.parquet")
            shuffled_indices = random.Random(3).sample(
                range(table.num_rows), table.num_rows
            )
            append_input_rows(warehouse, name, table.take(shuffled_indices[half::2]))

    def run(make_job, *sources):
        append_half(sources, 0)
        make_job(reopen_warehouse(warehouse)).catch_up()
        append_half(sources, 1)
        job = make_job(reopen_warehouse(warehouse))
        original_write = Sink.write

        def write_first_sink_and_crash(sink, *args):
            if sink is job.sinks[0]:
                original_write(sink, *args)
            simulate_interruption()

        with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
            patch.setattr(Sink, "write", write_first_sink_and_crash)
            job.catch_up()
        return job.catch_up()

    return run


@pytest.mark.parametrize(
    ("make_job", "sources", "results"),
    [
        (
            jobs.ledger_job,
            ["statement_rows"],
            ["build_ledger", "rejected_statement_rows"],
        ),
        (jobs.load_checks_job, ["statement_rows"], ["stream_load_checks"]),
        (jobs.monthly_spending_job, ["ledger_entries"], ["stream_monthly_spending"]),
        (jobs.account_balances_job, ["ledger_entries"], ["stream_account_balances"]),
        (
            jobs.latest_positions_job,
            [x.name for x in HOLDING_SHEETS],
            ["stream_latest_positions"],
        ),
    ],
)
def test_crash_recovery_writes_rows_exactly_once(
    run_with_a_crash, small_data, make_job, sources, results
):
    for actual_df, name in zip(
        run_with_a_crash(make_job, *sources), results, strict=True
    ):
        assert_same_rows(actual_df, run_sql(small_data, definitions.statement(name)))


def test_resent_files_are_deduplicated_after_restart(
    run_with_a_crash, warehouse, small_data
):
    run_with_a_crash(jobs.statement_files_job, "statement_files")
    resent_files = pq.read_table(f"{small_data}/statement_files.parquet").drop_columns(
        "file_id"
    )
    empty_files = [{"file_id": n, "household_id": -1, "layout": "b17"} for n in (7, 8)]
    append_input_rows(
        warehouse, "statement_files", [*resent_files.to_pylist(), *empty_files]
    )

    ledger_df, quarantine_df, subtotals_df = jobs.statement_files_job(
        reopen_warehouse(warehouse)
    ).catch_up()
    expected = run_sql(small_data, definitions.statement("stream_statement_files"))
    assert_same_rows(account_totals(subtotals_df), expected)
    assert ledger_df.count() == sum(expected["n_entries"].to_pylist())
    quarantined = values(quarantine_df.filter("household_id = -1"), "file_id", "reason")
    assert quarantined == [(7, "no_text"), (8, "no_text")]


def test_stream_without_input_files_returns_empty_table(spark, warehouse, tmp_path):
    warehouse.inputs = Inputs(spark, str(tmp_path / "landing"))
    (tmp_path / "landing" / "statement_rows.parquet").mkdir(parents=True)
    ledger_df, quarantine_df = jobs.ledger_job(warehouse).catch_up()
    assert (ledger_df.count(), quarantine_df.columns[-1]) == (0, "reason")


def test_running_stream_picks_up_new_files(warehouse):
    job = jobs.account_balances_job(warehouse)
    query = job.start(every="100 milliseconds")
    try:
        for balance in (5, 10):
            append_input_rows(
                warehouse, "ledger_entries", [make_entry(date(2020, 1, 1), 5)]
            )
            query.processAllAvailable()
            assert values(job.sinks[0].table.read(), "local_balance") == [(balance,)]
    finally:
        query.stop()
