"""Tests for the command-line interface."""

import re
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tallyhouse import cli
from tallyhouse.plans.loading import exported_rows_table
from tallyhouse.queries.catalogue import BUILTIN_JOBS
from tests.builders import (
    make_entry,
    make_input_df,
    january,
    statement,
    values,
    make_warehouse,
)


@pytest.fixture
def warehouse(spark, tmp_path):
    return make_warehouse(
        spark,
        tmp_path,
        statement_rows=[
            statement("b05", 1, date="2/1/2024", amount_eur="-1"),
            statement("b05", 2, date="?"),
        ],
        cell_edits=[{"row_id": 2, "cell_name": "date", "new_value": "3/1/2024"}],
        ledger_entries=[make_entry(january(2), 5)],
    )


@pytest.fixture
def run(warehouse):
    path_args = ["--inputs", warehouse.inputs.folder, "--warehouse", warehouse.folder]
    date_args = ["--calendar-start", "2024-01-01", "--as-of", "2024-01-05"]
    return lambda command, *options: cli.main(
        [command, *path_args, *date_args, *options]
    )


def test_exit_code_distinguishes_failed_checks_from_usage_errors(run, capsys):
    assert run("check", "unique") == 0
    assert run("check", "date_format:b05", "unique") == 1
    assert "date_format" in capsys.readouterr().out
    assert run("check", "nonsense") == 2
    assert run("classify", "--sheets", "b99") == 2
    assert run("ledger", "--strict") == 1
    assert run("build", "ledger", "--strict") == 1


def test_builds_refreshes_and_queries_ledger(run, tmp_path):
    assert run("build", "ledger") == 0
    assert run("refresh-ledger") == 0
    assert (
        run(
            "sql",
            "SELECT max(local_date) AS day FROM ledger",
            f"--output={tmp_path}/out",
        )
        == 0
    )
    assert pq.read_table(tmp_path / "out").to_pylist() == [{"day": january(3)}]


def test_ingests_export_directory(run, warehouse, tmp_path):
    partition_dir = tmp_path / "exports" / "household_id=3" / "layout=b14"
    partition_dir.mkdir(parents=True)
    (partition_dir / "2024.csv").write_text("header\n2024-1,5\n")
    assert run("ingest", "--exports", str(tmp_path / "exports")) == 0
    assert values(exported_rows_table(warehouse).read(), "cells") == [
        (["2024-1", "5", None, None],)
    ]


def test_reads_input_from_catalog_table(spark, run):
    make_input_df(
        spark, "categories", [{"category": "Food"}] * 2
    ).createOrReplaceTempView("listed_twice")
    assert run("check", "unique", "--table", "categories", "listed_twice") == 1
    assert run("check", "unique", "--table", "nonsense", "listed_twice") == 2


def test_runs_builtin_jobs_and_streams(run, warehouse, capsys):
    assert run("run", "eur_daily_rates") == 0
    assert "exchange_rate" in capsys.readouterr().out
    assert warehouse.table("eur_daily_rates").read().count() == 5 * 7
    assert run("stream", "ledger") == 0
    assert run("compact", "live/ledger") == 0
    assert warehouse.side_table("live/ledger", "").read().count() == 1


def test_docs_list_every_builtin_job():
    jobs_doc = (Path(__file__).parents[1] / "docs" / "jobs.md").read_text(
        encoding="utf-8"
    )
    assert sorted(re.findall(r"(?m)^\| `(\w+)`", jobs_doc)) == sorted(BUILTIN_JOBS)
