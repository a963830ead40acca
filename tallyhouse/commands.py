"""CLI subcommand handlers. Their docstrings are used as help text at runtime."""

import logging
from argparse import Namespace
from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.columns import ColumnOrName
from tallyhouse.plans import loading, refresh, sheets
from tallyhouse.plans.classify import Categoriser, resumable_run, train_and_save
from tallyhouse.plans.warehouse import DataQualityError, Warehouse
from tallyhouse.quality.suite import CHECKS, select_checks, results_to_dataframe
from tallyhouse.queries.catalogue import BUILTIN_JOBS
from tallyhouse.queries.context import working_in
from tallyhouse.reports.stored import REPORTS
from tallyhouse.settings import REPORTING_CURRENCIES
from tallyhouse.sources import backups
from tallyhouse.streaming import jobs

log = logging.getLogger(__name__)

Command = Callable[[Warehouse, Namespace], None]

STREAM_JOBS = {
    "ledger": jobs.ledger_job,
    "statement-files": jobs.statement_files_job,
    "monthly-spending": jobs.monthly_spending_job,
    "account-balances": jobs.account_balances_job,
    "latest-positions": jobs.latest_positions_job,
    "load-checks": jobs.load_checks_job,
    "predictions": lambda warehouse: jobs.predictions_job(
        warehouse, train_and_save(warehouse, datetime.now())
    ),
}


def build(warehouse: Warehouse, options: Namespace) -> None:
    """Build and check the dimensions, facts and marts."""
    report = warehouse.build(options.tables, options.strict)
    log.info("Wrote %s.", ", ".join(sorted(report.written)))
    if options.catalog:
        warehouse.register(options.catalog)
    if options.strict and not report.passed:
        raise DataQualityError(
            f"Checks failed. Tables held back: {sorted(report.skipped)}."
        )


def ledger(warehouse: Warehouse, options: Namespace) -> None:
    """Build the ledger alone."""
    loading.build_ledger(warehouse, options.strict)


def check(warehouse: Warehouse, options: Namespace) -> None:
    """Run all data checks, or the chosen ones."""
    results = warehouse.check(
        select_checks(options.checks) if options.checks else CHECKS
    )
    results_to_dataframe(warehouse.spark, results).show(len(results), truncate=60)
    if n_failed := sum(not result.passed for result in results):
        raise DataQualityError(f"{n_failed} of {len(results)} checks failed.")


def classify(warehouse: Warehouse, options: Namespace) -> None:
    """Train on the ledger and fill the sheets' blank categories."""
    mode = (
        "dry-run" if options.dry_run else "rebuild" if options.rebuild else "write-back"
    )
    run_params = options.sheets, options.threshold, options.target_accuracy
    with resumable_run(
        warehouse, f"{mode} {run_params}", datetime.now()
    ) as run_timestamp:
        categoriser = Categoriser(warehouse, run_timestamp, *run_params)
        if options.dry_run:
            review = categoriser.dry_run(
                options.output or f"{warehouse.folder}/predictions"
            )
            review.groupBy("layout", "will_write").count().orderBy(
                "layout", "will_write"
            ).show(100)
        elif options.rebuild:
            categoriser.rebuild_ledger(_backup_folder(warehouse, options))
        else:
            categoriser.write_back(_backup_folder(warehouse, options))


def backup(warehouse: Warehouse, options: Namespace) -> None:
    """Copy every statement sheet to a timestamped CSV backup."""
    folder = _backup_folder(warehouse, options)
    backups.back_up_sheets(warehouse["statement_rows"], folder, options.stamp)
    log.info("Backed up to %s with the stamp %s.", folder, options.stamp)


def restore(warehouse: Warehouse, options: Namespace) -> None:
    """Store a version of the statement sheets with the rows of a backup put back."""
    sheets.restore_backup(warehouse, _backup_folder(warehouse, options), options.stamp)


def categories(warehouse: Warehouse, _options: Namespace) -> None:
    """Load the category list as the category dimension."""
    loading.load_categories(warehouse)


def ingest(warehouse: Warehouse, _options: Namespace) -> None:
    """Store the records of CSV statement exports as raw rows, exactly as they were sent."""
    loading.ingest_exports(warehouse)


def load(warehouse: Warehouse, _options: Namespace) -> None:
    """Add new statement rows and CSV exports to the stored sheets, whose rows stay as they are."""
    sheets.load_statement_rows(warehouse, warehouse["statement_rows"])
    sheets.load_exports(warehouse)


def merge_edits(warehouse: Warehouse, _options: Namespace) -> None:
    """Store a version of the statement sheets with the hand corrections merged in."""
    sheets.merge_cell_edits(warehouse)


def refresh_ledger(warehouse: Warehouse, _options: Namespace) -> None:
    """Update the stored ledger where hand corrections change it."""
    refresh.refresh_ledger(warehouse).groupBy("change").count().show()


def refresh_balances(warehouse: Warehouse, options: Namespace) -> None:
    """Roll one currency's stored cash balances forward, restating the days that have changed."""
    _refresh_marts(refresh.BalanceRefresh(warehouse, options.currency, cash_only=True))


def roll_forward(warehouse: Warehouse, _options: Namespace) -> None:
    """Advance the stored rates and all daily balances to the as-of date."""
    for currency in REPORTING_CURRENCIES:
        _refresh_marts(refresh.BalanceRefresh(warehouse, currency))


def report(warehouse: Warehouse, options: Namespace) -> None:
    """Show reports, each in its order, from the marts of an earlier build. No source is read."""
    for name in options.reports:
        mart = warehouse.table(REPORTS[name].mart).read()
        if options.household is not None:
            mart = mart.filter(F.col("household_id") == options.household)
        output_dir = options.output and f"{options.output}/{name}"
        _write_or_show(
            REPORTS[name].lines(mart), output_dir, "household_id", "position"
        )


def stream(warehouse: Warehouse, options: Namespace) -> None:
    """Keep a table current as files are added to the input tables."""
    STREAM_JOBS[options.job](warehouse).start(options.every).awaitTermination()


def compact(warehouse: Warehouse, options: Namespace) -> None:
    """Gather the many small writes of some tables, while no job is writing to them."""
    for path in options.paths:
        warehouse.side_table(path).compact()


def run(warehouse: Warehouse, options: Namespace) -> None:
    """Run a ready-made job or report on the chosen sources."""
    with working_in(warehouse):
        result = BUILTIN_JOBS[options.job](warehouse.spark, warehouse.inputs.folder)
    if options.job in REPORTS:
        sort_keys = ["household_id", *REPORTS[options.job].sort_keys()]
    else:
        sort_keys = [
            F.desc(name) for name in result.columns if name == "occurrences"
        ] + result.columns
    _write_or_show(result, options.output, *sort_keys)


def sql(warehouse: Warehouse, options: Namespace) -> None:
    """Query the stored tables in SQL, by their names."""
    warehouse.create_views()
    _write_or_show(warehouse.spark.sql(options.statement), options.output)


def _backup_folder(warehouse: Warehouse, options: Namespace) -> str:
    return options.backups or f"{warehouse.folder}/backups"


def _refresh_marts(balance_refresh: refresh.BalanceRefresh) -> None:
    if balance_refresh.stored_through():
        balance_refresh.advance()
    else:
        balance_refresh.start()


def _write_or_show(
    df: DataFrame, output_dir: str | None, *sort_keys: ColumnOrName
) -> None:
    """Write Parquet to a new `output_dir` if given; otherwise preview rows in `sort_keys` order."""
    if output_dir:
        df.write.parquet(output_dir)
    else:
        (df.orderBy(*sort_keys) if sort_keys else df).show()
