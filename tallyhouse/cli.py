"""Command-line interface. Exit codes: 0 for success, 1 for failed checks, 2 for usage errors."""

import argparse
import logging
from collections.abc import Callable, Sequence
from datetime import date, datetime

from tallyhouse import commands
from tallyhouse.classifier.hyperparameters import CONFIDENCE_THRESHOLD, TARGET_ACCURACY
from tallyhouse.operators.exports import record_digests
from tallyhouse.plans.loading import holdings_from_records
from tallyhouse.plans.sheets import sheets_table
from tallyhouse.plans.warehouse import DataQualityError, Warehouse
from tallyhouse.reports.stored import REPORTS
from tallyhouse.session import start_session
from tallyhouse.settings import (
    CALENDAR_START,
    HOME_CURRENCY,
    REPORTING_CURRENCIES,
    Period,
)
from tallyhouse.sources import csv_files
from tallyhouse.sources.backups import stamp_of
from tallyhouse.sources.banks import ACTIVE_SHEETS
from tallyhouse.sources.inputs import Inputs

log = logging.getLogger(__name__)


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    options = _parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    try:
        options.command(_open_warehouse(options), options)
    except DataQualityError as error:
        log.error("%s", error)
        return 1
    except (ValueError, FileExistsError, FileNotFoundError) as error:
        log.error("%s", error)
        return 2
    return 0


def _open_warehouse(options: argparse.Namespace) -> Warehouse:
    spark = start_session()
    period = Period(options.as_of, options.calendar_start)
    warehouse = Warehouse(Inputs(spark, options.inputs), period, options.warehouse)
    _attach_other_sources(warehouse, options)
    return warehouse


def _attach_other_sources(warehouse: Warehouse, options: argparse.Namespace) -> None:
    spark = warehouse.spark
    for name, path, reader in (
        ("categories", options.category_list, csv_files.read_category_list),
        ("eur_quotes", options.quotes, csv_files.read_quotes),
        ("sgd_rate_sheet", options.rate_sheet, csv_files.read_numbered_sheet),
    ):
        if path:
            warehouse[name] = reader(spark, path)
    if options.exports:
        records = csv_files.read_export_records(spark, options.exports)
        warehouse["export_files"] = record_digests(records)
        warehouse["export_records"] = records.filter("record_no > 0")
    if options.holdings:
        holdings = holdings_from_records(
            csv_files.read_export_records(spark, options.holdings)
        )
        for name, snapshots in holdings.items():
            warehouse[name] = snapshots
    for name, table in options.table:
        warehouse[name] = spark.table(table)
    use_input_sheets = options.input_sheets or options.command is commands.load
    stored_sheets = sheets_table(warehouse)
    if (
        stored_sheets.exists()
        and not use_input_sheets
        and "statement_rows" not in warehouse.given
    ):
        log.info(
            "Statement rows are read from the stored sheets, with their corrections."
        )
        warehouse["statement_rows"] = stored_sheets.read()
    if options.ledger == "entries":
        warehouse["ledger"] = warehouse["ledger_entries"]
    elif options.ledger == "stored":
        warehouse["ledger"] = warehouse.table("ledger").read()


def _add_path_and_date_args(parser: argparse.ArgumentParser) -> None:
    add = parser.add_argument_group("places and dates").add_argument
    add(
        "--inputs",
        metavar="FOLDER",
        help="the folder of input tables; without it they are empty",
    )
    add(
        "--warehouse",
        required=True,
        metavar="FOLDER",
        help="the folder to write tables under",
    )
    add(
        "--as-of",
        type=date.fromisoformat,
        default=date.today(),
        help="the default is today",
    )
    add("--calendar-start", type=date.fromisoformat, default=CALENDAR_START)


def _add_source_args(parser: argparse.ArgumentParser) -> None:
    add = parser.add_argument_group("other sources").add_argument
    add("--category-list", metavar="CSV", help="read the categories from a CSV file")
    add(
        "--quotes",
        metavar="CSV",
        help="read the quotes against the euro from CSV files",
    )
    add("--rate-sheet", metavar="CSV", help="read the hand-kept rates from a CSV file")
    add(
        "--exports",
        metavar="FOLDER",
        help="read statement exports from a folder of CSV files",
    )
    add(
        "--holdings",
        metavar="FOLDER",
        help="read all snapshots from a folder of CSV files",
    )
    add(
        "--table",
        nargs=2,
        action="append",
        default=[],
        metavar=("INPUT", "TABLE"),
        help="read an input from a table of the catalog",
    )
    add(
        "--input-sheets",
        action="store_true",
        help="read statement_rows, not the stored sheets",
    )
    add(
        "--ledger",
        choices=["statements", "entries", "stored"],
        default="statements",
        help="book the statement rows, take the input ledger_entries, or take the stored ledger",
    )


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tallyhouse", description="Household finance on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    now = stamp_of(datetime.now())

    def add_command(
        name: str, handler: commands.Command
    ) -> Callable[..., argparse.Action]:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(command=handler)
        _add_path_and_date_args(subparser)
        _add_source_args(subparser)
        return subparser.add_argument

    add = add_command("build", commands.build)
    add("tables", nargs="*", help="only these and what they are made from")
    add(
        "--strict",
        action="store_true",
        help="let a failed check stop what depends on it",
    )
    add(
        "--catalog",
        metavar="PREFIX",
        help="enter the tables in the schemas PREFIX_<layer>",
    )

    add = add_command("ledger", commands.ledger)
    add(
        "--strict",
        action="store_true",
        help="keep the earlier ledger if any row is rejected",
    )

    add = add_command("check", commands.check)
    add(
        "checks",
        nargs="*",
        help="a kind, a target or kind:target, such as not_null:b05",
    )

    add = add_command("classify", commands.classify)
    add("--sheets", nargs="+", default=ACTIVE_SHEETS, metavar="LAYOUT")
    add(
        "--threshold",
        type=float,
        default=CONFIDENCE_THRESHOLD,
        help="the confidence needed",
    )
    add(
        "--target-accuracy",
        type=float,
        default=TARGET_ACCURACY,
        help="ends the model search",
    )
    add(
        "--dry-run",
        action="store_true",
        help="export the predictions and change nothing",
    )
    add(
        "--rebuild",
        action="store_true",
        help="store the ledger before and after the write-back",
    )
    add(
        "--output",
        metavar="FOLDER",
        help="for the dry run; the default is within the warehouse",
    )
    add("--backups", metavar="FOLDER", help="the default is within the warehouse")

    add = add_command("backup", commands.backup)
    add("--backups", metavar="FOLDER", help="the default is within the warehouse")
    add("--stamp", default=now)

    add = add_command("restore", commands.restore)
    add("--backups", metavar="FOLDER", help="the default is within the warehouse")
    add("--stamp", required=True)

    add_command("ingest", commands.ingest)
    add_command("load", commands.load)
    add_command("categories", commands.categories)
    add_command("merge-edits", commands.merge_edits)
    add_command("refresh-ledger", commands.refresh_ledger)

    add = add_command("refresh-balances", commands.refresh_balances)
    add("--currency", choices=REPORTING_CURRENCIES, default=HOME_CURRENCY)

    add_command("roll-forward", commands.roll_forward)

    add = add_command("report", commands.report)
    add(
        "reports",
        nargs="+",
        choices=list(REPORTS),
        metavar="REPORT",
        help="%(choices)s",
    )
    add("--household", type=int, help="only this household's lines")
    add(
        "--output",
        metavar="FOLDER",
        help="a folder for the whole reports, instead of previews",
    )

    add = add_command("stream", commands.stream)
    add("job", choices=list(commands.STREAM_JOBS))
    add(
        "--every",
        metavar="INTERVAL",
        help="such as '1 minute'; without it, catch up and stop",
    )

    add = add_command("compact", commands.compact)
    add(
        "paths",
        nargs="+",
        metavar="PATH",
        help="within the warehouse, such as live/ledger",
    )

    add = add_command("run", commands.run)
    add("job", choices=sorted(commands.BUILTIN_JOBS), metavar="JOB", help="%(choices)s")
    add(
        "--output",
        metavar="FOLDER",
        help="a new folder for the result, instead of a preview",
    )

    add = add_command("sql", commands.sql)
    add("statement")
    add(
        "--output",
        metavar="FOLDER",
        help="a new folder for the result, instead of a preview",
    )
    return parser
