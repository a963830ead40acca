"""Streaming job definitions. Each streams its input tables and updates tables under `live/`."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.classifier.filling import is_confident
from tallyhouse.classifier.hyperparameters import CONFIDENCE_THRESHOLD
from tallyhouse.classifier.inputs import unlabelled_rows
from tallyhouse.classifier.model import Classifier
from tallyhouse.functions.frames import materialise_lookup_table, union_all
from tallyhouse.operators import balances, exports, statements
from tallyhouse.operators.holdings import HOLDING_SHEETS
from tallyhouse.operators.positions import POSITION_KEYS
from tallyhouse.plans.warehouse import Warehouse
from tallyhouse.quality.checks import count_violations_per_load, with_violation_flags
from tallyhouse.reports import investments, spending
from tallyhouse.session import side_by_side
from tallyhouse.sources.banks import ACTIVE_SHEETS, get_layouts
from tallyhouse.sources.tables import Table
from tallyhouse.streaming.runner import Sink, StreamJob


def ledger_job(warehouse: Warehouse) -> StreamJob:
    """Build a job that ingests statement rows into the ledger and quarantines rejected rows."""
    normalised_df = statements.normalise_statements(
        warehouse.inputs.stream("statement_rows")
    )
    ledger = _live_table(
        warehouse, "ledger", "The transactions of all statement rows so far."
    )
    quarantine = _live_table(
        warehouse, "rejected_rows", "Statement rows that could not be booked."
    )
    sinks = [
        Sink(ledger, statements.ledger_entries),
        Sink(quarantine, statements.rejected_rows),
    ]
    return StreamJob(normalised_df, _checkpoint_path(warehouse, "ledger"), sinks)


def statement_files_job(warehouse: Warehouse) -> StreamJob:
    """Build a job that ingests CSV exports, skipping duplicate files.

    Files are deduplicated by digest to avoid shuffling their full contents. The sinks are the
    ledger, its quarantine, and per-batch account subtotals, which `account_totals` aggregates.
    """
    ingest_log = _live_table(
        warehouse, "booked_files", "The digests of the exports that have been booked."
    )

    def parse_new_files(batch_df: DataFrame) -> DataFrame:
        digests_df = exports.file_digests(batch_df)
        ingested_df = ingest_log.read_or_empty(exports.CONTENT_SCHEMA)
        new_files_df = materialise_lookup_table(
            exports.deduplicate_files(digests_df, ingested_df)
        )
        records_df = exports.normalise_exports(
            exports.data_records(batch_df), new_files_df, digests_df
        )
        return union_all([records_df, new_files_df])

    def select_digests(df: DataFrame) -> DataFrame:
        return df.dropna(subset="digest").select("household_id", "layout", "digest")

    to_entries = partial(statements.ledger_entries, ids=exports.RECORD_IDS)
    sinks = [
        Sink(
            _live_table(
                warehouse, "exported_ledger", "The transactions of all exports."
            ),
            to_entries,
        ),
        Sink(
            _live_table(
                warehouse,
                "rejected_records",
                "Unreadable records, and files without text.",
            ),
            partial(statements.rejected_rows, ids=exports.RECORD_IDS),
        ),
        Sink(
            _live_table(
                warehouse,
                "account_subtotals",
                "What each batch booked to each account.",
            ),
            lambda records_df: balances.account_subtotals(to_entries(records_df)),
        ),
    ]
    checkpoint = _checkpoint_path(warehouse, "statement_files")
    stream_df = warehouse.inputs.stream("statement_files")
    return StreamJob(
        stream_df, checkpoint, sinks, parse_new_files, Sink(ingest_log, select_digests)
    )


def monthly_spending_job(warehouse: Warehouse) -> StreamJob:
    """Build a job that upserts monthly spending per category group. Months are never finalised."""
    models = _streaming_warehouse(
        warehouse, ["sgd_daily_rates", "category_dimension"], ledger="ledger_entries"
    )
    return _upsert_job(
        warehouse,
        "monthly_spending",
        "Each household's expenses per month and category group, in SGD.",
        spending.monthly_spending(models["sgd_transactions"]),
        ["household_id", "month", "category2"],
        year="left(month, 4)",
    )


def account_balances_job(warehouse: Warehouse) -> StreamJob:
    """Build a job that upserts each account's closing balance, SGD value and FX gain."""
    models = _streaming_warehouse(
        warehouse, ["sgd_daily_rates"], ledger="ledger_entries"
    )
    last_day = warehouse.period.last_day
    return _upsert_job(
        warehouse,
        "account_balances",
        "Each account's balance on the last day of the period.",
        balances.closing_balances(
            models["sgd_entries"], models["sgd_daily_rates"], "SGD", last_day
        ),
        balances.ACCOUNT_KEY,
    )


def latest_positions_job(warehouse: Warehouse) -> StreamJob:
    """Build a job that upserts each position's latest snapshot.

    A late-arriving snapshot never replaces a newer one.
    """
    sheets = {sheet.name: sheet.name for sheet in HOLDING_SHEETS}
    models = _streaming_warehouse(
        warehouse, ["sgd_daily_rates", "allocation_rates"], **sheets
    )
    return _upsert_job(
        warehouse,
        "latest_positions",
        "The latest valued snapshot of each investment position.",
        investments.latest_positions(models["valued_positions"], warehouse.period),
        POSITION_KEYS,
    )


def load_checks_job(warehouse: Warehouse) -> StreamJob:
    """Build a job that counts date and category violations per load date and statement layout."""
    flagged_df = with_violation_flags(
        warehouse.inputs.stream("statement_rows"), warehouse["categories"]
    )
    return _upsert_job(
        warehouse,
        "load_checks",
        "The faults in the statement rows of each day of arrival and layout.",
        count_violations_per_load(flagged_df),
        ["load_date", "layout"],
        year="year(load_date)",
    )


def predictions_job(
    warehouse: Warehouse,
    classifier: Classifier,
    sheets: Sequence[str] = ACTIVE_SHEETS,
    threshold: float = CONFIDENCE_THRESHOLD,
) -> StreamJob:
    """Build a job that scores unlabelled statement rows and routes them to sinks by confidence."""
    unlabelled_df = unlabelled_rows(
        warehouse.inputs.stream("statement_rows"), get_layouts(sheets)
    )

    def score_batch(batch_df: DataFrame) -> DataFrame:
        route = F.when(is_confident(threshold), "write").otherwise("review")
        return classifier.predict(batch_df).withColumn("route", route)

    sinks = [
        Sink(
            _live_table(
                warehouse,
                "confident_predictions",
                "Predicted categories that can be written.",
            ),
            lambda scored_df: scored_df.filter("route = 'write'"),
        ),
        Sink(
            _live_table(
                warehouse,
                "unsure_predictions",
                "Predicted categories for a person to check.",
            ),
            lambda scored_df: scored_df.filter("route = 'review'"),
        ),
    ]
    input_df = unlabelled_df.select("row_id", "description", "local_amount")
    return StreamJob(
        input_df, _checkpoint_path(warehouse, "predictions"), sinks, score_batch
    )


def _live_table(
    warehouse: Warehouse, name: str, description: str, **partitions: str
) -> Table:
    return warehouse.side_table(f"live/{name}", description, **partitions)


def _checkpoint_path(warehouse: Warehouse, name: str) -> str:
    return f"{warehouse.folder}/checkpoints/{name}"


def _streaming_warehouse(
    warehouse: Warehouse, static_models: Sequence[str], **streams: str
) -> Warehouse:
    """Return a warehouse over streaming inputs. `streams` maps model names to input tables.

    `static_models` are materialised once up front to avoid recomputing them for every micro-batch.
    """
    models = Warehouse(warehouse.inputs, warehouse.period, warehouse.folder)
    static_dfs = side_by_side(
        warehouse.spark, (partial(warehouse.stored, name) for name in static_models)
    )
    for name, df in zip(static_models, static_dfs, strict=True):
        models[name] = df
    for name, source in streams.items():
        models[name] = warehouse.inputs.stream(source)
    return models


def _upsert_job(
    warehouse: Warehouse,
    name: str,
    description: str,
    aggregated_df: DataFrame,
    key_cols: Sequence[str],
    **partitions: str,
) -> StreamJob:
    sink = Sink(_live_table(warehouse, name, description, **partitions), key=key_cols)
    return StreamJob(aggregated_df, _checkpoint_path(warehouse, name), [sink])
