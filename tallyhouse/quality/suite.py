"""Warehouse data quality checks, with a size-limited summary of each check's violations."""

import logging
from collections.abc import Callable, Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.functions.frames import create_literal_df, union_all, with_columns_once
from tallyhouse.operators.cells import has_layout
from tallyhouse.quality.checks import check_not_null, check_unique, with_violation_flags
from tallyhouse.session import SPARK_ERRORS
from tallyhouse.sources.banks import ACTIVE_SHEETS, get_layouts

log = logging.getLogger(__name__)

MAX_SAMPLES = 20

# Resolves the name of an input table or model to its DataFrame.
DataFrameLookup = Callable[[str], DataFrame]


class Check(NamedTuple):
    """A check definition: its type, its target layout or column, and the table it validates."""

    name: str
    target: str
    table: str


class CheckResult(NamedTuple):
    """The result of a check. `n_violations` is None if the check could not be run."""

    check_name: str
    target: str
    n_violations: int | None = 0
    passed: bool = True
    samples: str | None = None


CHECKS = (
    *(
        Check(name, sheet, "statement_rows")
        for sheet in ACTIVE_SHEETS
        for name in ("date_format", "not_null", "relationship")
    ),
    Check("unique", "category", "categories"),
    Check("not_null", "local_amount", "ledger"),
    Check("not_null", "sgd_amount", "sgd_entries"),
    Check("not_null", "eur_amount", "eur_entries"),
)

_SHEET_VIOLATIONS_EXPR = """
    stack(
        3,
        'date_format', bad_date, date_text,
        'not_null', null_category, category,
        'relationship', unknown_category, category
    ) AS (check_name, is_violated, value)
"""


def select_checks(selectors: Iterable[str]) -> list[Check]:
    """Return the checks that match any selector: a check name, a target or `name:target`."""
    selectors_by_check = {
        check: {check.name, check.target, f"{check.name}:{check.target}"}
        for check in CHECKS
    }
    requested = set(selectors)
    if unknown := requested.difference(*selectors_by_check.values()):
        raise ValueError(f"No check matches {sorted(unknown)}.")
    return [check for check in CHECKS if selectors_by_check[check] & requested]


def check_table(
    frame: DataFrameLookup, checks: Sequence[Check]
) -> dict[Check, CheckResult]:
    """Run checks on the same table as a single job.

    If the table can't be read, its checks fail without raising, so other checks can still run.
    """
    try:
        summary = summarise_violations(_find_violations(frame, checks)).collect()
    except SPARK_ERRORS:
        log.exception("The checks of %s could not be run.", checks[0].table)
        return {
            check: CheckResult(check.name, check.target, None, False)
            for check in checks
        }
    failures = {
        (name, target): CheckResult(name, target, n_violations, False, samples)
        for name, target, n_violations, samples in summary
    }
    return {
        check: failures.get(
            (check.name, check.target), CheckResult(check.name, check.target)
        )
        for check in checks
    }


def results_to_dataframe(
    spark: SparkSession, results: Iterable[CheckResult]
) -> DataFrame:
    """Convert check results to a DataFrame."""
    schema = "check_name STRING, target STRING, n_violations BIGINT, passed BOOLEAN, samples STRING"
    return create_literal_df(spark, results, schema)


def summarise_violations(violations: DataFrame) -> DataFrame:
    """Sum `weight` and list the first few invalid `value`s per `check_name` and `target`.

    `violations` has one row per distinct value. Samples are limited within each task before the
    shuffle, so a check with many invalid values never sends them all to a single partition.
    """
    group_keys = ["check_name", "target"]
    # Ordering by `weight` too makes both branches read the same columns and share one scan.
    rank = F.row_number().over(
        Window.partitionBy(*group_keys).orderBy("value", "weight")
    )
    samples = (
        violations.withColumn("rank", rank)
        .filter(F.col("rank") <= MAX_SAMPLES)
        .groupBy(*group_keys)
        .agg(F.expr("listagg(value, '|') WITHIN GROUP (ORDER BY value) AS samples"))
    )
    counts = violations.groupBy(*group_keys).agg(F.sum("weight").alias("n_violations"))
    return counts.join(samples, group_keys)


def _find_violations(frame: DataFrameLookup, checks: Sequence[Check]) -> DataFrame:
    if checks[0].table == "statement_rows":
        return _find_sheet_violations(
            frame("statement_rows"), frame("categories"), checks
        )
    return union_all(
        _find_column_violations(frame(check.table), check) for check in checks
    )


def _find_sheet_violations(
    statement_rows: DataFrame, categories: DataFrame, checks: Sequence[Check]
) -> DataFrame:
    """Count sheet violations by value. An unknown category counts once, as it needs one fix."""
    layouts = get_layouts(check.target for check in checks)
    weight = F.when(F.col("check_name") == "relationship", 1).otherwise(F.count("*"))
    return (
        with_violation_flags(
            statement_rows.filter(has_layout(layouts)), categories, layouts
        )
        .selectExpr("layout AS target", _SHEET_VIOLATIONS_EXPR)
        .filter("is_violated")
        .groupBy("check_name", "target", "value")
        .agg(weight.alias("weight"))
    )


def _find_column_violations(df: DataFrame, check: Check) -> DataFrame:
    check_fn = {"unique": check_unique, "not_null": check_not_null}[check.name]
    violation_counts = (
        check_fn(df, [check.target])
        .groupBy(F.col(check.target).cast("string").alias("value"))
        .agg(F.count("*").alias("weight"))
    )
    # Plain literals would be constant-folded, leaving the summary without a join key.
    key_columns = {"check_name": F.lit(check.name), "target": F.lit(check.target)}
    return with_columns_once(violation_counts, key_columns)
