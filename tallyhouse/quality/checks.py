"""Data quality checks that return violating rows or values. An empty result is a pass."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.columns import any_of
from tallyhouse.functions.dates import parse_date
from tallyhouse.functions.text import is_unreadable
from tallyhouse.operators.cells import category_cell, normalise_dates
from tallyhouse.sources.banks import LAYOUTS
from tallyhouse.sources.layouts import Layout

INVALID_DATE = "INVALID_DATE_FORMAT"


def check_date_format(rows: DataFrame, column: str, pattern: str) -> DataFrame:
    """Return rows where `column` has a value that can't be parsed as a date with `pattern`."""
    return rows.filter(is_unreadable(column, parse_date(column, pattern))).select(
        F.lit(INVALID_DATE).alias("validation_error"),
        F.col(column).alias("actual_value"),
        F.lit(pattern).alias("expected_format"),
        "*",
    )


def check_relationship(
    child_df: DataFrame,
    column: str,
    parent_df: DataFrame,
    parent_key: str,
    by: Sequence[str] = (),
) -> DataFrame:
    """Return non-null values of `column` with no matching `parent_key`, with their `occurrences`.

    Values are aggregated before the join so that frequent keys don't cause skew.
    """
    join_key = f"unrecognised_{column}"
    return (
        child_df.filter(F.isnotnull(column))
        .groupBy(*by, F.col(column).alias(join_key))
        .agg(F.count("*").alias("occurrences"))
        .join(
            parent_df.select(F.col(parent_key).alias(join_key)), join_key, "left_anti"
        )
        .select(*by, join_key, "occurrences")
    )


def check_not_null(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each row once per null value in `columns`, naming the column in `column_name`."""
    null_columns = F.array(*(F.when(F.isnull(name), name) for name in columns))
    return (
        rows.filter(any_of(F.isnull(name) for name in columns))
        .withColumn("column_name", F.explode(null_columns))
        .filter("column_name IS NOT NULL")
    )


def check_unique(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return duplicate values of `key` with `n_records`. Keys containing a null are ignored."""
    counts_df = (
        rows.dropna(subset=list(key)).groupBy(*key).agg(F.count("*").alias("n_records"))
    )
    return counts_df.filter("n_records > 1")


def check_statement_dates(
    rows: DataFrame, layouts: Sequence[Layout] = LAYOUTS
) -> DataFrame:
    """Return raw statement rows whose date doesn't match their layout's date pattern."""
    invalid_df = normalise_dates(rows, layouts).filter(
        is_unreadable("date_text", "local_date")
    )
    return invalid_df.select(
        "row_id",
        "household_id",
        "layout",
        F.lit(INVALID_DATE).alias("validation_error"),
        F.col("date_text").alias("actual_value"),
        F.col("date_pattern").alias("expected_format"),
        "cells",
    )


def check_statement_categories(
    rows: DataFrame, categories_df: DataFrame, layouts: Sequence[Layout] = LAYOUTS
) -> DataFrame:
    """Return manually entered categories that are missing from the category list, per layout."""
    categorised_df = rows.withColumn("category", category_cell(layouts))
    return check_relationship(
        categorised_df, "category", categories_df, "category", by=["layout"]
    )


def with_violation_flags(
    rows: DataFrame, categories_df: DataFrame, layouts: Sequence[Layout] = LAYOUTS
) -> DataFrame:
    """Flag `bad_date`, `null_category` and `unknown_category` on raw rows, in a single pass."""
    lookup_df = categories_df.select("category", F.lit(True).alias("_known")).distinct()
    violation_flags = {
        "bad_date": is_unreadable("date_text", "local_date"),
        "null_category": F.isnull("category"),
        "unknown_category": F.isnotnull("category") & F.isnull("_known"),
    }
    return (
        normalise_dates(rows, layouts)
        .withColumn("category", category_cell(layouts))
        .join(lookup_df, "category", "left")
        .withColumns(violation_flags)
        .drop("_known")
    )


def count_violations_per_load(flagged_df: DataFrame) -> DataFrame:
    """Count the output of `with_violation_flags` per load date and layout. Supports streaming."""
    return flagged_df.groupBy(F.to_date("loaded_at").alias("load_date"), "layout").agg(
        F.count("*").alias("n_rows"),
        F.count_if("bad_date").alias("n_bad_dates"),
        F.count_if("null_category").alias("n_null_categories"),
        F.count_if("unknown_category").alias("n_unknown_categories"),
    )
