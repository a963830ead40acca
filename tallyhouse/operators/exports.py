"""Parse whole-file CSV exports (`csv_text`) into raw rows and validate their headers."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.csv_text import (
    csv_fields,
    split_csv_records,
    first_csv_record,
)
from tallyhouse.functions.frames import union_all, with_columns_once
from tallyhouse.functions.money import zero_if_null
from tallyhouse.functions.text import normalise_text
from tallyhouse.operators.cells import cell_names, pad_or_truncate, get_layout_setting
from tallyhouse.operators.outcomes import NO_TEXT
from tallyhouse.operators.statements import normalise_statements
from tallyhouse.sources.banks import LAYOUTS
from tallyhouse.sources.layouts import Layout

RECORD_IDS = ("file_id", "record_no", "household_id")

CONTENT_SCHEMA = "household_id BIGINT, layout STRING, digest STRING"

_FILE_COLUMNS = ("file_id", "household_id", "layout", "loaded_at")
_CONTENT_KEY = ["household_id", "layout", "digest"]

_RECORDS_PER_CHUNK = 1000


def header_names() -> Column:
    """Return an export's header names, trimmed and lowercased, with spaces replaced by `_`."""
    header = csv_fields(first_csv_record("csv_text"))
    return F.transform(header, lambda name: F.translate(normalise_text(name), " ", "_"))


def file_digests(exports: DataFrame) -> DataFrame:
    """Replace each export's text with its SHA-256 `digest`, which is null if the text is null."""
    return exports.select(*_FILE_COLUMNS, F.sha2("csv_text", 256).alias("digest"))


def record_digests(records: DataFrame) -> DataFrame:
    """Compute a `digest` per file, like `file_digests`, for exports read record by record."""
    hashes = (
        F.xxhash64(F.lit(seed), "record_no", F.to_json("fields")) for seed in range(2)
    )
    digest = F.concat_ws(
        "-", *(F.hex(F.bit_xor(record_hash)) for record_hash in hashes)
    )
    return records.groupBy(*_FILE_COLUMNS).agg(digest.alias("digest"))


def deduplicate_files(files: DataFrame, existing: DataFrame | None = None) -> DataFrame:
    """Keep the earliest `file_digests` row per household, layout and digest not in `existing`."""
    earliest = F.min(F.struct("loaded_at", "file_id")).alias("earliest")
    deduped = files.dropna(subset="digest").groupBy(*_CONTENT_KEY).agg(earliest)
    deduped = (
        deduped
        if existing is None
        else deduped.join(existing, _CONTENT_KEY, "left_anti")
    )
    return deduped.select("earliest.*", *_CONTENT_KEY)


def find_files_without_text(files: DataFrame) -> DataFrame:
    """Return the `file_digests` rows of files with null text, with the rejection `reason`."""
    reason = F.lit(NO_TEXT).alias("reason")
    return files.filter("digest IS NULL").select(
        "file_id", "household_id", "layout", reason
    )


def data_records(exports: DataFrame) -> DataFrame:
    """Explode each export into its non-header records, with a one-based `record_no` and `fields`.

    Parsing a record's fields costs several times as much as shuffling it, so the records of a large
    export are repartitioned across tasks first.
    """
    records = (
        exports.select(
            "*",
            F.posexplode(split_csv_records("csv_text")).alias("record_no", "_record"),
        )
        .drop("csv_text")
        .filter("record_no > 0")
        .repartition("file_id", F.floor(F.col("record_no") / _RECORDS_PER_CHUNK))
    )
    return with_columns_once(records, {"fields": csv_fields("_record")}).drop("_record")


def parse_raw_rows(
    records: DataFrame, layouts: Sequence[Layout] = LAYOUTS
) -> DataFrame:
    """Convert each record to a raw statement row, mapping fields to layout cells by position."""
    expected_width = get_layout_setting(
        layouts, lambda layout: len(layout.cells), "INT"
    )
    return records.select(
        *RECORD_IDS,
        "layout",
        F.size("fields").alias("n_fields"),
        pad_or_truncate("fields", F.coalesce(expected_width, F.size("fields"))).alias(
            "cells"
        ),
    )


def normalise_exports(
    records: DataFrame, accepted: DataFrame, files: DataFrame
) -> DataFrame:
    """Run `normalise_statements` on the `accepted` files and add a row per file without text."""
    rows = normalise_statements(
        parse_raw_rows(records.join(accepted, "file_id", "left_semi"))
    )
    return union_all(
        [rows, find_files_without_text(files).withColumnRenamed("reason", "outcome")]
    )


def check_headers(exports: DataFrame, layouts: Sequence[Layout] = LAYOUTS) -> DataFrame:
    """Validate each export's header against its layout. An invalid file never fails the batch."""
    actual = F.col("_found")
    expected = cell_names(layouts)
    category = get_layout_setting(
        layouts, lambda layout: layout.category_cell, "STRING"
    )
    category_position = F.nullifzero(F.array_position(actual, category)).cast("int")
    status = (
        F.when(actual.isNull(), "unreadable")
        .when(category_position.isNull(), "no_category")
        .when(actual == expected, "ok")
        .when(F.slice(actual, 1, F.size(expected)) == expected, "extra_columns")
        .otherwise("mismatch")
    )
    return exports.withColumn("_found", header_names()).select(
        "file_id",
        "household_id",
        "layout",
        zero_if_null(F.array_size(actual)).alias("n_columns"),
        category_position.alias("category_position"),
        status.alias("status"),
    )
