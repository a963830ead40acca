"""Input tables and their explicit schemas. Schemas are never inferred."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.functions.frames import create_literal_df
from tallyhouse.sources import files

# Ordered column names for each investment snapshot sheet. All values are entered manually.
HOLDING_CELLS = {
    "sgd_holdings": (
        "snapshot_date",
        "market_sgd",
        "base_sgd",
        "investment",
        "is_redeemed",
    ),
    "usd_holdings": (
        "snapshot_date",
        "market_usd",
        "base_usd",
        "base_sgd",
        "investment",
    ),
    "priced_holdings": (
        "snapshot_date",
        "counter",
        "market_unit_price_sgd",
        "quantity",
        "base_sgd",
        "is_redeemed",
    ),
    "lending_holdings": (
        "snapshot_date",
        "principal_sgd",
        "acc_balance_sgd",
        "outstanding_principle_sgd",
        "expected_returns_sgd",
        "investment",
        "is_redeemed",
    ),
    "dual_holdings": (
        "snapshot_date",
        "market_usd",
        "base_usd",
        "market_hkd",
        "base_hkd",
        "base_sgd",
        "investment",
        "is_redeemed",
    ),
}


def _holdings_schema(cells: tuple[str, ...]) -> str:
    string_fields = ", ".join(f"{cell} STRING" for cell in cells)
    return f"snapshot_id BIGINT, household_id BIGINT, {string_fields}, loaded_at TIMESTAMP_NTZ"


SCHEMAS = {
    "statement_rows": (
        "row_id BIGINT, household_id BIGINT, layout STRING, cells ARRAY<STRING>, "
        "loaded_at TIMESTAMP_NTZ"
    ),
    "statement_files": (
        "file_id BIGINT, household_id BIGINT, layout STRING, csv_text STRING, "
        "loaded_at TIMESTAMP_NTZ"
    ),
    "cell_edits": (
        "edit_id BIGINT, row_id BIGINT, cell_name STRING, new_value STRING, edited_at TIMESTAMP_NTZ"
    ),
    "ledger_entries": (
        "entry_id BIGINT, household_id BIGINT, bank_source STRING, local_date DATE, "
        "local_currency STRING, local_amount DOUBLE, category STRING, description STRING, "
        "loaded_at TIMESTAMP_NTZ"
    ),
    **{name: _holdings_schema(cells) for name, cells in HOLDING_CELLS.items()},
    "eur_quotes": "source_currency STRING, target_currency STRING, quote_date DATE, amount DOUBLE",
    "sgd_rate_sheet": "line_no BIGINT, cells ARRAY<STRING>",
    "categories": (
        "line_no BIGINT, category STRING, category2 STRING, category3 STRING, "
        "fixed_vs_variable STRING"
    ),
}


@dataclass(frozen=True)
class Inputs:
    """A reader for input tables, each stored in `folder` as a `<name>.parquet` file or folder.

    If `folder` is None, every input table reads as empty.
    """

    spark: SparkSession
    folder: str | None

    def path(self, name: str) -> str:
        """Return the path of an input table."""
        if self.folder is None:
            raise ValueError(f"A folder of inputs is needed for {name}.")
        return f"{self.folder}/{name}.parquet"

    def read(self, name: str) -> DataFrame:
        """Read an input table as a batch DataFrame."""
        if self.folder is None:
            return create_literal_df(self.spark, [], SCHEMAS[name])
        return self.spark.read.schema(SCHEMAS[name]).parquet(self.path(name))

    def stream(self, name: str, files_per_batch: int = 1000) -> DataFrame:
        """Read an input table as a stream of its existing and newly added files."""
        path = self.path(name)
        if files.is_file(self.spark, path):
            # The file stream source requires a folder or glob, so match a single file with a glob.
            path = f"{self.folder}/{{{name}.parquet}}"
        reader = self.spark.readStream.schema(SCHEMAS[name])
        return reader.option("maxFilesPerTrigger", files_per_batch).parquet(path)
