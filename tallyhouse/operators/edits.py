"""Apply manual cell edits to raw statement rows and compute the resulting row changes."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.money import zero_if_null
from tallyhouse.operators.cells import cell_names, pad_or_truncate
from tallyhouse.sources.banks import LAYOUTS
from tallyhouse.sources.layouts import Layout


def apply_cell_edits(
    rows: DataFrame, edits: DataFrame, layouts: Sequence[Layout] = LAYOUTS
) -> DataFrame:
    """Apply each cell's latest edit, resize rows to their layout and add `n_cells_edited`.

    Edits may arrive out of order or duplicated. `applied_edits` tracks the edits applied to a row.
    No edit is applied twice, so a replay never overwrites a later change to its cell.
    """
    names, latest = F.col("_names"), F.col("_latest")
    if "applied_edits" not in rows.columns:
        rows = rows.withColumn("applied_edits", F.lit(None).cast("array<bigint>"))

    def apply_edit(name: Column, index: Column) -> Column:
        applied_ids = F.coalesce("applied_edits", F.array())
        is_new = ~F.array_contains(applied_ids, latest[name]["edit_id"])
        return F.when(is_new, latest[name]["new_value"]).otherwise(
            F.get("cells", index)
        )

    cells = (
        F.when(names.isNull(), F.col("cells"))
        .when(latest.isNull(), pad_or_truncate("cells", F.size(names)))
        .otherwise(F.transform(names, apply_edit))
    )
    matched = F.map_values(
        F.map_filter(latest, lambda name, _: F.array_contains(names, name))
    )
    audit_cols = {
        "n_cells_edited": zero_if_null(F.array_size(matched)),
        "applied_edits": matched["edit_id"],
    }
    return (
        rows.join(_get_latest_edits(edits, layouts), "row_id", "left")
        .withColumn("_names", cell_names(layouts))
        .withColumns({"cells": cells, **audit_cols})
        .drop("_names", "_latest")
    )


def find_unmatched_edits(
    rows: DataFrame, edits: DataFrame, layouts: Sequence[Layout] = LAYOUTS
) -> DataFrame:
    """Return the distinct edits that reference an unknown row or cell, with the `reason`."""
    is_matched = F.array_contains(cell_names(layouts), F.col("cell_name")).eqNullSafe(
        True
    )
    reason = F.when(F.isnull("layout"), "unknown_row").otherwise("unknown_cell")
    joined = edits.join(rows.select("row_id", "layout"), "row_id", "left")
    return (
        joined.filter(~is_matched)
        .select(*edits.columns, reason.alias("reason"))
        .distinct()
    )


def compute_row_changes(
    old: DataFrame, new: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows that differ between two versions of a table with non-null `keys`.

    `change` is `insert` or `update`, with the new values, or `delete`, with the old ones. The
    comparison is null-safe.
    """
    values = F.struct(*(name for name in new.columns if name not in keys))
    joined = old.select(*keys, values.alias("_old")).join(
        new.select(*keys, values.alias("_new")), list(keys), "full"
    )
    output_values = F.coalesce("_new", "_old")
    change = (
        F.when(F.isnull("_old"), "insert")
        .when(F.isnull("_new"), "delete")
        .otherwise("update")
    )
    return joined.filter("NOT _old <=> _new").select(
        *(
            name if name in keys else output_values[name].alias(name)
            for name in new.columns
        ),
        change.alias("change"),
    )


def _get_latest_edits(edits: DataFrame, layouts: Sequence[Layout]) -> DataFrame:
    """Build `_latest`, a map from cell name to latest edit, for each `row_id`.

    Names not in any layout are filtered out first, which bounds the map size for any edit count.
    """
    names = sorted({name for layout in layouts for name in layout.cells})
    latest_edit = F.max_by(
        F.struct("edit_id", "new_value"), F.struct("edited_at", "edit_id")
    )
    return (
        edits.filter(F.col("cell_name").isin(names))
        .groupBy("row_id", "cell_name")
        .agg(latest_edit.alias("edit"))
        .groupBy("row_id")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("cell_name", "edit"))).alias(
                "_latest"
            )
        )
    )
