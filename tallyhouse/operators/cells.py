"""Cell lookups for raw statement rows (`layout`, `cells`), whose schema depends on the layout.

All layouts share one table. Instead of one scan or one branch per layout, each row looks up its
layout's settings in a literal map, so the query plan does not grow with the number of layouts.
"""

import json
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.columns import ColumnOrName, case_when
from tallyhouse.functions.dates import parse_date
from tallyhouse.functions.frames import with_columns_once
from tallyhouse.sources.layouts import Layout


def as_raw_rows(sheet: DataFrame, layout: Layout) -> DataFrame:
    """Convert a sheet with one column per layout cell to raw rows, preserving other columns."""
    cells = F.array(*(F.col(name).cast("string") for name in layout.cells))
    return sheet.withColumns({"layout": F.lit(layout.name), "cells": cells}).drop(
        *layout.cells
    )


def get_layout_setting(
    layouts: Sequence[Layout], getter: Callable[[Layout], object], dtype: str
) -> Column:
    """Look up a setting of the row's layout as SQL type `dtype`; null for unlisted layouts."""
    settings_json = json.dumps({layout.name: getter(layout) for layout in layouts})
    return F.from_json(F.lit(settings_json), f"MAP<STRING, {dtype}>")[F.col("layout")]


def has_layout(layouts: Sequence[Layout]) -> Column:
    """Return whether the row's layout is one of `layouts`."""
    return F.col("layout").isin([layout.name for layout in layouts])


def cell_names(layouts: Sequence[Layout]) -> Column:
    """Return the names of the row's cells, in order."""
    return get_layout_setting(layouts, lambda layout: layout.cells, "ARRAY<STRING>")


def cell_position(
    layouts: Sequence[Layout], get_name: Callable[[Layout], str | None]
) -> Column:
    """Return the zero-based index of the cell that `get_name` selects from the row's layout."""
    return get_layout_setting(
        layouts, lambda layout: layout.position(get_name(layout)), "INT"
    )


def cell(layouts: Sequence[Layout], get_name: Callable[[Layout], str | None]) -> Column:
    """Return the cell that `get_name` selects from the row's layout; null if out of bounds."""
    return F.get("cells", cell_position(layouts, get_name))


def category_cell(layouts: Sequence[Layout]) -> Column:
    """Return the manually entered category of a raw row."""
    return cell(layouts, lambda layout: layout.category_cell)


def pad_or_truncate(cells: ColumnOrName, width: Column | int) -> Column:
    """Resize an array of cells to `width` by padding with nulls or truncating."""
    return F.slice(
        F.concat(cells, F.array_repeat(F.lit(None).cast("string"), width)), 1, width
    )


def normalise_dates(rows: DataFrame, layouts: Sequence[Layout]) -> DataFrame:
    """Add the raw `date_text`, its expected `date_pattern` and the parsed `local_date`.

    Patterns without a day resolve to the last day of the month.
    """
    branches = []
    for pattern in dict.fromkeys(layout.date_pattern for layout in layouts):
        dt = parse_date("date_text", pattern)
        branches.append(
            (F.col("date_pattern") == pattern, dt if "d" in pattern else F.last_day(dt))
        )
    extracted = rows.withColumns(
        {
            "date_text": cell(layouts, lambda layout: layout.date_cell),
            "date_pattern": get_layout_setting(
                layouts, lambda layout: layout.date_pattern, "STRING"
            ),
        }
    )
    return with_columns_once(extracted, {"local_date": case_when(branches)})
