"""Resample irregular events to one value per reporting date.

Events are first aggregated to at most one row per key and reporting date, then forward-filled.
Window partitions are therefore bounded by the number of dates, even for skewed keys, and no join
between dates and events is needed.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import date, timedelta
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.functions.columns import ColumnOrName, all_of, as_column
from tallyhouse.functions.money import money_sum
from tallyhouse.settings import Period, max_lookup_rows, shuffle_partitions
from tallyhouse.sources.scratch import materialise_to_scratch

# Start dates are broadcast for several concurrent joins, which share one lookup row budget.
_MAX_CONCURRENT_JOINS = 4


@dataclass(frozen=True)
class ReportingDates:
    """Consecutive days or month ends from `first` to `last`, indexed by zero-based step."""

    first: date
    last: date
    monthly: bool = False

    @classmethod
    def daily(cls, period: Period) -> Self:
        """Return every day of the period."""
        return cls(period.start, period.last_day)

    @classmethod
    def closing(cls, period: Period) -> Self:
        """Return only the period's last day."""
        return cls(period.last_day, period.last_day)

    @classmethod
    def month_ends(cls, period: Period) -> Self:
        """Return every month end within the period."""
        return cls(
            period.start, period.as_of.replace(day=1) - timedelta(days=1), monthly=True
        )

    @property
    def count(self) -> int:
        """The number of reporting dates."""
        if self.monthly:
            return (
                (self.last.year - self.first.year) * 12
                + self.last.month
                - self.first.month
                + 1
            )
        return (self.last - self.first).days + 1

    def step_of(self, date_col: str) -> Column:
        """Return the first step on or after `date_col`, or `count` if it is null or past `last`."""
        if self.monthly:
            offset = (
                (F.year(date_col) - self.first.year) * 12
                + F.month(date_col)
                - self.first.month
            )
        else:
            offset = F.datediff(date_col, F.lit(self.first))
        return F.when(
            F.col(date_col) <= self.last, F.greatest(offset, F.lit(0))
        ).otherwise(self.count)

    def date_of(self, step_col: str) -> Column:
        """Convert a step index to its reporting date."""
        if self.monthly:
            return F.last_day(F.add_months(F.lit(self.first), step_col))
        return F.date_add(F.lit(self.first), step_col)

    def calendar(self, spark: SparkSession) -> DataFrame:
        """Build an ordered date spine with one `local_date` per step."""
        steps = spark.range(self.count, numPartitions=1).selectExpr("int(id) AS step")
        return steps.select(self.date_of("step").alias("local_date"))


class StartDates:
    """Per-key start dates (`since`) for matching daily table rows on or after those dates.

    The keys with the earliest start dates are broadcast, up to a row budget. Only the date range
    covered by the remaining keys is shuffled, so earlier history avoids a shuffle at any key count.
    """

    def __init__(
        self, start_dates: DataFrame, keys: Sequence[str], *conditions: Column
    ) -> None:
        key_aliases = {key: f"_start_{key}" for key in keys}
        key_conditions = (
            F.col(key).eqNullSafe(F.col(alias)) for key, alias in key_aliases.items()
        )
        self._matches = all_of(
            [*key_conditions, F.col("local_date") >= F.col("since"), *conditions]
        )
        self._starts = materialise_to_scratch(
            start_dates.withColumnsRenamed(key_aliases), "starts"
        )
        counts = sorted(
            self._starts.dropna(subset="since").groupBy("since").count().collect()
        )
        self._first = counts[0].since if counts else date.max
        row_budget = max_lookup_rows(start_dates.sparkSession) // _MAX_CONCURRENT_JOINS
        self._shuffled_from = None
        for day, count in counts:
            if (row_budget := row_budget - count) < 0:
                self._shuffled_from = day
                break

    def join(self, daily_rows: DataFrame, how: str) -> DataFrame:
        """Return rows on or after their key's start date (`left_semi`) or the rest (`left_anti`)."""
        day = F.col("local_date")
        cutoff = self._shuffled_from
        if how == "left_semi":
            daily_rows = daily_rows.filter(day >= self._first)
        if cutoff is None:
            return daily_rows.join(F.broadcast(self._starts), self._matches, how)
        broadcast_starts = F.broadcast(self._starts.filter(F.col("since") < cutoff))
        history = daily_rows.filter(day.isNull() | (day < cutoff)).join(
            broadcast_starts, self._matches, how
        )
        return history.union(
            daily_rows.filter(day >= cutoff).join(self._starts, self._matches, how)
        )


def running_totals(
    events: DataFrame,
    keys: Sequence[str],
    amounts: Mapping[str, ColumnOrName],
    dates: ReportingDates,
    start_date_col: str | None = None,
) -> DataFrame:
    """Compute unrounded cumulative sums for every key and reporting date (`local_date`).

    `amounts` maps each output column to the amount it sums. Events before the first date form the
    opening balance; undated events and those after the last date contribute only their key. A sum
    is null until its first non-null amount. `start_date_col` optionally gives each key's first date.
    """
    if dates.count == 1 and not start_date_col:
        is_included = F.col("local_date") <= dates.last
        sums = (
            money_sum(F.when(is_included, as_column(amount))).alias(name)
            for name, amount in amounts.items()
        )
        return events.groupBy(*keys, F.lit(dates.last).alias("local_date")).agg(*sums)
    intervals = running_total_intervals(events, keys, amounts, dates, start_date_col)
    keys = [*keys, start_date_col] if start_date_col else keys
    return _explode_intervals(intervals, F.col("_start")).select(
        *keys, dates.date_of("_at").alias("local_date"), *amounts
    )


def running_total_intervals(
    events: DataFrame,
    keys: Sequence[str],
    amounts: Mapping[str, ColumnOrName],
    dates: ReportingDates,
    start_date_col: str | None = None,
) -> DataFrame:
    """Return `running_totals` as one row per key and step interval [`_start`, `_stop`)."""
    keys = [*keys, start_date_col] if start_date_col else keys
    first_step = dates.step_of(start_date_col) if start_date_col else F.lit(0)
    step = F.greatest(dates.step_of("local_date"), first_step)
    step_totals = events.groupBy(*keys, step.alias("_step")).agg(
        *(money_sum(amount).alias(name) for name, amount in amounts.items())
    )
    window = Window.partitionBy(*keys).orderBy("_step")
    cumulative_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)

    # A key's first row also covers the preceding dates, where its sums are still null.
    start = F.when(F.row_number().over(window) == 1, first_step).otherwise(
        F.col("_step")
    )
    intervals = _with_next_step(step_totals, keys, dates).withColumns(
        {
            "_start": start,
            **{name: money_sum(name, cumulative_window) for name in amounts},
        }
    )
    has_begun = F.col("_has_begun")
    return (
        intervals.withColumn("_has_begun", F.explode(F.lit([False, True])))
        .select(
            *keys,
            F.when(has_begun, F.col("_step"))
            .otherwise(F.col("_start"))
            .alias("_start"),
            F.when(has_begun, F.col("_stop")).otherwise(F.col("_step")).alias("_stop"),
            *(F.when(has_begun, F.col(name)).alias(name) for name in amounts),
        )
        .filter("_start < _stop")
    )


def latest_as_of_dates(
    events: DataFrame,
    keys: Sequence[str],
    order_cols: Sequence[str],
    value_cols: Sequence[str],
    dates: ReportingDates,
) -> DataFrame:
    """Return the `value_cols` of each key's latest event, if any, as of every `reporting_date`."""
    latest_per_step = (
        events.filter(F.col("local_date") <= dates.last)
        .groupBy(*keys, dates.step_of("local_date").alias("_step"))
        .agg(F.max_by(F.struct(*value_cols), F.struct(*order_cols)).alias("_latest"))
    )
    forward_filled = _explode_intervals(
        _with_next_step(latest_per_step, keys, dates), F.col("_step")
    )
    return forward_filled.select(
        *keys, "_latest.*", dates.date_of("_at").alias("reporting_date")
    )


def _with_next_step(
    steps: DataFrame, keys: Sequence[str], dates: ReportingDates
) -> DataFrame:
    """Add `_stop`, the step of the key's next row, as the exclusive end of the interval.

    Range partitioning co-locates a household's keys, enabling map-side aggregation and file
    skipping by household, while still splitting large households. The partition count is fixed
    because AQE would otherwise coalesce the small input partitions, leaving a few tasks to
    generate all the dates.
    """
    window = Window.partitionBy(*keys).orderBy("_step")
    repartitioned = steps.repartitionByRange(
        shuffle_partitions(steps.sparkSession), *keys
    )
    return repartitioned.withColumn(
        "_stop", F.lead("_step", 1, dates.count).over(window)
    )


def _explode_intervals(intervals: DataFrame, start: Column) -> DataFrame:
    stop = F.col("_stop")
    return intervals.withColumn(
        "_at", F.explode(F.when(start < stop, F.sequence(start, stop - 1)))
    )
