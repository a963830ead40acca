"""Exchange rate audits for coverage gaps and mismatches between the feed and the rate sheet."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.money import zero_if_null
from tallyhouse.operators.rates import rate_series_window


def find_rate_gaps(rates_df: DataFrame, entries_df: DataFrame) -> DataFrame:
    """Return each date range without a usable rate, with the count of entries left unconverted.

    `rates_df` is the output of `rates_by_reporting_currency`. Gap days are bounded by the calendar
    and joined to the entries with a broadcast equi-join, so only affected entries are shuffled.
    """
    # Gaps and islands: the date minus its row number is constant across consecutive days.
    gap_id = F.date_sub("local_date", F.row_number().over(rate_series_window()))
    gap_days_df = rates_df.filter(zero_if_null("exchange_rate") == 0).withColumn(
        "run", gap_id
    )
    key = ["reporting_currency", "currency", "run"]
    gaps_df = gap_days_df.groupBy(*key).agg(
        F.min("local_date").alias("first_date"),
        F.max("local_date").alias("last_date"),
        F.count("*").alias("n_days"),
    )
    impact_df = (
        entries_df.filter("local_amount IS NOT NULL")
        .withColumnRenamed("local_currency", "currency")
        .join(F.broadcast(gap_days_df), ["currency", "local_date"])
        .groupBy(*key)
        .agg(
            F.count("*").alias("n_entries"),
            F.count_distinct("household_id").alias("n_households"),
        )
    )
    return (
        gaps_df.join(impact_df, key, "left")
        .fillna(0, ["n_entries", "n_households"])
        .drop("run")
    )


def rate_feed_differences(
    feed: DataFrame, sheet: DataFrame, tolerance: float = 0.01
) -> DataFrame:
    """Compare each daily feed rate with that day's mean rate in the manually maintained sheet."""
    key = ["local_date", "currency"]
    status = (
        F.when(zero_if_null("feed_rate") == 0, "no_feed")
        .when(F.isnull("sheet_rate"), "no_sheet")
        .when(F.col("ratio").between(1 - tolerance, 1 + tolerance), "agrees")
        .otherwise("differs")
    )
    return (
        feed.select(*key, F.col("exchange_rate").alias("feed_rate"))
        .join(
            sheet.groupBy(*key).agg(F.avg("exchange_rate").alias("sheet_rate")),
            key,
            "left",
        )
        .withColumn("ratio", F.try_divide("sheet_rate", "feed_rate"))
        .withColumn("status", status)
    )
