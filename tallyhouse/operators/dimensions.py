"""The date and category dimensions."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.dates import iso_weekday
from tallyhouse.settings import Period

CATEGORY_HIERARCHY = ("category2", "category3", "fixed_vs_variable")


def generate_date_range(spark: SparkSession, start: date, end: date) -> DataFrame:
    """Generate one `local_date` row per day from `start` to `end`, inclusive."""
    offsets = spark.range(0, (end - start).days + 1, numPartitions=1)
    return offsets.select(
        F.date_add(F.lit(start), F.col("id").cast("int")).alias("local_date")
    )


def calendar(spark: SparkSession, period: Period) -> DataFrame:
    """Build the period's date dimension, with day of week, month and year, and ISO week."""
    return generate_date_range(spark, period.start, period.last_day).select(
        "local_date",
        iso_weekday("local_date").alias("day_of_week_iso"),
        F.dayofmonth("local_date").cast("bigint").alias("day_of_month"),
        F.dayofyear("local_date").cast("bigint").alias("day_of_year"),
        F.weekofyear("local_date").cast("bigint").alias("iso_week_of_year"),
    )


def category_dimension(categories: DataFrame) -> DataFrame:
    """Deduplicate categories, keeping the lowest `line_no`, so joins never fan out transactions."""
    levels = (F.min_by(level, "line_no").alias(level) for level in CATEGORY_HIERARCHY)
    return categories.filter("category IS NOT NULL").groupBy("category").agg(*levels)
