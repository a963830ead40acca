"""Built-in jobs. Each takes a SparkSession and the input directory, and returns a DataFrame.

Jobs are configured through these session settings:

- `spark.tallyhouse.asOf` and `spark.tallyhouse.calendarStart` bound the period, as `yyyy-MM-dd`.
- `spark.tallyhouse.warehouse` is the root directory for output tables. If unset, every call
  writes to a new scratch directory.

The `sql/` directory holds reference SQL for most jobs, which the tests compare results against.
"""
