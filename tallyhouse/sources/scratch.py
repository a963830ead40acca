"""Working storage that every executor can reach, under the session's `spark.checkpoint.dir`.

All that one application writes lies in one folder there, which may be deleted once it has ended.
"""

import functools
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"


@functools.cache
def _local_temp_dir() -> tempfile.TemporaryDirectory:
    """Return a temporary directory that lasts for the lifetime of this process."""
    return tempfile.TemporaryDirectory(prefix="tallyhouse-", ignore_cleanup_errors=True)


def _shared_scratch_dir(spark: SparkSession) -> str:
    base_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if base_dir:
        return base_dir.rstrip("/")
    if spark.sparkContext.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that all executors share."
        )
    return _local_temp_dir().name


def scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique directory path in scratch storage."""
    app_dir = (
        f"{_shared_scratch_dir(spark)}/tallyhouse-{spark.sparkContext.applicationId}"
    )
    return f"{app_dir}/{prefix}-{uuid.uuid4().hex}"


def materialise_to_scratch(df: DataFrame, prefix: str) -> DataFrame:
    """Write `df` to scratch storage as Parquet and read it back.

    This truncates the lineage, survives executor loss, and gives the planner accurate size stats.
    """
    path = scratch_folder(df.sparkSession, prefix)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
