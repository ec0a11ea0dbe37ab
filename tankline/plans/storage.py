"""Writing job outputs as Parquet tables in the shared work folder.

Writing a result and reading it back also cuts its lineage: later stages and
re-executions after a lost executor start from the written files, not the raw scan.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from tankline.session import run_folder


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> str:
    """Write `df` to `path` as Parquet, replacing what was there."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def write_and_read(spark: SparkSession, df: DataFrame, job: str) -> DataFrame:
    """Write `df` to a fresh run folder of `job` and return the written table."""
    path = write_table(df, run_folder(spark, job))
    return spark.read.parquet(path)


def read_if_present(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet table at `path`, or None if there is no such path; other errors are raised."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return None
        raise
