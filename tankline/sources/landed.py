"""The landed logger data as tables.

A landing service records each delivered CSV file in a manifest (`csv_uploads`: one
row per file, with its raw header line) and splits the file's data lines into
`tank_readings` (one all-text row per line, with its file, line number and a global
arrival sequence).  This module reads both and decides, per file, whether its header
carries every required column.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tankline.functions.text import strip_white_space
from tankline.spec import DEFAULT_SPEC, SeriesSpec


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """One Parquet table `<base_dir>/<name>.parquet`."""
    return spark.read.parquet(os.path.join(base_dir, f"{name}.parquet"))


@dataclass(frozen=True)
class LandedTables:
    """The raw reading lines and the manifest of the files they came from."""

    readings: DataFrame
    uploads: DataFrame


def read_landed(spark: SparkSession, base_dir: str) -> LandedTables:
    """`tank_readings` and `csv_uploads` from a folder of Parquet tables."""
    return LandedTables(
        readings=read_table(spark, base_dir, "tank_readings"),
        uploads=read_table(spark, base_dir, "csv_uploads"),
    )


def _trimmed_names(header: Column) -> Column:
    """Header names split on every comma, each stripped of surrounding white space."""
    return F.transform(F.split(header, ",", -1), lambda name: strip_white_space(name))


def file_headers(uploads: DataFrame, header_col: str = "header_text") -> DataFrame:
    """One row per file: its trimmed column names in header order and their number.

    Manifest rows repeated for the same file are copies, so any one of them speaks
    for the file.
    """
    files = uploads.select("upload_id", header_col).dropDuplicates(["upload_id"])
    return files.select(
        "upload_id",
        _trimmed_names(F.col(header_col)).alias("columns"),
    ).withColumn("n_columns", F.size("columns"))


def required_column_check(
    uploads: DataFrame, spec: SeriesSpec = DEFAULT_SPEC, header_col: str = "header_text"
) -> DataFrame:
    """Per file, the required columns its header lacks (declared order) and acceptance.

    Names compare case-sensitively after trimming, so `PH` does not supply `ph`.
    """
    required = F.array(*[F.lit(c) for c in spec.required])
    headers = file_headers(uploads, header_col)
    missing = F.filter(required, lambda name: ~F.array_contains(F.col("columns"), name))
    return headers.select(
        "upload_id",
        missing.alias("missing"),
    ).withColumn("accepted", F.size("missing") == 0)


def rejected_files(uploads: DataFrame, spec: SeriesSpec = DEFAULT_SPEC) -> DataFrame:
    """The `upload_id` of every file whose header lacks a required column."""
    return required_column_check(uploads, spec).where(~F.col("accepted")).select("upload_id")
