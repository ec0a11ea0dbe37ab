"""Reading document tables, shared written tables and broadcasts for the corpus operators."""

from __future__ import annotations

import posixpath

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tankline.operators.sizing import DEFAULT_BROADCAST_ROWS
from tankline.session import run_folder

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")
#: Tells rows apart where ids are null or repeated.
ROW_KEY = "_row_key"
#: Tasks over which rows with the same key are dealt in a shuffled join.
SHARES = 16


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def free_name(df: DataFrame, name: str) -> str:
    """`name`, with underscores added until no column of `df` has it."""
    taken = {column.lower() for column in df.columns}
    while name in taken:
        name += "_"
    return name


def id_and_text(docs: DataFrame, *others: str | Column) -> DataFrame:
    """Only `others`, `doc_id` (long) and `text` (string, null read as empty), whatever else `docs` holds."""
    return docs.select(
        *others,
        F.col("doc_id").cast("long").alias("doc_id"),
        F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"),
    )


def written(df: DataFrame, job: str) -> DataFrame:
    """`df` as a table in the shared work folder: computed once, readable by every executor."""
    path = posixpath.join(run_folder(df.sparkSession, job), "rows")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def with_row_keys(docs: DataFrame, job: str, name: str = ROW_KEY) -> DataFrame:
    """`docs` as a written table with a key of its own, in column `name`, in every row.

    The keys depend on how the rows are dealt out, so only the written table has them for good.
    """
    return written(docs.withColumn(name, F.monotonically_increasing_id()), job)


def text_bytes(column: pa.Array) -> list[bytes]:
    """UTF-8 bytes of every text of an Arrow column."""
    return column.cast(pa.binary()).to_pylist()


def join_spread(
    rows: DataFrame, small: DataFrame, key: str, by: str, how: str = "inner", max_rows: int = DEFAULT_BROADCAST_ROWS
) -> DataFrame:
    """`rows` joined with the written table `small`, which has each value of `key` once.

    Any number of rows may share a key: `small` is broadcast up to `max_rows` rows, and above
    that repeated for each of SHARES shares into which the column `by` deals the rows.
    """
    if small.count() <= max_rows:
        return rows.join(F.broadcast(small), key, how)
    share = F.pmod(F.xxhash64(by), F.lit(SHARES))
    shared = small.withColumn("_share", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(SHARES - 1).cast("long"))))
    return rows.withColumn("_share", share).join(shared, [key, "_share"], how).drop("_share")
