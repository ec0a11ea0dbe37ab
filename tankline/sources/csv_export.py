"""One headed CSV file of any size, read by many tasks.

Spark splits a text file into blocks at line ends.  A quoted cell may hold line breaks, so a
block can begin inside a record.  Quotes are counted per block first: where none is open and
none appears, which is nearly everywhere, each line is a record; the lines of other blocks are
put together into records, also across blocks.  Quotes must be balanced, as CSV requires: after
one that is never closed the rest of the file is a single record.
"""

from __future__ import annotations

import csv

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tankline.operators.sizing import join_checked
from tankline.plans.storage import write_and_read

#: How `from_csv` reads a record: doubled quotes, cells of any length, line breaks kept as they are.
CSV_OPTIONS = {"escape": '"', "multiLine": "true", "maxCharsPerColumn": "-1", "maxColumns": "1000000"}


def _text_lines(spark: SparkSession, path: str) -> DataFrame:
    """Every line with the start of its `block` and its `line`, which rises within a block."""
    return spark.read.text(path, lineSep="\n").select(
        F.col("_metadata.file_block_start").alias("block"), F.monotonically_increasing_id().alias("line"), "value"
    )


def _odd_quotes() -> Column:
    return F.pmod(F.length("value") - F.length(F.replace("value", F.lit('"'))), F.lit(2)).cast("long")


def _joined_records(lines: DataFrame, blocks: DataFrame) -> DataFrame:
    """Records of the blocks that hold quotes or begin inside them (`opened`, 0 or 1)."""
    in_block = Window.partitionBy("block").orderBy("line")
    earlier = in_block.rowsBetween(Window.unboundedPreceding, -1)
    open_before = F.coalesce(F.sum(_odd_quotes()).over(earlier), F.lit(0)) + F.col("opened")
    numbered = join_checked(lines, blocks.select("block", "opened"), "block").withColumn("starts", 1 - F.pmod(open_before, F.lit(2)))
    numbered = numbered.withColumn("record", F.sum("starts").over(in_block))
    # Lines before a block's first record belong to the last record that began before the block.
    held = numbered.groupBy("block").agg(F.max("record").alias("records"))
    before = Window.orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    last = F.last(F.when(F.col("records") > 0, F.struct("block", F.col("records").alias("record"))), ignorenulls=True)
    owners = held.select("block", last.over(before).alias("owner"))
    own = F.when(F.col("record") > 0, F.struct("block", "record")).otherwise(F.col("owner"))
    parts = F.array_sort(F.collect_list(F.struct("block", "line", "value")))
    joined = join_checked(numbered, owners, "block").groupBy(own.alias("own")).agg(parts.alias("parts"))
    text = F.array_join(F.transform("parts", lambda part: part["value"]), "\n")
    return joined.select(F.col("parts")[0]["block"].alias("block"), F.col("parts")[0]["line"].alias("line"), text.alias("value"))


def read_csv_export(spark: SparkSession, path: str, required: tuple[str, ...] = (), optional: tuple[str, ...] = ()) -> DataFrame:
    """The named columns as text and `position`, which orders the records as in the file.

    Names match after trimming; the first of equal names counts.  A required name that the
    header lacks is an error, an optional one gives nulls.  Empty cells are null, quoted or
    not, and blank lines no records.  Lines end in a line feed, with or without a carriage
    return.  The rows do not depend on how the file is divided among tasks.
    """
    lines = _text_lines(spark, path)
    filled = F.when(~F.col("value").isin("", "\r"), F.struct("line", "value"))
    blocks = lines.groupBy("block").agg(F.sum(_odd_quotes()).alias("quotes"), F.min(filled)["value"].alias("first"))
    blocks = write_and_read(spark, blocks, "csv_blocks")
    earlier = Window.orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.withColumn("opened", F.pmod(F.coalesce(F.sum("quotes").over(earlier), F.lit(0)), F.lit(2)))
    header = (blocks.where("first is not null").agg(F.min_by("first", "block")).first()[0] or "").removesuffix("\r")
    names = [name.strip() for name in next(csv.reader([header.removeprefix("﻿")]), [])]
    if missing := [name for name in required if name not in names]:
        raise ValueError(f"{path} lacks the required columns {', '.join(missing)}")

    quoted = blocks.where("quotes > 0 or opened > 0")
    records = lines
    if not quoted.isEmpty():
        plain = join_checked(lines, quoted.select("block"), "block", "left_anti")
        records = plain.unionByName(_joined_records(lines, quoted))
    records = records.withColumn("value", F.regexp_replace("value", r"\r\z", ""))
    records = records.where((F.col("value") != "") & (F.col("value") != header))
    schema = ", ".join(f"c{i} string" for i in range(len(names)))
    # A generator's columns are computed once; a plain struct would be parsed again for each use of a cell.
    parsed = F.inline(F.array(F.from_csv("value", schema, CSV_OPTIONS)))
    cells = records.select(F.struct("block", "line").alias("position"), parsed)

    def cell(name: str) -> Column:
        text = F.col(f"c{names.index(name)}") if name in names else F.lit(None).cast("string")
        return F.when(text != "", text).alias(name)

    return cells.select(*[cell(name) for name in (*required, *optional)], "position")
