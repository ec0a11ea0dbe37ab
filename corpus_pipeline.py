"""From raw documents to packed training sequences, stage by stage.

Every stage takes the documents its predecessor kept and is written before the next begins,
so a lost executor costs no more than the stage it was working on.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tankline.llm.decontamination import without_leaks
from tankline.llm.near_duplicates import without_near_duplicates
from tankline.llm.packing import pack_documents
from tankline.llm.pieces import tokenizer_file
from tankline.llm.quality_rules import keep_good
from tankline.llm.substring_dedup import without_repeats
from tankline.llm.tables import read_table
from tankline.session import run_folder


def quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that are too short, repetitive or far outside their source's habits."""
    return keep_good(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the first document of each group of near duplicates."""
    return without_near_duplicates(docs)


def repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut passages of 35 words or more that occur more than once; texts left without words go."""
    return without_repeats(docs).where(F.col("text").rlike(r"[^\x20\x09-\x0D]"))


def decontamination(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold ten consecutive words of a benchmark item."""
    return without_leaks(docs, read_table(spark, tables_dir, "benchmark"))


def packing(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Pack the token ids of all remaining documents into sequences of 2048."""
    return pack_documents(docs, tokenizer_file(), with_ids=True)


STAGES = [
    ("quality rules", quality),
    ("near duplicates", near_duplicates),
    ("repeated passages", repeated_passages),
    ("decontamination", decontamination),
    ("packing", packing),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the documents of `tables_dir`; every result is kept in the run's folder."""
    folder, docs = run_folder(spark, "corpus"), read_table(spark, tables_dir, "documents")
    for number, (name, stage) in enumerate(STAGES, start=1):
        path = posixpath.join(folder, f"{number} {name}".replace(" ", "-"))
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
