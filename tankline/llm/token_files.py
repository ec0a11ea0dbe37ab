"""Token ids of a corpus as Parquet files that can be read in part.

A corpus is a folder with two tables.  `tokens` has one row per document in ascending
`doc_id` order over its files: the document's ids as a list column, their number, and where
they start within the file.  `files` says how many ids lie before each file.  Ids are
dictionary-encoded; the rising numbers are delta-encoded.  Small row groups and pages with
Parquet's page index let a reader fetch the ids of a few documents, or only the metadata.
"""

from __future__ import annotations

import posixpath
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from tankline.llm.pieces import tokenizer_file, worker_encoder
from tankline.llm.tables import id_and_text, read_table
from tankline.session import run_folder

#: Id put after every document.
END_ID = 0
ROW_GROUP_BYTES = 32 << 20
PAGE_BYTES = 256 << 10
#: Writer settings: format version 2 delta-encodes numbers that have no dictionary.
ENCODING = {
    "parquet.writer.version": "v2",
    "parquet.enable.dictionary": "false",
    "parquet.enable.dictionary#ids.list.element": "true",
    "parquet.block.size": str(ROW_GROUP_BYTES),
    "parquet.page.size": str(PAGE_BYTES),
}


def write_tokens(docs: DataFrame, path: str, tokenizer: str, end_id: int = END_ID) -> None:
    """Encode every whole text and write the corpus to the new folder `path`.

    A null text is empty: its row holds the end id alone.  Rows without an id come first;
    rows that share an id lie next to each other.  Further columns are left out.
    """
    end = np.array([end_id], dtype="<u4").tobytes()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, before, file = worker_encoder(tokenizer), 0, TaskContext.get().partitionId()
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                part = batch.slice(at, 1000)
                rows = [ids + end for ids in encoder.encode(part.column("text").to_pylist())]
                lengths = np.fromiter((len(ids) // 4 for ids in rows), np.int64, len(rows))
                ends = np.cumsum(lengths)
                ids = pa.ListArray.from_arrays(
                    pa.array(np.concatenate([[0], ends]), pa.int32()),
                    pa.array(np.frombuffer(b"".join(rows), dtype="<i4")),
                )
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(np.full(len(rows), file, np.int32)),
                     pa.array(before + ends - lengths), pa.array(lengths), ids],
                    names=["doc_id", "file", "start_in_file", "n_tokens", "ids"],
                )
                before += int(ends[-1])

    ordered = id_and_text(docs).repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    rows = ordered.mapInArrow(encode, "doc_id long, file int, start_in_file long, n_tokens long, ids array<int>")
    rows.write.options(**ENCODING).parquet(posixpath.join(path, "tokens"))
    spark = docs.sparkSession
    sizes = spark.read.parquet(posixpath.join(path, "tokens")).groupBy("file").agg(F.sum("n_tokens").alias("n_tokens"))
    before = F.sum("n_tokens").over(W.orderBy("file").rowsBetween(W.unboundedPreceding, -1))
    files = sizes.select("file", F.coalesce(before, F.lit(0)).alias("tokens_before"))
    files.coalesce(1).write.parquet(posixpath.join(path, "files"))


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """The written corpus: `doc_id`, `start` (ids of all documents before), `n_tokens`, `ids`.

    Select only the columns you need: the ids are not read for metadata, and a filter on
    `doc_id` skips the row groups and pages of other documents.
    """
    tokens = spark.read.parquet(posixpath.join(path, "tokens"))
    files = spark.read.parquet(posixpath.join(path, "files"))
    return tokens.join(files, "file").select(
        "doc_id", (F.col("tokens_before") + F.col("start_in_file")).alias("start"), "n_tokens", "ids"
    )


def with_checksums(tokens: DataFrame) -> DataFrame:
    """Replace `ids` by `ids_crc32`, the CRC-32 of the ids as little-endian 32-bit integers."""

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("ids")
            offsets, data = ids.offsets.to_numpy(), memoryview(ids.values.to_numpy().astype("<i4", copy=False)).cast("B")
            sums = [zlib.crc32(data[a * 4 : b * 4]) for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist())]
            columns = [batch.column(c) for c in ("doc_id", "start", "n_tokens")]
            yield pa.RecordBatch.from_arrays(
                [*columns, pa.array(sums, pa.int64())], names=["doc_id", "start", "n_tokens", "ids_crc32"]
            )

    return tokens.mapInArrow(digest, "doc_id long, start long, n_tokens long, ids_crc32 long")


def corpus_token_files_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the corpus as token files, read them back and report each document's ids."""
    path = posixpath.join(run_folder(spark, "tokens"), "corpus")
    write_tokens(read_table(spark, tables_dir, "documents"), path, tokenizer_file())
    return with_checksums(read_tokens(spark, path))
