"""Token counts of documents by looking up the pieces of their text.

Two tiers answer for a piece: a table of the corpus's most frequent pieces and their token
counts, broadcast to all workers, and each worker's own cache, where a piece that the table
lacks is encoded once.  No piece is ever shuffled; only bounded summaries of frequent pieces
travel, one per task.
"""

from __future__ import annotations

import pickle
from collections import Counter
from collections.abc import Iterator
from itertools import chain

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from tankline.llm.pieces import LONGEST_CACHED, split_pieces, tokenizer_file, worker_encoder
from tankline.llm.tables import id_and_text, read_table

#: Pieces in the broadcast table; it holds a short text and a number for each.
FREQUENT_PIECES = 50_000
#: Different pieces that a task counts at a time before it keeps only the most frequent.
COUNTED_PIECES = 400_000
#: Documents above this many tokens do not fit one context window.
TOKEN_LIMIT = 1024


def most_frequent(counts: Counter, size: int) -> Counter:
    """The `size` most frequent pieces; ties go to the smaller piece, so that reruns agree."""
    return Counter(dict(sorted(counts.items(), key=lambda x: (-x[1], x[0]))[:size])) if len(counts) > size else counts


def frequent_pieces(docs: DataFrame, size: int = FREQUENT_PIECES) -> list[str]:
    """The most frequent pieces of all texts, from mergeable summaries of `size` pieces per task.

    The summaries are merged in a tree, so neither a task nor the driver sees more than a few.
    Counts are lower bounds: which pieces are listed affects speed alone.
    """

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()
        for batch in batches:
            counts.update(chain.from_iterable(split_pieces(text)[1] for text in batch.column("text").to_pylist()))
            if len(counts) > COUNTED_PIECES:
                counts = most_frequent(counts, size)
        yield pa.RecordBatch.from_arrays([pa.array([pickle.dumps(most_frequent(counts, size))])], names=["summary"])

    def merge(a: bytes, b: bytes) -> bytes:
        return pickle.dumps(most_frequent(pickle.loads(a) + pickle.loads(b), size))

    summaries = docs.select("text").mapInArrow(summarise, "summary binary").rdd.map(lambda row: bytes(row[0]))
    return list(pickle.loads(summaries.treeReduce(merge, depth=3))) if summaries.getNumPartitions() else []


def count_tokens(docs: DataFrame, tokenizer: str, frequent: int = FREQUENT_PIECES) -> DataFrame:
    """`doc_id`, `n_bytes` and `n_tokens` of every document's whole text.

    The counts are those of the tokenizer file at `tokenizer`, without special tokens added.
    A null text counts as empty and has no tokens; repeated rows are counted one by one, and
    further columns are ignored.
    """
    docs = id_and_text(docs)
    pieces = [p for p in frequent_pieces(docs, frequent) if len(p) <= LONGEST_CACHED and " " not in p]
    table = docs.sparkSession.sparkContext.broadcast(_lengths(pieces, tokenizer))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, lengths = worker_encoder(tokenizer), table.value
        for batch in batches:
            cut = [split_pieces(text) for text in batch.column("text").to_pylist()]
            missed = {p for _, rest in cut for p in rest if p not in lengths}
            own = encoder.lengths(missed)
            tokens = []
            for first, rest in cut:
                n = len(encoder.ids_alone(first)) // 4 if first else 0
                tokens.append(n + sum([lengths[p] if p in lengths else own[p] for p in rest]))
            sizes = [x or 0 for x in pc.binary_length(batch.column("text")).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(tokens, pa.int64())],
                names=["doc_id", "n_bytes", "n_tokens"],
            )

    return docs.mapInArrow(count, "doc_id long, n_bytes long, n_tokens long")


def _lengths(pieces: list[str], tokenizer: str) -> dict[str, int]:
    return dict(worker_encoder(tokenizer).lengths(set(pieces)))


def document_tokens_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds one context window."""
    counts = count_tokens(read_table(spark, tables_dir, "documents"), tokenizer_file())
    return counts.withColumn("over_limit", counts.n_tokens > TOKEN_LIMIT)
