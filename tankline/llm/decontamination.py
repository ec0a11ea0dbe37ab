"""Finding benchmark passages in documents by Wu-Manber search over words.

Every benchmark item gives windows of WINDOW consecutive words; a shorter item is one window
of its own length.  Windows of one length form a pattern set with a shift table: for each
block of two neighbouring words, how far the search may move on because no window could end
sooner.  Where the shift is zero the block is the end of some window; the windows of that
suffix bucket are then compared word by word.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from itertools import chain

import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tankline.llm.tables import ROW_KEY, id_and_text, read_table, text_bytes, with_row_keys, written

#: Consecutive words that count as a leak.
WINDOW = 10
#: Benchmark bytes that are searched for at a time; a worker's tables take some 90 times as much memory.
BLOCK_BYTES = 2_000_000
#: Lower-cases A-Z; every other ASCII character but a-z and 0-9 separates words.
WORD_BYTES = bytes(
    b + 32 if 65 <= b <= 90 else b if b >= 128 or 97 <= b <= 122 or 48 <= b <= 57 else 32 for b in range(256)
)


def words_of(text: bytes) -> list[bytes]:
    return text.translate(WORD_BYTES).split()


class PatternSet:
    """Windows of one length, ready to be searched for."""

    def __init__(self, length: int, windows: dict[tuple[bytes, ...], list[str]]):
        self.length, self.block = length, min(2, length)
        self.shift: dict[tuple[bytes, ...], int] = {}
        self.suffixes: dict[tuple[bytes, ...], list[tuple[tuple[bytes, ...], list[str]]]] = defaultdict(list)
        for window, items in windows.items():
            for end in range(self.block, length + 1):
                key = window[end - self.block : end]
                self.shift[key] = min(self.shift.get(key, length), length - end)
            self.suffixes[window[-self.block :]].append((window, items))
        self.farthest = length - self.block + 1

    def search(self, words: list[bytes]) -> Iterator[tuple[int, list[str]]]:
        """Start of each occurrence with the items that hold the window."""
        length, shift, farthest, end = self.length, self.shift, self.farthest, self.length
        while end <= len(words):
            key = tuple(words[end - self.block : end])
            if step := shift.get(key, farthest):
                end += step
                continue
            for window, items in self.suffixes[key]:
                if words[end - length] == window[0] and tuple(words[end - length : end]) == window:
                    yield end - length, items
            end += 1


def pattern_sets(items: Iterable[tuple[str | None, bytes]], window: int = WINDOW) -> list[PatternSet]:
    """The pattern sets of benchmark items given as (id, text); items without words have none."""
    by_length: dict[int, dict[tuple[bytes, ...], list[str]]] = defaultdict(dict)
    for item, text in items:
        words = tuple(words_of(text))
        length = min(window, len(words))
        for start in range(len(words) - length + 1 if length else 0):
            holders = by_length[length].setdefault(words[start : start + length], [])
            if item not in holders:
                holders.append(item)
    return [PatternSet(length, windows) for length, windows in sorted(by_length.items())]


def find_hits(words: list[bytes], sets: list[PatternSet]) -> tuple[list[tuple[int, int]], set[str]]:
    """The word spans [start, end) covered by occurrences, merged, and the ids of items found."""
    spans, items = [], set()
    for patterns in sets:
        for start, holders in patterns.search(words):
            spans.append((start, start + patterns.length))
            items.update(holders)
    return merged(spans), items - {None}


def merged(spans: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    out: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((start, end))
    return out


HITS = T.StructType([
    T.StructField("doc_id", T.LongType()),
    T.StructField("n_words", T.LongType()),
    T.StructField("spans", T.ArrayType(T.ArrayType(T.LongType()))),
    T.StructField("items", T.ArrayType(T.StringType())),
])


def _search_block(docs: DataFrame, items: list[tuple[str | None, bytes]], window: int) -> DataFrame:
    """The HITS of every row, after its columns other than `doc_id` and `text`."""
    kept = [f for f in docs.schema.fields if f.name not in ("doc_id", "text")]
    schema = T.StructType([*kept, *HITS])
    shared = docs.sparkSession.sparkContext.broadcast(items)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sets = pattern_sets(shared.value, window)
        for batch in batches:
            counts, spans, found = [], [], []
            for text in text_bytes(batch.column("text")):
                words = words_of(text)
                hits, held = find_hits(words, sets)
                counts.append(len(words))
                spans.append([list(s) for s in hits])
                found.append(sorted(held))
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(f.name) for f in kept), batch.column("doc_id"), pa.array(counts, pa.int64()),
                 pa.array(spans, pa.list_(pa.list_(pa.int64()))), pa.array(found, pa.list_(pa.string()))],
                names=schema.fieldNames(),
            )

    return docs.mapInArrow(search, schema)


def benchmark_blocks(benchmark: DataFrame, block_bytes: int = BLOCK_BYTES) -> Iterator[list[tuple[str | None, bytes]]]:
    """The benchmark's (item_id, text) rows in blocks of about `block_bytes`.

    Rows without a text have no words and are left out.
    """
    items = benchmark.select(
        F.col("item_id").cast("string").alias("item_id"), F.col("text").cast("string").cast("binary").alias("text")
    ).dropna(subset="text")
    total = items.agg(F.coalesce(F.sum(F.length("text") + F.length(F.coalesce("item_id", F.lit("")))), F.lit(0))).first()[0]
    blocks = -(-total // block_bytes)
    if blocks > 1:
        items = written(items.withColumn("block", F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks))), "benchmark")
    for block in range(blocks):
        rows = items.where(F.col("block") == block) if blocks > 1 else items
        yield [(r["item_id"], bytes(r["text"])) for r in rows.collect()]


def find_leaks(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """For every row of `docs` its `doc_id`, `n_words`, the covered word `spans` and the `items` found.

    Each benchmark block is searched for in all documents; with one block, the usual case,
    nothing is shuffled.  With several, the documents are written once with a key in every row,
    by which the blocks' hits are put together.  Null or empty texts have no words and no hits,
    an empty benchmark gives no hits, and further columns of either table are ignored.  Passages
    of an item without an id are covered like others, but name no item.
    """
    docs = id_and_text(docs)
    blocks = benchmark_blocks(benchmark, block_bytes)
    first, second = next(blocks, []), next(blocks, None)
    if second is None:
        return _search_block(docs, first, window)
    docs = with_row_keys(docs, "keyed-documents")
    every = _search_block(docs, first, window)
    for block in chain([second], blocks):
        every = every.unionByName(_search_block(docs, block, window))
    merge = F.udf(lambda spans: [list(s) for s in merged(map(tuple, spans))], HITS["spans"].dataType)
    return every.groupBy(ROW_KEY, "doc_id", "n_words").agg(
        merge(F.flatten(F.collect_list("spans"))).alias("spans"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items"),
    ).drop(ROW_KEY)


def without_leaks(
    docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """The documents that hold no benchmark window, with all their columns unchanged.

    The text alone decides, so rows with a null or repeated id are judged one by one, and those
    without a text stay.  With several benchmark blocks the remaining documents are written
    after each, so that no worker holds more than one block.
    """
    for number, items in enumerate(benchmark_blocks(benchmark, block_bytes)):
        docs = written(docs, "remaining-documents") if number else docs
        docs = docs.where(~_holds_any(docs.sparkSession.sparkContext.broadcast(items), window)(F.col("text")))
    return docs


def _holds_any(items: Broadcast, window: int) -> Callable[[Column], Column]:
    @F.pandas_udf("boolean")
    def holds_any(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        sets = pattern_sets(items.value, window)
        for texts in batches:
            words = (words_of((text or "").encode()) for text in texts)
            yield pd.Series([any(next(s.search(w), None) for s in sets) for w in words], dtype=bool)

    return holds_any


def benchmark_leaks_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document is benchmark text, and of which items."""
    hits = find_leaks(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
    n_hit = F.aggregate("spans", F.lit(0).cast("long"), lambda n, span: n + span[1] - span[0])
    return hits.select(
        "doc_id", "n_words", n_hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (n_hit > 0).alias("contaminated"),
    )
