"""The best documents for each query text, by impact vectors in buckets of falling length.

A document's vector holds the impact of every query term it contains: the term's weight times
its saturated, length-normalised frequency, all in whole numbers.  A document scores the sum of
the impacts of a query's terms, the inner product with a vector of ones.  Vectors are searched
in buckets of falling length.  By Cauchy-Schwarz no vector of a bucket scores more than its
greatest length times the query's length, so a bucket that cannot reach a query's present tenth
score is left out for it.  Inside a bucket the query's heaviest coordinates bound what each
vector can still reach, and only those that can enter the ranking are scored in full.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tankline.llm.decontamination import benchmark_blocks
from tankline.llm.tables import id_and_text, read_table, text_bytes, written

TOP = 10
#: Query text searched for at once; its terms and their weights are held by every worker.
BLOCK_BYTES = 4 << 20
BUCKET_ROWS = 2048
#: Coordinates that bound a vector's score before it is computed.
FOCUS = 8
#: Room for rounding in bounds, which are doubles.
SLACK = 1 + 1e-9
#: Stands in for a missing document id, which ranks behind all others.
NO_ID = 2**63 - 1

_TO_TERMS = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or chr(c).isalnum() else 32 for c in range(256))


def terms_of(text: bytes) -> list[bytes]:
    """Runs of ASCII letters, digits and non-ASCII characters of a UTF-8 text, A-Z in lower case."""
    return text.translate(_TO_TERMS).split()


def term_counts(docs: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """`doc_id`, the number of all terms `n`, and the `terms` of the vocabulary with their `counts`."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = shared.value.get
        for batch in batches:
            lengths, terms, counts = [], [], []
            for text in text_bytes(batch.column("text")):
                words = terms_of(text)
                held = Counter(map(number, words))
                held.pop(None, None)
                lengths.append(len(words))
                terms.append(list(held))
                counts.append(list(held.values()))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(lengths, pa.int64()), pa.array(terms, pa.list_(pa.int32())),
                 pa.array(counts, pa.list_(pa.int32()))],
                names=["doc_id", "n", "terms", "counts"],
            )

    return docs.mapInArrow(count, "doc_id long, n long, terms array<int>, counts array<int>")


def term_weight(n_docs: int, df: int) -> int:
    return math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1)))


def _impact_vectors(counted: DataFrame, weights: np.ndarray, n_docs: int, n_terms: int) -> DataFrame:
    """Every row's `impacts`, in the order of its `terms`, and their `length`."""

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            starts = batch.column("terms").offsets.to_numpy()
            terms = batch.column("terms").flatten().to_numpy()
            tf = batch.column("counts").flatten().to_numpy().astype(np.int64)
            m = 100 - 90 + 90 * batch.column("n").to_numpy() * n_docs // n_terms
            impacts = weights[terms] * (1_000_000_000 * tf // (1000 * tf + 8 * np.repeat(m, np.diff(starts))))
            rows = np.repeat(np.arange(len(m)), np.diff(starts))
            squares = np.bincount(rows, impacts.astype(float) ** 2, len(m))
            offsets = pa.array(starts - starts[0], pa.int32())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(np.sqrt(squares)),
                 pa.ListArray.from_arrays(offsets, pa.array(terms)), pa.ListArray.from_arrays(offsets, pa.array(impacts))],
                names=["doc_id", "length", "terms", "impacts"],
            )

    return counted.mapInArrow(weigh, "doc_id long, length double, terms array<int>, impacts array<long>")


class Bucket:
    """Impact vectors of similar length, stored by coordinate."""

    def __init__(self, ids: np.ndarray, lengths: np.ndarray, terms: pa.ListArray, impacts: pa.ListArray):
        self.ids, self.lengths = ids, lengths
        flat = terms.flatten().to_numpy()
        order = np.argsort(flat, kind="stable")
        self.terms = flat[order]
        self.rows = np.repeat(np.arange(len(ids)), np.diff(terms.offsets.to_numpy()))[order]
        self.impacts = impacts.flatten().to_numpy()[order]

    def coordinates(self, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rows and impacts of all vectors in the given coordinates."""
        spans = zip(np.searchsorted(self.terms, terms), np.searchsorted(self.terms, terms, side="right"))
        at = np.concatenate([np.arange(a, b) for a, b in spans])
        return self.rows[at], self.impacts[at]

    def search(self, query: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and exact scores of the vectors that reach `least`; `query` has its heaviest terms first."""
        rows, impacts = self.coordinates(query[:FOCUS])
        impacts = impacts.astype(float)
        known = np.bincount(rows, impacts, len(self.ids))
        left = np.maximum(self.lengths**2 * SLACK - np.bincount(rows, impacts**2, len(self.ids)), 0)
        able = (known + np.sqrt(left * max(len(query) - FOCUS, 0))) * SLACK >= least
        if not able.any():
            return self.ids[:0], np.zeros(0, np.int64)
        rows, impacts = self.coordinates(query)
        kept = able[rows]
        scores = np.zeros(len(self.ids), np.int64)
        np.add.at(scores, rows[kept], impacts[kept])
        found = np.flatnonzero(scores >= least)
        return self.ids[found], scores[found]


@dataclass
class Ranking:
    """The best documents of one query so far; `least` is the score that a further one needs."""

    top: int
    least: int = 1
    ids: np.ndarray = None
    scores: np.ndarray = None

    def add(self, ids: np.ndarray, scores: np.ndarray) -> None:
        if self.ids is not None:
            ids, scores = np.concatenate([self.ids, ids]), np.concatenate([self.scores, scores])
        best = np.lexsort((ids, -scores))[: self.top]
        self.ids, self.scores = ids[best], scores[best]
        if len(best) == self.top:
            self.least = max(self.least, int(self.scores[-1]))


def _best_in_partition(
    queries: list[np.ndarray], least: np.ndarray, top: int, bucket_rows: int
) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Each query's best rows of a partition whose vectors come by falling length."""
    reach = np.sqrt([len(q) for q in queries]) * SLACK

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rankings = [Ranking(top, int(score)) for score in least]
        for batch in batches:
            for start in range(0, len(batch), bucket_rows):
                part = batch.slice(start, bucket_rows)
                lengths = part.column("length").to_numpy()
                able = np.flatnonzero(reach * lengths[0] >= [r.least for r in rankings])
                if not len(able):
                    continue
                bucket = Bucket(part.column("doc_id").to_numpy(), lengths, part.column("terms"), part.column("impacts"))
                for number in able:
                    ids, scores = bucket.search(queries[number], rankings[number].least)
                    if len(ids):
                        rankings[number].add(ids, scores)
        for number, ranking in enumerate(rankings):
            if ranking.ids is not None:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(ranking.ids), number, np.int32)), pa.array(ranking.ids), pa.array(ranking.scores)],
                    names=["query", "doc_id", "score"],
                )

    return run


def _rank_block(
    docs: DataFrame, items: list[tuple[str | None, bytes]], top: int, bucket_rows: int
) -> DataFrame | None:
    """`item_id`, `rank`, `doc_id` and `score` for one block of queries; None if nothing can match."""
    spark = docs.sparkSession
    texts = [sorted(set(terms_of(text))) for _, text in items]
    vocabulary = {term: number for number, term in enumerate(sorted({t for terms in texts for t in terms}))}
    counted = written(term_counts(docs, vocabulary), "term-counts")
    n_docs, n_terms = counted.where("n > 0").agg(F.count("n"), F.coalesce(F.sum("n"), F.lit(0))).first()
    df = np.zeros(len(vocabulary), np.int64)
    for term, held in counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        df[term] = held
    if not df.any():
        return None
    weights = np.array([term_weight(n_docs, int(held)) for held in df])
    numbers = (np.array([vocabulary[t] for t in terms], dtype=np.int64) for terms in texts)
    queries = [terms[np.argsort(-weights[terms], kind="stable")] for terms in numbers]

    found = "query int, doc_id long, score long"
    vectors = _impact_vectors(counted.where(F.size("terms") > 0), weights, n_docs, n_terms)
    # The longest vectors give every partition a score to start from.
    least = np.ones(len(queries), np.int64)
    longest = vectors.orderBy(F.desc("length")).limit(bucket_rows)
    first = longest.mapInArrow(_best_in_partition(queries, least, top, bucket_rows), found).groupBy("query")
    for number, held, score in first.agg(F.count("score"), F.min("score")).collect():
        if held == top:
            least[number] = score
    ordered = vectors.sortWithinPartitions(F.desc("length"))
    best = ordered.mapInArrow(_best_in_partition(queries, least, top, bucket_rows), found)
    order = Window.partitionBy("query").orderBy(F.desc("score"), "doc_id")
    names = spark.createDataFrame([(i, name) for i, (name, _) in enumerate(items)], "query int, item_id string")
    ranked = best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return ranked.join(F.broadcast(names), "query").select(
        "item_id", "rank", F.when(F.col("doc_id") != NO_ID, F.col("doc_id")).alias("doc_id"), "score"
    )


def ranked_documents(
    docs: DataFrame, items: DataFrame, top: int = TOP, block_bytes: int = BLOCK_BYTES, bucket_rows: int = BUCKET_ROWS
) -> DataFrame:
    """The `top` best rows of `docs` for every row of `items`: `item_id`, `rank` from 1, `doc_id`, `score`.

    Only scores above 0 count, and equal scores rank by rising id.  Items come in blocks of
    `block_bytes`, whose terms every worker holds; each block reads the documents once.  Null
    and empty texts have no terms.  Every row of either table counts for itself, also with a
    repeated id; a null `doc_id` ranks behind equal scores.  Empty tables give no rows, further
    columns are ignored, and a very long text costs one worker the list of its words.
    """
    docs = id_and_text(docs).withColumn("doc_id", F.coalesce("doc_id", F.lit(NO_ID)))
    ranked = docs.sparkSession.createDataFrame([], "item_id string, rank int, doc_id long, score long")
    for block in benchmark_blocks(items, block_bytes):
        if (found := _rank_block(docs, block, top, bucket_rows)) is not None:
            ranked = ranked.unionByName(found)
    return ranked.withColumn("item_id", F.col("item_id").cast(items.schema["item_id"].dataType))


def benchmark_search_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents that match each benchmark item best."""
    return ranked_documents(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
