"""Groups of documents whose sets of word n-grams overlap, by T-occurrence search.

Two sets can only be similar if they share a known number of their smallest elements, in any
fixed order.  These smallest elements are counted over all documents first, and a document goes
on only if enough of its own occur elsewhere.  Documents then meet where they share one of
their rarest counted elements, and bring their whole sets.

There, every element has an inverted list of the documents that hold it, and a set's partners
are those that occur in at least T of its lists.  DivideSkip finds them: short lists are merged
through a heap, and the few documents seen often enough are looked up in the long ones.
"""

from __future__ import annotations

import heapq
import math
from bisect import bisect_left
from collections import Counter, defaultdict
from collections.abc import Iterator
from itertools import accumulate, groupby, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_digest, xxh64_intdigest

from tankline.llm.components import connected_components
from tankline.llm.tables import id_and_text, join_spread, read_table, text_bytes, written
from tankline.operators.sizing import checked_side

#: Words in a shingle, and the least similarity of linked documents in percent.
SHINGLE_WORDS = 4
LEAST_PERCENT = 85
#: Shingles whose inverted lists a worker holds at once.
BLOCK_SHINGLES = 1 << 20
#: Weight of the longest list's length in the number of lists that are merged, not searched.
MERGE_WEIGHT = 0.001


def shingles(text: bytes, words: int = SHINGLE_WORDS) -> np.ndarray:
    """The set of a UTF-8 text's shingles as rising 64-bit hashes; A-Z count as lower case.

    A text with fewer words is one shingle, a text without words has none.
    """
    parts = text.lower().split()
    if not parts:
        return np.zeros(0, np.int64)
    joined = b" ".join(parts)
    if len(parts) <= words:
        digests = xxh64_digest(joined)
    else:
        starts = [0, *accumulate(len(p) + 1 for p in parts)]
        digests = b"".join(map(xxh64_digest, (joined[a : b - 1] for a, b in zip(starts, starts[words:]))))
    return np.unique(np.frombuffer(digests, ">i8").astype(np.int64))


def least_overlap(size: int, percent: int) -> int:
    """Elements that a set of `size` shares with any set it is linked to."""
    return -(-size * percent // 100)


def least_counted(size: int, percent: int) -> int:
    """Elements that linked sets, the smaller of this `size`, share among their smallest.

    Any number up to the elements they may differ by would do.  A higher one leaves fewer sets
    to compare but more elements to count.
    """
    spare = size - least_overlap(size, percent) + 1
    return min(spare, 8 + spare // 4)


def smallest(elements: np.ndarray, percent: int) -> np.ndarray:
    """The elements among which linked sets share `least_counted` of the smaller set's size."""
    size = len(elements)
    return elements[: size - least_overlap(size, percent) + least_counted(size, percent)]


def shingle_sets(docs: DataFrame, words: int = SHINGLE_WORDS, percent: int = LEAST_PERCENT) -> DataFrame:
    """`doc_id`, `text_key`, the set's `size` and `smallest` elements, and `node`, which equal sets share.

    Sets without elements have a null `node`.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [shingles(text, words) for text in text_bytes(batch.column("text"))]
            nodes = [int(np.uint64(xxh64_intdigest(s.tobytes())).view(np.int64)) if len(s) else None for s in sets]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("text_key"), pa.array(nodes, pa.int64()),
                 pa.array([len(s) for s in sets], pa.int64()),
                 pa.array([smallest(s, percent) for s in sets], pa.list_(pa.int64()))],
                names=["doc_id", "text_key", "node", "size", "smallest"],
            )

    keyed = docs.withColumn("text_key", F.xxhash64("text"))
    return keyed.mapInArrow(run, "doc_id long, text_key long, node long, size long, smallest array<long>")


def _meetings(sets: DataFrame, percent: int) -> DataFrame:
    """`place`, `node`, `size`: all sets that may be linked meet at one place at least.

    A place is an element's smallest node.  Sets go to the places of their rarest counted
    elements, as many as they could have beside the ones they must share.
    """
    counted = sets.select("node", "size", F.explode("smallest").alias("element"))
    elements = counted.groupBy("element").agg(
        F.count("node").alias("held"), F.min("node").alias("place"), F.max("node").alias("last")
    )
    found = counted.join(elements.where("place <> last").drop("last"), "element")
    # Copies of a set have the same elements, so a row here is never longer than one document.
    by_set = found.groupBy("node", "size").agg(F.array_sort(F.collect_set(F.struct("held", "element", "place"))).alias("e"))
    smallest_partner = F.expr(f"(size * {percent} + 99) div 100")
    spare = F.expr(f"partner - (partner * {percent} + 99) div 100 + 1")
    needed = F.least("spare", F.expr("8 + spare div 4"))
    by_set = by_set.withColumn("partner", smallest_partner).withColumn("spare", spare).withColumn("needed", needed)
    to_places = by_set.where(F.size("e") >= F.col("needed"))
    rarest = F.slice("e", 1, (F.size("e") - F.col("needed") + 1).cast("int"))
    places = F.explode(F.array_distinct(F.transform(rarest, lambda e: e["place"])))
    return to_places.select(places.alias("place"), "node", "size")


def _texts_of(nodes: DataFrame, sets: DataFrame, docs: DataFrame) -> DataFrame:
    """The `text` of one document of every node; texts take less room than their sets."""
    wanted = sets.groupBy("node").agg(F.min("text_key").alias("text_key")).join(nodes, "node", "left_semi")
    texts = join_spread(docs.withColumn("text_key", F.xxhash64("text")), written(wanted, "set-texts"), "text_key", "doc_id")
    return written(texts.groupBy("node").agg(F.first("text").alias("text")), "texts")


class InvertedLists:
    """For every element the numbers of the sets that hold it, searched by DivideSkip."""

    def __init__(self, sets: list[np.ndarray], percent: int):
        self.sizes, self.percent = [len(s) for s in sets], percent
        _, lists = np.unique(np.concatenate(sets), return_inverse=True)
        order = np.argsort(lists, kind="stable")
        self.holders = np.repeat(np.arange(len(sets)), self.sizes)[order].tolist()
        self.ends = np.cumsum(np.bincount(lists))
        self.lists = np.split(lists, np.cumsum(self.sizes)[:-1])

    def partners(self, number: int) -> list[int]:
        """The sets that are linked to the set of this number."""
        size, percent = self.sizes[number], self.percent
        own = self.lists[number]
        ends = self.ends[own]
        starts = np.where(own > 0, self.ends[own - 1], 0)
        lengths = ends - starts
        least = least_overlap(size, percent)
        shared = np.flatnonzero(lengths > 1)
        if len(shared) < least:
            return []
        shared = shared[np.argsort(lengths[shared], kind="stable")]
        n_long = min(int(least / (MERGE_WEIGHT * math.log2(lengths[shared[-1]]) + 1)), least - 1)
        spans = list(zip(starts[shared].tolist(), ends[shared].tolist()))
        short, long = spans[: len(spans) - n_long], spans[len(spans) - n_long :]
        holders, found = self.holders, []
        for other, seen in groupby(heapq.merge(*(holders[a:b] for a, b in short))):
            overlap = sum(1 for _ in seen)
            needed = -(-percent * (size + self.sizes[other]) // (100 + percent))
            if other == number or overlap < least - n_long or needed > min(size, self.sizes[other]):
                continue
            for left, (a, b) in zip(range(len(long), 0, -1), long):
                if overlap + left < needed:
                    break
                at = bisect_left(holders, other, a, b)
                overlap += at < b and holders[at] == other
            if overlap >= needed:
                found.append(other)
        return found


def links_in_block(places: np.ndarray, nodes: np.ndarray, sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links that connect all sets connected by similarity at the same place.

    A set already reached from another is searched for only if its place still falls into
    several parts and it is outside the largest, so a large group of near copies costs few
    searches.
    """
    nodes, first, number = np.unique(nodes, return_index=True, return_inverse=True)
    index = InvertedLists([sets[i] for i in first], percent)
    root, reached, searched, links = list(range(len(nodes))), set(), set(), []

    def find(n: int) -> int:
        while root[n] != n:
            root[n] = n = root[root[n]]
        return n

    def search(n: int) -> None:
        searched.add(n)
        for other in index.partners(n):
            reached.add(other)
            a, b = find(n), find(other)
            if a != b:
                root[b] = a
                links.append((int(nodes[n]), int(nodes[other])))

    for n in number.tolist():
        if n not in reached and n not in searched:
            search(n)
    members = defaultdict(set)
    for place, n in zip(places.tolist(), number.tolist()):
        members[place].add(n)
    for group in members.values():
        parts = Counter(map(find, group))
        if len(parts) > 1:
            largest = parts.most_common(1)[0][0]
            for n in [n for n in group if find(n) != largest and n not in searched]:
                search(n)
    return links


def _link_blocks(placed: DataFrame, texts: DataFrame, words: int, percent: int, block_shingles: int) -> DataFrame:
    """Links `a`, `b` between the sets that `placed` (`place`, `node`) brings together."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        places, nodes, sets, held = [], [], [], 0
        for batch in batches:
            rows = zip(batch.column("place").to_pylist(), batch.column("node").to_pylist(), text_bytes(batch.column("text")))
            for place, node, text in rows:
                if held >= block_shingles and place != places[-1]:
                    yield _link_batch(places, nodes, sets, percent)
                    places, nodes, sets, held = [], [], [], 0
                places.append(place)
                nodes.append(node)
                sets.append(shingles(text, words))
                held += len(sets[-1])
        if places:
            yield _link_batch(places, nodes, sets, percent)

    together = texts.join(checked_side(placed), "node").select("place", "node", "text")
    return together.repartition("place").sortWithinPartitions("place").mapInArrow(run, "a long, b long")


def _link_batch(places: list[int], nodes: list[int], sets: list[np.ndarray], percent: int) -> pa.RecordBatch:
    links = links_in_block(np.array(places), np.array(nodes), sets, percent)
    ends = zip(*links) if links else repeat((), 2)
    return pa.RecordBatch.from_arrays([pa.array(e, pa.int64()) for e in ends], names=["a", "b"])


def _blocks(size: str, block_shingles: int) -> str:
    return f"greatest(1, ({size} + {block_shingles - 1}) div {block_shingles})"


def similar_sets(sets: DataFrame, docs: DataFrame, words: int, percent: int, block_shingles: int) -> DataFrame:
    """`node` and `root` of every set linked to another that has a smaller node as its root.

    A place with more than `block_shingles` is cut into blocks, each with the place's first set.
    Sets that this leaves apart from the first one are then searched for in all its blocks.
    """
    met = written(_meetings(sets.where("node is not null"), percent), "meetings")
    sizes = met.groupBy("place").agg(F.count("node").alias("n"), F.sum("size").alias("total"), F.min("node").alias("hub"))
    sizes = sizes.where("n > 1").selectExpr("place", "hub", f"{_blocks('total', block_shingles)} as blocks")
    met = written(met.join(sizes, "place"), "places")
    texts = _texts_of(met.select("node").distinct(), sets, docs)
    blocks = F.when(F.col("node") == F.col("hub"), F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))
    own = F.pmod(F.xxhash64("node"), F.col("blocks"))
    met = met.withColumn("block", F.explode(F.coalesce(blocks, F.array(own))))
    links = written(_link_blocks(_at(met, "place", "block"), texts, words, percent, block_shingles), "similar-sets")
    roots = connected_components(links)
    cut = met.where("blocks > 1")
    if cut.isEmpty():
        return roots
    root = F.coalesce("root", "node")
    rooted = cut.join(roots, "node", "left").withColumn("root", root)
    hubs = rooted.where("node = hub").select("place", F.col("root").alias("hub_root")).distinct()
    apart = written(rooted.join(hubs, "place").where("root <> hub_root").drop("root", "hub_root"), "sets-apart")
    shares = apart.groupBy("place").agg(F.sum("size").alias("total"))
    shares = shares.selectExpr("place", f"{_blocks('total', block_shingles)} as shares")
    every_share = cut.join(shares, "place").withColumn("share", F.explode(F.expr("sequence(0, shares - 1)")))
    every_block = apart.join(shares, "place").withColumn("block", F.explode(F.expr("sequence(0, blocks - 1)")))
    every_block = every_block.withColumn("share", F.pmod(F.xxhash64("place", "node"), F.col("shares")))
    both = [_at(rows, "place", "block", "share") for rows in (every_share, every_block)]
    more = _link_blocks(both[0].unionByName(both[1]).distinct(), texts, words, percent, block_shingles)
    return connected_components(links.unionByName(more))


def _at(rows: DataFrame, *place: str) -> DataFrame:
    return rows.select(F.xxhash64(*place).alias("place"), "node")


def overlapping_documents(
    docs: DataFrame,
    words: int = SHINGLE_WORDS,
    percent: int = LEAST_PERCENT,
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """`doc_id`, `n_shingles` and `component_id` of every document.

    Documents are linked if the shingles they share are at least `percent` of those that either
    has; a component holds all that links reach, and its id is the smallest in it.  A text that
    is null or has no words has no shingles and is a component of its own.  Repeated rows are
    kept, rows with a null id take part without naming a component, and further columns are
    ignored.  A very long text costs one worker the hashes of its shingles.
    """
    docs = id_and_text(docs)
    sets = written(shingle_sets(docs, words, percent), "smallest-shingles")
    roots = similar_sets(sets, docs, words, percent, block_shingles)
    classes = sets.where("node is not null").groupBy("node").agg(F.min("doc_id").alias("least"), F.count("size").alias("n"))
    classes = classes.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    named = classes.groupBy("root").agg(F.min("least").alias("component_id"), F.sum("n").alias("n")).where("n > 1")
    members = written(classes.select("node", "root").join(named, "root").select("node", "component_id"), "components")
    grouped = join_spread(sets.where("node is not null"), members, "node", "doc_id", how="left")
    alone = sets.where("node is null").withColumn("component_id", F.lit(None).cast("long"))
    return grouped.unionByName(alone, allowMissingColumns=True).select(
        "doc_id", F.col("size").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id")
    )


def document_overlaps_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shingle count and group of overlapping documents of every document of the corpus."""
    return overlapping_documents(read_table(spark, tables_dir, "documents"))
