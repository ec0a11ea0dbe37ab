"""Near-duplicate documents by SimHash fingerprints and covering-code anchors.

Two 64-bit fingerprints that differ in at most three bits differ in at most one bit in one of
their halves.  For each half the anchors are the words of the Hamming code of length 31, whose
covering radius is one: some anchor lies within one bit of any half.  A half that differs from
it in one bit more lies within two bits of the same anchor.  So every fingerprint goes to all
anchors within the radius plus the allowed difference, 16 at most for each half, and
fingerprints are compared only where they meet.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from xxhash import xxh64_digest

from tankline.llm.components import connected_components
from tankline.llm.tables import ROW_KEY, free_name, id_and_text, read_table, text_bytes, with_row_keys, written

#: Words in a shingle, and bits in which linked fingerprints may differ.
SHINGLE_WORDS = 3
MOST_BITS = 3
HASH_SEED = 42
#: Groups above this size are searched breadth-first, so that they give one link per member.
SMALL_GROUP = 6


def fingerprint(text: bytes, words: int = SHINGLE_WORDS) -> bytes:
    """The SimHash of a UTF-8 text, highest bit first; zero for a text without words."""
    parts = text.lower().split()
    if not parts:
        return bytes(8)
    if len(parts) <= words:
        digests = xxh64_digest(b" ".join(parts), HASH_SEED)
    else:
        joined = b" ".join(parts)
        starts = [0, *accumulate(len(p) + 1 for p in parts)]
        shingles = [joined[a : b - 1] for a, b in zip(starts, starts[words:])]
        digests = b"".join(map(xxh64_digest, shingles, repeat(HASH_SEED)))
    bits = np.unpackbits(np.frombuffer(digests, np.uint8)).reshape(-1, 64)
    return np.packbits(2 * bits.sum(axis=0) > len(bits)).tobytes()


def fingerprints(texts: DataFrame, words: int = SHINGLE_WORDS) -> DataFrame:
    """`texts` with `fingerprint` (its 64 bits as a long) in place of the string column `text`."""
    kept = [f for f in texts.schema.fields if f.name != "text"]
    schema = T.StructType([*kept, T.StructField("fingerprint", T.LongType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = b"".join(fingerprint(text, words) for text in text_bytes(batch.column("text")))
            values = np.frombuffer(found, ">i8").astype(np.int64)
            yield pa.RecordBatch.from_arrays([*(batch.column(f.name) for f in kept), pa.array(values)], names=schema.names)

    return texts.mapInArrow(run, schema)


#: Flips that lead from a half with a given syndrome to the anchors within two bits.
_BIT = [0, *(1 << (i - 1) for i in range(1, 32))]
_FLIPS = np.array(
    [[0] * 16] + [[_BIT[s]] + [_BIT[i] | _BIT[i ^ s] for i in range(1, 32) if i < i ^ s] for s in range(1, 32)],
    dtype=np.uint64,
)


def anchors_near(half: np.ndarray) -> np.ndarray:
    """The anchors within two bits of each 32-bit half, 16 a row; the top bit is left out.

    A half that is an anchor has no other within two bits, and its row repeats it.
    """
    low = half & np.uint64(0x7FFFFFFF)
    syndrome = np.zeros(len(half), dtype=np.int64)
    for i in range(1, 32):
        syndrome ^= ((low >> np.uint64(i - 1)) & np.uint64(1)).astype(np.int64) * i
    return low[:, None] ^ _FLIPS[syndrome]


def _to_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        values = batch.column("fingerprint").to_numpy(zero_copy_only=False).astype(np.int64)
        bits = values.view(np.uint64)
        for side, half in enumerate((bits & np.uint64(0xFFFFFFFF), bits >> np.uint64(32))):
            near = anchors_near(half)
            own = np.ones(near.shape, dtype=bool)
            own[near[:, 0] == near[:, 1], 1:] = False
            names = (near | np.uint64(side << 31))[own].astype(np.int64)
            yield pa.RecordBatch.from_arrays(
                [pa.array(names), pa.array(np.repeat(values, own.sum(axis=1)))], names=["anchor", "fingerprint"]
            )


def links_in_group(values: np.ndarray, most_bits: int) -> list[tuple[int, int]]:
    """Links that connect whatever is connected by differences of at most `most_bits`."""
    links, left = [], values.view(np.uint64)
    while len(left) > 1:
        root, left, queue = left[0], left[1:], [left[0]]
        while queue and len(left):
            near = np.bitwise_count(left ^ queue.pop()) <= most_bits
            found, left = left[near], left[~near]
            queue.extend(found)
            links += [(int(root.view(np.int64)), int(x)) for x in found.view(np.int64)]
    return links


def _compare(most_bits: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        anchor = fingerprint = np.zeros(0, dtype=np.int64)
        for batch in _with_end(batches):
            if batch is not None:
                anchor = np.concatenate([anchor, batch.column("anchor").to_numpy()])
                fingerprint = np.concatenate([fingerprint, batch.column("fingerprint").to_numpy()])
                done = int(np.searchsorted(anchor, anchor[-1])) if len(anchor) else 0
            else:
                done = len(anchor)
            if done:
                yield _group_links(anchor[:done], fingerprint[:done], most_bits)
                anchor, fingerprint = anchor[done:], fingerprint[done:]

    return run


def _with_end(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch | None]:
    yield from batches
    yield None


def _group_links(anchor: np.ndarray, values: np.ndarray, most_bits: int) -> pa.RecordBatch:
    """Links within groups of equal, neighbouring anchors."""
    starts = np.flatnonzero(np.concatenate([[True], anchor[1:] != anchor[:-1]]))
    sizes = np.diff(np.append(starts, len(anchor)))
    a, b = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    small = np.repeat(sizes <= SMALL_GROUP, sizes)
    for k in range(1, SMALL_GROUP):
        at = np.flatnonzero((anchor[k:] == anchor[:-k]) & small[k:])
        near = np.bitwise_count((values[at] ^ values[at + k]).view(np.uint64)) <= most_bits
        a.append(values[at[near]])
        b.append(values[at[near] + k])
    for start, size in zip(starts[sizes > SMALL_GROUP].tolist(), sizes[sizes > SMALL_GROUP].tolist()):
        if links := links_in_group(values[start : start + size], most_bits):
            x, y = np.array(links, dtype=np.int64).T
            a.append(x)
            b.append(y)
    return pa.RecordBatch.from_arrays([pa.array(np.concatenate(a)), pa.array(np.concatenate(b))], names=["a", "b"])


def fingerprint_links(distinct: DataFrame, most_bits: int = MOST_BITS) -> DataFrame:
    """Pairs `a`, `b` of near fingerprints that connect all fingerprints within `most_bits`.

    `distinct` holds each `fingerprint` once.  At most three bits can be allowed.  A group at
    an anchor is as large as the number of different fingerprints around it, however many
    documents share them.
    """
    if not 0 <= most_bits <= 3:
        raise ValueError("the anchors cover differences of 0 to 3 bits")
    near = distinct.select("fingerprint").mapInArrow(_to_anchors, "anchor long, fingerprint long")
    return near.repartition("anchor").sortWithinPartitions("anchor").mapInArrow(_compare(most_bits), "a long, b long")


def _rooted(prints: DataFrame, order: Column, most_bits: int = MOST_BITS) -> DataFrame:
    """Every different `fingerprint` with the `root` of its component and its rows' `first` value of `order`."""
    distinct = prints.groupBy("fingerprint").agg(F.min(order).alias("first"))
    roots = connected_components(fingerprint_links(distinct, most_bits))
    rooted = distinct.join(roots, distinct.fingerprint == roots.node, "left").select(
        "fingerprint", "first", F.coalesce("root", "fingerprint").alias("root")
    )
    return written(rooted, "roots")


def near_duplicates(docs: DataFrame, words: int = SHINGLE_WORDS, most_bits: int = MOST_BITS) -> DataFrame:
    """`doc_id`, `fingerprint` and `component_id` of every document.

    A component holds all documents reachable over fingerprints that differ in at most
    `most_bits` bits; its id is the smallest document id in it.  Documents without words have
    fingerprint zero and are linked like any other.  Rows with a null id take part without
    naming a component, repeated rows are kept, and further columns are ignored.
    """
    prints = written(fingerprints(id_and_text(docs), words), "fingerprints")
    rooted = _rooted(prints, F.col("doc_id"), most_bits)
    named = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    return prints.join(rooted.join(named, "root").select("fingerprint", "component_id"), "fingerprint").select(
        "doc_id", "fingerprint", "component_id"
    )


def without_near_duplicates(docs: DataFrame) -> DataFrame:
    """One row of each component, with all its columns: the one with the smallest id.

    Rows without an id come last, and of rows that share an id any one may stay.
    """
    key = free_name(docs, ROW_KEY)
    keyed = with_row_keys(docs, "keyed-documents", key)
    prints = written(fingerprints(id_and_text(keyed, F.col(key).alias(ROW_KEY))), "fingerprints")
    rooted = _rooted(prints, F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", ROW_KEY))
    first = rooted.groupBy("root").agg(F.min("first").alias("first")).select(F.col(f"first.{ROW_KEY}").alias(key))
    return keyed.join(first, key, "left_semi").select(docs.columns)


def document_fingerprints_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document of the corpus."""
    return near_duplicates(read_table(spark, tables_dir, "documents")).select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )
