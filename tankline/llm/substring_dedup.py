"""Cutting passages that occur more than once anywhere in a corpus.

A passage counts when it is WINDOW words long.  Each document is cut into non-overlapping
reference blocks of half that length, so that every window holds a whole block.  The blocks
fill a filter of fixed size, and every rolling window of a block's length, at every position,
is looked up in it.  A hit is extended to the full windows around it; those go by their hash
to where equal windows meet, and windows with a partner are confirmed.  Confirmed windows that
overlap join up to maximal exact repeats, which are cut out of the texts.

The filter only spares windows that cannot repeat.  When a corpus outgrows FILTER_BITS it
spares fewer of them and the result stays the same.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F
from pyspark.sql import types as T
from xxhash import xxh64_intdigest

from tankline.llm.tables import free_name, read_table, text_bytes

#: Words of a repeated passage, and of a reference block: 2 * BLOCK - 1 <= WINDOW.
WINDOW = 35
BLOCK = 18
#: Largest filter; a worker holds two bits for each of these.
FILTER_BITS = 1 << 30
FILTER_PARTS = 64
PROBES = 3
#: Words hashed together, and different words whose hashes a worker remembers.
CHUNK_WORDS = 1_000_000
KNOWN_WORDS = 1_000_000

NOTICE, ASKED = 0, 1
WORD = re.compile(rb"[^\x20\x09-\x0D]+")
_STEP = np.uint64(0x9E3779B97F4A7C15)
_BACK = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_MIX = (np.uint64(0xFF51AFD7ED558CCD), np.uint64(0xC4CEB9FE1A85EC53))


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values; different values stay different."""
    for factor in _MIX:
        x = (x ^ (x >> np.uint64(33))) * factor
    return x ^ (x >> np.uint64(33))


class WordHasher:
    """Hashes the words of many texts, one after the other, into one array."""

    def __init__(self) -> None:
        self.known: dict[bytes, int] = {}

    def __call__(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The hash of every word, and each text's number of words."""
        split = [text.split() for text in texts]
        new = {w for words in split for w in words}.difference(self.known)
        if len(self.known) + len(new) > KNOWN_WORDS:
            self.known.clear()
            new = {w for words in split for w in words}
        self.known.update((w, xxh64_intdigest(w)) for w in new)
        sizes = np.fromiter(map(len, split), np.int64, len(split))
        hashes = (self.known[w] for words in split for w in words)
        return np.fromiter(hashes, np.uint64, int(sizes.sum())), sizes


def rolling(words: np.ndarray, length: int) -> np.ndarray:
    """A hash of each run of `length` words; it depends on the words alone, not on the position."""
    if len(words) < length:
        return np.zeros(0, dtype=np.uint64)
    up = np.multiply.accumulate(np.concatenate([[np.uint64(1)], np.full(len(words) - 1, _STEP)]))
    down = np.multiply.accumulate(np.concatenate([[np.uint64(1)], np.full(len(words) - length, _BACK)]))
    sums = np.concatenate([[np.uint64(0)], np.add.accumulate(words * up)])
    return mixed((sums[length:] - sums[:-length]) * down)


class Places:
    """Positions of a chunk of texts whose words lie in one array."""

    def __init__(self, sizes: np.ndarray):
        self.starts = np.cumsum(sizes) - sizes
        self.text = np.repeat(np.arange(len(sizes)), sizes)
        self.position = np.arange(len(self.text)) - self.starts[self.text]
        self.left = sizes[self.text] - self.position  # words from here to the end of the text


def probes(hashes: np.ndarray, bits: int) -> Iterator[np.ndarray]:
    """The filter positions of each hash."""
    for k in range(PROBES):
        yield (hashes * np.uint64(2 * k + 1) >> np.uint64(7 * k)) & np.uint64(bits - 1)


def chunks(batches: Iterator[pa.RecordBatch], hasher: WordHasher) -> Iterator[tuple[list, np.ndarray, Places]]:
    """The keys, word hashes and places of texts, about CHUNK_WORDS at a time."""
    for batch in batches:
        texts, keys, first, held = text_bytes(batch.column("text")), batch.column("key").to_pylist(), 0, 0
        for i, text in enumerate(texts):
            held += len(text)
            if held >= 6 * CHUNK_WORDS or i == len(texts) - 1:
                words, sizes = hasher(texts[first : i + 1])
                yield keys[first : i + 1], words, Places(sizes)
                first, held = i + 1, 0


def reference_filter(texts: DataFrame, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Two bit arrays: positions that some reference block has, and that two or more have."""
    width = bits // FILTER_PARTS

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, words, places in chunks(batches, WordHasher()):
            hashes = rolling(words, BLOCK)
            at = np.flatnonzero((places.position % BLOCK == 0) & (places.left >= BLOCK))
            found, counts = np.unique(np.concatenate(list(probes(hashes[at], bits))), return_counts=True)
            parts = np.searchsorted(found, np.arange(FILTER_PARTS + 1, dtype=np.uint64) * np.uint64(width))
            own = (found % np.uint64(width)).astype("<u4")
            rows = [(p, slice(a, b)) for p, (a, b) in enumerate(zip(parts, parts[1:])) if a < b]
            yield pa.RecordBatch.from_arrays(
                [pa.array([p for p, _ in rows], pa.int32()),
                 pa.array([own[s].tobytes() for _, s in rows], pa.binary()),
                 pa.array([own[s][counts[s] > 1].tobytes() for _, s in rows], pa.binary())],
                names=["part", "seen", "again"],
            )

    def combine(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[int, np.ndarray] = {}
        for batch in batches:
            for row in batch.to_pylist():
                own = counts.setdefault(row["part"], np.zeros(width, np.uint8))
                for column in ("seen", "again"):
                    at = np.frombuffer(row[column], "<u4")
                    own[at] = np.minimum(own[at] + 1, 2)
        for part, own in counts.items():
            planes = [pa.array([np.packbits(own >= n, bitorder="little").tobytes()]) for n in (1, 2)]
            yield pa.RecordBatch.from_arrays([pa.array([part], pa.int32()), *planes], names=["part", "seen", "again"])

    schema = "part int, seen binary, again binary"
    seen, again = np.zeros((2, FILTER_PARTS, width // 8), dtype=np.uint8)
    for row in texts.mapInArrow(collect, schema).repartition("part").mapInArrow(combine, schema).toLocalIterator():
        seen[row["part"]] = np.frombuffer(row["seen"], np.uint8)
        again[row["part"]] = np.frombuffer(row["again"], np.uint8)
    return seen.ravel(), again.ravel()


def holds(plane: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Which hashes have all their positions set."""
    at = np.arange(len(hashes))
    for k in range(PROBES):
        *_, where = (p for _, p in zip(range(k + 1), probes(hashes[at], len(plane) * 8)))
        at = at[(plane[where >> np.uint64(3)] >> (where & np.uint64(7)).astype(np.uint8)) & 1 == 1]
    out = np.zeros(len(hashes), dtype=bool)
    out[at] = True
    return out


def _candidates(planes: Broadcast):
    """Full windows around hits, as `hash`, `key` and `run`.

    The upper half of `run` is a start.  The lower half is ASKED for one window that counts if
    it has a partner elsewhere, or twice the length of a run of windows that repeat within the
    chunk.  Such windows also appear once as NOTICE, for partners in other chunks.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, again = planes.value
        for keys, words, places in chunks(batches, WordHasher()):
            short = rolling(words, BLOCK)
            full = places.left[: len(short)] >= BLOCK
            aligned = places.position[: len(short)] % BLOCK == 0
            hit = np.zeros(len(words) + BLOCK, dtype=np.int32)
            for plane, which in ((seen, full & ~aligned), (again, full & aligned)):
                at = np.flatnonzero(which)
                hit[at[holds(plane, short[at])]] = 1
            before = np.concatenate([[0], np.cumsum(hit)])
            near = before[WINDOW - BLOCK + 1 : len(words) + WINDOW - BLOCK + 1] > before[: len(words)]
            starts = np.flatnonzero(near & (places.left >= WINDOW))
            if not len(starts):
                continue
            hashes = rolling(words, WINDOW)[starts]
            distinct, first, group, counts = np.unique(
                hashes, return_index=True, return_inverse=True, return_counts=True
            )
            key = np.array(keys, dtype=np.int64)[places.text[starts]]
            position = places.position[starts]
            own = np.flatnonzero(counts[group] > 1)
            opens = np.ones(len(own), dtype=bool)
            opens[1:] = (np.diff(starts[own]) != 1) | (np.diff(places.text[starts[own]]) != 0)
            runs = np.diff(np.append(np.flatnonzero(opens), len(own)))
            own = own[opens]
            spread = mixed(key[own].view(np.uint64) + position[own].view(np.uint64))  # runs meet nobody
            asked = np.where(counts > 1, NOTICE, position[first] << 32 | ASKED)
            columns = [
                np.concatenate([distinct, spread]).view(np.int64),
                np.concatenate([np.where(counts > 1, 0, key[first]), key[own]]),
                np.concatenate([asked, position[own] << 32 | runs << 1]),
            ]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["hash", "key", "run"])

    return run


def repeated_runs(texts: DataFrame) -> DataFrame:
    """`key` and `runs` of the texts (columns `key`, `text`) that hold repeated windows."""
    size = texts.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    bits = min(FILTER_BITS, max(1 << 16, 1 << (size // 4).bit_length()))
    planes = texts.sparkSession.sparkContext.broadcast(reference_filter(texts, bits))
    found = texts.mapInArrow(_candidates(planes), "hash long, key long, run long")
    partners = F.count(F.lit(1)).over(W.partitionBy("hash"))
    kind = F.col("run").bitwiseAND(F.lit(0xFFFFFFFF))
    confirmed = found.withColumn("partners", partners).where(
        (kind > ASKED) | (kind == ASKED) & (F.col("partners") > 1)
    )
    return confirmed.groupBy("key").agg(F.collect_set("run").alias("runs"))


def cut_text(text: bytes, runs: np.ndarray) -> tuple[bytes, int, int]:
    """`text` without the words of the given window runs; its words; the words removed."""
    spans = [m.span() for m in WORD.finditer(text)]
    edges = np.zeros(len(spans) + 1, dtype=np.int64)
    count = runs & 0xFFFFFFFF
    count = np.where(count == ASKED, 1, count >> 1)
    np.add.at(edges, runs >> 32, 1)
    np.add.at(edges, (runs >> 32) + count + WINDOW - 1, -1)
    gone = np.cumsum(edges)[:-1] > 0
    change = np.flatnonzero(np.diff(np.concatenate([[False], gone, [False]]).astype(np.int8)))
    kept, at = [], 0
    for first, after in zip(change[::2].tolist(), change[1::2].tolist()):
        kept.append(text[at : spans[first][0]])
        at = spans[after][0] if after < len(spans) else len(text)
    return b"".join([*kept, text[at:]]), len(spans), int(gone.sum())


CUT = T.StructType([
    T.StructField("text", T.StringType()),
    T.StructField("n_words", T.LongType()),
    T.StructField("n_removed", T.LongType()),
])


@F.pandas_udf(CUT)
def _cut(texts: pd.Series, runs: pd.Series) -> pd.DataFrame:
    rows = []
    for text, own in zip(texts, runs):
        if own is None:
            rows.append((text, len((text or "").encode().split()), 0))
        else:
            cut, words, removed = cut_text(text.encode(), np.asarray(own, dtype=np.int64))
            rows.append((cut.decode(), words, removed))
    return pd.DataFrame(rows, columns=CUT.fieldNames())


def with_repeats_cut(docs: DataFrame, name: str) -> DataFrame:
    """`docs` with a new column `name`: the text without repeated passages, and word counts.

    The column is a struct of `text`, `n_words` and `n_removed`.  A text without repeats stays
    as it is, a null text stays null and has no words.  Every occurrence of a repeated passage
    is removed, the first included; repeated rows are occurrences like any other.
    """
    key, own = free_name(docs, "_text_key"), free_name(docs, "_runs")
    keyed = docs.withColumn(key, text_key())
    texts = docs.select(text_key().alias("key"), F.coalesce("text", F.lit("")).alias("text"))
    runs = repeated_runs(texts).select(F.col("key").alias(key), F.col("runs").alias(own))
    joined = keyed.join(runs.hint("shuffle_hash"), key, "left")
    return joined.withColumn(name, _cut("text", own)).select(*docs.columns, name)


def text_key() -> Column:
    """Identifies a row by its id and text, so that null and repeated ids do no harm."""
    return F.xxhash64("doc_id", "text")


def without_repeats(docs: DataFrame) -> DataFrame:
    """The documents with repeated passages cut out of `text`, and `n_chars` to match."""
    name = free_name(docs, "_cut")
    cut = with_repeats_cut(docs.drop("n_chars"), name)
    return cut.withColumn("text", F.col(f"{name}.text")).withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def repeated_text_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words of every document, how many belong to repeated passages, and a digest of the rest."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    kept = F.regexp_replace(F.btrim(F.coalesce("cut.text", F.lit("")), F.lit(" \t\n\x0b\f\r")), r"[\x20\x09-\x0D]+", " ")
    return with_repeats_cut(docs, "cut").select(
        "doc_id", "cut.n_words", "cut.n_removed", F.sha2(kept, 256).alias("kept_sha256")
    )
