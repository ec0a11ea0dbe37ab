"""Packing documents into fixed-length training sequences by non-negative least squares.

Documents are taken in blocks.  Within a block every document first gives up its full
windows; the rests are sorted into STEPS length classes.  A combination is a handful of
classes whose largest members fill a window; there are few of them.  Non-negative least
squares finds how often to use each so that together they consume the block's histogram of
classes.  The counts are rounded down, the rests are dealt to these sequences whole, and what
remains is packed greedily, cut where a sequence is full.
"""

from __future__ import annotations

import zlib
from collections import deque
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from tankline.llm.pieces import tokenizer_file, worker_encoder
from tankline.llm.tables import id_and_text, read_table

WINDOW = 2048
END_ID = 1
#: Length classes of a window, and the most documents in a planned sequence.
STEPS = 16
DEPTH = 8
#: Tokens packed together; a worker holds one block.  At most one sequence a block is not full.
BLOCK_TOKENS = 4_000_000

Piece = tuple[int, int, int, int, int]  # document, start, length, sequence, offset


@lru_cache(maxsize=4)
def combinations(steps: int, depth: int) -> np.ndarray:
    """Matrix with a column per multiset of at most `depth` classes that sum to `steps`."""
    found: list[list[int]] = []

    def extend(left: int, largest: int, chosen: list[int]) -> None:
        if left == 0:
            found.append(chosen)
        elif len(chosen) < depth:
            for part in range(min(left, largest), 0, -1):
                extend(left - part, part, [*chosen, part])

    extend(steps, steps, [])
    return np.array([np.bincount(parts, minlength=steps + 1)[1:] for parts in found], dtype=float).T


def nnls(a: np.ndarray, b: np.ndarray, rounds: int = 200) -> np.ndarray:
    """Non-negative x with the least |a x - b|, by the active-set method of Lawson and Hanson."""
    x, free = np.zeros(a.shape[1]), np.zeros(a.shape[1], dtype=bool)
    for _ in range(rounds):
        gain = np.where(free, -np.inf, a.T @ (b - a @ x))
        if free.all() or gain.max() <= 1e-7 * max(1.0, np.abs(b).max()):
            break
        free[gain.argmax()] = True
        while True:
            trial = np.zeros_like(x)
            trial[free] = np.linalg.lstsq(a[:, free], b, rcond=None)[0]
            if (low := free & (trial <= 1e-12)).any():
                move = np.min(x[low] / np.maximum(x[low] - trial[low], 1e-300))
                x += min(1.0, move) * (trial - x)
                free &= x > 1e-12
                x[~free] = 0
            else:
                x = trial
                break
    return x


def pack_block(lengths: list[int], window: int = WINDOW, steps: int = STEPS, depth: int = DEPTH) -> list[Piece]:
    """Pieces that hold every token of documents with these lengths once.

    Only the last sequence may be shorter than `window`.
    """
    pieces: list[Piece] = []
    sequence = 0
    classes: list[deque[tuple[int, int, int]]] = [deque() for _ in range(steps)]
    for doc, length in enumerate(lengths):
        full = length // window
        for k in range(full):
            pieces.append((doc, k * window, window, sequence, 0))
            sequence += 1
        if rest := length - full * window:
            classes[-(-rest * steps // window) - 1].append((doc, full * window, rest))
    table = combinations(steps, depth)
    histogram = np.array([len(c) for c in classes], dtype=float)
    planned: list[tuple[int, int]] = []  # sequences that are not full yet, with their length
    for column, repeats in zip(table.T.astype(int), np.floor(nnls(table, histogram) + 1e-9).astype(int)):
        parts = [(k, n) for k, n in enumerate(column.tolist()) if n]
        for _ in range(repeats):
            if any(len(classes[k]) < n for k, n in parts):
                break
            offset = 0
            for k, n in reversed(parts):
                for _ in range(n):
                    doc, start, length = classes[k].popleft()
                    pieces.append((doc, start, length, sequence, offset))
                    offset += length
            if offset < window:
                planned.append((sequence, offset))
            sequence += 1
    rests = deque(piece for members in reversed(classes) for piece in members)
    planned.sort(key=lambda x: x[1])  # if the rests run out, the fullest sequences stay open
    gaps = deque(planned)
    while rests:
        if not gaps:
            gaps.append((sequence, 0))
            sequence += 1
        at, offset = gaps.popleft()
        while rests and offset < window:
            doc, start, length = rests.popleft()
            taken = min(length, window - offset)
            pieces.append((doc, start, taken, at, offset))
            offset += taken
            if taken < length:
                rests.appendleft((doc, start + taken, length - taken))
        if offset < window:
            gaps.appendleft((at, offset))
    return pieces if len(gaps) < 2 else _close_gaps(pieces, dict(gaps), window)


def _close_gaps(pieces: list[Piece], gaps: dict[int, int], window: int) -> list[Piece]:
    """Take the emptiest open sequences apart and fill the others with their pieces."""
    held: dict[int, list[Piece]] = {}
    kept = []
    for piece in pieces:
        (held.setdefault(piece[3], []) if piece[3] in gaps else kept).append(piece)
    order = deque(sorted(gaps, key=gaps.__getitem__))
    loose: deque[tuple[int, int, int]] = deque()
    emptied = -1
    while order:
        at = order.pop()
        offset = gaps[at]
        kept += held[at]
        while offset < window and (loose or order):
            if not loose:
                emptied = order.popleft()
                loose.extend(piece[:3] for piece in held[emptied])
            doc, start, length = loose.popleft()
            taken = min(length, window - offset)
            kept.append((doc, start, taken, at, offset))
            offset += taken
            if taken < length:
                loose.appendleft((doc, start + taken, length - taken))
        if not order and loose:
            offset = 0
            while loose:
                doc, start, length = loose.popleft()
                kept.append((doc, start, length, emptied, offset))
                offset += length
    return kept


PIECES = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"


def pack_documents(
    docs: DataFrame, tokenizer: str, end_id: int = END_ID, window: int = WINDOW, with_ids: bool = False
) -> DataFrame:
    """One row per piece: where it starts in its document and where it lies in its sequence.

    Every document is its ids followed by `end_id`; a null text is empty.  `sequence_id` is
    unique over the corpus.  `with_ids` adds the piece's ids as a list.  Rows that share an
    id are packed one by one, and further columns are ignored.
    """
    end = np.array([end_id], dtype="<u4").tobytes()

    def place(ids: list[int | None], rows: list[bytes], first: int) -> tuple[pa.RecordBatch, int]:
        pieces = pack_block([len(r) // 4 for r in rows], window)
        doc, start, length, sequence, offset = (np.array(x, dtype=np.int64) for x in zip(*pieces))
        cut = [rows[d][4 * s : 4 * (s + n)] for d, s, n, _, _ in pieces]
        columns = [
            pa.array([ids[d] for d in doc.tolist()], pa.int64()), pa.array(start), pa.array(length),
            pa.array([zlib.crc32(c) for c in cut], pa.int64()),
            pa.array([len(rows[d]) // 4 for d in doc.tolist()], pa.int64()),
            pa.array(sequence + first), pa.array(offset),
        ]
        if with_ids:
            ends = np.concatenate([[0], np.cumsum(length)])
            columns.append(pa.ListArray.from_arrays(
                pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(cut), dtype="<i4"))))
        names = [c.split()[0] for c in PIECES.split(", ")] + ["ids"] * with_ids
        return pa.RecordBatch.from_arrays(columns, names=names), first + int(sequence.max()) + 1

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, first = worker_encoder(tokenizer), TaskContext.get().partitionId() << 36
        ids: list[int | None] = []
        rows: list[bytes] = []
        held = 0
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                part = batch.slice(at, 1000)
                new = [x + end for x in encoder.encode(part.column("text").to_pylist())]
                ids += part.column("doc_id").to_pylist()
                rows += new
                held += sum(map(len, new)) // 4
                if held >= BLOCK_TOKENS:
                    packed, first = place(ids, rows, first)
                    yield packed
                    ids, rows, held = [], [], 0
        if rows:
            yield place(ids, rows, first)[0]

    return id_and_text(docs).mapInArrow(pack, PIECES + ", ids array<int>" * with_ids)


def packed_corpus_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training sequences of 2048 tokens over all documents."""
    return pack_documents(read_table(spark, tables_dir, "documents"), tokenizer_file())
