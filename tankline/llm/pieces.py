"""Exact token ids of whole texts from a byte-level BPE tokenizer, with a cache of text pieces.

The tokenizer never joins characters across a space that is followed by a visible
character: such a space always starts a new pre-token.  A text can therefore be cut before
each of these spaces, and the ids of the text are the ids of its pieces in a row.  Most
pieces are repeated words, so a worker encodes each of them once.
"""

from __future__ import annotations

import os
import re
from functools import lru_cache

import numpy as np

#: A space that starts a new piece; the piece keeps the space.
CUT = re.compile(r" (?=\S)")
#: A space for which plain `str.split(" ")` would cut at a wrong place.
ODD_SPACE = re.compile(r" (?:\s|\Z)")
#: Longer pieces are encoded each time, so that the cache stays small.
LONGEST_CACHED = 48


def load_tokenizer(path: str):
    """The tokenizer stored in the JSON file at `path`, without truncation, padding or threads."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def split_pieces(text: str) -> tuple[str, list[str]]:
    """The start of `text` and its further pieces, each of which follows one space."""
    first, *rest = text.split(" ") if not ODD_SPACE.search(text) else CUT.split(text)
    return first, rest


class PieceEncoder:
    """Gives the ids of texts as little-endian 32-bit bytes.

    `cache_size` bounds the remembered pieces.  The first to come are kept, since frequent
    pieces come early; later ones are forgotten after each call.
    """

    def __init__(self, path: str, cache_size: int = 600_000):
        self.tokenizer = load_tokenizer(path)
        self.cache_size = cache_size
        self.cache: dict[str, bytes] = {}
        vocabulary = self.tokenizer.get_vocab()
        self.opens_piece = np.zeros(max(vocabulary.values()) + 1, dtype=bool)
        for token, number in vocabulary.items():
            self.opens_piece[number] = token.startswith("Ġ")  # the vocabulary's letter for a space

    def ids_alone(self, text: str) -> bytes:
        """The ids of one text, encoded as it is."""
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, dtype="<u4").tobytes()

    def learn(self, pieces: set[str]) -> None:
        """Encode new pieces, each after one space, and remember their ids.

        They are encoded in a row; the token that holds the space shows where each begins.
        """
        order = list(pieces)
        for at in range(0, len(order), 500):
            block = order[at : at + 500]
            (row,) = self.tokenizer.encode_batch_fast([" " + " ".join(block)], add_special_tokens=False)
            ids = np.array(row.ids, dtype="<u4")
            starts = np.flatnonzero(self.opens_piece[ids]) * 4
            data, ends = ids.tobytes(), [*starts[1:].tolist(), len(ids) * 4]
            self.cache.update(zip(block, (data[a:b] for a, b in zip(starts.tolist(), ends))))

    def forget(self, pieces: set[str]) -> None:
        """Drop the pieces just learnt if the cache has outgrown its size."""
        if len(self.cache) > self.cache_size:
            for piece in pieces:
                del self.cache[piece]

    def lengths(self, pieces: set[str]) -> dict[str, int]:
        """Token counts of pieces that each follow one space."""
        short = {p for p in pieces if len(p) <= LONGEST_CACHED and " " not in p}
        if new := short.difference(self.cache):
            self.learn(new)
        known = self.cache
        found = {p: len(known[p] if p in known else self.ids_alone(" " + p)) // 4 for p in pieces}
        self.forget(new)
        return found

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of every text."""
        cut = [split_pieces(text) for text in texts]
        unknown = {p for _, rest in cut for p in rest}.difference(self.cache)
        special = {p for p in unknown if len(p) > LONGEST_CACHED or " " in p}
        if unknown := unknown - special:
            self.learn(unknown)
        known, out = self.cache, []
        for first, rest in cut:
            head = self.ids_alone(first) if first else b""
            if special:
                body = b"".join([known[p] if p in known else self.ids_alone(" " + p) for p in rest])
            else:
                body = b"".join(map(known.__getitem__, rest))
            out.append(head + body)
        self.forget(unknown)
        return out


@lru_cache(maxsize=2)
def worker_encoder(path: str) -> PieceEncoder:
    """This process's encoder for `path`, kept with its cache from task to task."""
    return PieceEncoder(path)


def tokenizer_file(name: str = "byte_bpe_50k.json") -> str:
    """Path of a tokenizer file in the folder named by TOKENIZER_DIR."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)
