"""Token counts, token files and packing against the tokenizer itself."""

from __future__ import annotations

import random
import zlib

import numpy as np
import pytest

from tankline.llm import packing, pieces, token_counts, token_files


@pytest.fixture(scope="module")
def tokenizer():
    return pieces.load_tokenizer(pieces.tokenizer_file())


def ids_of(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def crc(ids):
    return zlib.crc32(np.array(ids, dtype="<u4").tobytes())


def test_pieces_give_the_ids_of_whole_texts(tokenizer, odd_texts):
    encoder = pieces.PieceEncoder(pieces.tokenizer_file(), cache_size=500)
    rng = random.Random(1)
    texts = [t or "" for t in odd_texts]
    texts += ["".join(rng.choices(" \n\t \x1cab'sé1.<|", k=30)) for _ in range(800)]
    for _ in range(2):
        got = [np.frombuffer(x, "<u4").tolist() for x in encoder.encode(texts)]
        assert got == [ids_of(tokenizer, t) for t in texts]


@pytest.mark.parametrize("frequent", [5, 50_000])
def test_counts_match_encoding(tokenizer, make_docs, odd_texts, frequent):
    rows = token_counts.count_tokens(make_docs(odd_texts), pieces.tokenizer_file(), frequent).collect()
    assert {r.doc_id: (r.n_bytes, r.n_tokens) for r in rows} == {
        i: (len((t or "").encode()), len(ids_of(tokenizer, t))) for i, t in enumerate(odd_texts)
    }


def test_empty_tables(make_docs):
    empty = make_docs(["x"]).where("doc_id < 0")
    assert token_counts.count_tokens(empty, pieces.tokenizer_file()).count() == 0
    assert packing.pack_documents(empty, pieces.tokenizer_file()).count() == 0


def test_token_files_round_trip(spark, tokenizer, make_docs, odd_texts, tmp_path):
    for name, texts in (("some", odd_texts), ("none", [])):
        docs = make_docs(texts or ["x"])
        path = str(tmp_path / name)
        token_files.write_tokens(docs if texts else docs.where("doc_id < 0"), path, pieces.tokenizer_file())
        tokens = token_files.read_tokens(spark, path)
        start = 0
        for row, text in zip(tokens.orderBy("doc_id").collect(), texts, strict=True):
            expected = [*ids_of(tokenizer, text), token_files.END_ID]
            assert (row.ids, row.n_tokens, row.start) == (expected, len(expected), start)
            start += row.n_tokens
        sums = {r.doc_id: r.ids_crc32 for r in token_files.with_checksums(tokens).collect()}
        assert sums == {i: crc([*ids_of(tokenizer, t), 0]) for i, t in enumerate(texts)}


def test_ids_are_not_read_for_metadata(spark, make_docs, odd_texts, tmp_path):
    path = str(tmp_path / "corpus")
    token_files.write_tokens(make_docs(odd_texts), path, pieces.tokenizer_file())
    plan = token_files.read_tokens(spark, path).select("doc_id", "start")._jdf.queryExecution().toString()
    assert "ids:array" not in plan.split("Physical Plan")[1]


@pytest.mark.parametrize("seed", range(12))
def test_every_token_is_packed_once(seed):
    rng = random.Random(seed)
    lengths = [max(1, int(rng.lognormvariate(rng.choice([2, 5.8, 7]), 1))) for _ in range(rng.choice([0, 1, 3, 40, 900]))]
    by_doc, by_sequence = {}, {}
    for doc, start, length, sequence, offset in packing.pack_block(lengths):
        by_doc.setdefault(doc, []).append((start, length))
        by_sequence.setdefault(sequence, []).append((offset, length))

    def total(spans):
        at = 0
        for start, length in sorted(spans):
            assert start == at and length > 0
            at += length
        return at

    assert [total(by_doc[d]) for d in range(len(lengths))] == lengths
    filled = sorted(map(total, by_sequence.values()))
    assert all(n == packing.WINDOW for n in filled[1:]) and (not filled or filled[0] <= packing.WINDOW)


def test_least_squares_is_non_negative_and_best():
    rng = np.random.default_rng(2)
    a, b = rng.random((6, 9)), rng.random(6) * 5 - 1
    x = packing.nnls(a, b)
    assert (x >= 0).all()
    for _ in range(300):
        other = np.maximum(0, x + rng.normal(0, 0.1, 9))
        assert np.linalg.norm(a @ x - b) <= np.linalg.norm(a @ other - b) + 1e-9


def test_packed_documents_hold_their_ids(tokenizer, make_docs, odd_texts):
    rows = packing.pack_documents(make_docs(odd_texts), pieces.tokenizer_file(), with_ids=True).collect()
    for i, text in enumerate(odd_texts):
        own = sorted((r.start, r.ids, r.ids_crc32, r.doc_tokens) for r in rows if r.doc_id == i)
        expected = [*ids_of(tokenizer, text), packing.END_ID]
        assert [x for _, ids, _, _ in own for x in ids] == expected
        assert all(c == crc(ids) and n == len(expected) for _, ids, c, n in own)
