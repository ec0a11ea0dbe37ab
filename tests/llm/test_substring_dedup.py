"""Repeated passages against a direct count of all windows."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tankline.llm import substring_dedup as sd


def brute(texts):
    split = [re.findall(r"[^\x20\x09-\x0D]+", t or "") for t in texts]
    starts = Counter(tuple(w[i : i + 35]) for w in split for i in range(len(w) - 34))
    out = []
    for words in split:
        gone = {j for i in range(len(words) - 34) if starts[tuple(words[i : i + 35])] > 1 for j in range(i, i + 35)}
        out.append((len(words), len(gone), [w for j, w in enumerate(words) if j not in gone]))
    return out


@pytest.fixture
def texts(odd_texts):
    rng = random.Random(8)
    words = [f"v{k}" for k in range(900)]
    passages = [" ".join(rng.choices(words, k=n)) for n in (34, 35, 36, 53, 90, 400)]
    made = []
    for _ in range(60):
        parts = [" ".join(rng.choices(words, k=rng.randrange(0, 40))) for _ in range(4)]
        parts[1:1] = rng.sample(passages, 2)
        made.append(rng.choice([" ", "\n", "\t "]).join(parts))
    return odd_texts + made + ["same " * 34, "again " * 36, "x " * 5000, "tail " + passages[2]]


@pytest.mark.parametrize("chunk", [300, sd.CHUNK_WORDS])
def test_cut_words_match_direct_count(make_docs, texts, chunk, monkeypatch):
    monkeypatch.setattr(sd, "CHUNK_WORDS", chunk)
    rows = sd.with_repeats_cut(make_docs(texts), "cut").select("doc_id", "cut.*").collect()
    got = {r.doc_id: (r.n_words, r.n_removed, re.findall(r"[^\x20\x09-\x0D]+", r.text or "")) for r in rows}
    assert got == dict(enumerate(brute(texts)))
    assert all(r.text == texts[r.doc_id] for r in rows if not r.n_removed)


def test_a_full_filter_changes_nothing(make_docs, texts, monkeypatch):
    monkeypatch.setattr(sd, "FILTER_BITS", 1 << 10)
    rows = sd.with_repeats_cut(make_docs(texts), "cut").select("doc_id", "cut.n_removed").collect()
    assert {r.doc_id: r.n_removed for r in rows} == {i: x[1] for i, x in enumerate(brute(texts))}


def test_repeated_rows_and_null_ids(make_docs):
    passage = " ".join(f"p{i}" for i in range(40))
    docs = make_docs([passage, "short"]).withColumn("doc_id", F.lit(None).cast("long"))
    cut = sd.without_repeats(docs.unionByName(docs))
    assert sorted(r.text for r in cut.collect()) == ["", "", "short", "short"] and cut.columns == docs.columns
    assert sorted(r.text for r in sd.without_repeats(docs).collect()) == sorted([passage, "short"])
    assert sd.without_repeats(docs.where("false")).count() == 0


def test_query_digests_kept_words(spark, make_docs, texts, tmp_path):
    make_docs(texts).write.parquet(str(tmp_path / "documents.parquet"))
    rows = sd.repeated_text_from_tables(spark, str(tmp_path)).collect()
    assert {r.doc_id: r.kept_sha256 for r in rows} == {
        i: hashlib.sha256(" ".join(kept).encode()).hexdigest() for i, (_, _, kept) in enumerate(brute(texts))
    }
