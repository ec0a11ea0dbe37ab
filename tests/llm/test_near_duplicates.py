"""Fingerprints, anchors and components against direct computation."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tankline.llm import near_duplicates as nd
from tankline.llm.components import connected_components


def plain_fingerprint(text):
    lowered = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(nodes, linked):
    root = {n: n for n in nodes}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n

    for i in nodes:
        for j in nodes:
            if i < j and linked(i, j):
                a, b = sorted((find(i), find(j)))
                root[b] = a
    return {n: find(n) for n in nodes}


def test_fingerprints_match_the_definition(odd_texts):
    for text in odd_texts:
        assert int.from_bytes(nd.fingerprint((text or "").encode()), "big") == plain_fingerprint(text)


def test_near_halves_share_an_anchor():
    rng = np.random.default_rng(0)
    half = rng.integers(0, 1 << 32, 4000, dtype=np.uint64)
    for bit in range(32):
        a, b = nd.anchors_near(half), nd.anchors_near(half ^ np.uint64(1 << bit))
        assert all(set(x) & set(y) for x, y in zip(a.tolist(), b.tolist()))


def test_links_connect_all_near_fingerprints(spark):
    rng = random.Random(4)
    values = {0, 7, 2**64 - 1}
    for _ in range(12):
        chain = rng.getrandbits(64)
        for _ in range(rng.choice([2, 5, 60])):
            for _ in range(rng.randrange(1, 5)):
                chain ^= 1 << rng.randrange(64)
            values.add(chain)
    signed = {v - (v >> 63 << 64): v for v in values}
    table = spark.createDataFrame([(v,) for v in signed], "fingerprint long").repartition(4)
    roots = {r.node: r.root for r in connected_components(nd.fingerprint_links(table)).collect()}
    expected = plain_components(sorted(signed), lambda i, j: (signed[i] ^ signed[j]).bit_count() <= 3)
    assert {v: roots.get(v, v) for v in signed} == expected


def test_components_of_long_chains_and_hubs(spark):
    edges = [(i, i + 1) for i in range(0, 60)] + [(100, i) for i in range(101, 160)] + [(5, 5), (None, 3), (159, 200)]
    roots = connected_components(spark.createDataFrame(edges, "a long, b long"))
    assert {r.node: r.root for r in roots.collect()} == {
        **{i: 0 for i in range(1, 61)}, **{i: 100 for i in (*range(101, 160), 200)}
    }


def test_documents_get_the_smallest_reachable_id(make_docs, odd_texts):
    texts = [*odd_texts, odd_texts[5] + " more", odd_texts[20], None]
    got = {r.doc_id: r for r in nd.near_duplicates(make_docs(texts)).collect()}
    prints = [plain_fingerprint(t) for t in texts]
    expected = plain_components(range(len(texts)), lambda i, j: (prints[i] ^ prints[j]).bit_count() <= 3)
    assert {i: r.component_id for i, r in got.items()} == expected
    docs = make_docs(texts)
    kept = nd.without_near_duplicates(docs)
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(expected.values())) and kept.columns == docs.columns


def test_rows_that_share_an_id_leave_every_group_a_document(make_docs, odd_texts):
    docs = make_docs([odd_texts[20], odd_texts[20], odd_texts[30]]).withColumn("doc_id", F.expr("if(doc_id = 2, 1, doc_id)"))
    kept = nd.without_near_duplicates(docs).collect()
    assert {r.text for r in kept} == {odd_texts[20], odd_texts[30]}


def test_one_row_of_each_group_stays_whatever_the_ids(make_docs, odd_texts):
    a, b, c = odd_texts[5], odd_texts[20], odd_texts[30]
    docs = make_docs([a, a, a, b, b, b, c, c])
    # Copies of `a` share an id, those of `b` have none, and one copy of `c` has one.
    docs = docs.withColumn("doc_id", F.expr("case when doc_id < 3 then 7 when doc_id = 7 then 9 end"))
    kept = nd.without_near_duplicates(docs.unionByName(docs)).collect()
    assert sorted((r.text, r.doc_id) for r in kept) == sorted([(a, 7), (b, None), (c, 9)])


def test_empty_table_and_wide_differences(spark, make_docs):
    assert nd.near_duplicates(make_docs(["x"]).where("false")).count() == 0
    with pytest.raises(ValueError):
        nd.fingerprint_links(spark.createDataFrame([], "fingerprint long"), 4)
