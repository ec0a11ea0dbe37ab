"""Rankings against scores computed document by document."""

from __future__ import annotations

import math
import random
import re

import pytest

from tankline.llm import ranked_search as rs

ITEMS = "item_id long, text string, doc_id string, score string"


def plain_terms(text):
    lowered = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lowered)


def plain_ranking(docs, items, top=10):
    """Rows (item_id, rank, doc_id, score) of lists of (id, text)."""
    terms = [(i, plain_terms(t)) for i, t in docs]
    n_docs, total = sum(1 for _, t in terms if t), sum(len(t) for _, t in terms)
    rows = []
    for item, text in items:
        scores = []
        for i, words in terms:
            m = 100 - 90 + (90 * len(words) * n_docs) // max(total, 1)
            score = 0
            for term in set(plain_terms(text)):
                df = sum(1 for _, t in terms if term in t)
                weight = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1)))
                tf = words.count(term)
                score += weight * ((1000000000 * tf) // (1000 * tf + 8 * m))
            if score > 0:
                scores.append((-score, i is None, i or 0, i))
        rows += [(item, rank, s[3], -s[0]) for rank, s in enumerate(sorted(scores)[:top], start=1)]
    return sorted(rows, key=str)


def ranked(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_terms_match_the_definition(odd_texts):
    for text in [*odd_texts, "{a|b}~c\x7fd É1_2 ß"]:
        assert [t.decode() for t in rs.terms_of((text or "").encode())] == plain_terms(text)


@pytest.mark.parametrize("bucket, block", [(2048, 4 << 20), (5, 60)])
def test_rankings_match_a_direct_computation(spark, make_docs, odd_texts, bucket, block):
    rng = random.Random(2)
    texts = [*odd_texts, *odd_texts[-5:], *(" ".join(rng.choices("abcdefghijklmnop", k=rng.randrange(1, 60))) for _ in range(60))]
    items = [(1, "a b c A"), (2, "w1 w2 w3 w4 w5 w6 w7 w8 w9 w10 w11 w12 p"), (3, None), (4, ""), (5, "nowhere"),
             (6, texts[-1]), (7, "Two words tabs"), (7, "a b c A"), (None, odd_texts[8])]
    table = spark.createDataFrame([(*i, "x", "y") for i in items], ITEMS)
    docs = make_docs(texts)
    found = rs.ranked_documents(docs, table, block_bytes=block, bucket_rows=bucket)
    assert ranked(found) == plain_ranking(list(enumerate(texts)), items)


def test_repeated_and_missing_ids_and_empty_tables(spark, make_docs):
    items = spark.createDataFrame([(1, "alpha beta", "", "")], ITEMS)
    rows = [(None, "alpha"), (3, "alpha"), (3, "alpha"), (2, "beta alpha"), (9, "gamma"), (8, "delta")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert ranked(rs.ranked_documents(docs, items)) == plain_ranking(rows, [(1, "alpha beta")])
    assert rs.ranked_documents(docs.limit(0), items).count() == 0
    assert rs.ranked_documents(make_docs([None, " "]), items).count() == 0
    assert rs.ranked_documents(docs, items.limit(0)).count() == 0
