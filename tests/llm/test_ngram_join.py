"""Components of overlapping documents against a comparison of all pairs."""

from __future__ import annotations

import random

import numpy as np
import pytest

from tankline.llm import ngram_join as nj
from tankline.llm.tables import join_spread, written
from tests.llm.test_near_duplicates import plain_components


def plain_shingles(text):
    lowered = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    for c in "\t\n\x0b\x0c\r":
        lowered = lowered.replace(c, " ")
    words = [w for w in lowered.split(" ") if w]
    return {tuple(words[i : i + 4]) for i in range(max(1, len(words) - 3))} if words else set()


def linked(a, b):
    return bool(a and b) and 100 * len(a & b) >= 85 * len(a | b)


def changed(rng, words, edits):
    """A copy with some words replaced, dropped or added."""
    words = list(words)
    for _ in range(edits):
        at = rng.randrange(len(words))
        words[at : at + rng.randrange(2)] = [f"new{rng.randrange(10**6)}"] * rng.randrange(2)
    return words


@pytest.fixture(scope="module")
def near_texts(odd_texts):
    """Chains of copies, each a little further from the first, of short and long texts."""
    rng = random.Random(8)
    texts = list(odd_texts)
    common = [f"c{i}" for i in range(60)]
    for size in (2, 4, 5, 9, 12, 30, 80, 200, 700):
        words = [f"v{rng.randrange(150)}" for _ in range(size)]
        for _ in range(14):
            texts.append(" ".join(words))
            texts.append(" ".join(changed(rng, words, rng.randrange(1, 2 + size // 40))))
            words = changed(rng, words, rng.randrange(1 + size // 30))
    # Many texts that share a passage, but not enough of it.
    texts += [" ".join(common + [f"u{i}x{j}" for j in range(rng.randrange(5, 60))]) for i in range(40)]
    return texts


def expected(texts):
    sets = [plain_shingles(t) for t in texts]
    return [(i, len(sets[i]), c) for i, c in plain_components(range(len(sets)), lambda i, j: linked(sets[i], sets[j])).items()]


def test_sets_that_are_linked_share_enough_of_their_smallest():
    rng = np.random.default_rng(3)
    for size in [*range(1, 60), 200, 1000]:
        for _ in range(20):
            a = rng.choice(5000, size, replace=False)
            b = np.append(rng.permutation(a)[rng.integers(0, 1 + size // 7) :], rng.choice(5000, rng.integers(0, 1 + size // 7)))
            a, b = np.unique(a), np.unique(b)
            if linked(set(a.tolist()), set(b.tolist())):
                shared = set(nj.smallest(a, 85).tolist()) & set(nj.smallest(b, 85).tolist())
                assert len(shared) >= nj.least_counted(min(len(a), len(b)), 85)
                assert min(len(a), len(b)) >= nj.least_overlap(max(len(a), len(b)), 85)


def test_search_finds_all_partners(near_texts):
    sets = [s for t in near_texts if len(s := nj.shingles((t or "").encode()))]
    index = nj.InvertedLists(sets, 85)
    plain = [set(s.tolist()) for s in sets]
    for i, a in enumerate(plain):
        assert index.partners(i) == [j for j, b in enumerate(plain) if i != j and linked(a, b)]


@pytest.mark.parametrize("block_shingles", [1 << 20, 500])
def test_components_match_a_comparison_of_all_pairs(spark, make_docs, near_texts, block_shingles):
    found = nj.overlapping_documents(make_docs(near_texts), block_shingles=block_shingles).collect()
    assert sorted(map(tuple, found)) == sorted(expected(near_texts))


def test_odd_ids_and_empty_tables(spark, make_docs):
    rows = [(None, "a b c d e"), (5, "A b c d E"), (5, "a b c d e"), (4, None), (4, " "), (None, ""), (3, "x"), (2, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = sorted((tuple(r) for r in nj.overlapping_documents(docs).collect()), key=str)
    assert found == sorted(
        [(None, 2, 5), (5, 2, 5), (5, 2, 5), (4, 0, 4), (4, 0, 4), (None, 0, None), (3, 1, 2), (2, 1, 2)], key=str
    )
    assert nj.overlapping_documents(docs.limit(0)).count() == 0
    assert nj.overlapping_documents(make_docs([None, ""])).count() == 2


def test_spread_joins_equal_plain_joins(spark):
    rows = spark.range(300).selectExpr("id", "id % 7 div 3 as k")
    small = written(spark.createDataFrame([(0, "a"), (2, "b")], "k long, v string"), "test")
    for how in ("inner", "left"):
        spread = join_spread(rows, small, "k", "id", how, max_rows=1)
        assert sorted(spread.collect()) == sorted(rows.join(small, "k", how).collect()) if how == "inner" else spread.count() == 300
