"""Shares, stability and slots of the shard tree."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from tankline.llm import ranking, sharding
from tankline.llm.sharding import HashTree


def test_new_shards_only_take_documents(spark):
    ids, tree = spark.range(20_000), HashTree.uniform(3, 2, 4)
    for _ in range(3):
        rows = ids.select(
            sharding.shard_of(F.col("id"), tree).alias("a"), sharding.shard_of(F.col("id"), tree.grown()).alias("b")
        ).collect()
        assert all(r.a == r.b or r.b == tree.size for r in rows)
        counts = Counter(r.a for r in rows)
        assert len(counts) == tree.size and max(counts.values()) < 1.25 * 20_000 / tree.size
        tree = tree.grown()


def test_movement_stays_below_the_changed_weights(spark):
    before = HashTree((((1.0, 1.0), (2.0,)), ((1.0, 3.0),)))
    after = HashTree((((1.0, 1.0), (2.0,)), ((1.0, 6.0),)))
    rows = spark.range(20_000).select(
        sharding.shard_of(F.col("id"), before).alias("a"), sharding.shard_of(F.col("id"), after).alias("b")
    ).collect()
    assert all(r.a == r.b or r.b in (3, 4) for r in rows)
    assert abs(Counter(r.a for r in rows)[4] / 20_000 - 3 / 8) < 0.02


def test_slots_have_no_gaps(make_docs, odd_texts, monkeypatch):
    monkeypatch.setattr(ranking, "ROWS_PER_SLICE", 7)
    docs = make_docs(odd_texts)
    repeated = docs.unionByName(docs.limit(5)).unionByName(docs.limit(2).withColumn("doc_id", F.lit(None).cast("long")))
    rows = sharding.assign_shards(repeated, HashTree.uniform(1, 2, 2)).collect()
    assert len(rows) == len(odd_texts) + 7
    slots = {}
    for r in rows:
        slots.setdefault(r.shard, []).append(r.slot)
        if r.doc_id is not None:
            assert r["size"] == len((odd_texts[r.doc_id] or "").encode()) + 8
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_empty_table(make_docs):
    assert sharding.assign_shards(make_docs(["x"]).where("false"), HashTree.uniform(1, 1, 2)).count() == 0
