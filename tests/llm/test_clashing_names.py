"""Tables whose own columns have the names that the operators use for themselves keep them unchanged."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from tankline.llm.decontamination import without_leaks
from tankline.llm.near_duplicates import without_near_duplicates
from tankline.llm.quality_rules import keep_good
from tankline.llm.sharding import HashTree, write_shards
from tankline.llm.substring_dedup import without_repeats

OWN = ("_row_key", "_runs", "_text_key", "_cut", "_counts", "_kept", "row", "block", "share", "_share", "fingerprint")


@pytest.fixture
def docs(make_docs):
    rng = random.Random(4)
    table = make_docs([" ".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=rng.randrange(60, 200))) for _ in range(25)])
    return table.withColumns({name: F.concat(F.lit(name), "doc_id") for name in OWN})


@pytest.mark.parametrize("stage", ["quality", "near duplicates", "repeats", "leaks"])
def test_stages_keep_own_columns(spark, docs, stage):
    items = spark.createDataFrame([("1", "nothing of this occurs")], "item_id string, text string")
    run = {
        "quality": keep_good, "near duplicates": without_near_duplicates, "repeats": without_repeats,
        "leaks": lambda table: without_leaks(table, items),
    }[stage]
    after = run(docs)
    assert after.columns == docs.columns
    assert sorted(after.drop("text", "n_chars").collect()) == sorted(docs.drop("text", "n_chars").collect())


def test_written_shards_keep_a_column_of_that_name(spark, docs, tmp_path):
    tree = HashTree.uniform(2, 2, 2)
    write_shards(docs.withColumn("shard", F.lit("own")), tree, str(tmp_path / "own"))
    write_shards(docs.drop("shard"), tree, str(tmp_path / "plain"))
    own, plain = (spark.read.parquet(str(tmp_path / name)) for name in ("own", "plain"))
    assert {r.shard for r in own.select("shard").collect()} == {"own"}
    assert sorted(own.select("doc_id", "shard_").collect()) == sorted(plain.select("doc_id", "shard").collect())
