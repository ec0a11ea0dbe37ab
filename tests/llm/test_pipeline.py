"""The corpus pipeline on a small made-up corpus with one case for each stage."""

from __future__ import annotations

import random

import corpus_pipeline


def test_each_stage_takes_effect(spark, make_docs, tmp_path):
    rng = random.Random(9)
    prose = [" ".join(f"k{rng.randrange(5000)}" for _ in range(300)) for _ in range(30)]
    passage = " ".join(f"q{i}" for i in range(60))
    texts = [*prose, prose[3], prose[4] + " end", "too short", None]
    texts[7] += " " + passage
    texts[8] = passage + "\n" + texts[8]
    make_docs(texts).write.parquet(str(tmp_path / "documents.parquet"))
    leak = " ".join(prose[11].split()[100:115])
    spark.createDataFrame([("b1", leak)], "item_id string, text string").write.parquet(str(tmp_path / "benchmark.parquet"))

    docs = make_docs(texts)
    kept = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        after = stage(spark, docs, str(tmp_path))
        assert after.columns == docs.columns
        docs = spark.createDataFrame(after.collect(), after.schema)
        kept.append({r.doc_id: r.text for r in docs.collect()})
    assert set(kept[0]) == set(range(32))
    assert set(kept[1]) == set(range(30))
    assert {i for i in kept[2] if kept[2][i] != texts[i]} == {7, 8} and passage[:9] not in kept[2][7]
    assert set(kept[3]) == set(range(30)) - {11}

    pieces = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {r.doc_id for r in pieces} == set(kept[3])
    assert all(len(r.ids) == r.length for r in pieces)
