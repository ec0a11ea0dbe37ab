"""Forests grown from counts: right splits, all rows counted, and models in the earlier format."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler

from tankline.plans import forest as forests
from tankline.plans.forest import grow_forest
from tankline.plans.model import FittedForest, load_forest, predict, save_forest

SETTINGS = {"num_trees": 10, "seed": 1, "min_instances_per_node": 2, "features_per_split": 2, "max_bins": 32}


@pytest.fixture(scope="module")
def rows(spark):
    """Class 1 lies where `a` is over 0.5, apart from rows without a value, which count as large; `b` says nothing."""
    values = spark.range(4000).selectExpr("id", "pmod(hash(id), 1000) / 1000 as a", "pmod(hash(id, 7), 1000) / 1000 as b")
    values = values.selectExpr("id", "if(id % 50 = 0, null, a) as a", "b")
    return values.selectExpr("*", "int(a is null or a > 0.5) as label_index").localCheckpoint()


def test_one_split_finds_the_border(rows):
    forest = grow_forest(rows, ["a", "b"], [1.0, 1.0], ["id"], 3, max_depth=1, **SETTINGS)
    for tree in forest.trees:
        assert tree.feature.tolist() == [0, -1, -1] and tree.threshold[0] == pytest.approx(0.5, abs=0.04)
        assert tree.probability[1, 0] > 0.9 and tree.probability[2, 1] > 0.9
    assert forest.featureImportances.toArray().tolist() == [1.0, 0.0]
    assert forest.classifier()(np.array([[0.1, 0.9, np.nan], [0.5, 0.5, 0.5]])).tolist() == [0, 1, 1]


def test_every_row_is_counted_once_per_draw(rows):
    forest = grow_forest(rows, ["a", "b"], [1.0, 3.0], ["id"], 3, max_depth=1, **SETTINGS)
    share = rows.where("label_index = 1").count() * 3 / (rows.where("label_index = 0").count() + 3 * rows.where("label_index = 1").count())
    stump = grow_forest(rows.selectExpr("id", "0.0 as a", "0.0 as b", "label_index"), ["a", "b"], [1.0, 3.0], ["id"], 3, max_depth=1, **SETTINGS)
    assert all(t.numNodes == 3 for t in forest.trees) and all(t.numNodes == 1 for t in stump.trees)
    assert np.mean([t.probability[0, 1] for t in stump.trees]) == pytest.approx(share, abs=0.02)


def test_trees_do_not_depend_on_how_rows_are_followed_to_their_nodes(rows, monkeypatch):
    noisy = rows.selectExpr("id", "a", "b", "int(pmod(hash(id, 5), 3) = 0) as label_index")

    def grown():
        forest = grow_forest(noisy, ["a", "b"], [1.0, 1.0], ["id"], 3, max_depth=7, **SETTINGS)
        return [(t.feature.tolist(), t.threshold.tolist(), t.left.tolist(), t.probability.tolist()) for t in forest.trees]

    by_column = grown()
    monkeypatch.setattr(forests, "TOP_LEVELS", 0)
    monkeypatch.setattr(forests, "PART_ROWS", 100)
    assert grown() == by_column
    assert max(len(t[0]) for t in by_column) > 31


def test_models_saved_in_mllib_format_still_predict(spark, rows, tmp_path):
    assembled = VectorAssembler(inputCols=["a", "b"], outputCol="features", handleInvalid="keep").transform(rows.where("a is not null"))
    model = RandomForestClassifier(labelCol="label_index", numTrees=3, seed=1).fit(assembled)
    meta = spark.range(1).selectExpr("'label' as label_col", "array('a', 'b') as feature_cols", "array('low', 'high') as classes")
    save_forest(FittedForest("label", ["low", "high"], ["a", "b"], model), meta, str(tmp_path / "model"))
    loaded, _ = load_forest(spark, str(tmp_path / "model"))
    assert predict(loaded, rows.where("a < 0.3")).where("prediction = 'low'").count() == rows.where("a < 0.3").count()


def test_a_level_shuffles_counts_for_each_core_and_not_each_shuffle_partition(spark, rows, monkeypatch):
    from tankline.plans import model
    from tankline.spec import DEFAULT_SPEC

    asked = []
    monkeypatch.setattr(model, "grow_forest", lambda rows, features, weights, order, tasks, **settings: asked.append(tasks))
    features = [f"a as {c}" for c in DEFAULT_SPEC.feature_columns]
    train = rows.selectExpr("'T' as tank_id", "timestamp_seconds(id) as timestamp", "string(label_index) as algae_label", *features)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "200")
    try:
        model.fit_forest(train, "algae_label")
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert asked == [spark.sparkContext.defaultParallelism]
