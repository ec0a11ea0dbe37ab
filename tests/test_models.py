"""Forest training, saving, reloading and evaluation (small forests to stay fast)."""

from __future__ import annotations

import datetime as dt
import posixpath
import tempfile

import pytest
from pyspark.sql import functions as F

from tankline.plans import learning
from tankline.plans.holdout import majority_baseline
from tankline.plans.learning import (
    cross_tank_evaluation,
    evaluate_all,
    evaluate_saved,
    predict_current_status,
    retrain_and_promote,
    score_ml_table,
    score_rows,
    train_all,
    train_target,
    written_split,
)
from tankline.plans.model import ForestSettings, fit_forest, load_forest, predict, save_forest

SMALL = ForestSettings(num_trees=20, max_depth=8)


@pytest.fixture(scope="module")
def trained(spark, sf001):
    root = tempfile.mkdtemp(prefix="models-")
    summary = train_all(spark, sf001, root, SMALL).collect()
    return root, {r.label_col: r for r in summary}


def test_summary_rows(trained, spark, sf001):
    _, rows = trained
    water, algae = rows["water_status_label"], rows["algae_label"]
    assert water.train_rows == algae.train_rows and water.test_rows == algae.test_rows
    assert water.tanks == sorted(water.tanks) and water.bucket_minutes == 15 and water.test_ratio == 0.2
    assert water.classes == sorted(water.classes) and len(water.feature_cols) == 20


def test_beats_majority_class(trained, spark, sf001):
    _, rows = trained
    base = {r.target: r for r in majority_baseline(written_split(spark, sf001)).collect()}
    for label, row in rows.items():
        assert row.macro_f1 > base[label].macro_f1


def test_reload_predicts_identically(trained, spark, sf001):
    root, _ = trained
    split = written_split(spark, sf001)
    test = split.where(~F.col("is_train"))
    fitted, meta = load_forest(spark, posixpath.join(root, "water_status"))
    copy = tempfile.mkdtemp(prefix="copy-")
    save_forest(fitted, meta, copy)
    again, _ = load_forest(spark, copy)
    a = score_rows(fitted, test).select("tank_id", "timestamp", "prediction")
    b = score_rows(again, test).select("tank_id", "timestamp", F.col("prediction").alias("p2"))
    assert a.join(b, ["tank_id", "timestamp"]).where(F.col("prediction") != F.col("p2")).count() == 0


def test_stored_metrics_are_reproduced(trained, spark, sf001):
    root, rows = trained
    ev = evaluate_saved(spark, written_split(spark, sf001), posixpath.join(root, "algae_warning"), "algae_label")
    acc = ev.accuracy.first()
    assert acc.accuracy == pytest.approx(rows["algae_label"].accuracy, abs=1e-12)


def test_missing_model_is_reported(spark, sf001):
    root = tempfile.mkdtemp(prefix="one-model-")
    split = written_split(spark, sf001)
    train_target(spark, split, "water_status_label", posixpath.join(root, "water_status"), SMALL)
    rows = evaluate_all(spark, sf001, root).collect()
    assert [(r.target, r.status) for r in rows] == [("water_status", "ok"), ("algae_warning", "missing")]
    assert rows[1].accuracy is None and rows[0].test_rows > 0


def test_scoring_names_a_missing_model(trained, spark, sf001):
    with pytest.raises(FileNotFoundError, match="water_status_label"):
        score_ml_table(spark, sf001, tempfile.mkdtemp(prefix="no-model-"))
    scored = score_ml_table(spark, sf001, trained[0])
    latest = predict_current_status(spark, sf001, trained[0])
    assert scored.where("water_status_pred is null or algae_pred is null").count() == 0
    assert latest.count() == scored.select("tank_id").distinct().count()


def _tiny_split(spark, train_labels, test_labels):
    rows = []
    for i, lab in enumerate(train_labels + test_labels):
        feats = [float((i * 7 + k) % 11) for k in range(20)]
        rows.append(("T", dt.datetime(2024, 1, 1) + dt.timedelta(minutes=15 * i), lab, "LOW", i < len(train_labels), *feats))
    from tankline.spec import DEFAULT_SPEC
    schema = "tank_id string, timestamp timestamp_ntz, water_status_label string, algae_label string, is_train boolean, " + \
        ", ".join(f"{c} double" for c in DEFAULT_SPEC.feature_columns)
    return spark.createDataFrame(rows, schema)


def test_unseen_test_label_is_a_miss(spark):
    split = _tiny_split(spark, ["NORMAL", "WARNING"] * 10, ["CRITICAL", "NORMAL"])
    fitted = fit_forest(split.where("is_train"), "water_status_label", SMALL)
    scored = predict(fitted, split.where("not is_train")).collect()
    assert all(r.prediction in ("NORMAL", "WARNING") for r in scored)


def test_no_training_rows_fails_clearly(spark):
    split = _tiny_split(spark, [], ["NORMAL"])
    with pytest.raises(ValueError, match="no training rows"):
        fit_forest(split.where("is_train"), "water_status_label", SMALL)


def test_same_seed_data_and_layout_give_the_same_forest(spark, sf001):
    train = written_split(spark, sf001).where("is_train")
    a = fit_forest(train, "algae_label", SMALL)
    b = fit_forest(train, "algae_label", SMALL)
    assert [t.numNodes for t in a.model.trees] == [t.numNodes for t in b.model.trees]
    assert a.model.featureImportances == b.model.featureImportances


def test_many_classes_can_be_learnt(spark):
    from tankline.plans.model import ForestSettings, fit_forest
    from tankline.spec import DEFAULT_SPEC

    features = ", ".join(f"cast(id % 120 as double) as {c}" for c in DEFAULT_SPEC.feature_columns)
    rows = spark.range(600).selectExpr("'T' as tank_id", "timestamp_seconds(id) as timestamp",
                                       "concat('L', id % 120) as water_status_label", *features.split(", "))
    fitted = fit_forest(rows, "water_status_label", ForestSettings(num_trees=2, max_depth=3, fit_partitions=2))
    assert len(fitted.classes) == 120 and fitted.model.numClasses == 120


def test_new_tables_under_one_path_are_fitted_anew(spark, sf001, tmp_path):
    from tankline.plans.learning import forest_fit_from_tables
    from tankline.plans.model import ForestSettings
    from tankline.sources.landed import read_landed

    t, few = read_landed(spark, sf001), ForestSettings(num_trees=2, max_depth=2)
    t.uploads.write.parquet(str(tmp_path / "csv_uploads.parquet"))
    rows = []
    for condition in ("tank_id like 'LAB%'", "true"):
        t.readings.where(condition).write.mode("overwrite").parquet(str(tmp_path / "tank_readings.parquet"))
        rows.append({r.target: r.train_rows for r in forest_fit_from_tables(spark, str(tmp_path), few).collect()})
    assert all(0 < rows[0][target] < rows[1][target] for target in rows[1])


def test_a_new_model_replaces_only_a_worse_one(spark, sf001):
    root = tempfile.mkdtemp(prefix="promote-")
    poor, good = ForestSettings(num_trees=1, max_depth=1), SMALL
    first = retrain_and_promote(spark, sf001, root, poor).collect()
    assert all(r.promoted and r.saved_macro_f1 is None and r.test_rows > 0 for r in first)
    better = {r.target: r for r in retrain_and_promote(spark, sf001, root, good).collect()}
    assert all(r.promoted and r.new_macro_f1 > r.saved_macro_f1 for r in better.values())
    tie = retrain_and_promote(spark, sf001, root, good).collect()
    assert all(not r.promoted and r.new_macro_f1 == r.saved_macro_f1 == better[r.target].new_macro_f1 for r in tie)
    worse = retrain_and_promote(spark, sf001, root, poor).collect()
    assert not any(r.promoted for r in worse)
    assert load_forest(spark, posixpath.join(root, "water_status"))[0].model.getNumTrees == SMALL.num_trees


def test_every_tank_is_predicted_by_forests_that_never_saw_it(spark, sf001):
    ml = written_split(spark, sf001)
    tanks = sorted(r.tank_id for r in ml.select("tank_id").distinct().collect())
    rows = cross_tank_evaluation(ml, settings=ForestSettings(num_trees=5, max_depth=5)).collect()
    assert sorted((r.target, r.fold) for r in rows) == [(t, f) for t in ("algae_label", "water_status_label") for f in range(3)]
    for r in rows:
        own = tanks[r.fold :: 3]
        assert (r.test_tanks, r.train_tanks) == (len(own), len(tanks) - len(own))
        assert r.test_rows == ml.where(F.col("tank_id").isin(own)).count() and r.train_rows == ml.count() - r.test_rows
        assert 0 < r.accuracy <= 1 and 0 < r.macro_f1 <= 1
    alone = cross_tank_evaluation(ml.where(F.col("tank_id") == tanks[0]), settings=SMALL).collect()
    assert len(alone) == 6 and all(r.accuracy is None and r.macro_f1 is None for r in alone)


def test_two_promotions_at_once_keep_the_better_model(spark, tmp_path):
    from tankline.plans.model import latest_version, promote_forest

    split = _tiny_split(spark, ["NORMAL", "WARNING"] * 5, [])
    fitted = fit_forest(split, "water_status_label", ForestSettings(num_trees=1, max_depth=1))
    classes = ", ".join(f"'{c}'" for c in fitted.classes)
    meta = spark.range(1).selectExpr("'water_status_label' as label_col", "array('ph') as feature_cols", f"array({classes}) as classes")
    for name, scores, kept in (("better-first", (0.8, 0.6), [True, False]), ("better-last", (0.6, 0.8), [True, True])):
        path = str(tmp_path / name)
        save_forest(fitted, meta, path)
        compared_with = latest_version(spark, path)  # both runs have read the same version
        assert [promote_forest(fitted, meta, path, compared_with, s) for s in scores] == kept
        assert promote_forest(fitted, meta, path, latest_version(spark, path), 0.1), "an up-to-date comparison decides"
        before = latest_version(spark, path)
        save_forest(fitted, meta, path)
        assert latest_version(spark, path) != before


def test_missing_models_are_trained_on_the_split_at_hand(spark, sf001, monkeypatch):
    split = written_split(spark, sf001)
    monkeypatch.setattr(learning, "written_split", lambda *_: pytest.fail("the ML table was built again"))
    paths = learning.saved_models(spark, sf001, tempfile.mkdtemp(prefix="models-"), ForestSettings(num_trees=2, max_depth=2), split)
    assert [load_forest(spark, path)[0].label_col for path in paths.values()] == ["water_status_label", "algae_label"]
