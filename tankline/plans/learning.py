"""Training, saving, reloading and evaluating the two classifiers.

    ML table (written once) -> time split -> per target: fit forest on training rows,
    score test rows, compute metrics, save forest + metadata.

Evaluation rebuilds the hold-out from the current tables and scores it with a saved
model, never refitting it.  Only class lists (the label vocabulary) and per-class
metric rows ever reach the driver.
"""

from __future__ import annotations

import posixpath
import warnings
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tankline.operators.metrics import accuracy_table, confusion_table, macro_f1_table, pair_counts, per_class, report_table
from tankline.operators.ranking import dense_rank_values
from tankline.operators.split import DEFAULT_TEST_RATIO, time_split
from tankline.plans.model import (
    FittedForest,
    ForestSettings,
    dataset_key,
    fit_forest,
    load_forest,
    model_folder,
    predict,
    promote_forest,
    save_forest,
    latest_version,
    saved_forest_exists,
    saved_metadata,
    total_nodes,
)
from tankline.plans.pipeline import ml_table
from tankline.plans.storage import write_and_read
from tankline.session import run_folder, work_folder
from tankline.sources.landed import read_landed
from tankline.spec import DEFAULT_SPEC, TARGETS

_SPEC = DEFAULT_SPEC
BUCKET_MINUTES = 15
SUMMARY_COLUMNS = [
    "label_col", "feature_cols", "classes", "train_rows", "test_rows", "tanks",
    "bucket_minutes", "test_ratio", "accuracy", "macro_f1", "trained_at",
]


def written_split(spark: SparkSession, base_dir: str, test_ratio: float = DEFAULT_TEST_RATIO) -> DataFrame:
    """The ML table built from the current tables, written once, with the time split added."""
    t = read_landed(spark, base_dir)
    ml = write_and_read(spark, ml_table(t.readings, t.uploads), "ml_table")
    return time_split(ml, test_ratio)


def score_rows(fitted: FittedForest, rows: DataFrame) -> DataFrame:
    """`target, tank_id, timestamp, label, prediction` for each row."""
    scored = predict(fitted, rows)
    return scored.select(
        F.lit(fitted.label_col).alias("target"), _SPEC.key, _SPEC.time,
        F.col(fitted.label_col).alias("label"), "prediction",
    )


@dataclass(frozen=True)
class Evaluation:
    """Metric tables of one model on one hold-out."""

    report: DataFrame
    confusion: DataFrame
    accuracy: DataFrame
    macro_f1: DataFrame


def evaluate(scored: DataFrame) -> Evaluation:
    """Metrics of `scored`, whose rows are predicted once: all come from its written counts of label pairs."""
    pairs = write_and_read(scored.sparkSession, pair_counts(scored), "label_pairs")
    classes = per_class(pairs)
    return Evaluation(report_table(classes), confusion_table(pairs), accuracy_table(pairs), macro_f1_table(classes))


def _metadata(
    spark: SparkSession,
    split: DataFrame,
    fitted: FittedForest,
    ev: Evaluation,
    test_ratio: float,
    bucket_minutes: int,
    horizon_minutes: int = 0,
) -> DataFrame:
    """The one-row metadata table of a trained model, built with Spark aggregates."""
    label = fitted.label_col
    target = F.lit(label).alias("target")
    counts = split.select(target, "is_train").groupBy("target").agg(
        F.count_if(F.col("is_train")).alias("train_rows"), F.count_if(~F.col("is_train")).alias("test_rows")
    )
    tanks = split.select(_SPEC.key).distinct().agg(F.array_sort(F.collect_list(_SPEC.key)).alias("tanks"))
    tanks = tanks.select(F.lit(label).alias("target"), "tanks")
    rows = ev.confusion.groupBy("target", "true_index").agg(
        F.array_sort(F.collect_list(F.struct("predicted_index", "count"))).alias("_cells")
    )
    matrix = rows.groupBy("target").agg(
        F.array_sort(F.collect_list(F.struct("true_index", F.transform("_cells", lambda c: c["count"]).alias("r")))).alias("_rows")
    ).select("target", F.transform("_rows", lambda r: r["r"]).alias("confusion_matrix"))
    report = ev.report.groupBy("target").agg(
        F.collect_list(
            F.struct(F.col("class").alias("label"), "precision", "recall", "f1", "support")
        ).alias("classification_report")
    )
    scores = ev.accuracy.join(ev.macro_f1, "target", "left")
    # Each side has one row per target (here: this model's single target).
    meta = counts.join(tanks, "target").join(scores.select("target", "accuracy", "macro_f1"), "target", "left")
    meta = meta.join(matrix, "target", "left").join(report, "target", "left")
    return meta.select(
        F.lit(label).alias("label_col"),
        F.array(*[F.lit(c) for c in fitted.feature_cols]).alias("feature_cols"),
        F.array(*[F.lit(c) for c in fitted.classes]).alias("classes"),
        F.current_timestamp().alias("trained_at"),
        F.lit(bucket_minutes).cast("int").alias("bucket_minutes"),
        F.lit(horizon_minutes).cast("int").alias("horizon_minutes"),
        F.lit(float(test_ratio)).alias("test_ratio"),
        F.struct(
            "accuracy", "macro_f1",
            F.coalesce("confusion_matrix", F.array().cast("array<array<bigint>>")).alias("confusion_matrix"),
            "classification_report", "test_rows", "train_rows", "tanks",
        ).alias("metrics"),
    )


def summary_of(meta: DataFrame) -> DataFrame:
    """The summary row of a model from its stored metadata."""
    return meta.select(
        "label_col", "feature_cols", "classes", "metrics.train_rows", "metrics.test_rows", "metrics.tanks",
        "bucket_minutes", "test_ratio", "metrics.accuracy", "metrics.macro_f1", "trained_at",
    )


def train_target(
    spark: SparkSession,
    split: DataFrame,
    label_col: str,
    path: str,
    settings: ForestSettings = ForestSettings(),
    test_ratio: float = DEFAULT_TEST_RATIO,
    bucket_minutes: int = BUCKET_MINUTES,
    horizon_minutes: int = 0,
) -> DataFrame:
    """Fit on the training rows, score the test rows, save model and metadata; return the summary row.

    `horizon_minutes` tells how far ahead of a row's time the label lies.
    """
    fitted = fit_forest(split.where(F.col("is_train")), label_col, settings)
    ev = evaluate(score_rows(fitted, split.where(~F.col("is_train"))))
    meta = _metadata(spark, split, fitted, ev, test_ratio, bucket_minutes, horizon_minutes)
    save_forest(fitted, meta, path)
    return summary_of(saved_metadata(spark, path))


def _target_path(spark: SparkSession, base_dir: str, label_col: str, model_root: str | None) -> str:
    name = dict((lab, t) for t, lab in TARGETS)[label_col]
    if model_root:
        return posixpath.join(model_root, name)
    return model_folder(spark, base_dir, name)


def train_one(
    spark: SparkSession, base_dir: str, label_col: str, model_root: str | None = None,
    settings: ForestSettings = ForestSettings(),
) -> DataFrame:
    """Clean, build, split, fit, score and save the classifier of one target."""
    split = written_split(spark, base_dir)
    return train_target(spark, split, label_col, _target_path(spark, base_dir, label_col, model_root), settings)


def train_water_status_from_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    """Train, score and save the water-status classifier."""
    return train_one(spark, base_dir, "water_status_label")


def train_algae_warning_from_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    """Train, score and save the algae-level classifier."""
    return train_one(spark, base_dir, "algae_label")


def train_all(
    spark: SparkSession, base_dir: str, model_root: str | None = None, settings: ForestSettings = ForestSettings(),
    split: DataFrame | None = None,
) -> DataFrame:
    """Build the ML table and split once, then train, score and save both classifiers.

    A caller that has already written the split of these tables passes it as `split`.

    The two forests are fitted concurrently (one driver thread each): a single fit
    leaves part of the cluster idle between its aggregation rounds.
    """
    split = written_split(spark, base_dir) if split is None else split
    labels = [label for _, label in TARGETS]
    with ThreadPoolExecutor(max_workers=len(labels)) as pool:
        rows = list(pool.map(
            lambda label: train_target(spark, split, label, _target_path(spark, base_dir, label, model_root), settings),
            labels,
        ))
    return rows[0].unionByName(rows[1])


def train_all_targets_from_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    return train_all(spark, base_dir)


def model_paths(spark: SparkSession, base_dir: str, model_root: str | None = None) -> dict[str, str]:
    """Where both models for these tables are saved, whether or not they exist yet."""
    return {label: _target_path(spark, base_dir, label, model_root) for _, label in TARGETS}


def saved_models(
    spark: SparkSession, base_dir: str, model_root: str | None = None, settings: ForestSettings = ForestSettings(),
    split: DataFrame | None = None,
) -> dict[str, str]:
    """Paths of both saved models for these tables, training them first if absent (on `split`, if given)."""
    paths = model_paths(spark, base_dir, model_root)
    if not all(saved_forest_exists(spark, p) for p in paths.values()):
        train_all(spark, base_dir, model_root, settings, split)
    return paths


def current_models(
    spark: SparkSession, base_dir: str, settings: ForestSettings = ForestSettings()
) -> tuple[DataFrame, dict[str, str]]:
    """The split of the current tables and forests fitted to exactly its training rows.

    Forests are kept under a fingerprint of the split and the settings, so jobs over the same
    data share a fit and any change of the data leads to a new one.
    """
    split = written_split(spark, base_dir)
    features = [F.round(c, 9) for c in _SPEC.feature_columns]  # sums may differ in their last bits
    row_hash = F.xxhash64(_SPEC.key, _SPEC.time, "is_train", *_SPEC.labels, *features)
    state = split.agg(F.count(F.lit(1)), F.sum(row_hash.cast("decimal(38,0)"))).first()
    root = work_folder(spark, "fits", dataset_key(f"{settings} {tuple(state)}"))
    paths = {label: posixpath.join(root, name) for name, label in TARGETS}
    for label, path in paths.items():
        if not saved_forest_exists(spark, path):
            train_target(spark, split, label, path, settings)
    return split, paths


def forest_fit_from_tables(
    spark: SparkSession, base_dir: str, settings: ForestSettings = ForestSettings()
) -> DataFrame:
    """Per target: the fitted forest's size, classes and training rows."""
    rows = []
    for label, path in current_models(spark, base_dir, settings)[1].items():
        fitted, meta = load_forest(spark, path)
        rows.append(
            meta.select(
                F.col("label_col").alias("target"),
                F.lit(fitted.model.getNumTrees).cast("int").alias("num_trees"),
                F.lit(fitted.model.numFeatures).cast("int").alias("num_features"),
                "classes",
                F.col("metrics.train_rows").alias("train_rows"),
                F.lit(total_nodes(fitted)).cast("long").alias("total_nodes"),
            )
        )
    return rows[0].unionByName(rows[1])


def forest_predict_from_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per target and test row: the true label and the forest's predicted class."""
    split, paths = current_models(spark, base_dir)
    test = split.where(~F.col("is_train"))
    parts = [score_rows(load_forest(spark, p)[0], test) for p in paths.values()]
    return parts[0].unionByName(parts[1])


def model_save_from_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    """Train and save both models; one row per stored model with where and what was stored."""
    root = run_folder(spark, "models")
    train_all(spark, base_dir, root)
    rows = []
    for name, label in TARGETS:
        path = posixpath.join(root, name)
        meta = saved_metadata(spark, path)
        rows.append(meta.select(F.lit(path).alias("path"), *SUMMARY_COLUMNS[:3], "trained_at", "bucket_minutes", "test_ratio",
                                F.col("metrics.accuracy").alias("accuracy"), F.col("metrics.macro_f1").alias("macro_f1")))
    return rows[0].unionByName(rows[1])


def model_load_from_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each saved forest, saved again and reloaded, predicts exactly as before saving."""
    split = written_split(spark, base_dir)
    test = split.where(~F.col("is_train"))
    parts = []
    for label, path in saved_models(spark, base_dir, split=split).items():
        fitted, meta = load_forest(spark, path)
        copy = run_folder(spark, "model_copy")
        save_forest(fitted, meta, copy)
        reloaded, _ = load_forest(spark, copy)
        before = score_rows(fitted, test)
        after = score_rows(reloaded, test).select(_SPEC.key, _SPEC.time, F.col("prediction").alias("reloaded_prediction"))
        both = before.join(after, [_SPEC.key, _SPEC.time])
        parts.append(both.select(
            "target", _SPEC.key, _SPEC.time,
            F.array(*[F.lit(c) for c in reloaded.feature_cols]).alias("feature_cols"),
            "prediction", "reloaded_prediction",
        ))
    return parts[0].unionByName(parts[1])


def evaluate_saved(
    spark: SparkSession, split: DataFrame, path: str, label_col: str, version: str | None = None
) -> Evaluation:
    """Score the hold-out of `split` with the model saved at `path` (by default its latest version), as it is."""
    fitted, _ = load_forest(spark, path, version)
    test = split.where(~F.col("is_train"))
    return evaluate(score_rows(fitted, test).withColumn("target", F.lit(label_col)))


def write_evaluation(spark: SparkSession, ev: Evaluation) -> Evaluation:
    """The evaluation with its report and confusion matrix written as tables."""
    report = write_and_read(spark, ev.report, "classification_report")
    return Evaluation(report, write_and_read(spark, ev.confusion, "confusion_matrix"), ev.accuracy, ev.macro_f1)


def evaluate_saved_model_from_tables(spark: SparkSession, base_dir: str, label_col: str = "water_status_label") -> DataFrame:
    """Per-class report of a saved classifier on the hold-out rebuilt from the current tables."""
    path = saved_models(spark, base_dir)[label_col]
    return write_evaluation(spark, evaluate_saved(spark, written_split(spark, base_dir), path, label_col)).report


def evaluate_all(spark: SparkSession, base_dir: str, model_root: str | None = None) -> DataFrame:
    """Both expected models, water status first; a missing model is reported, not fatal."""
    split = written_split(spark, base_dir)
    rows = []
    for name, label in TARGETS:
        path = _target_path(spark, base_dir, label, model_root)
        head = [F.lit(name).alias("target"), F.lit(label).alias("label_col")]
        if saved_forest_exists(spark, path):
            ev = write_evaluation(spark, evaluate_saved(spark, split, path, label))
            # An empty hold-out has no scores, but the model still has its row.
            one = spark.range(1).select(F.lit(label).alias("target"))
            scores = one.join(ev.accuracy, "target", "left").join(ev.macro_f1, "target", "left")
            row = scores.select(
                *head, F.lit("ok").alias("status"), F.coalesce("test_rows", F.lit(0)).cast("long").alias("test_rows"),
                "accuracy", "macro_f1",
            )
        else:
            row = spark.range(1).select(
                *head, F.lit("missing").alias("status"), F.lit(None).cast("long").alias("test_rows"),
                F.lit(None).cast("double").alias("accuracy"), F.lit(None).cast("double").alias("macro_f1"),
            )
        rows.append(row.withColumn("_order", F.lit(len(rows))))
    return rows[0].unionByName(rows[1]).orderBy("_order").drop("_order")


def _macro_f1(ev: Evaluation) -> float | None:
    """The score rounded to 12 places, since the last bits of an average depend on its order."""
    row = ev.macro_f1.first()
    return None if row is None else round(row["macro_f1"], 12)


def retrain_and_promote(
    spark: SparkSession, base_dir: str, model_root: str | None = None, settings: ForestSettings = ForestSettings()
) -> DataFrame:
    """Retrain both classifiers and replace a saved one only if the new one scores better.

    Both are scored on the hold-out of the current tables.  A tie keeps the saved model with
    its metadata, and so does an empty hold-out; without a saved model the new one is saved.
    If another run has promoted its model in the meantime, the better of the two counts.
    """
    split = written_split(spark, base_dir)
    test = split.where(~F.col("is_train"))
    test_rows = test.count()

    def one(label: str) -> tuple:
        path = _target_path(spark, base_dir, label, model_root)
        fitted = fit_forest(split.where(F.col("is_train")), label, settings)
        ev, beaten = evaluate(score_rows(fitted, test)), latest_version(spark, path)
        new = _macro_f1(ev)
        saved = _macro_f1(evaluate_saved(spark, split, path, label, beaten)) if beaten else None
        promoted = beaten is None or (new is not None and saved is not None and new > saved)
        if promoted:
            meta = _metadata(spark, split, fitted, ev, DEFAULT_TEST_RATIO, BUCKET_MINUTES)
            promoted = promote_forest(fitted, meta, path, beaten, new)
        return label, test_rows, new, saved, promoted

    with ThreadPoolExecutor(max_workers=len(TARGETS)) as pool:
        rows = list(pool.map(one, [label for _, label in TARGETS]))
    columns = "target string, test_rows long, new_macro_f1 double, saved_macro_f1 double, promoted boolean"
    return spark.createDataFrame(rows, columns)


def retrain_and_promote_from_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    return retrain_and_promote(spark, base_dir)


def cross_tank_evaluation(ml: DataFrame, folds: int = 3, settings: ForestSettings = ForestSettings()) -> DataFrame:
    """How well forests classify tanks that they never saw: one row per target and fold.

    Tanks are dealt to the folds in the order of their ids.  Each fold's rows are predicted by
    a forest fitted to all rows of the others; a fold without training or test rows has no
    scores.  `ml` is read several times, so it should be a written table.
    """
    spark = ml.sparkSession
    ranks = dense_rank_values(ml, _SPEC.key)
    dealt = ranks.select(_SPEC.key, F.pmod(F.col("rank") - 1, F.lit(folds)).cast("int").alias("fold"))
    rows = write_and_read(spark, ml.join(dealt, _SPEC.key), "tank_folds")
    sizes = dealt.join(rows.groupBy(_SPEC.key).agg(F.count(F.lit(1)).alias("n")), _SPEC.key)
    held = {r["fold"]: (r["tanks"], r["rows"]) for r in sizes.groupBy("fold").agg(
        F.count(F.lit(1)).alias("tanks"), F.sum("n").alias("rows")).collect()}
    all_tanks, all_rows = (sum(size[i] for size in held.values()) for i in (0, 1))

    def one(case: tuple[str, int]) -> tuple:
        label, fold = case
        tanks, test_rows = held.get(fold, (0, 0))
        accuracy = macro_f1 = None
        if test_rows and all_rows > test_rows:
            fitted = fit_forest(rows.where(F.col("fold") != fold), label, settings)
            ev = evaluate(score_rows(fitted, rows.where(F.col("fold") == fold)))
            accuracy, macro_f1 = ev.accuracy.first()["accuracy"], ev.macro_f1.first()["macro_f1"]
        return label, fold, all_tanks - tanks, tanks, all_rows - test_rows, test_rows, accuracy, macro_f1

    with ThreadPoolExecutor(max_workers=len(TARGETS)) as pool:
        found = list(pool.map(one, [(label, fold) for fold in range(folds) for _, label in TARGETS]))
    columns = "target string, fold int, train_tanks long, test_tanks long, train_rows long, test_rows long"
    return spark.createDataFrame(found, f"{columns}, accuracy double, macro_f1 double")


def cross_tank_evaluation_from_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    t = read_landed(spark, base_dir)
    return cross_tank_evaluation(write_and_read(spark, ml_table(t.readings, t.uploads), "ml_table"))


def saved_model_confusion(spark: SparkSession, split: DataFrame, paths: dict[str, str]) -> DataFrame:
    """Per found model, how many test rows of each class it assigns to each class.

    Models that are not there are named in a warning and in the written table `missing_models`.
    """
    missing = [(label, path) for label, path in paths.items() if not saved_forest_exists(spark, path)]
    write_and_read(spark, spark.createDataFrame(missing, "target string, path string"), "missing_models")
    out = spark.createDataFrame([], "target string, true_class string, predicted_class string, count long, true_rows long")
    for label, path in paths.items():
        if (label, path) in missing:
            warnings.warn(f"no saved model for {label} at {path}", stacklevel=2)
            continue
        confusion = write_evaluation(spark, evaluate_saved(spark, split, path, label)).confusion
        true_rows = F.sum("count").over(Window.partitionBy("target", "true_class"))
        out = out.unionByName(
            confusion.select("target", "true_class", "predicted_class", "count", true_rows.alias("true_rows"))
        )
    return out


def saved_model_confusion_from_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which classes each saved classifier mixes up on the current hold-out."""
    split = written_split(spark, base_dir)
    return saved_model_confusion(spark, split, saved_models(spark, base_dir, split=split))


def score_ml(spark: SparkSession, split: DataFrame, paths: dict[str, str]) -> DataFrame:
    """Every ML row scored with both saved models (each with its stored feature list)."""
    water, _ = load_forest(spark, paths["water_status_label"])
    algae, _ = load_forest(spark, paths["algae_label"])
    scored = predict(water, split, "water_status_pred")
    scored = predict(algae, scored, "algae_pred")
    return scored.select(_SPEC.key, _SPEC.time, "is_train", *_SPEC.labels, "water_status_pred", "algae_pred")


def require_models(spark: SparkSession, paths: dict[str, str]) -> None:
    for label, path in paths.items():
        if not saved_forest_exists(spark, path):
            raise FileNotFoundError(f"no saved model for {label} at {path}")


def score_ml_table(spark: SparkSession, base_dir: str, model_root: str | None = None) -> DataFrame:
    """Predictions of both saved models for every ML row, written as a table; a missing model is an error."""
    paths = model_paths(spark, base_dir, model_root)
    require_models(spark, paths)
    return write_and_read(spark, score_ml(spark, written_split(spark, base_dir), paths), "predictions")


def predict_current_status(spark: SparkSession, base_dir: str, model_root: str | None = None) -> DataFrame:
    """Each tank's latest ML row scored by both saved models; a missing model is an error."""
    paths = model_paths(spark, base_dir, model_root)
    require_models(spark, paths)
    split = written_split(spark, base_dir)
    latest = Window.partitionBy(_SPEC.key).orderBy(F.col(_SPEC.time).desc())
    last = split.withColumn("_r", F.row_number().over(latest)).where(F.col("_r") == 1).drop("_r")
    scored = score_ml(spark, last, paths)
    return scored.select(
        _SPEC.key, _SPEC.time, F.col("water_status_label").alias("last_label_water"),
        F.col("algae_label").alias("last_label_algae"), "water_status_pred", "algae_pred",
    )


def verify_saved_metrics_from_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stored hold-out metrics of each saved model against a fresh rescoring."""
    paths = saved_models(spark, base_dir)
    split = written_split(spark, base_dir)
    rows = []
    for label, path in paths.items():
        _, meta = load_forest(spark, path)
        ev = evaluate_saved(spark, split, path, label)
        fresh = ev.accuracy.join(ev.macro_f1, "target", "left").select(
            F.col("target").alias("label_col"), "accuracy", "macro_f1", "test_rows"
        )
        stored = meta.select(
            "label_col", F.col("metrics.test_rows").alias("stored_test_rows"),
            F.col("metrics.accuracy").alias("stored_accuracy"), F.col("metrics.macro_f1").alias("stored_macro_f1"),
        )
        # One row per side, matched on the label column.
        both = stored.join(fresh, "label_col", "left")
        close = lambda a, b: F.coalesce(F.abs(F.col(a) - F.col(b)) <= F.lit(1e-12), F.col(a).isNull() & F.col(b).isNull())
        rows.append(both.select(
            "label_col", "stored_test_rows", F.coalesce("test_rows", F.lit(0)).cast("long").alias("test_rows"),
            "stored_accuracy", "accuracy", "stored_macro_f1", "macro_f1",
            ((F.col("stored_test_rows") == F.coalesce("test_rows", F.lit(0))) & close("stored_accuracy", "accuracy")
             & close("stored_macro_f1", "macro_f1")).alias("matches"),
        ))
    return rows[0].unionByName(rows[1])
