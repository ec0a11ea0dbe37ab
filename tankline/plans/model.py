"""Class-balanced random forests and their saved form.

A saved model is a folder with a sub-folder per version, each holding

* `trees/`    -- a Parquet table of the forest with a row per tree (models saved by earlier
  releases have `forest/` instead, in MLlib's format, and can still be loaded);
* `metadata/` -- a one-row Parquet table: label column, feature list, classes,
  training time, bucket width, split ratio and the hold-out metrics (accuracy,
  macro F1, confusion matrix, per-class report, row counts, tank list).

`versions/` lists the complete versions; the latest one counts, so a stop while saving leaves
the earlier model whole.  A promoted version also names the one it was compared with and its
score.  If that one was no longer the latest, the promoted version only counts if it also
scores better than the one that came in between.

Labels are indexed outside the forest, from the stored class list, so a test label
never seen in training is simply a miss and never an error.
"""

from __future__ import annotations

import hashlib
import uuid
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.ml.classification import RandomForestClassificationModel
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tankline.plans.forest import Forest, forest_from, grow_forest, write_forest
from tankline.plans.storage import read_if_present
from tankline.session import work_folder
from tankline.spec import DEFAULT_SPEC, SeriesSpec

ROWS_PER_TASK = 2_000_000


@dataclass(frozen=True)
class ForestSettings:
    """Forest hyper-parameters: 400 trees, seed 42, at least 2 rows per leaf and 4 of
    the 20 features tried per split.  Depth is bounded and thresholds are binned.
    `fit_partitions` is the number of tasks per round, by default one per core and more for
    many rows; the same number and seed give the same trees."""

    num_trees: int = 400
    max_depth: int = 10
    seed: int = 42
    min_instances_per_node: int = 2
    features_per_split: int = 4
    max_bins: int = 32
    fit_partitions: int | None = None


@dataclass(frozen=True)
class FittedForest:
    label_col: str
    classes: list[str]
    feature_cols: list[str]
    model: Forest | RandomForestClassificationModel


def dataset_key(base_dir: str) -> str:
    """A short stable name for the tables a model was trained on."""
    return hashlib.sha1(base_dir.rstrip("/").encode()).hexdigest()[:12]


def model_folder(spark: SparkSession, base_dir: str, target: str) -> str:
    """Where the model of `target` trained on the tables under `base_dir` is kept."""
    return work_folder(spark, "models", dataset_key(base_dir), target)


def training_counts(train: DataFrame, label_col: str) -> dict[str, int]:
    """Training rows per label (a few values: the label vocabulary)."""
    return {r[0]: r[1] for r in train.groupBy(label_col).agg(F.count(F.lit(1))).collect()}


def fit_forest(
    train: DataFrame,
    label_col: str,
    settings: ForestSettings = ForestSettings(),
    spec: SeriesSpec = DEFAULT_SPEC,
) -> FittedForest:
    """Fit one forest on the training rows of every tank.

    Rows are laid out in a fixed number of partitions and a fixed order first, so the
    same seed and data give the same trees.
    """
    counts = training_counts(train, label_col)
    if not counts:
        raise ValueError(f"no training rows for {label_col}: the ML table or its training split is empty")
    classes, total = sorted(counts), sum(counts.values())
    weights = [total / (len(classes) * counts[c]) for c in classes]
    feature_cols = spec.feature_columns
    tasks = settings.fit_partitions or max(train.sparkSession.sparkContext.defaultParallelism, total // ROWS_PER_TASK + 1)
    index = F.array_position(F.array(*[F.lit(c) for c in classes]), F.col(label_col)) - 1
    rows = train.select(spec.key, spec.time, index.cast("int").alias("label_index"), *feature_cols)
    model = grow_forest(
        rows, feature_cols, weights, [spec.key, spec.time], tasks, num_trees=settings.num_trees,
        max_depth=settings.max_depth, seed=settings.seed, min_instances_per_node=settings.min_instances_per_node,
        features_per_split=settings.features_per_split, max_bins=settings.max_bins,
    )
    return FittedForest(label_col, classes, feature_cols, model)


def predict(fitted: FittedForest, df: DataFrame, out: str = "prediction") -> DataFrame:
    """`df` with `out`: the predicted class label (a string of the fitted classes)."""
    if isinstance(fitted.model, RandomForestClassificationModel):
        return _predict_with_mllib(fitted, df, out)
    classes_of, labels = fitted.model.classifier(), np.array(fitted.classes, object)

    @F.pandas_udf("string")
    def label_of(*columns: pd.Series) -> pd.Series:
        return pd.Series(labels[classes_of(np.array([c.to_numpy(float) for c in columns]))])

    return df.withColumn(out, label_of(*[F.col(c).cast("double") for c in fitted.feature_cols]))


def _predict_with_mllib(fitted: FittedForest, df: DataFrame, out: str) -> DataFrame:
    scored = fitted.model.setPredictionCol("_pred_index").setProbabilityCol("_prob").setRawPredictionCol("_raw")
    assembled = VectorAssembler(inputCols=fitted.feature_cols, outputCol="features", handleInvalid="keep").transform(df)
    labels = F.array(*[F.lit(c) for c in fitted.classes])
    result = scored.transform(assembled)
    return result.withColumn(out, F.element_at(labels, F.col("_pred_index").cast("int") + 1)).drop(
        "features", "_pred_index", "_prob", "_raw"
    )


VERSIONS = "version string, saved_at timestamp, beaten string, score double, promoted boolean"


def _publish(fitted: FittedForest, metadata: DataFrame, path: str, listing: tuple) -> str:
    """Write a version and then list it with its `beaten`, `score` and `promoted`."""
    spark, version = metadata.sparkSession, uuid.uuid4().hex[:12]
    if isinstance(fitted.model, RandomForestClassificationModel):
        fitted.model.write().save(f"{path}/{version}/forest")
    else:
        write_forest(spark, fitted.model, f"{path}/{version}/trees")
    metadata.coalesce(1).write.parquet(f"{path}/{version}/metadata")
    listed = spark.createDataFrame([(version, None, *listing)], VERSIONS).withColumn("saved_at", F.current_timestamp())
    listed.coalesce(1).write.mode("append").parquet(f"{path}/versions")
    return version


def save_forest(fitted: FittedForest, metadata: DataFrame, path: str) -> str:
    """Store the forest and its one-row metadata table under `path` as its latest version."""
    _publish(fitted, metadata, path, (None, None, False))
    return path


def promote_forest(
    fitted: FittedForest, metadata: DataFrame, path: str, beaten: str | None, score: float | None
) -> bool:
    """Store a forest that was found better than version `beaten`; whether it is now the latest."""
    version = _publish(fitted, metadata, path, (beaten, score, True))
    return latest_version(metadata.sparkSession, path) == version


def latest_version(spark: SparkSession, path: str) -> str | None:
    """The version that counts at `path`, or None if no model is saved there."""
    if not saved_forest_exists(spark, path):
        return None
    # One row per save of this model.
    listed = spark.read.schema(VERSIONS).parquet(f"{path}/versions").orderBy("saved_at", F.desc("version")).collect()
    current = listed[0]
    for later in listed[1:]:
        up_to_date = not later["promoted"] or later["beaten"] == current["version"]
        if up_to_date or (later["score"] or 0.0) > (current["score"] or 0.0):
            current = later
    return current["version"]


def _latest(spark: SparkSession, path: str) -> str:
    version = latest_version(spark, path)
    if version is None:
        raise FileNotFoundError(f"no saved model at {path}")
    return f"{path}/{version}"


def saved_metadata(spark: SparkSession, path: str) -> DataFrame:
    """The metadata row of the model saved at `path`."""
    return spark.read.parquet(f"{_latest(spark, path)}/metadata")


def load_forest(spark: SparkSession, path: str, version: str | None = None) -> tuple[FittedForest, DataFrame]:
    """A saved forest, by default the latest, with its stored feature list and classes, and its metadata table."""
    folder = f"{path}/{version}" if version else _latest(spark, path)
    meta = spark.read.parquet(f"{folder}/metadata")
    first = meta.select("label_col", "feature_cols", "classes").first()
    classes, features = list(first["classes"]), list(first["feature_cols"])
    trees = read_if_present(spark, f"{folder}/trees")
    if trees is None:
        model = RandomForestClassificationModel.load(f"{folder}/forest")
    else:
        model = forest_from(trees, len(features), len(classes))
    fitted = FittedForest(first["label_col"], classes, features, model)
    return fitted, meta


def saved_forest_exists(spark: SparkSession, path: str) -> bool:
    """Whether a model is saved at `path`; any error but a missing folder is raised."""
    return read_if_present(spark, f"{path}/versions") is not None


def total_nodes(fitted: FittedForest) -> int:
    return int(sum(t.numNodes for t in fitted.model.trees))
