"""Hold-out jobs: the chronological split, class statistics and metric reports.

The metric jobs score a deterministic stand-in for a model -- each test row is
predicted with the same target's label on the tank's preceding ML row -- so that
accuracy, F1, the confusion matrix and the report can be checked by value.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tankline.functions.text import null_missing
from tankline.operators.drift import distribution_shift
from tankline.operators.features import add_trailing_features, is_learnable
from tankline.operators.metrics import (
    accuracy_table,
    confusion_table,
    macro_f1_table,
    pair_counts,
    per_class,
    rank_first,
    report_table,
)
from tankline.operators.ranking import dense_rank_values
from tankline.operators.split import DEFAULT_TEST_RATIO, time_split, train_rows
from tankline.operators.validate import valid_lines
from tankline.plans import sqlparts
from tankline.plans.pipeline import clean_readings, ml_table, series_from_lines
from tankline.plans.storage import write_and_read
from tankline.sources.landed import read_landed, read_table
from tankline.spec import DEFAULT_SPEC

_SPEC = DEFAULT_SPEC
_TARGET_NAMES = list(_SPEC.labels)


def targets_frame(spark: SparkSession) -> DataFrame:
    """The two targets, one row each."""
    return spark.createDataFrame([(t,) for t in _TARGET_NAMES], "target string")


def split_from_tables(spark: SparkSession, base_dir: str, test_ratio: float = DEFAULT_TEST_RATIO) -> DataFrame:
    """The ML table with `row_in_tank`, `rows_in_tank` and `is_train`."""
    t = read_landed(spark, base_dir)
    return time_split(ml_table(t.readings, t.uploads), test_ratio)


def long_labels(split: DataFrame) -> DataFrame:
    """One row per ML row and target: `target, tank_id, timestamp, label, is_train`."""
    targets = F.array(*[F.struct(F.lit(lab).alias("target"), F.col(lab).alias("label")) for lab in _SPEC.labels])
    rows = split.select(_SPEC.key, _SPEC.time, "is_train", F.inline(targets))
    return rows.select("target", _SPEC.key, _SPEC.time, "label", "is_train")


def previous_label_scores(split: DataFrame) -> DataFrame:
    """Test rows scored with the tank's preceding ML row's label, per target."""
    w = Window.partitionBy(_SPEC.key).orderBy(_SPEC.time)
    prev = split.withColumns({f"_prev_{lab}": F.lag(lab).over(w) for lab in _SPEC.labels})
    test = prev.where(~F.col("is_train"))
    targets = F.array(*[
        F.struct(F.lit(lab).alias("target"), F.col(lab).alias("label"), F.col(f"_prev_{lab}").alias("prediction"))
        for lab in _SPEC.labels
    ])
    rows = test.select(_SPEC.key, _SPEC.time, F.inline(targets))
    return rows.select("target", _SPEC.key, _SPEC.time, "label", "prediction")


def time_split_from_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each ML row's position in its tank, the tank's row count and its side of the split."""
    return split_from_tables(spark, base_dir).select(_SPEC.key, _SPEC.time, "row_in_tank", "rows_in_tank", "is_train")


TIME_SPLIT_SQL = f"""WITH {sqlparts.series_ctes()}
SELECT tank_id, timestamp, row_in_tank, rows_in_tank, is_train FROM split_flag"""


def split_counts_from_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    """Training and test row counts over the whole split."""
    split = split_from_tables(spark, base_dir)
    return split.agg(
        F.count_if(F.col("is_train")).alias("train_rows"), F.count_if(~F.col("is_train")).alias("test_rows")
    )


SPLIT_COUNTS_SQL = f"""WITH {sqlparts.series_ctes()}
SELECT count_if(is_train) AS train_rows, count_if(NOT is_train) AS test_rows FROM split_flag"""


def distinct_tanks_from_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct tanks of the ML table in code-point order, and whether they have test rows."""
    split = split_from_tables(spark, base_dir)
    tanks = split.groupBy(_SPEC.key).agg(F.count_if(~F.col("is_train")).alias("_test")).checkpoint(eager=True)
    # Ranked with range partitions and per-partition offsets, never in a single task.
    positions = dense_rank_values(tanks, _SPEC.key, "position")
    return tanks.join(positions, _SPEC.key).select(_SPEC.key, "position", (F.col("_test") > 0).alias("has_test"))


DISTINCT_TANKS_SQL = f"""WITH {sqlparts.series_ctes()}
SELECT tank_id, row_number() OVER (ORDER BY tank_id COLLATE "binary") AS position, count_if(NOT is_train) > 0 AS has_test
FROM split_flag GROUP BY tank_id"""


def class_counts(split: DataFrame) -> DataFrame:
    """Per target and class: training and test row counts."""
    long = long_labels(split)
    return long.groupBy("target", F.col("label").alias("class")).agg(
        F.count_if(F.col("is_train")).alias("train_rows"), F.count_if(~F.col("is_train")).alias("test_rows")
    )


def class_index_table(split: DataFrame) -> DataFrame:
    """Per target, training classes in code-point order with 0-based ids."""
    train = class_counts(split).where(F.col("train_rows") > 0)
    w = Window.partitionBy("target").orderBy("class")
    return train.select("target", "class", (F.row_number().over(w) - 1).cast("int").alias("class_id"))


def class_weight_table(split: DataFrame) -> DataFrame:
    """Balanced weights `n / (k * n_class)` per target and training class."""
    train = class_counts(split).where(F.col("train_rows") > 0)
    per_target = Window.partitionBy("target")
    n = F.sum("train_rows").over(per_target)
    k = F.count(F.lit(1)).over(per_target)
    return train.select("target", "class", "train_rows", (n / (k * F.col("train_rows"))).alias("weight"))


def class_index_from_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each target's class list and order, fixed from the training rows."""
    return class_index_table(split_from_tables(spark, base_dir))


def class_weights_from_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    """Balanced class weights per target from the training rows."""
    return class_weight_table(split_from_tables(spark, base_dir))


def class_counts_by_split_from_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per target and class: rows on each side of the split."""
    return class_counts(split_from_tables(spark, base_dir))


_LONG_SQL = f"""WITH {sqlparts.series_ctes()},
long AS (
    SELECT 'water_status_label' AS target, tank_id, timestamp, water_status_label AS label, is_train,
           lag(water_status_label) OVER (PARTITION BY tank_id ORDER BY timestamp) AS prev
    FROM split_flag
    UNION ALL
    SELECT 'algae_label', tank_id, timestamp, algae_label, is_train,
           lag(algae_label) OVER (PARTITION BY tank_id ORDER BY timestamp)
    FROM split_flag
),
counts AS (
    SELECT target, label AS class, count_if(is_train) AS train_rows, count_if(NOT is_train) AS test_rows
    FROM long GROUP BY ALL
)"""

CLASS_COUNTS_BY_SPLIT_SQL = f"""{_LONG_SQL}
SELECT * FROM counts"""

CLASS_INDEX_SQL = f"""{_LONG_SQL}
SELECT target, class, CAST(row_number() OVER (PARTITION BY target ORDER BY class COLLATE "binary") - 1 AS INTEGER) AS class_id
FROM counts WHERE train_rows > 0"""

CLASS_WEIGHTS_SQL = f"""{_LONG_SQL}
SELECT target, class, train_rows,
       CAST(sum(train_rows) OVER (PARTITION BY target) AS DOUBLE)
         / (count(*) OVER (PARTITION BY target) * train_rows) AS weight
FROM counts WHERE train_rows > 0"""


def _scored(spark: SparkSession, base_dir: str) -> DataFrame:
    return previous_label_scores(split_from_tables(spark, base_dir))


def accuracy_from_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accuracy of the previous-label predictor per target."""
    acc = accuracy_table(pair_counts(_scored(spark, base_dir)))
    out = targets_frame(spark).join(F.broadcast(acc), "target", "left")
    return out.select("target", F.coalesce(F.col("test_rows"), F.lit(0)).cast("long").alias("test_rows"), "accuracy")


def macro_f1_from_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    """Macro F1 of the previous-label predictor per target."""
    return macro_f1_table(per_class(pair_counts(_scored(spark, base_dir))))


def confusion_matrix_from_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    """Dense confusion counts of the previous-label predictor per target."""
    return confusion_table(pair_counts(_scored(spark, base_dir)))


def classification_report_from_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-class report of the previous-label predictor with the three summary rows."""
    return report_table(per_class(pair_counts(_scored(spark, base_dir))))


_METRIC_SQL = f"""{_LONG_SQL},
test AS (SELECT target, label, prev AS prediction FROM long WHERE NOT is_train),
classes AS (SELECT target, label AS class FROM test UNION SELECT target, prediction FROM test),
per AS (
    SELECT c.target, c.class,
           (SELECT count(*) FROM test t WHERE t.target = c.target AND t.label = c.class AND t.prediction = c.class) AS tp,
           (SELECT count(*) FROM test t WHERE t.target = c.target AND t.label = c.class) AS support,
           (SELECT count(*) FROM test t WHERE t.target = c.target AND t.prediction = c.class) AS predicted
    FROM classes c
),
ratios AS (
    SELECT *, CASE WHEN predicted > 0 THEN CAST(tp AS DOUBLE) / predicted ELSE 0.0 END AS precision,
              CASE WHEN support > 0 THEN CAST(tp AS DOUBLE) / support ELSE 0.0 END AS recall
    FROM per
),
scored_classes AS (
    SELECT *, CASE WHEN precision + recall > 0 THEN 2 * precision * recall / (precision + recall) ELSE 0.0 END AS f1
    FROM ratios
)"""

ACCURACY_SQL = f"""{_LONG_SQL},
test AS (SELECT target, label, prev AS prediction FROM long WHERE NOT is_train),
targets(target) AS (VALUES ('water_status_label'), ('algae_label'))
SELECT g.target, count(t.label) AS test_rows,
       CAST(count_if(t.label = t.prediction) AS DOUBLE) / nullif(count(t.label), 0) AS accuracy
FROM targets g LEFT JOIN test t USING (target) GROUP BY g.target"""

MACRO_F1_SQL = f"""{_METRIC_SQL}
SELECT target, CAST(count(*) AS INTEGER) AS n_classes, avg(f1) AS macro_f1 FROM scored_classes GROUP BY target"""

CONFUSION_MATRIX_SQL = f"""{_METRIC_SQL},
indexed AS (
    SELECT target, class, CAST(row_number() OVER (PARTITION BY target ORDER BY class COLLATE "binary") - 1 AS INTEGER) AS idx
    FROM classes
)
SELECT a.target, a.class AS true_class, b.class AS predicted_class, a.idx AS true_index, b.idx AS predicted_index,
       (SELECT count(*) FROM test t WHERE t.target = a.target AND t.label = a.class AND t.prediction = b.class) AS count
FROM indexed a JOIN indexed b USING (target)"""

CLASSIFICATION_REPORT_SQL = f"""{_METRIC_SQL}
SELECT target, class, precision, recall, f1, support FROM scored_classes
UNION ALL
SELECT target, 'accuracy', sum(tp) / sum(support), sum(tp) / sum(support), sum(tp) / sum(support), sum(support)
FROM scored_classes GROUP BY target
UNION ALL
SELECT target, 'macro avg', avg(precision), avg(recall), avg(f1), sum(support) FROM scored_classes GROUP BY target
UNION ALL
SELECT target, 'weighted avg', sum(precision * support) / sum(support), sum(recall * support) / sum(support),
       sum(f1 * support) / sum(support), sum(support)
FROM scored_classes GROUP BY target"""


def majority_baseline(split: DataFrame) -> DataFrame:
    """Accuracy and macro F1 of always answering each target's most frequent training class.

    The labels and the split are written once: classes, accuracy and F1 all read them.
    """
    split = write_and_read(split.sparkSession, split.select(_SPEC.key, _SPEC.time, *_SPEC.labels, "is_train"), "split_labels")
    counts = class_counts(split).where(F.col("train_rows") > 0)
    majority = rank_first(counts, "target", [F.col("train_rows").desc(), F.col("class")]).select(
        "target", F.col("class").alias("majority_class")
    )
    long = long_labels(split).where(~F.col("is_train"))
    # One row per target: a two-row table.
    scored = long.join(F.broadcast(majority), "target").select(
        "target", "label", F.col("majority_class").alias("prediction")
    )
    pairs = pair_counts(scored)
    acc = accuracy_table(pairs)
    f1 = macro_f1_table(per_class(pairs))
    out = majority.join(acc, "target", "left").join(f1, "target", "left")
    return out.select(
        "target", "majority_class", F.coalesce(F.col("test_rows"), F.lit(0)).cast("long").alias("test_rows"),
        "accuracy", "macro_f1",
    )


def majority_class_baseline_from_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    """The trivial majority-class predictor's scores, the bar a trained model must clear."""
    return majority_baseline(split_from_tables(spark, base_dir))


MAJORITY_CLASS_BASELINE_SQL = f"""{_LONG_SQL},
majority AS (
    SELECT target, arg_max(class, [train_rows::DOUBLE, -rank_c]) AS majority_class
    FROM (SELECT *, row_number() OVER (PARTITION BY target ORDER BY class COLLATE "binary") AS rank_c FROM counts WHERE train_rows > 0)
    GROUP BY target
),
test AS (SELECT l.target, l.label, m.majority_class AS prediction FROM long l JOIN majority m USING (target) WHERE NOT l.is_train),
classes AS (SELECT target, label AS class FROM test UNION SELECT target, prediction FROM test),
per AS (
    SELECT c.target, c.class,
           (SELECT count(*) FROM test t WHERE t.target = c.target AND t.label = c.class AND t.prediction = c.class) AS tp,
           (SELECT count(*) FROM test t WHERE t.target = c.target AND t.label = c.class) AS support,
           (SELECT count(*) FROM test t WHERE t.target = c.target AND t.prediction = c.class) AS predicted
    FROM classes c
),
f AS (
    SELECT target, CASE WHEN p + r > 0 THEN 2 * p * r / (p + r) ELSE 0.0 END AS f1
    FROM (SELECT target, CASE WHEN predicted > 0 THEN tp::DOUBLE / predicted ELSE 0.0 END AS p,
                 CASE WHEN support > 0 THEN tp::DOUBLE / support ELSE 0.0 END AS r FROM per)
)
SELECT m.target, m.majority_class, count(t.label) AS test_rows,
       count_if(t.label = t.prediction)::DOUBLE / nullif(count(t.label), 0) AS accuracy,
       CASE WHEN count(t.label) > 0 THEN (SELECT avg(f1) FROM f WHERE f.target = m.target) END AS macro_f1
FROM majority m LEFT JOIN test t USING (target) GROUP BY m.target, m.majority_class"""


def tank_coverage(readings: DataFrame, uploads: DataFrame, tanks: DataFrame, test_ratio: float = DEFAULT_TEST_RATIO) -> DataFrame:
    """Per tank id (registry or readings): its rows at each stage from raw lines to test rows.

    Every stage is aggregated per tank before the joins, so the joins combine tables
    with one row per tank.
    """
    key = _SPEC.key
    raw = readings.select(null_missing(key).alias(key)).where(F.col(key).isNotNull())
    raw_counts = raw.groupBy(key).agg(F.count(F.lit(1)).alias("raw_lines"))
    # Written once to the checkpoint folder: both the readings and the buckets are counted from it.
    clean = clean_readings(readings, uploads).drop("note").checkpoint(eager=True)
    clean_counts = clean.groupBy(key).agg(
        F.count(F.lit(1)).alias("clean_readings"), F.min(_SPEC.time).alias("first_reading"),
        F.max(_SPEC.time).alias("last_reading"),
    )
    ml_rows = F.count_if(is_learnable())
    series_counts = add_trailing_features(series_from_lines(clean)).groupBy(key).agg(
        F.count(F.lit(1)).alias("buckets"), ml_rows.alias("ml_rows"),
        F.when(ml_rows > 0, ml_rows - train_rows(ml_rows, test_ratio)).alias("test_rows"),
    )
    registry = tanks.select(key).distinct().withColumn("registered", F.lit(True))
    out = (
        registry.join(raw_counts, key, "full")
        .join(clean_counts, key, "left")
        .join(series_counts, key, "left")
    )
    zero = F.lit(0).cast("long")
    return out.select(
        key,
        F.coalesce(F.col("registered"), F.lit(False)).alias("registered"),
        *[F.coalesce(F.col(c), zero).cast("long").alias(c) for c in ("raw_lines", "clean_readings", "buckets", "ml_rows", "test_rows")],
        "first_reading",
        "last_reading",
    )


def tank_coverage_from_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    t = read_landed(spark, base_dir)
    return tank_coverage(t.readings, t.uploads, read_table(spark, base_dir, "tanks"))


TANK_COVERAGE_SQL = f"""WITH {sqlparts.series_ctes()},
ids AS (
    SELECT tank_id FROM tanks
    UNION
    SELECT {sqlparts.sql_present('tank_id')} FROM tank_readings WHERE {sqlparts.sql_present('tank_id')} IS NOT NULL
)
SELECT i.tank_id,
       i.tank_id IN (SELECT tank_id FROM tanks) AS registered,
       (SELECT count(*) FROM tank_readings r WHERE r.tank_id = i.tank_id) AS raw_lines,
       (SELECT count(*) FROM clean c WHERE c.tank_id = i.tank_id) AS clean_readings,
       (SELECT count(*) FROM series s WHERE s.tank_id = i.tank_id) AS buckets,
       (SELECT count(*) FROM split_flag m WHERE m.tank_id = i.tank_id) AS ml_rows,
       coalesce((SELECT count_if(NOT is_train) FROM split_flag m WHERE m.tank_id = i.tank_id), 0) AS test_rows,
       (SELECT min(timestamp) FROM clean c WHERE c.tank_id = i.tank_id) AS first_reading,
       (SELECT max(timestamp) FROM clean c WHERE c.tank_id = i.tank_id) AS last_reading
FROM ids i"""


def approx_distinct_tanks(readings: DataFrame, uploads: DataFrame) -> DataFrame:
    """HyperLogLog estimates of the distinct tanks reporting clean readings and reaching the ML table.

    A tank reports clean readings if it has a valid line, so copies of a reading need not be
    removed.  Each estimate is capped by the number of rows it counted.
    """
    estimate = F.approx_count_distinct(_SPEC.key, 0.01).alias("e"), F.count(F.lit(1)).alias("n")
    clean = valid_lines(readings, uploads).agg(*estimate)
    ml = ml_table(readings, uploads).agg(*estimate)
    # Two one-row aggregates side by side.
    one = F.lit(1).alias("_one")
    both = clean.select(one, "*").join(ml.select(one, F.col("e").alias("e_ml"), F.col("n").alias("n_ml")), "_one")
    return both.select(
        F.least("e", "n").cast("long").alias("approx_reporting"), F.least("e_ml", "n_ml").cast("long").alias("approx_ml")
    )


def approx_distinct_tanks_from_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    t = read_landed(spark, base_dir)
    return approx_distinct_tanks(t.readings, t.uploads)


def feature_drift_from_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per model feature: how far its values have moved between training and test rows."""
    shift = distribution_shift(split_from_tables(spark, base_dir), _SPEC.feature_columns, "is_train")
    return shift.select(
        F.col("column").alias("feature"), F.col("true_rows").alias("train_rows"), F.col("false_rows").alias("test_rows"),
        F.col("distance").alias("ks_distance"), F.col("true_median").alias("train_median"),
        F.col("false_median").alias("test_median"),
    )


_FEATURE_CELLS = ", ".join(f"{{feature: '{c}', value: round({c}, 9)}}" for c in _SPEC.feature_columns)
FEATURE_DRIFT_SQL = f"""WITH {sqlparts.series_ctes()},
cells AS (SELECT is_train, unnest([{_FEATURE_CELLS}], recursive := true) FROM split_flag),
shares AS (
    SELECT feature,
           count(*) FILTER (is_train) OVER upto / nullif(count(*) FILTER (is_train) OVER whole, 0) AS train_share,
           count(*) FILTER (NOT is_train) OVER upto / nullif(count(*) FILTER (NOT is_train) OVER whole, 0) AS test_share
    FROM cells
    WINDOW upto AS (PARTITION BY feature ORDER BY value), whole AS (PARTITION BY feature)
),
distances AS (SELECT feature, max(abs(train_share - test_share)) AS ks_distance FROM shares GROUP BY feature)
SELECT feature, count(*) FILTER (is_train) AS train_rows, count(*) FILTER (NOT is_train) AS test_rows,
       any_value(ks_distance) AS ks_distance, median(value) FILTER (is_train) AS train_median,
       median(value) FILTER (NOT is_train) AS test_median
FROM cells JOIN distances USING (feature) GROUP BY feature"""
