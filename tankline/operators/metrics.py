"""Classification metrics from (target, label, prediction) rows.

All metrics derive from one distributed `groupBy(target, label, prediction).count()`;
everything after that works on tables with one row per class pair, whose size is
bounded by the label vocabulary, not by the data.

Classes are the union of true and predicted labels; ratios that are undefined
(no predictions or no true rows of a class) count as 0 and the class still counts
in the macro average.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def pair_counts(scored: DataFrame) -> DataFrame:
    """`target, label, prediction, n`: one row per observed (true, predicted) pair.

    Checkpointed: every metric table is derived from it, so the scored rows (and the
    pipeline behind them) are computed once; the table itself has at most k^2 rows.
    """
    counts = scored.groupBy("target", "label", "prediction").agg(F.count(F.lit(1)).alias("n"))
    return counts.checkpoint(eager=True)


def per_class(pairs: DataFrame) -> DataFrame:
    """Per target and class: tp, support, predicted count, precision, recall, f1."""
    true_side = pairs.groupBy("target", F.col("label").alias("class")).agg(
        F.sum("n").alias("support"),
        F.sum(F.when(F.col("label") == F.col("prediction"), F.col("n")).otherwise(0)).alias("tp"),
    )
    pred_side = pairs.groupBy("target", F.col("prediction").alias("class")).agg(F.sum("n").alias("predicted"))
    joined = true_side.join(pred_side, ["target", "class"], "full").fillna(0, ["support", "tp", "predicted"])
    p = F.coalesce(F.try_divide(F.col("tp"), F.col("predicted")), F.lit(0.0))
    r = F.coalesce(F.try_divide(F.col("tp"), F.col("support")), F.lit(0.0))
    df = joined.withColumns({"precision": p.cast("double"), "recall": r.cast("double")})
    f1 = F.when(
        (F.col("precision") + F.col("recall")) > 0,
        2 * F.col("precision") * F.col("recall") / (F.col("precision") + F.col("recall")),
    ).otherwise(F.lit(0.0))
    return df.withColumn("f1", f1).select(
        "target", "class", F.col("tp").cast("long"), F.col("support").cast("long"),
        F.col("predicted").cast("long"), "precision", "recall", "f1",
    )


def accuracy_table(pairs: DataFrame) -> DataFrame:
    """`target, test_rows, accuracy` from pair counts (accuracy null without rows)."""
    return pairs.groupBy("target").agg(
        F.sum("n").alias("test_rows"),
        (F.sum(F.when(F.col("label") == F.col("prediction"), F.col("n")).otherwise(0)) / F.sum("n")).alias("accuracy"),
    )


def macro_f1_table(classes: DataFrame) -> DataFrame:
    """`target, n_classes, macro_f1` from per-class metrics."""
    return classes.groupBy("target").agg(
        F.count(F.lit(1)).cast("int").alias("n_classes"), F.avg("f1").alias("macro_f1")
    )


def confusion_table(pairs: DataFrame) -> DataFrame:
    """Dense k x k counts per target: every ordered pair of classes, zeros included.

    The class list of a target is its label vocabulary (a few values), so it is
    gathered into one sorted array and exploded twice.
    """
    observed = pairs.select("target", F.col("label").alias("c")).unionByName(
        pairs.select("target", F.col("prediction").alias("c"))
    )
    classes = observed.groupBy("target").agg(F.array_sort(F.collect_set("c")).alias("classes"))
    grid = classes.select(
        "target", F.posexplode("classes").alias("true_index", "true_class"), "classes"
    ).select("target", "true_index", "true_class", F.posexplode("classes").alias("predicted_index", "predicted_class"))
    counts = pairs.select(
        "target", F.col("label").alias("true_class"), F.col("prediction").alias("predicted_class"), "n"
    )
    dense = grid.join(counts, ["target", "true_class", "predicted_class"], "left")
    return dense.select(
        "target",
        "true_class",
        "predicted_class",
        F.col("true_index").cast("int"),
        F.col("predicted_index").cast("int"),
        F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("count"),
    )


def report_table(classes: DataFrame) -> DataFrame:
    """Per-class precision, recall, f1, support plus accuracy, macro and weighted rows."""
    per = classes.select("target", "class", "precision", "recall", "f1", "support")
    totals = classes.groupBy("target").agg(
        F.sum("support").alias("n"),
        F.sum("tp").alias("tp"),
        F.avg("precision").alias("mp"),
        F.avg("recall").alias("mr"),
        F.avg("f1").alias("mf"),
        F.sum(F.col("precision") * F.col("support")).alias("wp"),
        F.sum(F.col("recall") * F.col("support")).alias("wr"),
        F.sum(F.col("f1") * F.col("support")).alias("wf"),
    )
    acc = F.col("tp") / F.col("n")
    accuracy = totals.select("target", F.lit("accuracy").alias("class"), acc.alias("precision"),
                             acc.alias("recall"), acc.alias("f1"), F.col("n").alias("support"))
    macro = totals.select("target", F.lit("macro avg").alias("class"), F.col("mp").alias("precision"),
                          F.col("mr").alias("recall"), F.col("mf").alias("f1"), F.col("n").alias("support"))
    weighted = totals.select(
        "target", F.lit("weighted avg").alias("class"),
        (F.col("wp") / F.col("n")).alias("precision"), (F.col("wr") / F.col("n")).alias("recall"),
        (F.col("wf") / F.col("n")).alias("f1"), F.col("n").alias("support"),
    )
    out = per.unionByName(accuracy).unionByName(macro).unionByName(weighted)
    return out.select("target", "class", "precision", "recall", "f1", F.col("support").cast("long"))


def rank_first(df: DataFrame, partition: str, order: list) -> DataFrame:
    """The first row of each partition under `order` (tiny tables only)."""
    w = Window.partitionBy(partition).orderBy(*order)
    return df.withColumn("_r", F.row_number().over(w)).where(F.col("_r") == 1).drop("_r")
