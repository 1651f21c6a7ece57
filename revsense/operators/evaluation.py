"""Hold-out evaluation: confusion matrices, classification reports, model ranking.

Input rows are (model, example_id, label, prediction); rows repeating a
(model, example_id) are copies and count once, and only classes 0, 1, 2 are
used. After one aggregation to per-model confusion counts (at most nine rows
a model), every metric is arithmetic on that small table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from revsense.functions.labels import LABEL_NAMES

CLASSES = tuple(LABEL_NAMES)


def evaluation_pairs(holdout: DataFrame) -> DataFrame:
    """Distinct (model, example) pairs with integer actual and predicted class."""
    pairs = holdout.select("model", "example_id", F.col("label").cast("int").alias("actual"),
                           F.col("prediction").alias("_p"))
    valid = F.col("actual").isin(*CLASSES) & F.col("_p").isin(*[float(c) for c in CLASSES])
    return (pairs.dropDuplicates(["model", "example_id"]).filter(valid)
            .select("model", "example_id", "actual", F.col("_p").cast("int").alias("predicted")))


def confusion_counts(holdout: DataFrame) -> DataFrame:
    """Observed (model, actual, predicted) counts."""
    return evaluation_pairs(holdout).groupBy("model", "actual", "predicted") \
        .agg(F.count(F.lit(1)).cast("long").alias("count"))


def confusion_matrix(holdout: DataFrame) -> DataFrame:
    """Nine rows per model: every (actual, predicted) pair of 0, 1, 2, zeros included."""
    actual, predicted = F.col("actual"), F.col("predicted")
    cells = F.array(*[F.struct(F.lit(a).alias("actual"), F.lit(p).alias("predicted"),
                               F.count_if((actual == a) & (predicted == p)).alias("count"))
                      for a in CLASSES for p in CLASSES])
    return (evaluation_pairs(holdout).groupBy("model").agg(cells.alias("cells"))
            .select("model", F.inline("cells")))


def prediction_drift(scored: DataFrame) -> DataFrame:
    """How many reviews two models judge differently, per true class and in all.

    ``scored`` holds each review's ``label`` and the predictions ``before`` and
    ``after``. Always four rows; the share of an empty class is null.
    """
    changed = ~F.col("before").eqNullSafe(F.col("after"))
    groups = {**{name: F.col("label") == k for k, name in LABEL_NAMES.items()}, "all": F.lit(True)}
    counts = F.array(*[F.struct(F.lit(name).alias("class"), F.count_if(rows).alias("reviews"),
                                F.count_if(rows & changed).alias("changed")) for name, rows in groups.items()])
    return (scored.agg(counts.alias("counts")).select(F.inline("counts"))
            .withColumn("share", F.try_divide("changed", "reviews")))


def _ratio(a, b):
    return F.coalesce(F.try_divide(a.cast("double"), b.cast("double")), F.lit(0.0))


def class_metrics(holdout: DataFrame) -> DataFrame:
    """Per (model, class seen as actual or predicted): precision, recall, f1, support."""
    counts = confusion_counts(holdout)
    sides = counts.select(
        "model",
        F.explode(F.array(
            F.struct(F.col("actual").alias("cls"), F.col("count").alias("actual_n"),
                     F.lit(0).cast("long").alias("pred_n"),
                     F.when(F.col("actual") == F.col("predicted"), F.col("count"))
                     .otherwise(F.lit(0)).cast("long").alias("tp")),
            F.struct(F.col("predicted").alias("cls"), F.lit(0).cast("long").alias("actual_n"),
                     F.col("count").alias("pred_n"), F.lit(0).cast("long").alias("tp")))).alias("s"))
    per = sides.groupBy("model", F.col("s.cls").alias("cls")).agg(
        F.sum("s.actual_n").alias("support"), F.sum("s.pred_n").alias("predicted_n"),
        F.sum("s.tp").alias("tp"))
    p = _ratio(F.col("tp"), F.col("predicted_n"))
    r = _ratio(F.col("tp"), F.col("support"))
    return per.select("model", "cls", p.alias("precision"), r.alias("recall"),
                      _ratio(2 * p * r, p + r).alias("f1"), F.col("support").cast("long"),
                      F.col("tp").cast("long"))


def _model_summary(holdout: DataFrame) -> DataFrame:
    m = class_metrics(holdout)
    return m.groupBy("model").agg(
        F.sum("support").cast("long").alias("examples"),
        F.sum("tp").cast("long").alias("correct"),
        F.avg("precision").alias("macro_precision"), F.avg("recall").alias("macro_recall"),
        F.avg("f1").alias("macro_f1"),
        _ratio(F.sum(F.col("precision") * F.col("support")), F.sum("support")).alias("w_precision"),
        _ratio(F.sum(F.col("recall") * F.col("support")), F.sum("support")).alias("w_recall"),
        _ratio(F.sum(F.col("f1") * F.col("support")), F.sum("support")).alias("w_f1"),
        F.max("support").alias("majority_n"))


def classification_report(holdout: DataFrame) -> DataFrame:
    """Per model: one row per class, then 'accuracy', 'macro avg', 'weighted avg'.

    Undefined ratios are 0; the accuracy row has null precision and recall.
    """
    names = F.create_map(*[x for k, v in LABEL_NAMES.items() for x in (F.lit(k), F.lit(v))])
    per_class = class_metrics(holdout).select(
        "model", names[F.col("cls")].alias("row"), "precision", "recall", "f1", "support")
    s = _model_summary(holdout)
    accuracy = s.select("model", F.lit("accuracy").alias("row"),
                        F.lit(None).cast("double").alias("precision"),
                        F.lit(None).cast("double").alias("recall"),
                        _ratio(F.col("correct"), F.col("examples")).alias("f1"),
                        F.col("examples").alias("support"))
    macro = s.select("model", F.lit("macro avg").alias("row"), F.col("macro_precision").alias("precision"),
                     F.col("macro_recall").alias("recall"), F.col("macro_f1").alias("f1"),
                     F.col("examples").alias("support"))
    weighted = s.select("model", F.lit("weighted avg").alias("row"), F.col("w_precision").alias("precision"),
                        F.col("w_recall").alias("recall"), F.col("w_f1").alias("f1"),
                        F.col("examples").alias("support"))
    return per_class.unionByName(accuracy).unionByName(macro).unionByName(weighted)


def compare_models(holdout: DataFrame) -> DataFrame:
    """One row per model: accuracy, macro and weighted F1, majority-class rate, rank.

    Rank 1 is the highest macro F1, ties broken by model name; the ranking
    runs on one row per model.
    """
    s = _model_summary(holdout)
    order = Window.orderBy(F.desc("macro_f1"), F.asc("model"))
    return s.select("model", "examples", _ratio(F.col("correct"), F.col("examples")).alias("accuracy"),
                    "macro_f1", F.col("w_f1").alias("weighted_f1"),
                    _ratio(F.col("majority_n"), F.col("examples")).alias("majority_rate"),
                    F.row_number().over(order).cast("int").alias("rank"))


def as_holdout(scored: DataFrame, model_name: str, key: str = "review_id") -> DataFrame:
    """Shape scored validation rows as hold-out pairs for the functions above."""
    return scored.select(F.lit(model_name).alias("model"), F.col(key).alias("example_id"),
                         F.col("label").cast("int").alias("label"),
                         F.col("prediction").cast("double").alias("prediction"),
                         F.array("prob_negative", "prob_neutral", "prob_positive").alias("probability"))
