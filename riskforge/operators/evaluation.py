"""Hold-out evaluation of binary classifiers from their class-1 probabilities.

Input is one row per (model, customer) with the true label and the
probability. Counts come from one grouped aggregate; the ROC-AUC is exact,
computed by MLlib's binary metrics with binning off, which sorts the
distinct scores with a distributed range sort and counts ties as one half.
"""

from __future__ import annotations

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskforge.functions.numeric import round_half_even

# Training order of the compared models; any other name follows them by name.
MODEL_ORDER = ["logistic_regression", "random_forest", "random_forest_tuned", "xgboost"]


def predicted_class(prob: Column, threshold: float = 0.5) -> Column:
    """Class 1 when the probability is above the threshold; exactly 0.5 is class 0."""
    return F.when(prob > F.lit(threshold), F.lit(1)).otherwise(F.lit(0))


def confusion_counts(preds: DataFrame, model: str = "model", label: str = "is_high_risk", prob: str = "probability") -> DataFrame:
    """tn, fp, fn, tp per model."""
    p = predicted_class(F.col(prob))
    y = F.col(label)
    return preds.groupBy(model).agg(
        F.count_if((y == 0) & (p == 0)).alias("tn"),
        F.count_if((y == 0) & (p == 1)).alias("fp"),
        F.count_if((y == 1) & (p == 0)).alias("fn"),
        F.count_if((y == 1) & (p == 1)).alias("tp"),
    )


def _ratio(num: Column, den: Column) -> Column:
    return F.coalesce(F.try_divide(num.cast("double"), den.cast("double")), F.lit(0.0))


def metrics_from_counts(counts: DataFrame, model: str = "model") -> DataFrame:
    """accuracy, and precision, recall and F1 of class 1; a zero denominator gives 0."""
    tn, fp, fn, tp = (F.col(c) for c in ("tn", "fp", "fn", "tp"))
    precision = _ratio(tp, tp + fp)
    recall = _ratio(tp, tp + fn)
    return counts.select(
        model,
        _ratio(tp + tn, tn + fp + fn + tp).alias("accuracy"),
        precision.alias("precision"),
        recall.alias("recall"),
        _ratio(F.lit(2.0) * precision * recall, precision + recall).alias("f1"),
    )


def classification_metrics(preds: DataFrame, **cols) -> DataFrame:
    return metrics_from_counts(confusion_counts(preds, **cols), cols.get("model", "model"))


def roc_auc(preds: DataFrame, model: str = "model", label: str = "is_high_risk", prob: str = "probability") -> DataFrame:
    """Exact ROC-AUC per model; NULL when a model's rows hold only one class.

    Models are few, so each is evaluated in turn; every evaluation is a
    distributed job over that model's rows.
    """
    spark = preds.sparkSession
    classes = (
        preds.groupBy(model)
        .agg(F.count_if(F.col(label) == 1).alias("pos"), F.count_if(F.col(label) == 0).alias("neg"))
        .collect()
    )
    evaluator = BinaryClassificationEvaluator(
        rawPredictionCol="_score", labelCol="_label", metricName="areaUnderROC", numBins=0
    )
    rows = []
    for r in classes:
        name = r[model]
        value = None
        if r["pos"] > 0 and r["neg"] > 0:
            subset = preds.where(F.col(model) == F.lit(name)).select(
                F.col(prob).cast("double").alias("_score"), F.col(label).cast("double").alias("_label")
            )
            value = float(evaluator.evaluate(subset))
        rows.append((name, value))
    return spark.createDataFrame(rows, f"{model} string, roc_auc double")


def model_ordinal(model: str = "model") -> Column:
    """Training order: the known models first, then others by name (needs a window over models)."""
    known = F.create_map(*[x for i, m in enumerate(MODEL_ORDER) for x in (F.lit(m), F.lit(i + 1))])
    fixed = F.element_at(known, F.col(model))
    others = F.dense_rank().over(Window.partitionBy(fixed.isNull()).orderBy(model))
    return F.coalesce(fixed, F.lit(len(MODEL_ORDER)) + others).cast("int")


def compare_models(preds: DataFrame, model: str = "model", places: int = 4) -> DataFrame:
    """One row per model: ordinal, test rows and the five metrics rounded half-to-even."""
    counts = confusion_counts(preds, model)
    metrics = metrics_from_counts(counts, model)
    sizes = counts.select(model, (F.col("tn") + F.col("fp") + F.col("fn") + F.col("tp")).alias("test_rows"))
    joined = metrics.join(sizes, model).join(roc_auc(preds, model), model, "left")
    names = ["accuracy", "precision", "recall", "f1", "roc_auc"]
    return joined.select(
        model,
        model_ordinal(model).alias("ordinal"),
        "test_rows",
        *[round_half_even(F.col(c), places).alias(c) for c in names],
    )


def best_model(auc: DataFrame, model: str = "model") -> DataFrame:
    """The model with the highest unrounded ROC-AUC; ties go to the earliest trained."""
    ranked = auc.withColumn("_ord", model_ordinal(model))
    return ranked.where(F.col("roc_auc").isNotNull()).orderBy(F.desc("roc_auc"), "_ord").limit(1).select(model, "roc_auc")


def risk_decision(prob: Column) -> dict[str, Column]:
    """The served decision: p >= 0.5 is 'High Risk' with confidence p, else 'Low Risk' with 1 - p.

    A NULL or NaN probability gives a NULL label and confidence.
    """
    p = F.when(~F.isnan(prob), prob)
    return {
        "risk_label": F.when(p >= 0.5, F.lit("High Risk")).when(p < 0.5, F.lit("Low Risk")).alias("risk_label"),
        "confidence": F.when(p >= 0.5, p).when(p < 0.5, F.lit(1.0) - p).alias("confidence"),
    }
