"""Training and comparing binary classifiers on the labelled customer table.

One prepared table carries every row's split, fold and class weight, so all
fits see the same hold-out set. Median imputation and vector assembly are
fitted once on the training rows and the assembled training set is
persisted; every classifier, and every forest of the cross-validated search,
trains on it. Each trained model is saved as the full pipeline - imputer,
assembler, classifier - so it scores raw rows. Training runs on the
executors; the search fits its forests in parallel from driver threads. Only
model parameters and metrics reach the driver.
"""

from __future__ import annotations

from math import ceil
from multiprocessing.pool import ThreadPool

from pyspark import inheritable_thread_target
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import (
    GBTClassifier,
    LogisticRegression,
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskforge.operators import splits as sp
from riskforge.operators.nested_forests import smaller_forest_scores
from riskforge.operators.transforms import MedianImputer
from riskforge.sources.tables import KEY, LABEL

MAX_TREE_DEPTH = 30  # the deepest tree MLlib grows; stands in for "no depth limit"
FOLDS = 5
ROWS_PER_PARTITION = 100_000  # where a fit takes many short passes over its rows
# Grid of the tuned forest, in search order: trees, depth (None = unlimited),
# minimum rows to split (MLlib has no such limit, so that axis collapses), minimum rows per leaf.
FOREST_GRID = {
    "num_trees": [50, 100, 200],
    "max_depth": [5, 10, None],
    "min_split": [2, 5, 10],
    "min_leaf": [1, 2, 4],
}


def prepare_training_table(labeled: DataFrame, path: str, seed: int = 42) -> DataFrame:
    """Writes the labelled rows with ``split``, ``fold`` (training rows) and ``weight``, and reads them back.

    Weights are balanced over the training rows: n_train / (2 * n_class).
    """
    spark = labeled.sparkSession
    split = sp.stratified_split(labeled, seed=seed)
    sizes = {(r[LABEL], r["split"]): r["n"] for r in split.groupBy(LABEL, "split").agg(F.count(F.lit(1)).alias("n")).collect()}
    quotas = {c: sizes.get((c, "test"), 0) for c, _ in sizes}
    train_counts = {c: n for (c, side), n in sizes.items() if side == "train"}
    n_train = sum(train_counts.values())
    weights = {c: n_train / (len(train_counts) * m) for c, m in train_counts.items()}
    quota = sp.value_of(quotas, LABEL)
    prepared = split.select(
        *labeled.columns,
        "split",
        F.when(F.col("split") == "train", F.pmod(F.col("rank") - quota, F.lit(FOLDS))).cast("int").alias("fold"),
        sp.value_of(weights, LABEL).cast("double").alias("weight"),
        F.col(LABEL).cast("double").alias("label"),
    )
    prepared.write.parquet(path)
    return spark.read.parquet(path)


def feature_preparation(feature_cols: list[str]) -> Pipeline:
    """Median imputation and vector assembly, fitted once on the training rows."""
    return Pipeline(
        stages=[MedianImputer(inputCols=feature_cols), VectorAssembler(inputCols=feature_cols, outputCol="features")]
    )


def in_few_partitions(rows: DataFrame) -> DataFrame:
    """The rows in so few partitions that a short pass over them is spent on the rows and not on starting and merging tasks."""
    return rows.coalesce(max(1, ceil(rows.count() / ROWS_PER_PARTITION)))


def with_preparation(preparation: PipelineModel, classifier_model) -> PipelineModel:
    """The scoring pipeline: fitted preparation stages followed by the trained classifier."""
    return PipelineModel(stages=[*preparation.stages, classifier_model])


def logistic_regression(n_train_weight: float) -> LogisticRegression:
    """L2 logistic regression with C = 1 on the features as given.

    The objective sum(w * loss) + ||b||^2 / (2C) equals MLlib's weighted mean
    loss plus regParam * ||b||^2 / 2 when regParam = 1 / (C * sum(w)).
    """
    return LogisticRegression(
        featuresCol="features",
        labelCol="label",
        weightCol="weight",
        maxIter=1000,
        regParam=1.0 / n_train_weight,
        elasticNetParam=0.0,
        standardization=False,
        fitIntercept=True,
    )


def random_forest(num_trees: int = 100, max_depth: int | None = None, min_leaf: int = 1, seed: int = 42) -> RandomForestClassifier:
    """Class-weighted forest; each split considers sqrt(features) candidates.

    Every row remembers the node it has reached in each tree, so a deep tree is not walked from its root again for every level.
    """
    return RandomForestClassifier(
        featuresCol="features",
        labelCol="label",
        weightCol="weight",
        numTrees=num_trees,
        maxDepth=MAX_TREE_DEPTH if max_depth is None else max_depth,
        minInstancesPerNode=min_leaf,
        featureSubsetStrategy="sqrt",
        cacheNodeIds=True,
        seed=seed,
    )


def boosted_trees(seed: int = 42) -> GBTClassifier:
    """100 rounds of depth-5 boosted trees on log loss, learning rate 0.1, unweighted."""
    return GBTClassifier(
        featuresCol="features", labelCol="label", maxIter=100, stepSize=0.1, maxDepth=5, lossType="logistic", seed=seed
    )


def class_one_probability(model: PipelineModel, rows: DataFrame, name: str) -> DataFrame:
    """model, CustomerId, is_high_risk, probability and predicted class (p > 0.5) per row."""
    scored = model.transform(rows)
    p = vector_to_array(F.col("probability")).getItem(1)
    return scored.select(
        F.lit(name).alias("model"),
        KEY,
        F.col(LABEL).cast("int").alias(LABEL),
        p.alias("probability"),
        F.when(p > 0.5, F.lit(1)).otherwise(F.lit(0)).alias("predicted"),
    )


def forest_grid_points() -> list[dict]:
    """Grid points in search order, with the collapsed split-minimum axis fixed at its first value."""
    points = []
    for trees in FOREST_GRID["num_trees"]:
        for depth in FOREST_GRID["max_depth"]:
            for leaf in FOREST_GRID["min_leaf"]:
                points.append(
                    {"num_trees": trees, "max_depth": depth, "min_split": FOREST_GRID["min_split"][0], "min_leaf": leaf}
                )
    return points


def tune_forest(
    train_vectors: DataFrame, work_dir: str, points: list[dict] | None = None, parallelism: int | None = None, seed: int = 42
) -> tuple[RandomForestClassificationModel, list[dict]]:
    """Five-fold cross-validated grid search on ROC-AUC over assembled training rows.

    ``train_vectors`` holds ``features``, ``label``, ``weight`` and ``fold``; ``points`` defaults to the full grid.
    Points that differ in trees or depth only are forests within the largest of them, so for each fold and
    minimum of rows per leaf one forest is grown, saved under ``work_dir``, and scores the fold for all of them.
    The best point is refitted on all rows. Fits run ``parallelism`` at a
    time from driver threads (default: the cluster's default parallelism,
    at most 8). Ties in mean fold score go to the earliest grid point.
    Returns the refitted forest and every point with its ``cv_roc_auc``.
    """
    spark = train_vectors.sparkSession
    if parallelism is None:
        parallelism = max(1, min(8, spark.sparkContext.defaultParallelism))
    points = points or forest_grid_points()
    # Every partition sends statistics of every tree node, so small tables are not split: the fits fill the cores.
    # Rows in files can be read by any executor; those in memory would draw all fits to the executor that holds them.
    vectors = in_few_partitions(train_vectors).checkpoint()
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="score", labelCol="label", metricName="areaUnderROC", numBins=0)

    def fold_scores(leaf_and_fold: tuple[int, int]) -> dict[int, float]:
        leaf, fold = leaf_and_fold
        places = [i for i, p in enumerate(points) if p["min_leaf"] == leaf]
        sizes = [(points[i]["num_trees"], points[i]["max_depth"] or MAX_TREE_DEPTH) for i in places]
        trees, depth = (max(s) for s in zip(*sizes))
        forest = random_forest(trees, depth, leaf, seed).fit(vectors.where(F.col("fold") != fold))
        held_out = vectors.where(F.col("fold") == fold).select("features", "label")
        scored = smaller_forest_scores(forest, f"{work_dir}/leaf={leaf}/fold={fold}", held_out, sizes).select("label", "scores").persist()
        aucs = {i: evaluator.evaluate(scored.select("label", F.col("scores")[n].alias("score"))) for n, i in enumerate(places)}
        scored.unpersist()
        return aucs

    fits = [(leaf, fold) for leaf in sorted({p["min_leaf"] for p in points}) for fold in range(FOLDS)]
    with ThreadPool(parallelism) as pool:
        found = pool.map(inheritable_thread_target(spark)(fold_scores), fits, chunksize=1)
    scored = [dict(p, cv_roc_auc=sum(f[i] for f in found if i in f) / FOLDS) for i, p in enumerate(points)]
    best = max(scored, key=lambda p: p["cv_roc_auc"])
    return random_forest(best["num_trees"], best["max_depth"], best["min_leaf"], seed).fit(train_vectors), scored
