"""Training jobs: four classifiers on one persisted split, their comparison, and the deployable bundle."""

from __future__ import annotations

from functools import reduce
from multiprocessing.pool import ThreadPool

from pyspark import inheritable_thread_target
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskforge.functions.numeric import round_half_even
from riskforge.operators import evaluation as ev
from riskforge.operators import splits as sp
from riskforge.operators import training as tr
from riskforge.operators.scoring import bundle_pipeline, load_bundle, save_bundle
from riskforge.sources.run_log import RUN_METRICS, record_runs
from riskforge.sources.tables import KEY, LABEL, feature_columns, read_table
from riskforge.sources.workspace import current_location, new_output_dir, publish

BUNDLE = "random_forest_model"

SEED = 42
METRICS = ["accuracy", "precision", "recall", "f1", "roc_auc"]


class TrainingRun:
    """One labelled table prepared for training: split, folds and weights persisted once."""

    def __init__(self, spark: SparkSession, data_dir: str, out_dir: str | None = None, name: str = "training"):
        self.spark = spark
        self.job, self.data_dir = name, data_dir
        self.base = new_output_dir(spark, name, out_dir)
        labeled = read_table(spark, data_dir, "labeled_customers")
        self.features = feature_columns(labeled)
        self.table = tr.prepare_training_table(labeled, f"{self.base}/prepared")
        self.train = self.table.where(F.col("split") == "train")
        self.test = self.table.where(F.col("split") == "test")
        self.preparation = tr.feature_preparation(self.features).fit(self.train)
        self.train_vectors = (
            self.preparation.transform(self.train).select("features", "label", "weight", "fold").persist()
        )
        self.models: dict[str, PipelineModel] = {}
        self.params: dict[str, dict] = {}

    def fit_logistic(self) -> PipelineModel:
        total_weight = self.train.agg(F.sum("weight")).first()[0]
        model = tr.logistic_regression(total_weight).fit(tr.in_few_partitions(self.train_vectors))
        return self._keep("logistic_regression", model, {"max_iter": 1000, "class_weight": "balanced"})

    def fit_forest(self) -> PipelineModel:
        model = tr.random_forest().fit(self.train_vectors)
        return self._keep("random_forest", model, {"num_trees": 100, "class_weight": "balanced"})

    def fit_tuned_forest(self, points: list[dict] | None = None) -> tuple[PipelineModel, list[dict]]:
        model, grid = tr.tune_forest(self.train_vectors, f"{self.base}/search", points)
        best = max(enumerate(grid), key=lambda ig: (ig[1]["cv_roc_auc"], -ig[0]))[1]
        self.spark.createDataFrame(grid, "num_trees int, max_depth int, min_split int, min_leaf int, cv_roc_auc double").write.parquet(
            f"{self.base}/grid"
        )
        return self._keep("random_forest_tuned", model, {**best, "class_weight": "balanced"}), grid

    def fit_boosted(self) -> PipelineModel:
        model = tr.boosted_trees().fit(tr.in_few_partitions(self.train_vectors))
        return self._keep("xgboost", model, {"num_trees": 100, "learning_rate": 0.1, "max_depth": 5})

    def release(self) -> None:
        """Frees the persisted training vectors once every model is fitted."""
        self.train_vectors.unpersist()

    def _keep(self, name: str, classifier_model, params: dict) -> PipelineModel:
        model = tr.with_preparation(self.preparation, classifier_model)
        self.models[name] = model
        self.params[name] = params
        return model

    def predictions(self, names: list[str] | None = None) -> DataFrame:
        names = names or list(self.models)
        parts = [tr.class_one_probability(self.models[n], self.test, n) for n in names]
        return reduce(DataFrame.unionByName, parts)

    def evaluate(self, names: list[str] | None = None) -> DataFrame:
        """Unrounded hold-out metrics per model; each run's parameters and metrics are recorded."""
        preds = self.predictions(names)
        preds.write.parquet(f"{self.base}/predictions")
        preds = self.spark.read.parquet(f"{self.base}/predictions")
        metrics = ev.classification_metrics(preds).join(ev.roc_auc(preds), "model")
        metrics = self.spark.createDataFrame(metrics.select("model", *METRICS).collect(), f"model string, {RUN_METRICS}")
        runs = [{"seed": SEED, **self.params[r.model], **r.asDict()} for r in metrics.collect()]
        record_runs(self.spark, self.job, self.data_dir, self.base, runs)
        return metrics


def _single(spark: SparkSession, data_dir: str, fit: str, name: str) -> DataFrame:
    run = TrainingRun(spark, data_dir, name=name)
    getattr(run, fit)()
    run.release()
    return run.evaluate()


def train_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class-weighted L2 logistic regression; hold-out metrics."""
    return _single(spark, data_dir, "fit_logistic", "train_logistic")


def train_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class-weighted forest of 100 unlimited-depth trees; hold-out metrics."""
    return _single(spark, data_dir, "fit_forest", "train_forest")


def train_boosted(spark: SparkSession, data_dir: str) -> DataFrame:
    """100 unweighted boosted trees of depth 5; hold-out metrics."""
    return _single(spark, data_dir, "fit_boosted", "train_boosted")


def tune_forest(spark: SparkSession, data_dir: str, grid: list[dict] | None = None) -> DataFrame:
    """Cross-validated grid search of the weighted forest; the chosen point and its hold-out ROC-AUC."""
    run = TrainingRun(spark, data_dir, name="tune_forest")
    run.fit_tuned_forest(grid)
    run.release()
    best = run.params["random_forest_tuned"]
    auc = ev.roc_auc(run.predictions(["random_forest_tuned"])).first()["roc_auc"]
    return spark.createDataFrame(
        [(best["num_trees"], best["max_depth"], best["min_split"], best["min_leaf"], best["cv_roc_auc"], auc)],
        "num_trees int, max_depth int, min_split int, min_leaf int, cv_roc_auc double, roc_auc double",
    )


def _train_all(spark: SparkSession, data_dir: str, name: str, grid: list[dict] | None) -> TrainingRun:
    """All four models, trained side by side: most passes of a single fit are too short to keep the cluster busy."""
    run = TrainingRun(spark, data_dir, name=name)
    fits = [lambda: run.fit_tuned_forest(grid), run.fit_boosted, run.fit_logistic, run.fit_forest]
    with ThreadPool(len(fits)) as pool:
        pool.map(inheritable_thread_target(spark)(lambda fit: fit()), fits, chunksize=1)
    run.release()
    return run


def predict_holdout(spark: SparkSession, data_dir: str, grid: list[dict] | None = None) -> DataFrame:
    """Each trained model's class-1 probability and predicted class for every hold-out customer."""
    run = _train_all(spark, data_dir, "predict_holdout", grid)
    path = f"{run.base}/predictions"
    run.predictions().write.parquet(path)
    return spark.read.parquet(path)


def train_and_select(spark: SparkSession, data_dir: str, grid: list[dict] | None = None) -> DataFrame:
    """Four classifiers compared on rounded hold-out metrics; the best by unrounded ROC-AUC is flagged.

    ``grid`` replaces the points of the forest search. Also written with the
    run: each model's settings and metrics in the run log, the winner itself,
    its confusion matrix from its own test predictions, and the label share
    per split.
    """
    run = _train_all(spark, data_dir, "train_and_select", grid)
    metrics = run.evaluate()
    preds = spark.read.parquet(f"{run.base}/predictions")
    winner = ev.best_model(metrics.select("model", "roc_auc")).first()["model"]
    run.models[winner].write().save(f"{run.base}/best_model")
    ev.confusion_counts(preds.where(F.col("model") == winner)).write.parquet(f"{run.base}/confusion_matrix")
    sp.label_distribution(run.table, by=["split"]).write.parquet(f"{run.base}/label_share")
    return metrics.select(
        "model",
        *[round_half_even(F.col(m), 4).alias(m) for m in METRICS],
        (F.col("model") == F.lit(winner)).alias("is_best"),
    )


def fit_final_model(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Fits the deployable bundle on all labelled customers and saves it; reports training accuracy."""
    summary, _ = fit_and_save_bundle(spark, data_dir, out_dir)
    return summary


def fit_bundle(labeled: DataFrame) -> PipelineModel:
    """The deployable forest with its imputation and scaling, fitted on all rows of a labelled table."""
    weighted = sp.balanced_weights(labeled).withColumn("label", F.col(LABEL).cast("double"))
    return bundle_pipeline(feature_columns(labeled)).fit(weighted)


def fit_and_save_bundle(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> tuple[DataFrame, str]:
    """(one-row summary, bundle path)."""
    base = new_output_dir(spark, "bundle", out_dir)
    labeled = read_table(spark, data_dir, "labeled_customers")
    features = feature_columns(labeled)
    save_bundle(fit_bundle(labeled), f"{base}/model")
    bundle = load_bundle(f"{base}/model")
    scored = tr.class_one_probability(bundle, labeled, "bundle")
    summary = scored.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.lit(len(features)).cast("int").alias("n_features"),
        F.avg((F.col("predicted") == F.col(LABEL)).cast("double")).alias("training_accuracy"),
    )
    publish(spark, data_dir, {BUNDLE: (f"{base}/model", labeled.count(), len(features))})
    return summary, f"{base}/model"


def current_bundle(spark: SparkSession, data_dir: str) -> str:
    """Where the current bundle is; the first is fitted on the labelled customers."""
    return current_location(spark, data_dir, BUNDLE) or fit_and_save_bundle(spark, data_dir)[1]
