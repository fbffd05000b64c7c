"""Jobs over the labelled customer table and the models' hold-out predictions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskforge.operators import evaluation as ev
from riskforge.operators import labels as lab
from riskforge.operators import splits as sp
from riskforge.operators.features import MEASURE_COLUMNS
from riskforge.operators.transforms import MedianImputer, PopulationScaler
from riskforge.sources.tables import KEY, LABEL, feature_columns, read_table


def read_labeled(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "labeled_customers")


def read_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "model_predictions")


# --- fitted transforms -------------------------------------------------------


def median_impute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every feature becomes double with NULLs filled by the column's exact median."""
    df = read_labeled(spark, data_dir)
    return MedianImputer(inputCols=feature_columns(df)).fit(df).transform(df)


def approx_median_impute(spark: SparkSession, data_dir: str) -> DataFrame:
    """median_impute with approximate medians (rank error at most 0.001 of the count)."""
    df = read_labeled(spark, data_dir)
    return MedianImputer(inputCols=feature_columns(df), relativeError=1e-4).fit(df).transform(df)


def standardize(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten customer measures z-scored with population deviation; counts, key and label unchanged."""
    df = read_labeled(spark, data_dir)
    measures = [c for c in MEASURE_COLUMNS if c in df.columns]
    return PopulationScaler(inputCols=measures).fit(df).transform(df)


def training_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """Key, label and the median-imputed feature vector, with the feature names in table order."""
    df = read_labeled(spark, data_dir)
    names = feature_columns(df)
    imputed = MedianImputer(inputCols=names).fit(df).transform(df)
    return imputed.select(
        KEY,
        F.col(LABEL).cast("int").alias("label"),
        F.array(*[F.col(c) for c in names]).alias("features"),
        F.array(*[F.lit(c) for c in names]).alias("feature_names"),
    )


# --- proxy label ---------------------------------------------------------------


def _stand_in(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_labeled(spark, data_dir).withColumn("cluster", lab.stand_in_cluster())


def cluster_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rounded mean recency, frequency and monetary per stand-in segment, with its size."""
    return lab.cluster_profile(_stand_in(spark, data_dir))


def riskiest_cluster(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stand-in segment with the highest disengagement score."""
    return lab.riskiest_cluster(lab.cluster_profile(_stand_in(spark, data_dir)))


def high_risk_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flags every customer of the riskiest stand-in segment."""
    customers = _stand_in(spark, data_dir)
    winner = lab.riskiest_cluster(lab.cluster_profile(customers)).first()["cluster"]
    return lab.flag_cluster(customers, winner, name="flag").select(KEY, "cluster", "flag")


def rfm_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three k-means clusters of standardised recency, frequency and monetary (best of 10 starts)."""
    customers = read_labeled(spark, data_dir)
    points, zcols = lab.with_standardized_rfm(customers.select(KEY, *lab.rfm_sources(customers.columns).values()))
    return lab.kmeans_clusters(points, zcols).select(KEY, "cluster", "distance")


def high_risk_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """The proxy label derived from the customers' own RFM clusters."""
    labelled, _ = lab.high_risk_label(read_labeled(spark, data_dir).drop(LABEL))
    return labelled.select(KEY, "cluster", LABEL)


def label_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers per label value and their share."""
    return sp.label_distribution(read_labeled(spark, data_dir))


# --- splits and weights ----------------------------------------------------------


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seeded 80/20 split that keeps each class's share exactly."""
    return sp.stratified_split(read_labeled(spark, data_dir)).select(KEY, LABEL, "split")


def stratified_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five class-balanced folds of the training customers."""
    split = sp.stratified_split(read_labeled(spark, data_dir).select(KEY, LABEL))
    return sp.stratified_folds(split).select(KEY, LABEL, "fold")


def label_share_by_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers and share per label value within the train and test sides of the split."""
    split = sp.stratified_split(read_labeled(spark, data_dir).select(KEY, LABEL))
    return sp.label_distribution(split, by=["split"])


def balanced_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class weights n / (2 * n_class) per customer."""
    return sp.balanced_weights(read_labeled(spark, data_dir).select(KEY, LABEL)).select(KEY, LABEL, "weight")


# --- hold-out evaluation -----------------------------------------------------------


def classification_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy, and precision, recall and F1 of class 1, per model."""
    return ev.classification_metrics(read_predictions(spark, data_dir))


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """tn, fp, fn, tp per model."""
    return ev.confusion_counts(read_predictions(spark, data_dir))


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact ROC-AUC per model."""
    return ev.roc_auc(read_predictions(spark, data_dir))


def compare_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """One comparison row per model with rounded hold-out metrics."""
    return ev.compare_models(read_predictions(spark, data_dir))


def best_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """The model with the highest hold-out ROC-AUC."""
    return ev.best_model(ev.roc_auc(read_predictions(spark, data_dir)))


def risk_decision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each prediction as the served risk label and confidence."""
    preds = read_predictions(spark, data_dir)
    decision = ev.risk_decision(F.col("probability"))
    return preds.select(
        "model", KEY, F.col("probability").alias("risk_probability"), decision["risk_label"], decision["confidence"]
    )
