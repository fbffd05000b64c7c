"""Labelling the customers of a newer log by a saved label model."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from riskforge.operators.labels import fit_label_model, label_with
from riskforge.plans.customers import read_labeled
from riskforge.plans.transactions import rfm_features
from riskforge.sources.tables import KEY, LABEL
from riskforge.sources.workspace import current_location, new_output_dir, publish

LABEL_MODEL = "risk_label_model"


def current_label_model(spark: SparkSession, data_dir: str) -> PipelineModel:
    """The saved label model, loaded from storage; the first is fitted on the labelled customers."""
    if current_location(spark, data_dir, LABEL_MODEL) is None:
        labeled, path = read_labeled(spark, data_dir), new_output_dir(spark, "label_model")
        fit_label_model(labeled).write().save(path)
        publish(spark, data_dir, {LABEL_MODEL: (path, labeled.count(), len(labeled.columns))})
    return PipelineModel.load(current_location(spark, data_dir, LABEL_MODEL))


def label_new_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labels every customer of the log by the saved model, so that 'high risk' keeps its meaning from log to log."""
    labelled = label_with(current_label_model(spark, data_dir), rfm_features(spark, data_dir))
    return labelled.select(KEY, "cluster", "distance", LABEL)
