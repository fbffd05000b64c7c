"""Where later jobs find the current tables and the current model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskforge.plans.customer_features import FEATURES, LABELLED, label_customers
from riskforge.plans.models import BUNDLE, current_bundle
from riskforge.sources import workspace


def current_outputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Location and size of the current feature table, labelled table and model bundle; missing ones are made first."""
    if workspace.current_location(spark, data_dir, LABELLED) is None:
        label_customers(spark, data_dir)
    current_bundle(spark, data_dir)
    return workspace.current_outputs(spark, data_dir).where(F.col("output").isin(FEATURES, LABELLED, BUNDLE))
