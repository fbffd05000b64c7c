"""The history of training runs, and the winning model kept under its run."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from riskforge.operators import evaluation as ev
from riskforge.operators import training as tr
from riskforge.plans.models import train_and_select
from riskforge.sources.workspace import current_location, new_output_dir, publish

COMPARISON = train_and_select.__name__


def _output(run_id: str) -> str:
    return f"registered_model/{run_id}"
