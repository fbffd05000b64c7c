"""Intermediate tables, written to the session's shared folder so that lost executors lose no finished work."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from riskforge.sources.workspace import new_output_dir


def staged(df: DataFrame, name: str) -> DataFrame:
    """Writes ``df`` as a Parquet table under the shared folder and reads it back."""
    path = new_output_dir(df.sparkSession, f"stages/{name}")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def with_fields(df: DataFrame, fields: str) -> StructType:
    """The schema of ``df`` followed by ``fields``, given as a DDL string."""
    return StructType([*df.schema.fields, *StructType.fromDDL(fields).fields])
