"""Shared table steps of the operators."""

from __future__ import annotations

from pyspark.sql import DataFrame

from driftlog.session import fresh_path


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder under the shared checkpoint folder and read it back, which cuts its lineage."""
    spark = df.sparkSession
    path = fresh_path(spark, "llm", name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
