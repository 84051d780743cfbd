"""User functions: vectorised Python where a built-in expression cannot say it.

Prefer built-in functions; these run Python on Arrow batches, never row by row.
"""

from __future__ import annotations

from collections.abc import Callable

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def apply_udf(fn: Callable[..., pd.Series], return_type: str, *cols) -> Column:
    """Apply a vectorised function (pandas Series in, Series out) as a column expression."""
    return F.pandas_udf(fn, return_type)(*[F.col(c) if isinstance(c, str) else c for c in cols])


def register_sql_function(spark: SparkSession, name: str, params: str, returns: str, body: str) -> None:
    """A SQL function defined by a SQL expression; it stays inside Spark's code generation.

    Example: ``register_sql_function(spark, 'list_size', 's STRING', 'INT',
    "size(split(s, ','))")``.
    """
    spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {name}({params}) RETURNS {returns} RETURN {body}")


def map_batches(df: DataFrame, fn: Callable, schema) -> DataFrame:
    """Partition-wise transform over Arrow batches (iterator of pandas DataFrames in and out)."""
    return df.mapInPandas(fn, schema)
