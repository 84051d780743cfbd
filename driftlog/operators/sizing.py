"""Size checks that guard every broadcast."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A dimension is broadcast only when its row count is at most this; beyond
# it, joins fall back to a shuffle join (with adaptive skew splitting).
DEFAULT_BROADCAST_ROWS = 2_000_000


def broadcast_if_small(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS,
                       known_rows: int | None = None) -> DataFrame:
    """Return ``broadcast(df)`` when it has at most ``max_rows`` rows, else ``df``.

    ``known_rows`` is a proven upper bound when the caller has one; otherwise
    the rows are counted (one small job over the dimension).
    """
    rows = known_rows if known_rows is not None else df.count()
    return F.broadcast(df) if rows <= max_rows else df


def computed_once(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add a costly column that later filters use as it is.

    Spark moves a filter below a projection by repeating the projected expressions in it, but not below a generator.
    """
    return df.withColumn("__once", value).select(*df.columns, F.explode(F.array("__once")).alias(name))


def spread_for_cpu(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Spread rows over at least ``min_partitions`` tasks (default: the cluster's parallelism)
    before CPU-heavy per-row work such as JSON parsing.

    Large inputs already scan as many tasks and are returned unchanged; a small
    input that scans as one or two tasks would otherwise be parsed by one core.
    """
    spark = df.sparkSession
    want = min_partitions or spark.sparkContext.defaultParallelism
    return df if df.rdd.getNumPartitions() >= want else df.repartition(want)
