"""Order-dependent per-group scans that stay distributed when one group is huge.

``max_gain`` needs, per group, the best later-minus-earlier difference of a
value along an order. A plain window puts a whole group into one task; here
the rows are range-partitioned on (group, order), so a hot group is cut into
consecutive slices, and a window runs over each slice. One summary row per
slice is left, and a small window over the summaries (at most one per group
and partition) combines them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def max_gain(df: DataFrame, by: list[str], order: list[str], value: str,
             partitions: int | None = None, name: str = "max_gain") -> DataFrame:
    """Per group, max over i <= j (along ``order``) of value[j] - value[i]; at least 0.

    NULL values are skipped. Ties in ``order`` keep an arbitrary order.
    """
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = df.where(F.col(value).isNotNull()).select(*by, *order, F.col(value).cast("double").alias("__v"))
    sliced = rows.repartitionByRange(n, *by, *order).withColumn("__slice", F.spark_partition_id())
    so_far = Window.partitionBy(*by, "__slice").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    slices = (sliced.withColumn("__gain", F.col("__v") - F.min("__v").over(so_far))
              .groupBy(*by, "__slice")
              .agg(F.min("__v").alias("__low"), F.max("__v").alias("__high"), F.max("__gain").alias("__gain")))
    earlier = Window.partitionBy(*by).orderBy("__slice").rowsBetween(Window.unboundedPreceding, -1)
    across = slices.withColumn("__across", F.col("__high") - F.min("__low").over(earlier))
    return across.groupBy(*by).agg(F.greatest(F.max("__gain"), F.max("__across"), F.lit(0.0)).alias(name))
