"""Skew-safe building blocks.

A single key may hold a large share of all rows. These helpers work on
pre-aggregated counts and spread large multiplicities over many tasks
instead of expanding them inside the one task that owns the key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_CHUNK = 100_000


def replicate_rows(df: DataFrame, count_col: str, chunk: int = DEFAULT_CHUNK,
                   keys: list[str] | None = None) -> DataFrame:
    """Emit each row ``count_col`` times (rows with a count below 1 vanish).

    A row is first cut into chunks of at most ``chunk`` copies; the chunk rows
    (few) are hash-spread on (keys, chunk) so that a huge count is expanded by
    many tasks (a fixed number, which adaptive execution does not merge), then each
    chunk is expanded where it lands.
    """
    keys = keys or [c for c in df.columns if c != count_col]
    n = F.col(count_col)
    chunks = (df.where(n >= 1)
                .withColumn("__chunk", F.explode(F.sequence(F.lit(0), ((n - 1) / chunk).cast("long"))))
                .withColumn("__copies", F.least(F.lit(chunk).cast("long"), n - F.col("__chunk") * chunk)))
    tasks = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    spread = chunks.repartition(tasks, F.col("__chunk"), *[F.col(k) for k in keys])
    out = spread.withColumn("__copy", F.explode(F.sequence(F.lit(1), F.col("__copies").cast("int"))))
    return out.drop("__chunk", "__copies", "__copy", count_col)


def counts_by(df: DataFrame, keys: list[str], name: str = "n") -> DataFrame:
    """Row count per key (partial counts per task, then one small shuffle)."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))
