"""Pair matching within groups without emitting all pairs.

``first_matching_pair`` finds, per group, the earliest row w2 (in ``order``)
that has an earlier row w1 whose value complements it to ``target``, and the
latest such w1. Each row is joined only to the first occurrence of its
complement (one row per group and value), and the second pass joins rows only
to the one chosen w2 of their group, so the work stays linear even when a
group holds many equal values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def first_matching_pair(df: DataFrame, by: list[str], order: list[str], value: str,
                        target: int) -> DataFrame:
    """(by..., first: struct(order of w1), second: struct(order of w2)); no match, no row.

    ``value`` must be an exact integer column (e.g. cents).
    """
    pos = F.struct(*[F.col(c) for c in order])
    rows = (df.select(*by, *order, F.col(value).alias("__v"))
              .withColumn("__pos", pos)
              .withColumn("__need", F.lit(target) - F.col("__v")))
    first_seen = (rows.groupBy(*by, "__v").agg(F.min("__pos").alias("__first"))
                      .select(*[F.col(b).alias(f"__k_{b}") for b in by],
                              F.col("__v").alias("__cv"), "__first"))
    cond = [rows[b] == first_seen[f"__k_{b}"] for b in by] + [rows["__need"] == first_seen["__cv"]]
    cand = rows.join(first_seen, cond, "inner").where(F.col("__first") < F.col("__pos"))
    second = (cand.groupBy(*by)
                  .agg(F.min(F.struct("__pos", "__v")).alias("__w2"))
                  .select(*[F.col(b).alias(f"__k_{b}") for b in by],
                          F.col("__w2.__pos").alias("__p2"),
                          (F.lit(target) - F.col("__w2.__v")).alias("__want")))
    cond2 = [rows[b] == second[f"__k_{b}"] for b in by] + [rows["__v"] == second["__want"]]
    matched = rows.join(second, cond2, "inner").where(F.col("__pos") < F.col("__p2"))
    return (matched.groupBy(*by)
                   .agg(F.max("__pos").alias("first"), F.first("__p2").alias("second")))
