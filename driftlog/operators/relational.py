"""General relational building blocks used by the jobs and offered to callers.

Where an operation is a single Spark call (select, filter, union, distinct,
intersect, full join, cross join, orderBy) callers use that call directly.
"""

from __future__ import annotations

import re
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from driftlog.operators.sizing import DEFAULT_BROADCAST_ROWS, broadcast_if_small


def left_join(a: DataFrame, b: DataFrame, on: list[str], defaults: dict | None = None) -> DataFrame:
    """Left outer equi-join; rows of ``a`` without a match take ``defaults``, a NULL of a match stays."""
    out = a.join(b.withColumn("__matched", F.lit(True)), on, "left")
    for c, v in (defaults or {}).items():
        out = out.withColumn(c, F.when(F.col("__matched").isNull(), F.lit(v)).otherwise(F.col(c)))
    return out.drop("__matched")


def lookup_join(fact: DataFrame, dim: DataFrame, on: list[str],
                max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Inner join to a dimension with one row per key, broadcast when its size allows."""
    return fact.join(broadcast_if_small(dim.dropDuplicates(on), max_rows), on, "inner")


def exclude_listed(df: DataFrame, listed: DataFrame, on: str, flag: str | None = None,
                   list_on: str | None = None) -> DataFrame:
    """Drop rows whose key is listed (with a true ``flag`` when given); false or NULL keeps."""
    keys = listed if flag is None else listed.where(F.col(flag) == F.lit(True))
    keys = keys.select(F.col(list_on or on).alias("__listed")).distinct()
    return df.join(broadcast_if_small(keys), F.col(on) == F.col("__listed"), "left_anti")


def join_chain(fact: DataFrame, steps: list[tuple[DataFrame, list[str] | Column, str]]) -> DataFrame:
    """Apply joins in order: each step is (table, keys or condition, join type)."""
    return reduce(lambda acc, step: acc.join(step[0], step[1], step[2]), steps, fact)


def sum_by(df: DataFrame, keys: list[str], measures: list[str]) -> DataFrame:
    return df.groupBy(*keys).agg(*[F.sum(m).alias(m) for m in measures])


def count_by(df: DataFrame, keys: list[str], name: str = "count") -> DataFrame:
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def collect_by(df: DataFrame, keys: list[str], value: str, name: str | None = None) -> DataFrame:
    """All values per key, sorted. The list holds every value of the key, so use it only
    where a key's values are known to be few."""
    return df.groupBy(*keys).agg(F.sort_array(F.collect_list(value)).alias(name or f"{value}s"))


def distinct_labels(df: DataFrame, keys: list[str], label: str, sep: str = ",") -> DataFrame:
    """Distinct labels per key, sorted and joined by ``sep`` (de-duplicated before collecting)."""
    pairs = df.select(*keys, label).where(F.col(label).isNotNull()).distinct()
    return pairs.groupBy(*keys).agg(F.concat_ws(sep, F.sort_array(F.collect_list(label))).alias(label))


def max_by_key(df: DataFrame, keys: list[str], value: str) -> DataFrame:
    return df.groupBy(*keys).agg(F.max(value).alias(value))


def unpaired_values(df: DataFrame, by: list[str], value: str) -> DataFrame:
    """Values that occur exactly once within their group."""
    return (df.groupBy(*by, value).agg(F.count(F.lit(1)).alias("__n"))
              .where(F.col("__n") == 1).drop("__n"))


def expand_range(df: DataFrame, col: str, name: str = "n") -> DataFrame:
    """A row holding n becomes rows 1..n; n NULL or below 1 gives none."""
    return df.where(F.col(col) >= 1).withColumn(name, F.explode(F.sequence(F.lit(1), F.col(col))))


def explode_tokens(df: DataFrame, col: str, sep: str = " ", name: str = "token") -> DataFrame:
    """One row per non-empty token of ``col``."""
    return df.select("*", F.explode(F.split(F.col(col), re.escape(sep), -1)).alias(name)).where(F.col(name) != "")


def partition_profile(df: DataFrame, keys: list[str], n: int) -> DataFrame:
    """Hash-partition by ``keys`` into ``n`` partitions and report rows and distinct keys per partition."""
    parted = df.repartition(n, *keys).withColumn("partition", F.spark_partition_id())
    return parted.groupBy("partition").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct(*[F.col(k) for k in keys]).alias("keys"))
