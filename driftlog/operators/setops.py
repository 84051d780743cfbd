"""Set operations on single-column or multi-column row sets.

Multiplicity-preserving operations (subtract keeping duplicates, intersect
at the lower multiplicity) count rows per value first, combine the counts
(one small row per value), and expand the result with ``replicate_rows`` so a
value held by a large share of the rows never expands inside one task.
NULL compares equal to NULL throughout, as in SQL set operations.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from driftlog.operators.skew import counts_by, replicate_rows


def union_all(a: DataFrame, b: DataFrame) -> DataFrame:
    return a.unionByName(b)


def union_distinct(a: DataFrame, b: DataFrame) -> DataFrame:
    return a.unionByName(b).distinct()


def intersect(a: DataFrame, b: DataFrame) -> DataFrame:
    """Distinct rows present in both. Both sides are de-duplicated (partial aggregation)
    before the NULL-safe semi join, so a value held by many rows is shuffled once."""
    da, db = a.distinct(), b.select(*a.columns).distinct()
    return da.join(db, _null_safe(da, db, a.columns), "left_semi")


def _null_safe(a: DataFrame, b: DataFrame, cols: list[str]):
    return reduce(lambda x, y: x & y, [a[c].eqNullSafe(b[c]) for c in cols])


def subtract_keep_duplicates(a: DataFrame, b: DataFrame) -> DataFrame:
    """Rows of ``a`` whose value is absent from ``b``, each kept as often as it occurs in ``a``."""
    cols = a.columns
    ca = counts_by(a, cols, "__n")
    cb = b.select(*cols).distinct()
    kept = ca.join(cb, _null_safe(ca, cb, cols), "left_anti")
    return replicate_rows(kept, "__n", keys=cols)


def intersect_all(a: DataFrame, b: DataFrame) -> DataFrame:
    """Rows common to both, at their lower multiplicity."""
    cols = a.columns
    ca = counts_by(a, cols, "__na")
    cb = counts_by(b.select(*cols), cols, "__nb")
    both = ca.join(cb, _null_safe(ca, cb, cols), "inner").select(
        *[ca[c] for c in cols], F.least(ca["__na"], cb["__nb"]).alias("__n"))
    return replicate_rows(both, "__n", keys=cols)


def cogroup_sets(a: DataFrame, b: DataFrame, key: str, a_value: str, b_value: str,
                 a_name: str, b_name: str) -> DataFrame:
    """Per key in either input: sorted distinct values from each side (empty when absent).

    Values are de-duplicated per key before collecting, so a list holds at
    most the number of distinct values of that key.
    """
    def side(df, value, name):
        return (df.where(F.col(key).isNotNull()).select(key, value).distinct()
                  .groupBy(key).agg(F.sort_array(F.collect_list(value)).alias(name)))
    sa, sb = side(a, a_value, a_name), side(b, b_value, b_name)
    empty = F.array().cast("array<string>")
    return (sa.join(sb, key, "full")
              .select(key, F.coalesce(a_name, empty).alias(a_name),
                      F.coalesce(b_name, empty).alias(b_name)))


def semi_join(a: DataFrame, b: DataFrame, on: list[str]) -> DataFrame:
    """Rows of ``a`` whose key occurs in ``b`` (each row of ``a`` at most once)."""
    return a.join(b.select(*on).distinct(), on, "left_semi").select(*a.columns)
