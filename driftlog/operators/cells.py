"""Wide-column cells: rows unpivoted to (row_key, family, qualifier, value) and back."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from driftlog.functions.times import format_time

CELL_COLUMNS = ["row_key", "family", "qualifier", "value"]


def _as_text(df: DataFrame, name: str):
    dtype = df.schema[name].dataType
    if isinstance(dtype, T.TimestampType):
        return format_time(F.col(name), "yyyy-MM-dd HH:mm:ss.SSSSSS", "UTC")
    return F.col(name).cast("string")


def to_cells(df: DataFrame, row_key: str, family: str) -> DataFrame:
    """One cell per non-NULL column other than the row key; values as text."""
    values = [c for c in df.columns if c != row_key]
    texts = df.select(F.col(row_key).cast("string").alias("row_key"),
                      *[_as_text(df, c).alias(c) for c in values])
    cells = texts.unpivot(["row_key"], values, "qualifier", "value")
    return (cells.where(F.col("value").isNotNull())
                 .select("row_key", F.lit(family).alias("family"), "qualifier", "value"))


def to_sorted_cells(df: DataFrame, row_key: str, family: str, partitions: int | None = None) -> DataFrame:
    """Cells range-partitioned and sorted by (row_key, family, qualifier) for a bulk load."""
    cells = to_cells(df, row_key, family)
    keys = ["row_key", "family", "qualifier"]
    ranged = cells.repartitionByRange(partitions, *keys) if partitions else cells.repartitionByRange(*keys)
    return ranged.sortWithinPartitions(*keys)


def scan_cells(cells: DataFrame, start: str | None = None, stop: str | None = None,
               keys: list[str] | None = None, sep: str = "_") -> DataFrame:
    """Cells with start <= row_key < stop (or in ``keys``), reassembled per row key with the
    values in qualifier order joined by ``sep``."""
    sel = cells
    if start is not None:
        sel = sel.where(F.col("row_key") >= start)
    if stop is not None:
        sel = sel.where(F.col("row_key") < stop)
    if keys is not None:
        sel = sel.where(F.col("row_key").isin(keys))
    per_row = sel.groupBy("row_key").agg(
        F.array_sort(F.collect_list(F.struct("family", "qualifier", "value"))).alias("__c"))
    return per_row.select("row_key", F.array_join(F.transform("__c", lambda x: x["value"]), sep).alias("joined"))


def mutate_cells(cells: DataFrame, puts: DataFrame, deleted_rows: DataFrame) -> DataFrame:
    """Apply cell puts (replacing the same row_key, family, qualifier), then delete whole rows."""
    key = ["row_key", "family", "qualifier"]
    cond = reduce(lambda a, b: a & b, [cells[k] == puts[k] for k in key])
    kept = cells.join(puts.select(*key), cond, "left_anti")
    merged = kept.unionByName(puts.select(*CELL_COLUMNS))
    return merged.join(deleted_rows.select("row_key").distinct(), "row_key", "left_anti").select(*CELL_COLUMNS)
