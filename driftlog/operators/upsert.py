"""Upserts on DataFrames: insert new keys, replace every column of existing keys."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame

from driftlog.operators.topn import best_row_per_key


def latest_per_key(updates: DataFrame, keys: list[str], order: list[Column] | None) -> DataFrame:
    """One update per key: the last under ``order`` (identical copies collapse without one)."""
    if order is None:
        return updates.dropDuplicates()
    return best_row_per_key(updates, keys, [o.desc_nulls_last() for o in order])


def upsert(target: DataFrame, updates: DataFrame, keys: list[str],
           order: list[Column] | None = None) -> DataFrame:
    """Rows of ``target`` whose key has no update, plus the latest update of every key.

    Keys compare NULL-safe. Without ``order`` the updates must have unique
    keys (identical copies are allowed and collapse).
    """
    latest = latest_per_key(updates, keys, order).select(*target.columns)
    cond = reduce(lambda a, b: a & b, [target[k].eqNullSafe(latest[k]) for k in keys])
    kept = target.join(latest.select(*keys), cond, "left_anti")
    return kept.unionByName(latest)


def delete_keys(target: DataFrame, deleted: DataFrame, keys: list[str]) -> DataFrame:
    cond = reduce(lambda a, b: a & b, [target[k].eqNullSafe(deleted[k]) for k in keys])
    return target.join(deleted.select(*keys).distinct(), cond, "left_anti")
