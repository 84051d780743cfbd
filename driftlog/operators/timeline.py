"""Events of one key in time: the last one before another, and visits that end after a pause.

Time is cut into steps as long as the longest reach or pause, and a key's events are handled step by
step, so the events of one key are spread over tasks however many there are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _step(time: Column, seconds: int) -> Column:
    return F.floor(F.unix_micros(time) / (seconds * 1_000_000))


def last_before(events: DataFrame, time: str, earlier: DataFrame, at: str, key: str, seconds: int) -> DataFrame:
    """Every row of ``events`` with the last row of ``earlier`` of the same key, up to ``seconds`` before it.

    Both limits are included. ``earlier`` must have one row for a key and time at most; its columns are
    NULL for events without one, without a key or without a time.
    """
    found = [c for c in earlier.columns if c != key]
    # An earlier row can be the last one for events of its own step and of the next.
    marks = (earlier.where(F.col(key).isNotNull() & F.col(at).isNotNull())
             .select(F.col(key).alias("__key"), F.explode(F.array(_step(F.col(at), seconds), _step(F.col(at), seconds) + 1)).alias("__step"),
                     F.col(at).alias("__time"), F.struct(*found).alias("__found")))
    placed = F.col(key).isNotNull() & F.col(time).isNotNull()
    rows = events.where(placed).select(F.struct(*events.columns).alias("__event"), F.col(key).alias("__key"),
                                       _step(F.col(time), seconds).alias("__step"), F.col(time).alias("__time"))
    so_far = Window.partitionBy("__key", "__step").orderBy("__time", F.col("__event").isNotNull())
    matched = (rows.unionByName(marks, allowMissingColumns=True)
               .withColumn("__found", F.last("__found", ignorenulls=True).over(so_far)).where(F.col("__event").isNotNull()))
    near = F.unix_micros("__time") - F.unix_micros(f"__found.{at}") <= seconds * 1_000_000
    matched = matched.select("__event.*", *[F.when(near, F.col(f"__found.{c}")).alias(c) for c in found])
    return matched.unionByName(events.where(~placed), allowMissingColumns=True)


def with_previous(rows: DataFrame, key: str, time: str, value: str, name: str, seconds: int = 86_400) -> DataFrame:
    """Every row with the ``value`` of the key's row before it in time, as ``name``; NULL for the first one.

    There must be one row for a key and time at most, and no NULL value. Only one row for each key and step of
    ``seconds`` is put in order over all time.
    """
    stepped = rows.withColumn("__step", _step(F.col(time), seconds))
    ends = stepped.groupBy(key, "__step").agg(F.max_by(value, time).alias("__end"))
    ends = ends.select(key, "__step", F.lag("__end").over(Window.partitionBy(key).orderBy("__step")).alias("__before"))
    inside = F.lag(value).over(Window.partitionBy(key, "__step").orderBy(time))
    return (stepped.withColumn("__inside", inside).join(ends, [key, "__step"])
            .withColumn(name, F.coalesce("__inside", "__before")).select(*rows.columns, name))


def visits(requests: DataFrame, key: str, time: str, seconds: int, sums: list[str], sets: list[str]) -> DataFrame:
    """Visits of each key: stretches of requests at most ``seconds`` apart.

    Columns: key, visit_start, visit_end, requests, the totals of ``sums`` and the numbers of distinct values of ``sets``.
    The requests of one step of time always belong to one visit, so only a row for each key and step is put in order.
    """
    steps = requests.groupBy(key, _step(F.col(time), seconds).alias("__step")).agg(
        F.min(time).alias("__start"), F.max(time).alias("__end"), F.count("*").alias("requests"),
        *[F.sum(c).alias(c) for c in sums], *[F.collect_set(c).alias(c) for c in sets])
    order = Window.partitionBy(key).orderBy("__step")
    pause = F.unix_micros("__start") - F.unix_micros(F.lag("__end").over(order)) > seconds * 1_000_000
    numbered = steps.withColumn("__new", F.when(pause, 1).otherwise(0)).withColumn("__visit", F.sum("__new").over(order))
    return numbered.groupBy(key, "__visit").agg(
        F.min("__start").alias("visit_start"), F.max("__end").alias("visit_end"), F.sum("requests").alias("requests"),
        *[F.sum(c).alias(c) for c in sums],
        *[F.size(F.array_distinct(F.flatten(F.collect_list(c)))).cast("long").alias(c) for c in sets]).drop("__visit")
