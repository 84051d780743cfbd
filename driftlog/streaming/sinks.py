"""Streaming sinks that are idempotent per micro-batch id.

A micro-batch may be replayed after a failure. Each sink writes a location
derived from the batch id with overwrite, so a replay replaces its own
earlier attempt instead of adding to it.
"""

from __future__ import annotations

from collections.abc import Callable
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


_STATE = "spark.sql.streaming.stateStore"
_ON_DISK = {f"{_STATE}.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
            f"{_STATE}.rocksdb.boundedMemoryUsage": "true"}


@contextmanager
def state_partitions(spark: SparkSession, n: int | None, on_disk: bool = False):
    """Start stateful queries with ``n`` state partitions (fixed in the checkpoint at first start).

    With ``on_disk`` a new checkpoint's state is kept in RocksDB instead of the executors' memory.
    """
    if not n:
        yield
        return
    wanted = {"spark.sql.shuffle.partitions": str(n)} | (_ON_DISK if on_disk else {})
    old = {key: spark.conf.get(key, None) for key in wanted}
    for key, value in wanted.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in old.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def run_to_end(writer, checkpoint: str, available_now: bool = True):
    """Start a query that processes everything available, wait for it and return it."""
    w = writer.option("checkpointLocation", checkpoint)
    if available_now:
        w = w.trigger(availableNow=True)
    q = w.start()
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()
    return q


class KeyedChangelog:
    """Rows updated by each batch, kept under ``batch_id=<n>``; the current value of a key
    is its row from the newest batch (update-mode output of a stateful aggregation)."""

    def __init__(self, spark: SparkSession, root: str, keys: list[str]):
        self.spark, self.root, self.keys = spark, root, keys

    def write_batch(self, df: DataFrame, batch_id: int) -> None:
        df.write.mode("overwrite").parquet(f"{self.root}/batch_id={batch_id}")

    def current(self, schema, partitions: int | None = None, together: list[str] | None = None) -> DataFrame:
        """The newest row of each key. With ``partitions``, rows that agree in ``together``, some of the keys, come to the
        same one of so many partitions, so grouping the result by them takes no second shuffle."""
        jvm = self.spark.sparkContext._jvm
        conf = self.spark.sparkContext._jsc.hadoopConfiguration()
        path = jvm.org.apache.hadoop.fs.Path(self.root)
        if not path.getFileSystem(conf).exists(path):
            return self.spark.createDataFrame([], schema)
        rows = self.spark.read.schema(T.StructType([*schema.fields, T.StructField("batch_id", T.LongType())])).parquet(self.root)
        if partitions:
            rows = rows.repartition(partitions, *together)
        values = [c for c in rows.columns if c not in self.keys and c != "batch_id"]
        latest = rows.groupBy(*self.keys).agg(
            F.max_by(F.struct(*values), F.col("batch_id")).alias("__v"))
        return latest.select(*self.keys, *[F.col(f"__v.{c}").alias(c) for c in values])


class BatchTable:
    """A Parquet table with the folded rows of each micro-batch in a partition of its own.

    A replayed batch overwrites its partition. ``fold`` merges rows and must give the same result when it is
    applied to parts first; readers apply it to the whole table.
    """

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType, fold: Callable[[DataFrame], DataFrame]):
        self.spark, self.root, self.schema, self.fold = spark, root, schema, fold
        spark.createDataFrame([], schema).write.mode("overwrite").parquet(f"{root}/batch_id=-1")  # readable before the first batch

    def write_batch(self, rows: DataFrame, batch_id: int) -> None:
        self.fold(rows).write.mode("overwrite").parquet(f"{self.root}/batch_id={batch_id}")

    def batch(self, batch_id: int) -> DataFrame:
        """The folded rows that one batch has stored."""
        return self.spark.read.schema(self.schema).parquet(f"{self.root}/batch_id={batch_id}")

    def read(self) -> DataFrame:
        return self.fold(self.spark.read.schema(self.schema).parquet(self.root))


def running_totals(spark: SparkSession, root: str, schema: T.StructType, measures: list[str]) -> BatchTable:
    """Totals of ``measures`` by the other columns: each batch stores its own, readers add them up."""
    keys = [name for name in schema.fieldNames() if name not in measures]
    return BatchTable(spark, root, schema, lambda rows: rows.groupBy(*keys).agg(*[F.sum(m).alias(m) for m in measures]))
