"""Streaming change replication.

Each micro-batch is decoded, its bad events go to a reject table, and the
batch's change ops are folded (live cells plus delete tombstones) and kept
under the batch id. The replica is the fold of all batch folds: the fold is
associative, commutative and idempotent, so batches may be folded in any
order, a replayed batch overwrites its own rows, and nothing is lost or
applied twice across restarts. A failed write fails the batch (and the
query) instead of being skipped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from driftlog.operators.changes import DECODED_COLUMNS, change_ops, decode_changes, fold_ops, live_cells, resolve_keys
from driftlog.operators.sizing import spread_for_cpu
from driftlog.plans.changes import ORDER, change_key_meta, write_bad_events
from driftlog.session import fresh_path, table
from driftlog.sources.tables import TOPIC_RECORDS
from driftlog.streaming.sinks import BatchTable, run_to_end
from driftlog.streaming.sources import table_stream

CELL_SCHEMA = T.StructType([
    T.StructField("database", T.StringType()), T.StructField("table_name", T.StringType()),
    T.StructField("key_value", T.StringType()), T.StructField("column_name", T.StringType()),
    T.StructField("value", T.StringType()),
    T.StructField("pos", T.StructType([T.StructField("kafka_partition", T.IntegerType()),
                                       T.StructField("kafka_offset", T.LongType())]))])


def decode_stream(spark: SparkSession, folder: str) -> DataFrame:
    run = fresh_path(spark, "streams", "change_decode")

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        decoded = decode_changes(batch).persist()
        try:
            write_bad_events(decoded, f"{run}/rejects/batch_id={batch_id}", "change_decode")
            decoded.select(*DECODED_COLUMNS).write.mode("overwrite").parquet(f"{run}/out/batch_id={batch_id}")
        finally:
            decoded.unpersist()

    stream = table_stream(spark, folder, "change_events", TOPIC_RECORDS)
    run_to_end(stream.writeStream.foreachBatch(per_batch), f"{run}/checkpoint")
    return spark.read.parquet(f"{run}/out")


def apply_batch(replica: BatchTable, batch: DataFrame, meta: DataFrame, batch_id: int,
                rejects: str) -> None:
    """Write the batch's bad events, then the batch's folded change ops under its batch id.

    The decoded batch feeds two sinks, so it is persisted for the batch and released after.
    """
    decoded = decode_changes(spread_for_cpu(batch)).persist()
    try:
        write_bad_events(decoded, f"{rejects}/batch_id={batch_id}", "change_replication")
        replica.write_batch(change_ops(resolve_keys(decoded, meta), ORDER), batch_id)
    finally:
        decoded.unpersist()


def run_replication(spark: SparkSession, stream: DataFrame, meta_loader, run: str) -> DataFrame:
    replica = BatchTable(spark, f"{run}/replica", CELL_SCHEMA, fold_ops)

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        apply_batch(replica, batch, meta_loader(), batch_id, f"{run}/rejects")

    run_to_end(stream.writeStream.foreachBatch(per_batch), f"{run}/checkpoint")
    return live_cells(replica.read())


def replicate(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    run = fresh_path(spark, "streams", "change_replication")
    stream = table_stream(spark, folder, "change_events", TOPIC_RECORDS, max_files_per_trigger)
    return run_replication(spark, stream, lambda: change_key_meta(spark, folder), run)
