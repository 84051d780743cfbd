"""Alerts on hosts that begin to log errors, each raised once and cleared when the errors stop."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from driftlog.functions.logs import field_text, json_object
from driftlog.functions.times import MICROS_PER_MINUTE
from driftlog.streaming.sinks import KeyedChangelog, run_to_end

INCIDENT = T.StructType([
    T.StructField("hostname", T.StringType()), T.StructField("raised_at", T.TimestampType()),
    T.StructField("cleared_at", T.TimestampType()), T.StructField("errors", T.LongType()),
    T.StructField("services", T.ArrayType(T.StringType()))])
STATE = T.StructType([*INCIDENT.fields, T.StructField("open", T.BooleanType())])


def failing_intervals(records: DataFrame, minutes: int) -> DataFrame:
    """Incidents of one interval: the errors of each host in each ``minutes`` of arrival time.

    Redelivered records count once; ``cleared_at`` is the end of the interval.
    """
    value, length = json_object("value"), minutes * MICROS_PER_MINUTE
    start = F.floor(F.unix_micros("arrived_at") / length) * length
    errors = (records.select("topic", "kafka_partition", "kafka_offset", start.alias("start"),
                             field_text(value, "hostname").alias("hostname"), field_text(value, "servicename").alias("service"),
                             field_text(value, "logtype").alias("level"))
              .where(F.col("hostname").isNotNull() & F.col("level").isin("ERROR", "FATAL"))
              .dropDuplicates(["topic", "kafka_partition", "kafka_offset"]))
    return (errors.groupBy("hostname", F.timestamp_micros("start").alias("raised_at"),
                           F.timestamp_micros(F.col("start") + length).alias("cleared_at"))
            .agg(F.count("*").alias("errors"), F.collect_set("service").alias("services")))


def join_incidents(parts: DataFrame) -> DataFrame:
    """Incidents of a host that follow each other without a pause become one."""
    order = Window.partitionBy("hostname").orderBy("raised_at")
    fresh = F.when(F.col("raised_at") == F.lag("cleared_at").over(order), 0).otherwise(1)
    numbered = parts.withColumn("__new", fresh).withColumn("__n", F.sum("__new").over(order))
    return numbered.groupBy("hostname", "__n").agg(
        F.min("raised_at").alias("raised_at"), F.max("cleared_at").alias("cleared_at"), F.sum("errors").alias("errors"),
        F.array_distinct(F.flatten(F.collect_list("services"))).alias("services")).select(*INCIDENT.fieldNames())


def run_incidents(spark: SparkSession, stream: DataFrame, run: str, minutes: int = 10) -> DataFrame:
    """Follow the log in its order of arrival; each batch must hold whole intervals of ``minutes``.

    A batch compares its failing hosts with the incidents that the batch before left open, and stores those that
    began, went on or ended under its own number. A batch that runs again after a failure reads the same open
    incidents and replaces what it stored, so no alert is lost or repeated.
    """
    log = KeyedChangelog(spark, f"{run}/incidents", ["hostname", "raised_at"])

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        parts = failing_intervals(batch, minutes)
        if batch_id > 0:
            before = spark.read.schema(STATE).parquet(f"{run}/incidents/batch_id={batch_id - 1}")
            parts = parts.unionByName(before.where("open").drop("open"))
        seen_until = batch.agg(F.max(F.unix_micros("arrived_at"))).first()[0] or 0
        log.write_batch(join_incidents(parts).withColumn("open", F.unix_micros("cleared_at") > seen_until), batch_id)

    run_to_end(stream.writeStream.foreachBatch(per_batch), f"{run}/checkpoint")
    return log.current(STATE)


def incident_report(incidents: DataFrame) -> DataFrame:
    """One row for each incident with the number of its errors and of the services that logged them."""
    return incidents.select("hostname", "raised_at", "cleared_at", "errors", F.size("services").cast("long").alias("services"))
