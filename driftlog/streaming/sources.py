"""Streaming sources."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def table_stream(spark: SparkSession, folder: str, name: str, schema: StructType,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet table ``<folder>/<name>.parquet`` (a file or a folder of files)."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    path = os.path.join(folder, f"{name}.parquet")
    if os.path.isdir(path) or "://" in folder:
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(folder)


def folder_stream(spark: SparkSession, path: str, schema: StructType,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream every Parquet file of a folder, oldest first."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def kafka_stream(spark: SparkSession, servers: str, topic: str, starting: str = "latest",
                 options: dict | None = None) -> DataFrame:
    """Records of a Kafka topic as (topic, kafka_partition, kafka_offset, arrived_at, value).

    Needs the Kafka connector on the classpath; ``starting`` is ``latest``,
    ``earliest`` or a JSON of stored offsets.
    """
    raw = (spark.readStream.format("kafka").option("kafka.bootstrap.servers", servers)
           .option("subscribe", topic).option("startingOffsets", starting)
           .options(**(options or {})).load())
    return raw.selectExpr("topic", "partition AS kafka_partition", "offset AS kafka_offset",
                          "timestamp AS arrived_at", "CAST(value AS STRING) AS value")


def socket_stream(spark: SparkSession, host: str, port: int) -> DataFrame:
    """Lines from a socket (for interactive use only; it is not fault tolerant)."""
    return spark.readStream.format("socket").option("host", host).option("port", port).load()
