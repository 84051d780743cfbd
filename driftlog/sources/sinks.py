"""Writers. Every writer returns the path it wrote so callers can read it back."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_snapshot(df: DataFrame, path: str, fmt: str = "parquet",
                   codec: str | None = "snappy", partitions: int | None = None) -> str:
    """Replace the whole table copy at ``path``."""
    if partitions:
        df = df.coalesce(partitions)
    w = df.write.mode("overwrite").format(fmt)
    if codec:
        w = w.option("compression", codec)
    w.save(path)
    return path


def write_partitioned(df: DataFrame, path: str, by: list[str], fmt: str = "parquet",
                      files_per_partition: int | None = None, tasks: int | None = None) -> str:
    """Write partitioned by ``by``; a rerun replaces only the partitions it writes.

    With ``files_per_partition`` each output partition gets at most that many
    files: rows are hash-spread on (partition values, a row hash modulo the
    cap), so different partitions are still written by different tasks.
    """
    if files_per_partition:
        spark = df.sparkSession
        n = tasks or int(spark.conf.get("spark.sql.shuffle.partitions"))
        salt = F.pmod(F.xxhash64(*[F.col(c) for c in df.columns]), F.lit(files_per_partition))
        df = df.repartition(n, *[F.col(c) for c in by], salt)
    (df.write.mode("overwrite").format(fmt)
       .option("partitionOverwriteMode", "dynamic")
       .partitionBy(*by).save(path))
    return path


# Timestamps in JSON text keep microseconds and an explicit offset.
JSON_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def write_json(df: DataFrame, path: str, timestamp_format: str = JSON_TIMESTAMP_FORMAT) -> str:
    """Overwrite JSON lines at ``path``."""
    df.write.mode("overwrite").option("timestampFormat", timestamp_format).json(path)
    return path


# Comma-separated text with a header line that keeps white space, quotes, backslashes and line breaks of values.
CSV_TEXT = {"header": True, "escape": '"', "lineSep": "\n", "ignoreLeadingWhiteSpace": False,
            "ignoreTrailingWhiteSpace": False}


def write_csv(df: DataFrame, path: str) -> str:
    """Overwrite comma-separated files at ``path``; NULL is an empty field, empty text is quoted."""
    df.write.mode("overwrite").options(**CSV_TEXT).option("timestampFormat", JSON_TIMESTAMP_FORMAT).csv(path)
    return path


def write_text(df: DataFrame, path: str, columns: list[str] | None = None, sep: str = "\t",
               codec: str | None = None) -> str:
    """Rows as text lines: the columns joined by ``sep``, NULL written as empty text."""
    cols = columns or df.columns
    line = F.concat_ws(sep, *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in cols])
    w = df.select(line.alias("value")).write.mode("overwrite")
    if codec:
        w = w.option("compression", codec)
    w.text(path)
    return path


def write_routed(df: DataFrame, path: str, route_col: str, line_col: str) -> str:
    """One directory per route value (``route=<value>``), each holding text lines."""
    (df.select(route_col, line_col).write.mode("overwrite")
       .partitionBy(route_col).text(path))
    return path


def append_orc(df: DataFrame, path: str) -> str:
    df.write.mode("append").orc(path)
    return path


def input_megabytes(spark: SparkSession, path: str) -> float:
    """Total size of the files under ``path`` in MiB, summed by a Spark job over file lengths."""
    sizes = (spark.read.format("binaryFile").load(path)
             .agg(F.sum("length").alias("n")).first()["n"])
    return (sizes or 0) / (1024 * 1024)


def compaction_files(input_mb: float, target_mb: int = 128) -> int:
    """Output file cap: floor(input MiB / target) + 1."""
    return int(math.floor(input_mb / target_mb)) + 1


def write_jdbc(df: DataFrame, url: str, table: str, mode: str = "overwrite",
               batchsize: int = 2000, properties: dict | None = None) -> None:
    """Load a database table with a save mode (needs the JDBC driver on the classpath)."""
    (df.write.format("jdbc").mode(mode)
       .option("url", url).option("dbtable", table).option("batchsize", batchsize)
       .options(**(properties or {})).save())


def read_jdbc(spark: SparkSession, url: str, table: str | None = None, query: str | None = None,
              split_column: str | None = None, lower: int | None = None, upper: int | None = None,
              partitions: int | None = None, properties: dict | None = None) -> DataFrame:
    """Scan a table or query, optionally split into ranges of a numeric key."""
    r = spark.read.format("jdbc").option("url", url).options(**(properties or {}))
    if query is not None:
        r = r.option("query", query)
    else:
        r = r.option("dbtable", table)
    if split_column:
        r = (r.option("partitionColumn", split_column).option("lowerBound", lower)
              .option("upperBound", upper).option("numPartitions", partitions))
    return r.load()
