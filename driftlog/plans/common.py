"""Inputs shared by several jobs: the geo-tagged ad log and the clean access log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from driftlog.functions.ip import ip_number
from driftlog.functions.text import keep_numeric
from driftlog.functions.times import access_time, date_parts
from driftlog.operators.geo import attach_range
from driftlog.session import result_path, table
from driftlog.sources.rejects import write_rejects
from driftlog.sources.sinks import write_snapshot
from driftlog.sources.tables import ACCESS_LOG, AD_REQUESTS, IP_RANGES


def ad_requests(spark: SparkSession, folder: str) -> DataFrame:
    return table(spark, folder, "ad_requests", AD_REQUESTS)


def ip_ranges(spark: SparkSession, folder: str) -> DataFrame:
    return table(spark, folder, "ip_ranges", IP_RANGES)


def access_log(spark: SparkSession, folder: str) -> DataFrame:
    return table(spark, folder, "access_log", ACCESS_LOG)


def with_geo(df: DataFrame, ranges: DataFrame, ip_col: str = "ip",
             columns=("province", "city", "isp")) -> DataFrame:
    """Add the place of the IP's range; invalid, NULL or unmatched IPs get NULLs."""
    tagged = df.withColumn("__ip_number", ip_number(ip_col))
    return attach_range(tagged, "__ip_number", ranges, columns).drop("__ip_number")


def clean_access(log: DataFrame, zone: str = "UTC") -> DataFrame:
    """Access rows with digit-only flow and a valid bracketed time.

    Adds ``traffic`` (bigint), ``event_time`` and the ``year``/``month``/``day``
    of the instant in ``zone``; other rows are dropped.
    """
    ts = access_time("time")
    out = (log.withColumn("traffic", keep_numeric("flow"))
              .withColumn("event_time", ts)
              .where(F.col("traffic").isNotNull() & F.col("event_time").isNotNull()))
    parts = date_parts("event_time", zone)
    return out.withColumns(parts)


# DuckDB fragments used by the oracle statements of the jobs: the IPv4 number
# of column ``ip`` (NULL unless four decimal parts 0-255 and nothing else),
# and the cleaned access log.
SQL_IP_NUMBER = """CASE WHEN regexp_full_match({ip}, '[0-9]+\\.[0-9]+\\.[0-9]+\\.[0-9]+')
  AND TRY_CAST(string_split({ip}, '.')[1] AS BIGINT) <= 255
  AND TRY_CAST(string_split({ip}, '.')[2] AS BIGINT) <= 255
  AND TRY_CAST(string_split({ip}, '.')[3] AS BIGINT) <= 255
  AND TRY_CAST(string_split({ip}, '.')[4] AS BIGINT) <= 255
 THEN TRY_CAST(string_split({ip}, '.')[1] AS BIGINT) * 16777216
    + TRY_CAST(string_split({ip}, '.')[2] AS BIGINT) * 65536
    + TRY_CAST(string_split({ip}, '.')[3] AS BIGINT) * 256
    + TRY_CAST(string_split({ip}, '.')[4] AS BIGINT) END"""

SQL_CLEAN_ACCESS = """SELECT a.*, TRY_CAST(a.flow AS BIGINT) AS traffic,
  CAST(year(timezone('UTC', t)) AS INTEGER) AS year, CAST(month(timezone('UTC', t)) AS INTEGER) AS month,
  CAST(day(timezone('UTC', t)) AS INTEGER) AS day
FROM (SELECT *, try_strptime(trim(regexp_replace(trim(time, ' '), '^\\[|\\]$', '', 'g'), ' '), '%m/%d/%Y %H:%M:%S %z') AS t
      FROM access_log) a
WHERE regexp_full_match(a.flow, '[0-9]+') AND TRY_CAST(a.flow AS BIGINT) IS NOT NULL AND a.t IS NOT NULL"""


def load_accepted(spark: SparkSession, folder: str, cleaned: DataFrame, name: str, columns: list[str]) -> DataFrame:
    """Overwrite the table ``name`` with the accepted rows, and the rejects of the same input with the rejected ones."""
    write_rejects(cleaned.where(F.col("reject_reason").isNotNull()).select("line", "reject_reason"),
                  result_path(spark, folder, "rejects", name), name)
    accepted = cleaned.where(F.col("reject_reason").isNull()).select(*columns)
    return spark.read.parquet(write_snapshot(accepted, result_path(spark, folder, "tables", name)))
