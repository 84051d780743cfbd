"""Keyword alerts on cluster service logs and their time-series points."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from driftlog.plans.servicelogs import parse_service_logs, service_logs
from driftlog.session import table, result_path
from driftlog.sources.sinks import write_text

MEASUREMENT = "prewarning"
ALERT = "alert"


def clean_keywords(keywords: DataFrame, col: str = "keyword") -> DataFrame:
    """Trimmed, non-empty, distinct keywords."""
    k = F.trim(F.col(col))
    return keywords.select(k.alias("keyword")).where(F.col("keyword") != "").distinct()


def holds_keyword(keywords: DataFrame, text: str = "loginfo", wildcards: bool = False) -> Column:
    """True when the text column holds at least one keyword, for keyword tables of any size.

    Matching is literal and case-sensitive unless ``wildcards`` (SQL LIKE patterns).  Spark can't plan
    this test right above a union; write unioned records to a table first.
    """
    outer, word = F.col(text).outer(), F.col("keyword")
    match = outer.like(F.concat(F.lit("%"), word, F.lit("%"))) if wildcards else F.instr(outer, word) > 0
    return keywords.where(match).exists()


def window_start(ts: Column, size: str = "5 seconds", slide: str | None = None) -> Column:
    w = F.window(ts, size, slide) if slide else F.window(ts, size)
    return w.start


def level_and_alert_rows(parsed: DataFrame, keywords: DataFrame, size: str = "5 seconds",
                         wildcards: bool = False) -> DataFrame:
    """One row per counted event: (window_start, hostname, servicename, logtype).

    Every record with a level counts under its level; a record holding a
    keyword also counts once under ``alert``. Records without a time are
    dropped. One pass over the records: each emits its level row and, if it
    holds a keyword, an alert row.
    """
    timed = (parsed.where(F.col("event_time").isNotNull())
                   .withColumn("window_start", window_start(F.col("event_time"), size)))
    keys = ["window_start", "hostname", "servicename"]
    timed = timed.withColumn("is_alert", holds_keyword(keywords, wildcards=wildcards))
    kinds = F.array(F.col("logtype"), F.when(F.col("is_alert"), F.lit(ALERT)))
    return (timed.select(*keys, F.explode(kinds).alias("logtype"))
                 .where(F.col("logtype").isNotNull()))


def alert_counts(parsed: DataFrame, keywords: DataFrame, size: str = "5 seconds",
                 wildcards: bool = False) -> DataFrame:
    rows = level_and_alert_rows(parsed, keywords, size, wildcards)
    return rows.groupBy("window_start", "hostname", "servicename", "logtype").agg(
        F.count(F.lit(1)).alias("count"))


def _escape_tag(c: Column) -> Column:
    return F.regexp_replace(c, r"([ ,=])", r"\\$1")


def line_protocol(counts: DataFrame, measurement: str = MEASUREMENT) -> DataFrame:
    """Line-protocol points: tag host_service_logtype, integer field count, stamped at window start."""
    tag = F.concat_ws("_", *[F.coalesce(F.col(c), F.lit("")) for c in ("hostname", "servicename", "logtype")])
    line = F.concat(F.lit(f"{measurement},host_service_logtype="), _escape_tag(tag),
                    F.lit(" count="), F.col("count").cast("string"), F.lit("i "),
                    (F.unix_micros("window_start") * 1000).cast("string"))
    return counts.select(line.alias("line"))


def alert_keywords(spark: SparkSession, folder: str) -> DataFrame:
    return clean_keywords(table(spark, folder, "alert_keywords"))


# Jobs --------------------------------------------------------------------

def keyword_alert_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per 5-second window, host and service: counts per level plus keyword-alert counts."""
    parsed = parse_service_logs(service_logs(spark, folder))
    return alert_counts(parsed, alert_keywords(spark, folder))


def alert_line_protocol(spark: SparkSession, folder: str) -> DataFrame:
    """Render the window counts as points, write them to a text sink and return the lines."""
    counts = keyword_alert_counts(spark, folder)
    path = write_text(line_protocol(counts), result_path(spark, folder, "points", "prewarning"), ["line"])
    return spark.read.text(path).select(F.col("value").alias("line"))


# DuckDB statements -------------------------------------------------------

SQL_GATED_PARSED = """SELECT topic, kafka_partition, kafka_offset,
  json_extract_string(value, '$.hostname') AS hostname, json_extract_string(value, '$.servicename') AS servicename,
  try_strptime(json_extract_string(value, '$.time'), '%Y-%m-%d %H:%M:%S,%g') AS event_time,
  json_extract_string(value, '$.logtype') AS logtype, json_extract_string(value, '$.loginfo') AS loginfo
FROM (SELECT * FROM service_logs WHERE regexp_matches(value, 'INFO|WARN|ERROR|DEBUG|FATAL')
      AND CASE WHEN json_valid(value) THEN json_type(value) = 'OBJECT' ELSE false END)"""

SQL_ALERT_COUNTS = f"""WITH p AS ({SQL_GATED_PARSED}),
k AS (SELECT DISTINCT trim(keyword, ' ') AS kw FROM alert_keywords WHERE trim(keyword, ' ') <> ''),
t AS (SELECT *, time_bucket(INTERVAL 5 SECOND, event_time) AS window_start FROM p WHERE event_time IS NOT NULL),
e AS (SELECT window_start, hostname, servicename, logtype FROM t WHERE logtype IS NOT NULL
      UNION ALL
      SELECT window_start, hostname, servicename, 'alert' FROM t
      WHERE EXISTS (SELECT 1 FROM k WHERE strpos(t.loginfo, k.kw) > 0))
SELECT window_start, hostname, servicename, logtype, count(*) AS count FROM e GROUP BY ALL"""

KEYWORD_ALERT_COUNTS_SQL = SQL_ALERT_COUNTS

ALERT_LINE_PROTOCOL_SQL = f"""WITH c AS ({SQL_ALERT_COUNTS})
SELECT 'prewarning,host_service_logtype=' ||
  regexp_replace(concat_ws('_', coalesce(hostname, ''), coalesce(servicename, ''), coalesce(logtype, '')), '([ ,=])', '\\\\\\1', 'g')
  || ' count=' || count || 'i ' || (epoch_us(window_start) * 1000) AS line FROM c"""
