"""Batch jobs over the cluster service-log topic."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from driftlog.functions.logs import (has_level_word, insert_closing_quote, json_object, log_fields,
                                     tokens)
from driftlog.functions.times import hour_start, parse_time
from driftlog.operators.upsert import upsert
from driftlog.operators.sizing import computed_once, spread_for_cpu
from driftlog.session import table, work_path
from driftlog.sources.tables import TOPIC_RECORDS
from driftlog.sources.versioned import VersionedTable

PARSED_COLUMNS = ["topic", "kafka_partition", "kafka_offset", "hostname", "servicename",
                  "event_time", "logtype", "loginfo"]


def service_logs(spark: SparkSession, folder: str) -> DataFrame:
    """The topic records; parsing them is CPU-heavy, so they are spread over the cores first."""
    return spread_for_cpu(table(spark, folder, "service_logs", TOPIC_RECORDS))


def parse_service_logs(records: DataFrame, zone: str = "UTC", gate: bool = True) -> DataFrame:
    """Typed log records: lines with a level word (if ``gate``) that are one JSON object.

    Redelivered records are kept (each delivery is a record).
    """
    rows = records.where(has_level_word("value")) if gate else records
    rows = computed_once(rows, "__v", json_object("value")).where(F.col("__v").isNotNull())
    return rows.withColumns(log_fields(F.col("__v"), zone)).drop("__v")


def repair_records(records: DataFrame) -> DataFrame:
    """Keep valid objects; recover values that become one by inserting the missing closing quote."""
    direct = json_object("value")
    fixed = json_object(insert_closing_quote("value"))
    rows = (records.withColumn("__direct", direct)
                   .withColumn("__v", F.coalesce(F.col("__direct"), fixed))
                   .where(F.col("__v").isNotNull()))
    fields = log_fields(F.col("__v"))
    return rows.select("kafka_partition", "kafka_offset", fields["hostname"].alias("hostname"),
                       fields["logtype"].alias("logtype"), fields["loginfo"].alias("loginfo"),
                       F.col("__direct").isNull().alias("repaired"))


def word_counts(records: DataFrame, col: str = "value", scale: int = 1, name: str = "word") -> DataFrame:
    """Case-sensitive counts of space-separated tokens (empty tokens dropped), times ``scale``."""
    words = records.where(F.col(col).isNotNull()).select(F.explode(tokens(col)).alias(name))
    return words.groupBy(name).agg((F.count(F.lit(1)) * scale).alias("count"))


def error_rates(parsed: DataFrame) -> DataFrame:
    """Hourly share of ERROR and FATAL records per host and service."""
    rows = parsed.where(F.col("event_time").isNotNull()).withColumn("hour_start", hour_start("event_time"))
    agg = rows.groupBy("hour_start", "hostname", "servicename").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(F.col("logtype").isin("ERROR", "FATAL")).alias("errors"))
    return agg.withColumn("error_rate", F.col("errors") / F.col("records"))


def host_service_lists(parsed: DataFrame) -> DataFrame:
    """Per host: the sorted list of service names of all its records, and its distinct levels.

    Records are first counted per (host, service, level) in one pass (partial
    aggregation); the service list is expanded from the per-service counts at
    the end, and the three results share that one aggregate.
    """
    base = (parsed.where(F.col("hostname").isNotNull())
                  .groupBy("hostname", "servicename", "logtype").agg(F.count(F.lit(1)).alias("n")))
    per_service = (base.where(F.col("servicename").isNotNull())
                       .groupBy("hostname", "servicename").agg(F.sum("n").alias("n"))
                       .groupBy("hostname")
                       .agg(F.sort_array(F.collect_list(F.struct("servicename", "n"))).alias("__s")))
    services = per_service.select(
        "hostname",
        F.flatten(F.transform("__s", lambda x: F.array_repeat(x["servicename"], x["n"].cast("int"))))
        .alias("services"))
    levels = (base.where(F.col("logtype").isNotNull()).select("hostname", "logtype").distinct()
                  .groupBy("hostname")
                  .agg(F.array_join(F.sort_array(F.collect_list("logtype")), ",").alias("levels")))
    hosts = base.select("hostname").distinct()
    empty = F.array().cast("array<string>")
    return (hosts.join(services, "hostname", "left").join(levels, "hostname", "left")
                 .select("hostname", F.coalesce("services", empty).alias("services"), "levels"))


def host_service_counts_of(parsed: DataFrame) -> DataFrame:
    """Per (host, service): its record count. The bounded form of the per-host service list."""
    return (parsed.where(F.col("hostname").isNotNull() & F.col("servicename").isNotNull())
                  .groupBy("hostname", "servicename").agg(F.count(F.lit(1)).alias("records")))


def search_logs(parsed: DataFrame, hosts: list[str], words: list[str], after: str,
                zone: str = "UTC") -> DataFrame:
    """Records from a listed host, holding a listed word as a token, after a time bound."""
    bound = parse_time(F.lit(after), "yyyy-MM-dd HH:mm:ss", zone)
    hit = (F.col("hostname").isin(hosts)
           & F.arrays_overlap(tokens("loginfo"), F.array(*[F.lit(w) for w in words]))
           & (F.col("event_time") > bound))
    return parsed.where(F.coalesce(hit, F.lit(False)))


def offset_ranges(records: DataFrame, group: str) -> DataFrame:
    """Consumed offset range and next offset per (topic, consumer group, partition)."""
    return (records.groupBy("topic", "kafka_partition")
                   .agg(F.min("kafka_offset").alias("from_offset"),
                        (F.max("kafka_offset") + 1).alias("next_offset"))
                   .select("topic", F.lit(group).alias("consumer_group"), "kafka_partition",
                           "from_offset", "next_offset"))


# Jobs --------------------------------------------------------------------

def repair_log_json(spark: SparkSession, folder: str) -> DataFrame:
    """Log records parsed after repairing a missing closing quote; ``repaired`` marks the fixed ones."""
    return repair_records(service_logs(spark, folder))


def service_error_rate_hourly(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly share of ERROR and FATAL records per host and service."""
    return error_rates(parse_service_logs(service_logs(spark, folder), gate=False))


def host_services(spark: SparkSession, folder: str) -> DataFrame:
    """Per host, the sorted service names of all its records and its distinct levels."""
    return host_service_lists(parse_service_logs(service_logs(spark, folder), gate=False))


def host_service_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Records per host and service over the valid JSON log records."""
    return host_service_counts_of(parse_service_logs(service_logs(spark, folder), gate=False))


def log_word_count(spark: SparkSession, folder: str, scale: int = 1) -> DataFrame:
    """Case-sensitive counts of space-separated words in the log messages."""
    return word_counts(service_logs(spark, folder), scale=scale)


def log_search(spark: SparkSession, folder: str,
               hosts: tuple[str, ...] = ("node-a01", "node-a05"),
               words: tuple[str, ...] = ("IOException", "refused"),
               after: str = "2024-03-15 00:00:00") -> DataFrame:
    """Log records from listed hosts that hold a listed word, after a time bound."""
    parsed = parse_service_logs(service_logs(spark, folder), gate=False)
    return (search_logs(parsed, list(hosts), list(words), after)
            .select("kafka_partition", "kafka_offset", "hostname", "event_time", "loginfo"))


def offset_ledger(spark: SparkSession, folder: str, group: str = "prewarning_1") -> DataFrame:
    """Upsert the consumed offset ranges into the ledger of this source and return the ledger."""
    ranges = offset_ranges(service_logs(spark, folder), group)
    source = hashlib.sha1(folder.encode()).hexdigest()[:16]
    ledger = VersionedTable(spark, work_path(spark, "ledgers", "offsets", source))
    current = ledger.read()
    merged = ranges if current is None else upsert(current, ranges,
                                                   ["topic", "consumer_group", "kafka_partition"])
    return ledger.commit(merged)


# DuckDB statements -------------------------------------------------------

REPAIR_LOG_JSON_SQL = """WITH r AS (SELECT kafka_partition, kafka_offset, value,
   CASE WHEN strpos(value, '}') > 0 THEN
     substr(value, 1, length(value) - strpos(reverse(value), '}')) || '"' ||
     substr(value, length(value) - strpos(reverse(value), '}') + 1) END AS fixed FROM service_logs),
c AS (SELECT *, CASE WHEN json_valid(value) THEN json_type(value) = 'OBJECT' ELSE false END AS ok,
      CASE WHEN json_valid(fixed) THEN json_type(fixed) = 'OBJECT' ELSE false END AS ok2 FROM r),
d AS (SELECT *, CASE WHEN ok THEN value ELSE fixed END AS doc FROM c WHERE coalesce(ok, false) OR coalesce(ok2, false))
SELECT kafka_partition, kafka_offset,
  json_extract_string(doc, '$.hostname') AS hostname, json_extract_string(doc, '$.logtype') AS logtype,
  json_extract_string(doc, '$.loginfo') AS loginfo, NOT ok AS repaired
FROM d"""

_SQL_PARSED = """SELECT topic, kafka_partition, kafka_offset,
  json_extract_string(value, '$.hostname') AS hostname, json_extract_string(value, '$.servicename') AS servicename,
  try_strptime(json_extract_string(value, '$.time'), '%Y-%m-%d %H:%M:%S,%g') AS event_time,
  json_extract_string(value, '$.logtype') AS logtype, json_extract_string(value, '$.loginfo') AS loginfo
FROM (SELECT * FROM service_logs
      WHERE CASE WHEN json_valid(value) THEN json_type(value) = 'OBJECT' ELSE false END)"""

SERVICE_ERROR_RATE_HOURLY_SQL = f"""WITH p AS ({_SQL_PARSED})
SELECT date_trunc('hour', event_time) AS hour_start, hostname, servicename, count(*) AS records,
  count(*) FILTER (WHERE logtype IN ('ERROR', 'FATAL')) AS errors,
  CAST(count(*) FILTER (WHERE logtype IN ('ERROR', 'FATAL')) AS DOUBLE) / count(*) AS error_rate
FROM p WHERE event_time IS NOT NULL GROUP BY ALL"""

HOST_SERVICES_SQL = f"""WITH p AS ({_SQL_PARSED})
SELECT hostname, coalesce(list_sort(list(servicename) FILTER (WHERE servicename IS NOT NULL)), []::VARCHAR[]) AS services,
  string_agg(DISTINCT logtype, ',' ORDER BY logtype) AS levels
FROM p WHERE hostname IS NOT NULL GROUP BY hostname"""

HOST_SERVICE_COUNTS_SQL = f"""WITH p AS ({_SQL_PARSED})
SELECT hostname, servicename, count(*) AS records FROM p
WHERE hostname IS NOT NULL AND servicename IS NOT NULL GROUP BY ALL"""

LOG_WORD_COUNT_SQL = """WITH t AS (SELECT unnest(string_split(value, ' ')) AS word FROM service_logs WHERE value IS NOT NULL)
SELECT word, count(*) AS count FROM t WHERE word <> '' GROUP BY word"""

LOG_SEARCH_SQL = f"""WITH p AS ({_SQL_PARSED})
SELECT kafka_partition, kafka_offset, hostname, event_time, loginfo FROM p
WHERE hostname IN ('node-a01', 'node-a05') AND event_time > TIMESTAMP '2024-03-15 00:00:00'
  AND list_has_any(string_split(loginfo, ' '), ['IOException', 'refused'])"""

OFFSET_LEDGER_SQL = """SELECT topic, 'prewarning_1' AS consumer_group, kafka_partition, min(kafka_offset) AS from_offset,
  max(kafka_offset) + 1 AS next_offset FROM service_logs GROUP BY topic, kafka_partition"""
