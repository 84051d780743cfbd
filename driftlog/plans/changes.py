"""Change-capture jobs: decode, resolve keys, and keep replicas of the captured tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from driftlog.operators.changes import (DECODED_COLUMNS, change_ops, decode_changes, fold_ops,
                                        live_cells, resolve_keys, row_versions, rows_from_cells)
from driftlog.operators.sizing import spread_for_cpu
from driftlog.session import fresh_path, table, work_path
from driftlog.sources.rejects import write_rejects
from driftlog.sources.sinks import write_snapshot
from driftlog.sources.tables import TOPIC_RECORDS

ORDER = ["kafka_partition", "kafka_offset"]
REPLICA_COLUMNS = ["database", "table_name", "key_value", "column_name", "value"]


def change_events(spark: SparkSession, folder: str) -> DataFrame:
    """The topic records; parsing them is CPU-heavy, so they are spread over the cores first."""
    return spread_for_cpu(table(spark, folder, "change_events", TOPIC_RECORDS))


def change_key_meta(spark: SparkSession, folder: str) -> DataFrame:
    return table(spark, folder, "change_key_meta")


def replica_cells(decoded: DataFrame, meta: DataFrame) -> DataFrame:
    """Live (table, key, column) cells after all decoded events, with their positions."""
    return live_cells(fold_ops(change_ops(resolve_keys(decoded, meta), ORDER)))


# Jobs --------------------------------------------------------------------

def change_decode(spark: SparkSession, folder: str) -> DataFrame:
    """Decode the change stream (read as a stream) and send bad events to the reject table."""
    from driftlog.streaming.replication import decode_stream
    return decode_stream(spark, folder).select(*DECODED_COLUMNS)


def change_key_resolve(spark: SparkSession, folder: str) -> DataFrame:
    """Each upsert or delete event with its table's enabled key column and the key value as text."""
    resolved = resolve_keys(decode_changes(change_events(spark, folder)), change_key_meta(spark, folder))
    return resolved.select("kafka_partition", "kafka_offset", "database", "table_name", "action",
                           "key_column", "key_value")


def change_apply(spark: SparkSession, folder: str) -> DataFrame:
    """Per-table replicas after applying the ordered change stream: one row per live key
    with its columns as a JSON object (absent columns keep their value, explicit nulls clear it)."""
    cells = replica_cells(decode_changes(change_events(spark, folder)), change_key_meta(spark, folder))
    return rows_from_cells(cells)


def change_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every version of every replicated row with the time it was valid; redelivered events count once."""
    events = change_events(spark, folder).dropDuplicates(["topic", *ORDER])
    resolved = resolve_keys(decode_changes(events), change_key_meta(spark, folder))
    return row_versions(spark.read.parquet(write_snapshot(
        resolved.select("database", "table_name", "key_value", *ORDER, "action", "data", "changed_at"),
        fresh_path(spark, "replicas", "history"))), ORDER)


def billing_by_level(rows: DataFrame) -> DataFrame:
    """Invoices and refunds per member level.

    rows: table_name (member, invoice or refund), key_value and the columns level, member_id,
    invoice_id and amount as text. Refunds are summed per invoice and invoices per member before the joins.
    """
    total = lambda c, name: F.coalesce(F.sum(c), F.lit(0)).cast("decimal(38,2)").alias(name)
    rows = rows.withColumn("amount", F.col("amount").try_cast("decimal(28,2)"))
    refunds = (rows.where("table_name = 'refund'").groupBy(F.col("invoice_id").alias("key_value"))
               .agg(F.count("*").alias("refunds"), F.sum("amount").alias("refunded")))
    invoices = (rows.where("table_name = 'invoice'").select("key_value", "member_id", "amount")
                .join(refunds, "key_value", "left").groupBy("member_id")
                .agg(F.count("*").alias("invoices"), F.sum("amount").alias("invoiced"), F.sum("refunds").alias("refunds"),
                     F.sum("refunded").alias("refunded")))
    members = rows.where("table_name = 'member'").select(F.col("key_value").alias("member_id"), "level", F.lit(1).alias("live"))
    return (invoices.join(members, "member_id", "left").groupBy("level")
            .agg(F.count("live").alias("members"), F.sum("invoices").alias("invoices"), total("invoiced", "invoiced"),
                 F.coalesce(F.sum("refunds"), F.lit(0)).alias("refunds"), total("refunded", "refunded")))


def member_billing_report(spark: SparkSession, folder: str) -> DataFrame:
    """Invoices and refunds per member level, from the rows that the change stream leaves."""
    keys = spark.createDataFrame([("crm.member", "member_id", 1), ("billing.invoice", "invoice_id", 1),
                                  ("billing.refund", "refund_id", 1)], "database_table string, key_column string, enabled int")
    cells = replica_cells(decode_changes(change_events(spark, folder)), keys)
    text = F.try_variant_get(F.try_parse_json("value"), "$", "string")
    rows = cells.groupBy("table_name", "key_value").agg(*[
        F.max(F.when(F.col("column_name") == c, text)).alias(c) for c in ("level", "member_id", "invoice_id", "amount")])
    return billing_by_level(spark.read.parquet(write_snapshot(rows, fresh_path(spark, "replicas", "billing"))))


def change_replication(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the change events into replicas (checkpointed, restartable) and report their cells."""
    from driftlog.streaming.replication import replicate
    return replicate(spark, folder).select(*REPLICA_COLUMNS)


def write_bad_events(decoded: DataFrame, path: str, job: str) -> None:
    bad = decoded.where(F.col("bad")).select("topic", "kafka_partition", "kafka_offset", "value",
                                             F.lit("not a change event").alias("reject_reason"))
    write_rejects(bad, path, job)


def rejects_path(spark: SparkSession, name: str) -> str:
    return work_path(spark, "rejects", name)


# DuckDB statement for the key resolution: events that are one JSON object with
# database, table, type and an object data; maxwell and other types skipped.
CHANGE_KEY_RESOLVE_SQL = r"""WITH e AS (
  SELECT kafka_partition, kafka_offset,
    CASE WHEN json_valid(value) AND regexp_matches(value, '^\s*\{') AND regexp_matches(value, '\}\s*$')
         THEN value END AS doc
  FROM change_events),
d AS (
  SELECT kafka_partition, kafka_offset,
    lower(json_extract_string(doc, '$.database')) AS database,
    lower(json_extract_string(doc, '$.table')) AS table_name,
    lower(json_extract_string(doc, '$.type')) AS event_type,
    json_extract(doc, '$.data') AS data
  FROM e WHERE doc IS NOT NULL),
a AS (
  SELECT *, CASE WHEN event_type IN ('insert', 'update', 'bootstrap-insert') THEN 'upsert'
                 WHEN event_type = 'delete' THEN 'delete' END AS action
  FROM d
  WHERE database IS NOT NULL AND table_name IS NOT NULL AND event_type IS NOT NULL
    AND json_type(data) = 'OBJECT' AND database <> 'maxwell'),
m AS (
  SELECT lower(database_table) AS database_table, list_sort(list(DISTINCT lower(key_column))) AS names
  FROM change_key_meta WHERE enabled = 1 GROUP BY 1),
k AS (
  SELECT a.*, names,
    list_filter(json_keys(a.data), lambda c: list_contains(names, lower(c)) AND
      json_extract_string(a.data, '$."' || c || '"') IS NOT NULL) AS present
  FROM a LEFT JOIN m ON m.database_table = a.database || '.' || a.table_name
  WHERE a.action IS NOT NULL),
c AS (SELECT *, coalesce(list_sort(list_transform(present, lambda c: lower(c)))[1], names[1]) AS key_column FROM k)
SELECT kafka_partition, kafka_offset, database, table_name, action, key_column,
  json_extract_string(data, '$."' || list_filter(present, lambda c: lower(c) = key_column)[1] || '"') AS key_value
FROM c"""
