"""Change-data-capture: decode binlog change messages and fold them into replicas.

Payloads stay as Variant values from parsing to output, so explicit nulls are told
apart from absent columns; numbers are kept as they were written (1.50 stays 1.50).

Folding is an aggregation, not a per-key scan: for every (table, key, column)
the value of the newest event carrying that column is kept together with its
position, and deletes are reduced the same way under a NULL column. A column
is live when its newest write is newer than its key's newest delete. The
reduction is a partial (map-side) aggregation, so hot keys do not pile up in
one task, and redelivered copies of an event fold to the same result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from driftlog.functions.logs import json_object
from driftlog.functions.written import mark_numbers, written_json, written_text
from driftlog.operators.sizing import broadcast_if_small, computed_once

UPSERT_TYPES = ["insert", "update", "bootstrap-insert"]
DELETE_TYPES = ["delete"]
SKIP_DATABASES = ["maxwell"]

DECODED_COLUMNS = ["topic", "kafka_partition", "kafka_offset", "database", "table_name",
                   "event_type", "action", "payload"]


def _lower_keys(m: Column) -> Column:
    """Map with lower-cased keys; when two keys differ only in case the first one wins."""
    entries = F.transform(F.map_entries(m), lambda e: F.struct(F.lower(e["key"]).alias("k"), e["value"].alias("v")))
    names = F.transform(entries, lambda e: e["k"])
    firsts = F.filter(entries, lambda e, i: F.array_position(names, e["k"]) == i + 1)
    return F.map_from_entries(F.transform(firsts, lambda e: F.struct(e["k"], e["v"])))


def decode_changes(records: DataFrame, value: str = "value",
                   skip_databases: list[str] | None = None) -> DataFrame:
    """Classify each change message as upsert, delete or skip.

    Adds ``database``, ``table_name``, ``event_type`` (lower-cased; NULL when
    the message is not a JSON object), ``action``, ``bad`` (not an object with
    database, table, type and an object ``data``), ``data`` (map of
    lower-cased column name to Variant; NULL for skipped events),
    ``payload`` (``data`` as JSON text) and ``changed_at`` (from the epoch seconds ``ts``).
    """
    skip_db = [d.lower() for d in (skip_databases if skip_databases is not None else SKIP_DATABASES)]
    rows = records.withColumn("__text", mark_numbers(F.col(value))).withColumn("__v", json_object("__text"))
    db = F.lower(F.try_variant_get("__v", "$.database", "string"))
    tbl = F.lower(F.try_variant_get("__v", "$.table", "string"))
    typ = F.lower(F.try_variant_get("__v", "$.type", "string"))
    data = F.try_variant_get("__v", "$.data", "map<string,variant>")
    at = F.timestamp_seconds(written_text(F.try_variant_get("__v", "$.ts", "variant")).try_cast("long"))
    rows = rows.withColumns({"database": db, "table_name": tbl, "event_type": typ, "__data": data})
    bad = (F.col("__v").isNull() | F.col("database").isNull() | F.col("table_name").isNull()
           | F.col("event_type").isNull() | F.col("__data").isNull())
    action = (F.when(bad, F.lit("skip"))
               .when(F.col("database").isin(skip_db), F.lit("skip"))
               .when(F.col("event_type").isin(UPSERT_TYPES), F.lit("upsert"))
               .when(F.col("event_type").isin(DELETE_TYPES), F.lit("delete"))
               .otherwise(F.lit("skip")))
    rows = rows.withColumn("bad", bad).withColumn("action", action)
    kept = F.col("action") != "skip"
    rows = rows.withColumn("data", F.when(kept, _lower_keys(F.col("__data"))))
    rows = computed_once(rows, "__event", F.struct("database", "table_name", "event_type", "bad", "action", "data"))
    return rows.select(*records.columns, "__event.database", "__event.table_name", "__event.event_type", at.alias("changed_at"),
                       "__event.bad", "__event.action", "__event.data",
                       written_json(F.to_json("__event.data")).alias("payload"))


def enabled_keys(meta: DataFrame) -> DataFrame:
    """Per table the sorted names of its enabled key columns, all lower-cased."""
    return (meta.where(F.col("enabled") == 1)
                .groupBy(F.lower("database_table").alias("database_table"))
                .agg(F.array_sort(F.collect_set(F.lower("key_column"))).alias("__keys")))


def resolve_keys(decoded: DataFrame, meta: DataFrame, max_meta_rows: int = 1_000_000) -> DataFrame:
    """Upsert and delete events with their key column and the key value as text, as it was written.

    Of several enabled columns of a table, an event's key is the first by name that has a value in its
    data (without any, the first by name, with a NULL value). Both are NULL for a table without one.
    """
    keys = broadcast_if_small(enabled_keys(meta), max_meta_rows)
    events = decoded.where(F.col("action").isin("upsert", "delete")).withColumn(
        "database_table", F.concat_ws(".", "database", "table_name"))
    text = lambda name: written_text(F.try_element_at(F.col("data"), name))
    joined = events.join(keys, "database_table", "left").drop("database_table")
    present = F.filter("__keys", lambda name: text(name).isNotNull())
    return (joined.withColumn("key_column", F.coalesce(F.get(present, F.lit(0)), F.get("__keys", F.lit(0))))
            .withColumn("key_value", text(F.col("key_column"))).drop("__keys"))


def change_ops(resolved: DataFrame, order: list[str]) -> DataFrame:
    """One row per column write or key delete of the resolved events that carry a key value.

    Columns: database, table_name, key_value, column_name (NULL for a delete),
    value (the written value as JSON text), pos (struct of ``order``).
    """
    pos = F.struct(*[F.col(c) for c in order]).alias("pos")
    ids = ["database", "table_name", "key_value"]
    keyed = resolved.where(F.col("key_value").isNotNull())
    writes = F.when(F.col("action") == "upsert",
                    F.transform(F.map_entries("data"),
                                lambda e: F.struct(e["key"].alias("column_name"),
                                                   written_json(F.to_json(e["value"])).alias("value"))))
    delete = F.when(F.col("action") == "delete",
                    F.array(F.struct(F.lit(None).cast("string").alias("column_name"),
                                     F.lit(None).cast("string").alias("value"))))
    ops = keyed.select(*ids, pos, F.explode(F.coalesce(writes, delete)).alias("__op"))
    return ops.select(*ids, F.col("__op.column_name").alias("column_name"),
                      F.col("__op.value").alias("value"), "pos")


def fold_ops(ops: DataFrame) -> DataFrame:
    """Replica state after applying ``ops`` in position order.

    The state has the shape of ``ops``: the live cells plus one tombstone per
    deleted key (NULL column at the position of its newest delete), so a
    stored state can be unioned with later ops and folded again, in any
    batch order. Ops are first reduced per (key, column) with partial
    aggregation; the newest delete of a key then comes from a window over
    those reduced rows (at most the column count plus one per key).
    """
    ids = ["database", "table_name", "key_value"]
    reduced = (ops.groupBy(*ids, "column_name")
                  .agg(F.max_by("value", "pos").alias("value"), F.max("pos").alias("pos")))
    deleted_at = F.max(F.when(F.col("column_name").isNull(), F.col("pos"))).over(Window.partitionBy(*ids))
    kept = reduced.withColumn("__deleted_at", deleted_at).where(
        F.col("column_name").isNull() | F.col("__deleted_at").isNull() | (F.col("pos") > F.col("__deleted_at")))
    return kept.select(*ids, "column_name", "value", "pos")


def live_cells(state: DataFrame) -> DataFrame:
    """The cells of live rows (tombstones removed)."""
    return state.where(F.col("column_name").isNotNull())


def json_row(cells: Column) -> Column:
    """An array of (column_name, value as JSON text) as one JSON object, names sorted."""
    quoted = lambda name: F.regexp_replace(F.to_json(F.array(name)), r"^\[|\]$", "")
    members = F.transform(F.array_sort(cells), lambda e: F.concat(quoted(e["column_name"]), F.lit(":"), e["value"]))
    return F.concat(F.lit("{"), F.array_join(members, ","), F.lit("}"))


def rows_from_cells(cells: DataFrame) -> DataFrame:
    """One row per replica row: its live columns as one JSON object text.

    The list per row is bounded by the table's column count.
    """
    return (cells.groupBy("database", "table_name", "key_value")
            .agg(F.collect_list(F.struct("column_name", "value")).alias("__c"))
            .select("database", "table_name", "key_value", json_row(F.col("__c")).alias("row")))


def row_versions(resolved: DataFrame, order: list[str]) -> DataFrame:
    """Every version that the resolved events made of each row, with the time it was valid.

    An upsert makes a version of the live row's columns overlaid by its own; a delete ends the row, and a later
    upsert starts with its own columns alone. ``order`` tells the events of a key apart. A column's value is carried
    forward as a span of versions, up to the next write of that column or the end of the row, and the spans are
    laid out per version, so the work is in proportion to the rows that come out.

    Columns: database, table_name, key_value, version (from 1, continuing after deletes), valid_from, valid_to (the
    time of the key's next event, NULL without one) and row_json.
    """
    ids = ["database", "table_name", "key_value"]
    key = Window.partitionBy(*ids).orderBy(*order)
    count = lambda action: F.sum(F.when(F.col("action") == action, 1).otherwise(0)).over(key)
    events = (resolved.where(F.col("key_value").isNotNull())
              .select(*ids, *order, "action", "data", F.col("changed_at").alias("valid_from"))
              .withColumns({"version": count("upsert").cast("long"), "life": count("delete"),
                            "valid_to": F.lead("valid_from").over(key)}).where("action = 'upsert'"))
    life = Window.partitionBy(*ids, "life")
    column = Window.partitionBy(*ids, "life", "column_name").orderBy("version")
    spans = (events.withColumn("last", F.max("version").over(life))
             .select(*ids, "life", "version", "last", F.explode("data").alias("column_name", "value"))
             .withColumn("until", F.coalesce(F.lead("version").over(column) - 1, "last")))
    cells = spans.select(*ids, "column_name", written_json(F.to_json("value")).alias("value"),
                         F.explode(F.sequence("version", "until")).alias("version"))
    rows = cells.groupBy(*ids, "version").agg(F.collect_list(F.struct("column_name", "value")).alias("__c"))
    return (events.join(rows, [*ids, "version"])
            .select(*ids, "version", "valid_from", "valid_to", json_row(F.col("__c")).alias("row_json")))


def apply_changes(target: DataFrame, ops: DataFrame, key: str, database: str, table: str) -> DataFrame:
    """Apply the change ops of ``database.table`` to a typed replica; same schema out.

    ``ops`` are ``change_ops`` rows (column names lower-case). Existing rows
    enter the fold as cells older than every event; absent columns keep their
    values and explicit nulls clear them.
    """
    ids = ["database", "table_name", "key_value"]
    ops = ops.where((F.col("database") == database.lower()) & (F.col("table_name") == table.lower()))
    cols = list(target.columns)
    start = F.struct(F.lit(-1).cast("int").alias("kafka_partition"), F.lit(-1).cast("long").alias("kafka_offset"))
    as_map = F.try_variant_get(F.to_variant_object(F.struct(*[F.col(c).alias(c.lower()) for c in cols])),
                               "$", "map<string,variant>")
    base = (target.select(F.lit(database.lower()).alias("database"), F.lit(table.lower()).alias("table_name"),
                          F.col(key).cast("string").alias("key_value"),
                          F.explode(as_map).alias("column_name", "__v"))
                  .select(*ids, "column_name", F.to_json("__v").alias("value"), start.alias("pos")))
    state = live_cells(fold_ops(base.unionByName(ops.select(*base.columns))))
    rows = state.groupBy("key_value").agg(
        F.map_from_entries(F.collect_list(F.struct("column_name", "value"))).alias("__m"))
    typed = [F.try_variant_get(F.try_parse_json(F.element_at("__m", F.lit(c.lower()))), "$",
                               target.schema[c].dataType.simpleString()).alias(c) for c in cols]
    return rows.select(*typed)
