"""Change replication equals a sequential dictionary model of the change stream, also when
the stream arrives in several batches with a restart in between."""

import json
import os
import tempfile
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from driftlog.plans import changes
from driftlog.sources.tables import TOPIC_RECORDS
from driftlog.streaming.replication import run_replication
from driftlog.streaming.sources import folder_stream

UPSERTS = {"insert", "update", "bootstrap-insert"}


class Number(str):
    """A JSON number as it was written."""


def _load(text):
    try:
        doc = json.loads(text, parse_float=Number, parse_int=Number)
    except (TypeError, ValueError):
        return None
    return doc if isinstance(doc, dict) else None


def _text(v):
    if isinstance(v, bool):
        return "true" if v else "false"
    return None if v is None else str(v)


def _json(v):
    return str(v) if isinstance(v, Number) else json.dumps(v, ensure_ascii=False)


def applied(spark, folder):
    """The events that apply, in order: key (database, table, value), whether it is a delete, time and data."""
    meta = {}
    for r in spark.read.parquet(f"{folder}/change_key_meta.parquet").collect():
        if r.enabled == 1:
            meta.setdefault(r.database_table.lower(), set()).add(r.key_column.lower())
    seen = set()
    rows = spark.read.parquet(f"{folder}/change_events.parquet").collect()
    for r in sorted(rows, key=lambda r: (r.kafka_partition, r.kafka_offset)):
        ident = (r.topic, r.kafka_partition, r.kafka_offset)
        if ident in seen:
            continue
        seen.add(ident)
        doc = _load(r.value)
        if doc is None or not all(isinstance(doc.get(k), str) for k in ("database", "table", "type")) \
                or not isinstance(doc.get("data"), dict):
            continue
        db, tbl, typ = doc["database"].lower(), doc["table"].lower(), doc["type"].lower()
        if db == "maxwell" or (typ not in UPSERTS and typ != "delete"):
            continue
        data = {}
        for k, v in doc["data"].items():
            data.setdefault(k.lower(), v)
        key = next((k for k in sorted(meta.get(f"{db}.{tbl}", [])) if data.get(k) is not None), None)
        if key is not None:
            yield (db, tbl, _text(data[key])), typ == "delete", int(doc["ts"]) if doc.get("ts") else None, data


def model(spark, folder):
    replicas = {}
    for key, delete, _, data in applied(spark, folder):
        if delete:
            replicas.pop(key, None)
        else:
            replicas.setdefault(key, {}).update(data)
    return {(*k, c): _json(v) for k, row in replicas.items() for c, v in row.items()}


def history(spark, folder):
    live, versions, numbers = {}, {}, {}
    for key, delete, at, data in applied(spark, folder):
        last = versions.get((*key, numbers.get(key)))
        if last and last[1] is None:
            last[1] = at
        if delete:
            live.pop(key, None)
            continue
        row = live.setdefault(key, {})
        row.update(data)
        numbers[key] = numbers.get(key, 0) + 1
        versions[(*key, numbers[key])] = [at, None, "{" + ",".join(f"{_json(c)}:{_json(row[c])}" for c in sorted(row)) + "}"]
    return versions


def _as_map(df):
    return {(r.database, r.table_name, r.key_value, r.column_name): r.value for r in df.collect()}


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_replication_matches_sequential_model(spark, request, which):
    folder = request.getfixturevalue(which)
    got = _as_map(changes.change_replication(spark, folder))
    assert got == model(spark, folder)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_history_matches_sequential_model(spark, request, which):
    folder = request.getfixturevalue(which)
    seconds = lambda t: F.unix_timestamp(t).alias(t)
    rows = changes.change_history(spark, folder).select("*", seconds("valid_from"), seconds("valid_to")).collect()
    got = {tuple(r[:4]): [r[7], r[8], r["row_json"]] for r in rows}
    assert len(got) == len(rows) and got == history(spark, folder)


def test_values_stay_as_written(spark):
    # made-up change messages for the test
    data = '{"B":1.50,"A":-0.0,"c":"2.50, 7","d":[1.10,{"e":1E+5}],"f":"\\"3.0","g":007}'
    event = '{"database":"d","table":"t","type":"insert","ts":5,"data":%s}'
    rows = [("t", 0, k, None, event % x) for k, x in enumerate((data, data.replace("007", "7"), '{"b":null,"a":2.0}', '{"b":"x"}'))]
    meta = spark.createDataFrame([("D.T", k, 1) for k in "BA"], "database_table string, key_column string, enabled int")
    found = changes.resolve_keys(changes.decode_changes(spark.createDataFrame(rows, TOPIC_RECORDS)), meta).orderBy("kafka_offset").collect()
    assert [(r.key_column, r.key_value) for r in found] == [("a", "-0.0"), ("a", "2.0"), ("b", "x")]
    assert found[0].payload == '{"a":-0.0,"b":1.50,"c":"2.50, 7","d":[1.10,{"e":1E+5}],"f":"\\"3.0","g":7}'


def test_replication_over_batches_with_restart(spark, odd):
    src = tempfile.mkdtemp(prefix="changes-")
    (spark.read.parquet(f"{odd}/change_events.parquet").orderBy("kafka_offset").repartition(3)
     .write.mode("overwrite").parquet(src))
    run = tempfile.mkdtemp(prefix="run-")
    meta = lambda: spark.read.parquet(f"{odd}/change_key_meta.parquet")
    first = run_replication(spark, folder_stream(spark, src, TOPIC_RECORDS, 1), meta, run)
    assert first is not None
    again = run_replication(spark, folder_stream(spark, src, TOPIC_RECORDS, 1), meta, run)  # restart
    assert _as_map(again) == model(spark, odd)
    assert len([d for d in os.listdir(f"{run}/replica") if d.startswith("batch_id=")]) >= 4


def test_decode_keeps_exact_decimals_and_nulls(spark):
    # made-up change messages for the test
    rows = [("t", 0, 1, None, '{"database":"CRM","table":"Member","type":"UPDATE","data":{"Balance":12345678901234567.891,"NAME":null}}'),
            ("t", 0, 2, None, '{"database":"maxwell","table":"heartbeats","type":"insert","data":{"x":1}}'),
            ("t", 0, 3, None, '{"database":"crm","table":"member","type":"delete","data":{"member_id":1'),
            ("t", 0, 4, None, '{"database":"crm","table":"member","type":"bootstrap-complete","data":{}}')]
    df = spark.createDataFrame(rows, TOPIC_RECORDS)
    out = {r.kafka_offset: r for r in changes.decode_changes(df).collect()}
    assert out[1].action == "upsert" and out[1].database == "crm" and out[1].table_name == "member"
    assert json.loads(out[1].payload, parse_float=Decimal) == {"balance": Decimal("12345678901234567.891"), "name": None}
    assert out[2].action == "skip" and out[2].payload is None
    assert out[3].action == "skip" and out[3].bad and out[3].database is None
    assert out[4].action == "skip"


def test_apply_changes_to_typed_replica(spark):
    from driftlog.operators.changes import apply_changes, change_ops, decode_changes, resolve_keys

    target = spark.createDataFrame([(1, "ann", 10.5), (2, "bo", 3.0)], "member_id long, name string, balance double")
    # made-up change messages for the test
    msgs = ['{"database":"crm","table":"member","type":"update","data":{"member_id":1,"name":null}}',
            '{"database":"crm","table":"member","type":"delete","data":{"member_id":2}}',
            '{"database":"crm","table":"member","type":"insert","data":{"member_id":3,"name":"cy","balance":1.25}}',
            '{"database":"crm","table":"member","type":"update","data":{"member_id":3,"balance":2.5}}']
    rows = [("t", 0, i, None, m) for i, m in enumerate(msgs)]
    meta = spark.createDataFrame([("crm.member", "member_id", 1)], "database_table string, key_column string, enabled int")
    ops = change_ops(resolve_keys(decode_changes(spark.createDataFrame(rows, TOPIC_RECORDS)), meta),
                     ["kafka_partition", "kafka_offset"])
    got = sorted(map(tuple, apply_changes(target, ops, "member_id", "crm", "member").collect()))
    assert got == [(1, None, 10.5), (3, "cy", 2.5)]


def test_billing_by_level(spark):
    from driftlog.plans.changes import billing_by_level

    rows = [("member", "1", "gold", None, None, None), ("member", "2", "gold", None, None, None),
            ("member", "3", None, None, None, None), ("member", "4", "idle", None, None, None),
            ("invoice", "10", None, "1", None, "5.10"), ("invoice", "11", None, "1", None, None),
            ("invoice", "12", None, "2", None, "1.00"), ("invoice", "13", None, "99", None, "7.00"),
            ("invoice", "14", None, "3", None, "2.00"), ("invoice", "15", None, None, None, "1.00"),
            ("refund", "20", None, None, "10", "1.10"), ("refund", "21", None, None, "10", "2.00"),
            ("refund", "22", None, None, "77", "9.00")]
    rows = spark.createDataFrame(rows, "table_name string, key_value string, level string, member_id string, "
                                       "invoice_id string, amount string")
    got = {r.level: tuple(map(str, r[1:])) for r in billing_by_level(rows).collect()}
    assert got == {"gold": ("2", "3", "6.10", "2", "3.10"), None: ("1", "3", "10.00", "0", "0.00")}
