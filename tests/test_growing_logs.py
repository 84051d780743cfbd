"""Jobs over long logs: parts of the work that must not grow faster than the log."""

import json
import os
from driftlog.operators.changes import decode_changes
from driftlog.plans.alerts import keyword_alert_counts
from driftlog.plans.logindex import count_tokens


def _logs(spark, folder, files):
    """Made-up log records of a few hosts, four to a file."""
    def record(k):
        text = "connection refused" if k % 3 == 0 else "started"
        return json.dumps({"hostname": f"h{k % 2}", "servicename": "s", "time": f"2024-03-01 00:00:{k % 60:02},000",
                           "logtype": "INFO", "loginfo": text})
    rows = spark.range(files * 4).collect()
    (spark.createDataFrame([("t", 0, r.id, record(r.id)) for r in rows],
                           "topic string, kafka_partition int, kafka_offset long, value string")
     .selectExpr("topic", "kafka_partition", "kafka_offset", "timestamp'2024-03-01' AS arrived_at", "value")
     .repartitionByRange(files, "kafka_offset").write.parquet(f"{folder}/service_logs.parquet"))
    spark.createDataFrame([("refused",)], "keyword string").write.parquet(f"{folder}/alert_keywords.parquet")


def test_tokens_are_counted_within_their_message(spark):
    messages = spark.createDataFrame([("t", 0, 1, ["b", "a", "b", "é"]), ("t", 0, 2, ["a"])],
                                     "topic string, kafka_partition int, kafka_offset long, tokens array<string>")
    counted = count_tokens(messages)
    assert sorted(tuple(r)[2:] for r in counted.collect()) == [
        (1, 4, "a", 1, False), (1, 4, "b", 2, True), (1, 4, "é", 1, False), (2, 1, "a", 1, True)]
    assert "Aggregate" not in counted._jdf.queryExecution().optimizedPlan().toString()


def test_filters_do_not_parse_change_events_again(spark):
    records = spark.createDataFrame([("{}",)], "value string").repartition(2)
    plan = decode_changes(records).where("action IN ('upsert', 'delete')")._jdf.queryExecution().optimizedPlan().toString()
    assert 0 < plan.lower().replace("_", "").count("parsejson") <= 2
