import re

from driftlog.operators.timeline import with_previous
from driftlog.plans.area import name_paths
from driftlog.plans.employees import pay_changes
from driftlog.plans.logindex import build_index, search_index
from driftlog.session import fresh_path
from driftlog.sources.tables import TOPIC_RECORDS
from driftlog.streaming.incidents import incident_report, run_incidents
from driftlog.streaming.sources import folder_stream


def test_paths_of_deep_trees_and_circles(spark):
    chain = [(i, i - 1, f"n{i}") for i in range(1, 38)]
    odd = [(50, 51, "a"), (51, 50, "b"), (52, 50, "below the circle"), (53, 53, "own parent"), (60, 99, "orphan"), (61, 60, "child")]
    rows = {r.id: r for r in name_paths(spark, spark.createDataFrame(chain + odd, "id long, pid long, name string")).collect()}
    assert len(rows) == len(chain) + len(odd)
    for i in range(1, 38):
        assert (rows[i].depth, rows[i].root_id, rows[i].path) == (i, 1, "/".join(f"n{k}" for k in range(1, i + 1)))
    for i in (50, 51, 52, 53):
        assert (rows[i].depth, rows[i].root_id, rows[i].path) == (None, None, None)
    assert (rows[61].depth, rows[61].root_id, rows[61].path) == (2, 60, "orphan/child")


def test_paths_of_circles_only_and_of_no_areas(spark):
    areas = spark.createDataFrame([(1, 2, "a"), (2, 1, "b")], "id long, pid long, name string")
    assert [r.path for r in name_paths(spark, areas).collect()] == [None, None]
    assert name_paths(spark, areas.limit(0)).collect() == []


def test_previous_value_across_steps(spark):
    rows = [("k", second, float(second % 7)) for second in (1, 5, 9, 10, 11, 40, 41, 99)] + [("other", 12, 1.0)]
    df = spark.createDataFrame(rows, "k string, s long, v double").selectExpr("k", "timestamp_seconds(s) AS t", "v", "s")
    got = {(r.k, r.s): r.before for r in with_previous(df, "k", "t", "v", "before", seconds=10).collect()}
    assert got == {(k, s): (rows[i - 1][2] if i and k == rows[i - 1][0] else None) for i, (k, s, _) in enumerate(rows)}


def test_pay_changes_of_text_files(spark):
    # made-up employee lines for the test
    lines = ["7\tAnn\t2024-03-01 10:00:00\t100", "7\tAnn B\t2024-03-02 10:00:00\t100.0\tmore", "07\tAnn\t2024-03-05 10:00:00\t120.5",
             "7\tAnn\t2024-03-05 10:00:00\t90", "7\tAnn\t2024-03-06 10:00:00\tn/a", "x7\tAnn\t2024-03-07 10:00:00\t1", "7\tAnn", "",
             "8\tBo\t2024-03-01 10:00:00\t5"]
    path = fresh_path(spark, "staging", "pay")
    spark.createDataFrame([(x,) for x in lines], "value string").write.text(path)
    assert [(r.id, str(r.changed_at), r.old_salary, r.new_salary) for r in pay_changes(spark, path).collect()] == [
        (7, "2024-03-05 10:00:00", 100.0, 120.5)]


def _record(offset, minute, host, level, service="s"):
    # made-up log records for the test
    value = f'{{"hostname":"{host}","servicename":"{service}","logtype":"{level}","loginfo":"word{offset} common"}}'
    return ("t", 0, offset, minute * 60, value)


def _records(spark, rows):
    df = spark.createDataFrame(rows, "topic string, kafka_partition int, kafka_offset long, at long, value string")
    return df.selectExpr("topic", "kafka_partition", "kafka_offset", "timestamp_seconds(at) AS arrived_at", "value")


def test_search_reads_the_files_of_its_tokens_only(spark, capsys):
    path = fresh_path(spark, "indexes", "test")
    build_index(_records(spark, [_record(i, i, "h", "INFO") for i in range(200)]), path, buckets=16)
    queries = spark.createDataFrame([("WORD17",), ("word17 common",), ("absent",), ("",)], "q string")
    hits = search_index(spark, path, queries.where("q = 'WORD17'"), "q", best=3)
    assert [(r.rank, r.kafka_offset) for r in hits.collect()] == [(1, 17)]
    hits.explain()
    assert re.search(r"PartitionFilters: \[[^\]]*\(bucket#\d+ = \d+\)", capsys.readouterr().out)  # one of 16 folders
    ranked = search_index(spark, path, queries, "q", best=3).orderBy("q", "rank").collect()
    assert [(r.q, r.rank, r.kafka_offset) for r in ranked] == [("WORD17", 1, 17), ("word17 common", 1, 17), ("word17 common", 2, 0), ("word17 common", 3, 1)]


def test_incidents_go_on_over_batches_and_restarts(spark):
    source, run = fresh_path(spark, "staging", "incidents"), fresh_path(spark, "streams", "incidents")

    def add(rows):
        _records(spark, rows).coalesce(1).write.mode("append").parquet(source)

    def report():
        stream = folder_stream(spark, source, TOPIC_RECORDS, max_files_per_trigger=1)
        rows = incident_report(run_incidents(spark, stream, run)).collect()
        return sorted((r.hostname, int(r.raised_at.timestamp()) // 60, int(r.cleared_at.timestamp()) // 60, r.errors, r.services) for r in rows)

    add([_record(1, 1, "a", "ERROR"), _record(1, 1, "a", "ERROR"), _record(2, 12, "a", "FATAL", "other"), _record(3, 3, "b", "ERROR")])
    add([_record(4, 25, "a", "ERROR"), _record(5, 26, "b", "INFO")])
    first = report()
    assert first == [("a", 0, 30, 3, 2), ("b", 0, 10, 1, 1)]
    assert report() == first  # a restart without new records raises nothing again
    add([_record(6, 31, "a", "INFO"), _record(7, 44, "a", "ERROR")])  # one quiet interval, then a new incident
    add([_record(8, 75, "b", "error")])
    assert report() == [("a", 0, 30, 3, 2), ("a", 40, 50, 1, 1), ("b", 0, 10, 1, 1)]
