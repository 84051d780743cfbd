"""Column functions and sinks on small rows built here."""

import os

from pyspark.sql import functions as F

from driftlog.functions.rates import percent_half_up, ratio
from driftlog.functions.text import parent_code, replace_nul, scrub_text, split_region, strip_trailing
from driftlog.operators.upsert import upsert
from driftlog.plans.employees import run_hourly_etl
from driftlog.sources.sinks import compaction_files, write_routed
from driftlog.sources.versioned import VersionedTable


def test_text_functions(spark):
    # made-up text with control characters for the test
    df = spark.createDataFrame([("a\u0000b", ' x"y[1]\\z|/w\t ', "a|b|Prov|City|ISP", "110101", "1,2,,")],
                               "n string, s string, r string, c string, l string")
    parts = split_region("r")
    row = df.select(replace_nul("n").alias("n1"), replace_nul(F.lit(" \u0000x "), True).alias("n2"),
                    scrub_text("s").alias("s"), parts["province"].alias("p"), parts["isp"].alias("i"),
                    parent_code("c").alias("pc"), strip_trailing("l").alias("l")).first()
    assert row.n1 == "a b" and row.n2 == "x"
    assert row.s == " xy1zw "
    assert (row.p, row.i) == ("Prov", "ISP")
    assert row.pc == "110100" and row.l == "1,2"
    short = spark.createDataFrame([("a|b",)], "r string").select(split_region("r")["city"].alias("c")).first()
    assert short.c == ""


def test_rates(spark):
    df = spark.createDataFrame([(1, 3), (2, 0), (1, 8), (200, 100)], "n long, d long")
    got = [tuple(r) for r in df.select(percent_half_up("n", "d"), ratio("n", "d")).collect()]
    assert got[0][0] == 33.33 and got[1] == (None, None) and got[2][0] == 12.5 and got[3][0] == 200.0


def test_upsert_replaces_whole_rows(spark):
    target = spark.createDataFrame([(1, "a", 10), (2, "b", 20), (None, "n", 0)], "id int, v string, w int")
    updates = spark.createDataFrame([(2, "B", None, 1), (2, "old", 5, 0), (3, "c", 30, 0), (None, "N", 1, 0)],
                                    "id int, v string, w int, ver int")
    out = upsert(target, updates, ["id"], order=[F.col("ver")])
    got = sorted(map(tuple, out.collect()), key=str)
    assert got == sorted([(1, "a", 10), (2, "B", None), (3, "c", 30), (None, "N", 1)], key=str)


def test_versioned_table(spark, tmp_path):
    t = VersionedTable(spark, str(tmp_path / "t"))
    assert t.read() is None and t.versions() == []
    t.commit(spark.createDataFrame([(1,)], "x int"))
    t.commit(spark.createDataFrame([(2,)], "x int"))
    assert t.versions() == [1, 2] and [r.x for r in t.read().collect()] == [2]


def test_routed_directories(spark, tmp_path):
    df = spark.createDataFrame([("a.test", "1"), ("b.test", "2")], "route string, line string")
    path = write_routed(df, str(tmp_path / "r"), "route", "line")
    assert sorted(d for d in os.listdir(path) if d.startswith("route=")) == ["route=a.test", "route=b.test"]


def test_hourly_etl_counts_and_partition_reruns(spark, tmp_path):
    # made-up employee log lines for the test
    hour1 = ["1\tAnn\t2024-03-01 10:00:00\t100.5", "x\tBad\t2024-03-01 10:00:00\t1", "2\tBo\t2024-03-01 10:59:59\tn/a",
             "3\tCy\t2024-02-30 10:00:00\t5", "4\tDi", "5\tEd\t2024-03-01 09:59:59\t1,200.00\textra", ""]
    hour2 = ["6\tFay\t2024-03-01 11:00:00\t7"]
    src = tmp_path / "lines"
    spark.createDataFrame([("2024030110", line) for line in hour1], "hour string, line string").write.parquet(str(src / "h1"))
    spark.createDataFrame([("2024030111", line) for line in hour2], "hour string, line string").write.parquet(str(src / "h2"))
    out, rej = str(tmp_path / "out"), str(tmp_path / "rej")
    c1 = run_hourly_etl(spark, spark.read.parquet(str(src / "h1")), str(src / "h1"), out, rej)
    assert (c1["total"], c1["rejected"]) == (7, 4)
    run_hourly_etl(spark, spark.read.parquet(str(src / "h2")), str(src / "h2"), out, rej)
    c3 = run_hourly_etl(spark, spark.read.parquet(str(src / "h1")), str(src / "h1"), out, rej)  # rerun
    assert c3 == c1
    rows = sorted((r.id, r.salary, r.day, r.hour) for r in spark.read.parquet(out).collect())
    assert rows == [(1, 100.5, 20240301, 10), (2, 0.0, 20240301, 10), (5, 0.0, 20240301, 9), (6, 7.0, 20240301, 11)]
    assert compaction_files(0.5) == 1 and compaction_files(300) == 3


def test_access_time_and_flow_edge_rows(spark):
    from driftlog.functions.text import keep_numeric
    from driftlog.functions.times import access_time, date_parts

    rows = [("[03/01/2024 07:30:00 +0800]", "123"), (" [03/01/2024 00:30:00 -0500] ", "0012"),
            ("[2024-03-02 01:02:01]", "1a"), (None, "-5"), ("[03/31/2024 23:59:59 +0000]", "1.5"), ("x", None)]
    df = spark.createDataFrame(rows, "time string, flow string").select(
        access_time("time").alias("ts"), keep_numeric("flow").alias("n"))
    out = df.select(*[c.alias(k) for k, c in date_parts("ts").items()], "n").collect()
    assert [tuple(r) for r in out] == [(2024, 2, 29, 123), (2024, 3, 1, 12), (None, None, None, None),
                                       (None, None, None, None), (2024, 3, 31, None), (None, None, None, None)]


def test_log_record_helpers(spark):
    from driftlog.functions.logs import has_level_word, insert_closing_quote, json_object, tokens

    # made-up log lines for the test
    rows = [('{"h":"a","loginfo":"x}', ), ('{"a":1} tail',), ("plain INFO text",), ("  {\"a\": 2}  ",), (None,)]
    df = spark.createDataFrame(rows, "v string")
    out = df.select(insert_closing_quote("v").alias("q"), json_object("v").isNotNull().alias("ok"),
                    has_level_word("v").alias("lvl"), tokens(F.lit("a  b c ")).alias("t")).collect()
    assert out[0].q == '{"h":"a","loginfo":"x"}' and not out[0].ok
    assert not out[1].ok and out[3].ok and out[2].q is None and out[2].lvl
    assert out[0].t == ["a", "b", "c"]
