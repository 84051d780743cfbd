"""Loading the same input again, and rules that used to lose or change rows."""

from pyspark.sql import functions as F

from driftlog.functions.logs import json_object
from driftlog.operators.relational import explode_tokens, left_join
from driftlog.operators.skew import replicate_rows
from driftlog.plans.alerts import alert_counts
from driftlog.plans.employees import read_employee_rejects, read_employees, run_hourly_etl
from driftlog.plans.site import attendance_clean
from driftlog.session import fresh_path, result_path


def test_loading_folders_one_by_one_keeps_every_row(spark):
    line = lambda k, hour: f"{k}\tname\t2024-03-01 {hour}:00:00\t5"
    rows = [("2024030101", line(1, "01")), ("2024030102", line(2, "01")), ("2024030102", line(3, "02")), ("2024030102", "bad"),
            ("2024030103", "only rejects")]
    lines = spark.createDataFrame(rows, "hour string, line string")
    source, out, rejects = (fresh_path(spark, "tests", x) for x in ("lines", "out", "rejects"))
    lines.write.parquet(source)
    for hour in ("2024030101", "2024030102", "2024030103", "2024030104", "2024030101"):
        counts = run_hourly_etl(spark, lines.where(F.col("hour") == hour), source, out, rejects)
        assert (counts["total"], counts["rejected"]) == (sum(h == hour for h, _ in rows), {"2": 1, "3": 1}.get(hour[-1], 0))
    assert sorted(r["id"] for r in read_employees(spark, out).collect()) == [1, 2, 3]
    assert read_employee_rejects(spark, rejects).count() == 2
    corrected = spark.createDataFrame([("2024030102", line(4, "02"))], lines.schema)
    assert run_hourly_etl(spark, corrected, source, out, rejects)["rejected"] == 0
    assert [r["line"] for r in read_employee_rejects(spark, rejects).collect()] == ["only rejects"]


def test_running_a_cleaner_again_keeps_the_number_of_rejects(spark, odd):
    count = lambda: (attendance_clean(spark, odd), spark.read.parquet(result_path(spark, odd, "rejects", "attendance")).count())[1]
    assert count() == count() > 0


def test_twenty_thousand_keywords(spark):
    parsed = spark.createDataFrame([("x k19999; k7;",), ("none",)], "loginfo string").selectExpr(
        "timestamp'2024-03-01' event_time", "'h' hostname", "'s' servicename", "'INFO' logtype", "loginfo")
    words = spark.range(20_000).select(F.concat(F.lit("k"), F.col("id").cast("string"), F.lit(";")).alias("keyword"))
    counts = {r["logtype"]: r["count"] for r in alert_counts(parsed, words).collect()}
    assert counts == {"INFO": 2, "alert": 1}


def test_two_objects_on_a_line_are_not_one(spark):
    texts = ['{"a":1}', ' {"a":1} ', '{"a":1} {"b":2}', '{"a":1},{"b":2}', "[1]", "{", None, "{}"]
    df = spark.createDataFrame([(k, t) for k, t in enumerate(texts)], "k int, t string")
    assert [r["k"] for r in df.where(json_object("t").isNotNull()).orderBy("k").collect()] == [0, 1, 7]


def test_separators_are_literal_and_defaults_fill_only_misses(spark):
    rows = explode_tokens(spark.createDataFrame([("ab|cd",)], "t string"), "t", "|").collect()
    assert [r["token"] for r in rows] == ["ab", "cd"]
    left, right = spark.range(3), spark.createDataFrame([(0, None), (1, 5)], "id long, v int")
    assert dict(map(tuple, left_join(left, right, ["id"], {"v": 9}).collect())) == {0: None, 1: 5, 2: 9}


def test_a_hot_value_is_expanded_by_many_tasks(spark):
    hot = spark.createDataFrame([("a", 2_000_000)], "v string, n long")
    tasks = replicate_rows(hot, "n").groupBy(F.spark_partition_id().alias("p")).count()
    assert tasks.count() >= 4 and tasks.agg(F.sum("count")).first()[0] == 2_000_000
