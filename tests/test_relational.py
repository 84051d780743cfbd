"""General operators on small rows built here."""

import pandas as pd

from driftlog.functions.misc import map_array, shift_time
from driftlog.operators import relational as R
from driftlog.operators.udfs import apply_udf, map_batches, register_sql_function
from driftlog.sources.readers import query_tables, read_delimited


def test_left_join_defaults_and_lookup(spark):
    a = spark.createDataFrame([(1, "x"), (2, "y"), (None, "z")], "k int, v string")
    b = spark.createDataFrame([(1, "one"), (1, "one")], "k int, name string")
    got = sorted(map(tuple, R.left_join(a, b.distinct(), ["k"], {"name": "none"}).collect()), key=str)
    assert got == sorted([(1, "x", "one"), (2, "y", "none"), (None, "z", "none")], key=str)
    assert R.lookup_join(a, b, ["k"]).count() == 1


def test_exclude_listed_flags(spark):
    df = spark.createDataFrame([("a",), ("b",), ("c",), (None,)], "ip string")
    lst = spark.createDataFrame([("a", True), ("b", False), ("c", None)], "ip string, blocked boolean")
    assert sorted(map(str, (r.ip for r in R.exclude_listed(df, lst, "ip", "blocked").collect()))) == ["None", "b", "c"]


def test_small_aggregates(spark):
    df = spark.createDataFrame([("g", "b", 2), ("g", "a", 3), ("g", "a", 1), ("h", None, 5)],
                               "g string, l string, n int")
    assert dict(map(tuple, R.distinct_labels(df, ["g"], "l").collect())) == {"g": "a,b"}
    assert dict(map(tuple, R.collect_by(df, ["g"], "n").collect())) == {"g": [1, 2, 3], "h": [5]}
    assert sorted(map(tuple, R.unpaired_values(df, ["g"], "l").collect()), key=str) == [("g", "b"), ("h", None)]
    assert dict(map(tuple, R.max_by_key(df, ["g"], "n").collect())) == {"g": 3, "h": 5}
    assert R.expand_range(df, "n").count() == 11
    prof = R.partition_profile(df, ["g"], 4).collect()
    assert sum(r.rows for r in prof) == 4


def test_delimited_reader_and_sql(spark, tmp_path):
    p = tmp_path / "dept.txt"
    p.write_text("10,ACCOUNTING,NEW YORK\n20,RESEARCH,DALLAS,\n30,SALES\nx,OPS,BOSTON\n")
    df = read_delimited(spark, str(p), ",", spark.createDataFrame([], "deptno int, name string, loc string").schema)
    rows = df.collect()
    assert [r.reject_reason is None for r in rows] == [True, True, False, True]
    assert rows[3].deptno is None
    register_sql_function(spark, "list_size", "s STRING", "INT", "size(split(s, ','))")
    got = query_tables(spark, "SELECT list_size(name || ',' || loc) AS n FROM d", {"d": df}).collect()
    assert got[0].n == 2


def test_time_shift_and_arrays(spark):
    df = spark.createDataFrame([("2024-03-01 00:00:10", [1, 2]), ("bad", [3])], "t string, a array<int>")
    out = df.select(shift_time("t", -20).alias("s"), map_array("a", lambda x: x * 10).alias("m")).collect()
    assert out[0].s == "2024-02-29 23:59:50" and out[0].m == [10, 20]
    assert out[1].s is None


def test_vectorised_udfs(spark):
    df = spark.range(5)
    out = df.select(apply_udf(lambda s: s * 2, "long", "id").alias("d")).collect()
    assert [r.d for r in out] == [0, 2, 4, 6, 8]

    def plus_one(batches):
        for pdf in batches:
            yield pd.DataFrame({"id": pdf["id"] + 1})

    assert sorted(r.id for r in map_batches(df, plus_one, "id long").collect()) == [1, 2, 3, 4, 5]
