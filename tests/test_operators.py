"""Operators on small rows built here, compared with brute-force Python answers."""

import random
from datetime import datetime, timedelta


from driftlog.functions.ip import ip_number, ip_text
from driftlog.operators.pairs import first_matching_pair
from driftlog.operators.sequence import max_gain
from driftlog.operators.setops import intersect_all, subtract_keep_duplicates
from driftlog.operators.skew import replicate_rows


def test_ip_number_edge_cases(spark):
    cases = ["1.2.3.4", "255.255.255.255", "0.0.0.0", "256.1.1.1", " 1.2.3.4", "1.2.3.4 ",
             "1.2.3", "1.2.3.4.5", "a.b.c.d", "", None, "001.002.003.004", "1.2.3.4\n", "-1.2.3.4"]
    rows = spark.createDataFrame([(c,) for c in cases], "ip string") \
        .select("ip", ip_number("ip").alias("n")).withColumn("t", ip_text("n")).collect()
    got = {r.ip: (r.n, r.t) for r in rows}
    assert got["1.2.3.4"] == (16909060, "1.2.3.4")
    assert got["255.255.255.255"] == (4294967295, "255.255.255.255")
    assert got["0.0.0.0"] == (0, "0.0.0.0")
    assert got["001.002.003.004"] == (16909060, "1.2.3.4")
    for bad in ["256.1.1.1", " 1.2.3.4", "1.2.3.4 ", "1.2.3", "1.2.3.4.5", "a.b.c.d", "", None,
                "1.2.3.4\n", "-1.2.3.4"]:
        assert got[bad] == (None, None), bad


def test_replicate_rows_spreads_large_counts(spark):
    df = spark.createDataFrame([("a", 250), ("b", 1), ("c", 0), (None, 3)], "k string, n long")
    out = replicate_rows(df, "n", chunk=7)
    counts = {r.k: r["count"] for r in out.groupBy("k").count().collect()}
    assert counts == {"a": 250, "b": 1, None: 3}


def test_subtract_and_intersect_all_multiplicity(spark):
    a = [("x",)] * 5 + [("y",)] * 2 + [(None,)] * 3 + [("z",)]
    b = [("x",)] * 2 + [(None,)] * 1 + [("w",)]
    da, db = spark.createDataFrame(a, "ip string"), spark.createDataFrame(b, "ip string")
    sub = sorted(map(str, (r.ip for r in subtract_keep_duplicates(da, db).collect())))
    assert sub == sorted(["y", "y", "z"])
    inter = sorted(map(str, (r.ip for r in intersect_all(da, db).collect())))
    assert inter == sorted(["x", "x", "None"])


def _brute_gain(vals):
    best = 0.0
    for i in range(len(vals)):
        for j in range(i, len(vals)):
            best = max(best, vals[j] - vals[i])
    return best


def _linear_gain(vals):
    best, low = 0.0, float("inf")
    for v in vals:
        low = min(low, v)
        best = max(best, v - low)
    return best


def test_max_gain_across_slices(spark):
    rnd = random.Random(3)
    t0 = datetime(2024, 3, 1)
    rows = []
    for app, n in (("hot", 30000), ("b", 40), ("c", 1), ("a", 25000)):
        for i in range(n):
            rows.append((app, t0 + timedelta(seconds=i), f"s{i:05d}", round(rnd.uniform(0, 500), 2)))
    rows.append(("hot", t0, "s00000x", None))
    df = spark.createDataFrame(rows, "app string, t timestamp, s string, v double")
    got = {r.app: r.max_gain for r in max_gain(df, ["app"], ["t", "s"], "v", partitions=16).collect()}
    for app in ("hot", "b", "c", "a"):
        vals = [r[3] for r in sorted(rows, key=lambda r: (r[1], r[2])) if r[0] == app and r[3] is not None]
        assert abs(got[app] - _linear_gain(vals)) < 1e-9
    small = [v for v in (r[3] for r in rows if r[0] == "b")]
    assert abs(_linear_gain(small) - _brute_gain(small)) < 1e-9


def test_first_matching_pair_brute_force(spark):
    rnd = random.Random(11)
    rows = [("g" + str(rnd.randrange(3)), rnd.randrange(50), f"s{rnd.randrange(5)}", rnd.choice([10, 20, 30, 70, 80, 90, 50]))
            for _ in range(400)]
    rows += rows[:20]  # exact copies
    df = spark.createDataFrame(rows, "g string, t long, s string, c long")
    got = {r.g: ((r.first.t, r.first.s), (r.second.t, r.second.s))
           for r in first_matching_pair(df, ["g"], ["t", "s"], "c", 100).collect()}
    for g in {r[0] for r in rows}:
        rs = sorted({(r[1], r[2], r[3]) for r in rows if r[0] == g})
        exp = None
        for t2, s2, c2 in rs:
            earlier = [(t1, s1) for t1, s1, c1 in rs if (t1, s1) < (t2, s2) and c1 + c2 == 100]
            if earlier:
                exp = (max(earlier), (t2, s2))
                break
        assert got.get(g) == exp, g


def test_time_text_ignores_session_zone_gaps(spark):

    from driftlog.functions.times import expand_compact_time, format_time, parse_time

    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")  # 02:xx on 2024-03-10 does not exist there
    try:
        df = spark.createDataFrame([("20240310021359",), ("20241301000000",), ("",)], "t string")
        out = df.select(expand_compact_time("t").alias("e"),
                        format_time(parse_time("t", "yyyyMMddHHmmss"), "HH").alias("h")).collect()
        assert [tuple(r) for r in out] == [("2024-03-10 02:13:59", "02"), (None, None), (None, None)]
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_spread_for_cpu(spark):
    from driftlog.operators.sizing import broadcast_if_small, spread_for_cpu

    one = spark.range(100).coalesce(1)
    spread = spread_for_cpu(one, 4)
    assert spread.rdd.getNumPartitions() == 4 and spread.count() == 100
    many = spark.range(0, 100, 1, 8)
    assert spread_for_cpu(many, 4) is many
    assert broadcast_if_small(many, max_rows=10) is many
