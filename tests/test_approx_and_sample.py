"""Queries without an exact result: checked against exact answers within their error bounds."""

import math

from pyspark.sql import functions as F

from driftlog.plans import adlog
from tests.oracle import duckdb_rows
from driftlog.plans.adlog import _SQL_GEO


def test_approx_distinct_within_bound(spark, sf001):
    got = {(r.day, r.province): r.distinct_ips
           for r in adlog.approx_distinct_ips_by_province(spark, sf001).collect()}
    _, exact = duckdb_rows(sf001, _SQL_GEO + """
        SELECT CAST(timezone('UTC', log_time) AS DATE), province, count(DISTINCT ip) FROM g GROUP BY 1, 2""")
    assert len(got) == len(exact)
    for day, prov, n in exact:
        est = got[(day, prov)]
        assert abs(est - n) <= max(1, 0.05 * n) + 1e-9, (day, prov, n, est)


def test_sample_with_replacement(spark, sf001):
    a = adlog.ad_sample(spark, sf001)
    b = adlog.ad_sample(spark, sf001)
    n = spark.read.parquet(f"{sf001}/ad_requests.parquet").count()
    rows = a.collect()
    assert abs(len(rows) - 0.1 * n) <= 4 * math.sqrt(0.1 * n)
    assert sorted(map(tuple, rows), key=str) == sorted(map(tuple, b.collect()), key=str)
    source = spark.read.parquet(f"{sf001}/ad_requests.parquet").select("sessionid", "log_time", "ip")
    assert a.join(source.distinct(), ["sessionid", "log_time", "ip"], "left_anti").count() == 0 or \
        a.where(F.col("ip").isNull()).count() > 0
