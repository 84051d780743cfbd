"""Analyses over the ad-serving log: daily spend, sessions, pairs, gains, samples."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from driftlog.functions.ip import ip_number, ip_text
from driftlog.functions.rates import cents_total, money_cents
from driftlog.functions.times import format_time, local_date
from driftlog.operators.pairs import first_matching_pair
from driftlog.operators.sequence import max_gain
from driftlog.operators.topn import top_k
from driftlog.plans.common import SQL_IP_NUMBER, ad_requests, ip_ranges, with_geo


def _wins(log: DataFrame) -> DataFrame:
    return log.where(F.col("iswin") == 1)


def ip_number_roundtrip(spark: SparkSession, folder: str) -> DataFrame:
    """IP text, its 32-bit number and the canonical dotted text of that number."""
    log = ad_requests(spark, folder).select("ip").withColumn("ip_number", ip_number("ip"))
    return log.withColumn("ip_canonical", ip_text("ip_number"))


def request_node_steps(spark: SparkSession, folder: str) -> DataFrame:
    """One row per processing step 1..processnode reached by each request."""
    log = ad_requests(spark, folder).where(F.col("processnode") >= 1)
    return log.select("sessionid", F.explode(F.sequence(F.lit(1), F.col("processnode"))).alias("step"))


def segment_totals(df: DataFrame, path_cols: list[str], measures: list[str],
                   sep: str = "|") -> DataFrame:
    """Credit each measure to every distinct segment of the path built from ``path_cols``.

    Rows are first summed per distinct path (partial aggregation), so the
    explode into segments runs over distinct paths, not over raw rows.
    """
    per_path = df.groupBy(*path_cols).agg(*[F.sum(m).alias(m) for m in measures])
    path = F.concat_ws(sep, *[F.coalesce(F.col(c), F.lit("")) for c in path_cols])
    segs = per_path.select(F.explode(F.array_distinct(F.split(path, re.escape(sep), -1)))
                           .alias("segment"), *measures)
    return segs.groupBy("segment").agg(*[F.sum(m).cast("bigint").alias(m) for m in measures])


def path_segment_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Displays and clicks credited to each segment of the province|city|isp path."""
    log = ad_requests(spark, folder).select("ip", "requestmode")
    geo = _geo_with_match(log, ip_ranges(spark, folder))
    rows = (geo.where(F.col("__matched"))
               .withColumn("shows", F.when(F.col("requestmode") == 2, 1).otherwise(0))
               .withColumn("clicks", F.when(F.col("requestmode") == 3, 1).otherwise(0)))
    return segment_totals(rows, ["province", "city", "isp"], ["shows", "clicks"])


def _geo_with_match(df: DataFrame, ranges: DataFrame) -> DataFrame:
    """Geo columns plus ``__matched``: whether the IP fell in some range."""
    r = ranges.withColumn("__matched", F.lit(True))
    out = with_geo(df, r, columns=("__matched", "province", "city", "isp"))
    return out.withColumn("__matched", F.coalesce("__matched", F.lit(False)))


def daily_ad_spend(spark: SparkSession, folder: str) -> DataFrame:
    """Per UTC day of wins: total win price and distinct platform providers, by day."""
    wins = _wins(ad_requests(spark, folder)).withColumn("day", local_date("log_time"))
    out = wins.groupBy("day").agg(
        cents_total(F.sum(money_cents("winprice"))).alias("total_price"),
        F.countDistinct("adplatformproviderid").alias("providers"))
    return out.orderBy("day")


def ad_sales_monitor(spark: SparkSession, folder: str) -> DataFrame:
    """Wins and payments per half hour (UTC) and app, beside those of the same half hour a day before."""
    slot = F.floor(F.unix_seconds("log_time") / 1800) * 1800
    sales = (_wins(ad_requests(spark, folder)).groupBy(slot.alias("slot"), "appname")
             .agg(F.count("*").alias("sale_cnt"), F.coalesce(F.sum(money_cents("adpayment")), F.lit(0)).alias("cents")))
    day_before = Window.partitionBy("appname").orderBy("slot").rangeBetween(-86400, -86400)
    before = lambda c: F.coalesce(F.sum(c).over(day_before), F.lit(0))
    return sales.select(
        format_time(F.timestamp_seconds("slot"), "yyyy-MM-dd HH:mm:ss").alias("time_interval"), "appname", "sale_cnt",
        cents_total("cents").alias("pay_amt"), before("sale_cnt").alias("sale_cnt_day_before"),
        cents_total(before("cents")).alias("pay_amt_day_before"))


def single_seen_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Per app, the session ids seen in exactly one row."""
    counts = ad_requests(spark, folder).groupBy("appname", "sessionid").agg(F.count(F.lit(1)).alias("n"))
    return counts.where(F.col("n") == 1).select("appname", "sessionid")


def approx_distinct_ips_by_province(spark: SparkSession, folder: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct request IPs per (UTC day, province); relative std. error ``rsd``."""
    log = ad_requests(spark, folder).select("ip", "log_time")
    geo = with_geo(log, ip_ranges(spark, folder), columns=("province",))
    return (geo.withColumn("day", local_date("log_time")).groupBy("day", "province")
               .agg(F.approx_count_distinct("ip", rsd).alias("distinct_ips")))


def daily_buyers_by_isp(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct winning IPs per (UTC day, ISP of the IP's range)."""
    wins = _wins(ad_requests(spark, folder)).select("ip", "log_time")
    geo = with_geo(wins, ip_ranges(spark, folder), columns=("isp",))
    return (geo.withColumn("day", local_date("log_time")).groupBy("day", "isp")
               .agg(F.countDistinct("ip").alias("buyers")))


def winprice_pairs(spark: SparkSession, folder: str, target: float = 1000.00) -> DataFrame:
    """Per (app, UTC day): the first win whose price sums to ``target`` with an earlier win's."""
    wins = (_wins(ad_requests(spark, folder)).where(F.col("winprice").isNotNull())
            .select("appname", "log_time", "sessionid",
                    local_date("log_time").alias("day"), money_cents("winprice").alias("cents")))
    pairs = first_matching_pair(wins, ["appname", "day"], ["log_time", "sessionid"], "cents",
                                int(round(target * 100)))
    return pairs.select("appname", "day", F.col("first.log_time").alias("first_time"),
                        F.col("second.log_time").alias("second_time"))


def max_winprice_gain(spark: SparkSession, folder: str) -> DataFrame:
    """Per app, the best later-minus-earlier win price along (log_time, sessionid), at least 0."""
    wins = _wins(ad_requests(spark, folder)).where(F.col("winprice").isNotNull())
    return max_gain(wins, ["appname"], ["log_time", "sessionid"], "winprice")


def top_ips_by_requests(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The ``k`` IP texts with the most ad log records."""
    counts = (ad_requests(spark, folder).where(F.col("ip").isNotNull())
              .groupBy("ip").agg(F.count(F.lit(1)).alias("requests")))
    return top_k(counts, [F.col("requests").desc(), F.col("ip").asc()], k)


def ad_sample(spark: SparkSession, folder: str, fraction: float = 0.1,
              with_replacement: bool = True, seed: int = 42) -> DataFrame:
    """Seeded sample of ad records (Poisson copies per row when sampling with replacement)."""
    return (ad_requests(spark, folder).select("sessionid", "log_time", "ip")
            .sample(withReplacement=with_replacement, fraction=fraction, seed=seed))


# DuckDB statements -------------------------------------------------------

_SQL_GEO = f"""WITH n AS (SELECT *, {SQL_IP_NUMBER.format(ip='ip')} AS num FROM ad_requests),
g AS (SELECT n.*, r.ip_start, r.province, r.city, r.isp FROM n LEFT JOIN ip_ranges r
      ON n.num >= r.ip_start AND n.num < r.ip_end)"""

IP_NUMBER_ROUNDTRIP_SQL = f"""WITH n AS (SELECT ip, {SQL_IP_NUMBER.format(ip='ip')} AS ip_number FROM ad_requests)
SELECT ip, ip_number, CASE WHEN ip_number IS NULL THEN NULL ELSE
  concat_ws('.', (ip_number >> 24) & 255, (ip_number >> 16) & 255, (ip_number >> 8) & 255, ip_number & 255) END AS ip_canonical
FROM n"""

REQUEST_NODE_STEPS_SQL = """SELECT sessionid, CAST(s.step AS INTEGER) AS step
FROM ad_requests, LATERAL (SELECT unnest(range(1, processnode + 1)) AS step) s WHERE processnode >= 1"""

PATH_SEGMENT_TOTALS_SQL = _SQL_GEO + """,
p AS (SELECT concat_ws('|', coalesce(province, ''), coalesce(city, ''), coalesce(isp, '')) AS path,
      CASE WHEN requestmode = 2 THEN 1 ELSE 0 END AS shows, CASE WHEN requestmode = 3 THEN 1 ELSE 0 END AS clicks
      FROM g WHERE ip_start IS NOT NULL),
s AS (SELECT unnest(list_distinct(string_split(path, '|'))) AS segment, shows, clicks FROM p)
SELECT segment, CAST(sum(shows) AS BIGINT) AS shows, CAST(sum(clicks) AS BIGINT) AS clicks FROM s GROUP BY segment"""

DAILY_AD_SPEND_SQL = """SELECT CAST(timezone('UTC', log_time) AS DATE) AS day,
  CAST(sum(CAST(round(winprice * 100) AS BIGINT)) AS DOUBLE) / 100.0 AS total_price,
  count(DISTINCT adplatformproviderid) AS providers
FROM ad_requests WHERE iswin = 1 GROUP BY 1 ORDER BY 1"""

AD_SALES_MONITOR_SQL = """WITH s AS (
  SELECT time_bucket(INTERVAL 30 MINUTE, timezone('UTC', log_time)) AS slot, appname, count(*) AS n,
    coalesce(sum(CAST(round(adpayment * 100) AS BIGINT)), 0) AS cents
  FROM ad_requests WHERE iswin = 1 GROUP BY 1, 2)
SELECT strftime(s.slot, '%Y-%m-%d %H:%M:%S') AS time_interval, s.appname, s.n AS sale_cnt, CAST(s.cents AS DOUBLE) / 100 AS pay_amt,
  coalesce(b.n, 0) AS sale_cnt_day_before, CAST(coalesce(b.cents, 0) AS DOUBLE) / 100 AS pay_amt_day_before
FROM s LEFT JOIN s b ON b.appname = s.appname AND b.slot = s.slot - INTERVAL 24 HOUR"""

SINGLE_SEEN_SESSIONS_SQL = """SELECT appname, sessionid FROM ad_requests GROUP BY appname, sessionid HAVING count(*) = 1"""

DAILY_BUYERS_BY_ISP_SQL = _SQL_GEO + """
SELECT CAST(timezone('UTC', log_time) AS DATE) AS day, isp, count(DISTINCT ip) AS buyers
FROM g WHERE iswin = 1 GROUP BY 1, 2"""

WINPRICE_PAIRS_SQL = """WITH w AS (SELECT appname, CAST(timezone('UTC', log_time) AS DATE) AS day, log_time AS t,
   sessionid AS s, CAST(round(winprice * 100) AS BIGINT) AS c FROM ad_requests WHERE iswin = 1 AND winprice IS NOT NULL),
p AS (SELECT w2.appname, w2.day, w1.t AS t1, w1.s AS s1, w2.t AS t2, w2.s AS s2 FROM w w2 JOIN w w1
      ON w1.appname = w2.appname AND w1.day = w2.day AND w1.c + w2.c = 100000
     AND (w1.t < w2.t OR (w1.t = w2.t AND w1.s < w2.s))),
r AS (SELECT *, row_number() OVER (PARTITION BY appname, day ORDER BY t2, s2, t1 DESC, s1 DESC) AS k FROM p)
SELECT appname, day, t1 AS first_time, t2 AS second_time FROM r WHERE k = 1"""

MAX_WINPRICE_GAIN_SQL = """WITH w AS (SELECT appname, winprice,
  min(winprice) OVER (PARTITION BY appname ORDER BY log_time, sessionid ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS m
  FROM ad_requests WHERE iswin = 1 AND winprice IS NOT NULL)
SELECT appname, max(winprice - m) AS max_gain FROM w GROUP BY appname"""

TOP_IPS_BY_REQUESTS_SQL = """SELECT ip, count(*) AS requests FROM ad_requests WHERE ip IS NOT NULL
GROUP BY ip ORDER BY requests DESC, ip ASC LIMIT 10"""
