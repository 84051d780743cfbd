"""Addresses across the ad log and the web log: last visits before an ad, visits, shared audiences."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from driftlog.functions.ip import ip_number
from driftlog.functions.text import keep_numeric
from driftlog.functions.times import access_time
from driftlog.operators.timeline import last_before, visits
from driftlog.plans.common import SQL_IP_NUMBER, access_log, ad_requests

PAUSE_SECONDS = 30 * 60


def timed_access(log: DataFrame) -> DataFrame:
    """Access records with a valid address and a valid time, which is added as ``visited_at``."""
    return (log.where(ip_number("ip").isNotNull()).withColumn("visited_at", access_time("time"))
            .where(F.col("visited_at").isNotNull()))


def ad_last_web_visit(spark: SparkSession, folder: str) -> DataFrame:
    """Each ad log record with the last web access from its address in the 30 minutes before it.

    Of several accesses at that time, the lowest domain counts.
    """
    web = timed_access(access_log(spark, folder)).groupBy("ip", "visited_at").agg(F.min("domain").alias("domain"))
    ads = ad_requests(spark, folder).select("sessionid", "log_time", "ip", "appname", "requestmode", "iswin")
    return last_before(ads, "log_time", web, "visited_at", "ip", PAUSE_SECONDS)


def web_visits(spark: SparkSession, folder: str) -> DataFrame:
    """Visits of each address to the web sites; one ends after 30 minutes without a request."""
    requests = timed_access(access_log(spark, folder)).select(
        "ip", "visited_at", F.lower("domain").alias("domains"), F.coalesce(keep_numeric("flow"), F.lit(0)).alias("traffic"))
    return (visits(requests, "ip", "visited_at", PAUSE_SECONDS, ["traffic"], ["domains"])
            .select("ip", "visit_start", "visit_end", "requests", "domains", "traffic"))


def app_domain_audience(spark: SparkSession, folder: str) -> DataFrame:
    """How many addresses each ad app and web domain have in common, and the share of both audiences that this is."""
    valid = lambda df: df.where(ip_number("ip").isNotNull())
    apps = valid(ad_requests(spark, folder)).select("ip", "appname").distinct()
    domains = valid(access_log(spark, folder)).select("ip", F.lower("domain").alias("domain")).distinct()
    shared = apps.join(domains, "ip").groupBy("appname", "domain").agg(F.count("*").alias("shared"))
    return (shared.join(apps.groupBy("appname").agg(F.count("*").alias("app_addresses")), "appname")
            .join(domains.groupBy("domain").agg(F.count("*").alias("domain_addresses")), "domain")
            .select("appname", "domain", "shared", "app_addresses", "domain_addresses",
                    (F.col("shared") / (F.col("app_addresses") + F.col("domain_addresses") - F.col("shared"))).alias("overlap")))


# DuckDB statements ---------------------------------------------------------

_TIMED = f"""SELECT *, try_strptime(trim(regexp_replace(trim(time, ' '), '^\\[|\\]$', '', 'g'), ' '), '%m/%d/%Y %H:%M:%S %z') AS t
  FROM access_log WHERE {SQL_IP_NUMBER.format(ip="ip")} IS NOT NULL"""

AD_LAST_WEB_VISIT_SQL = f"""WITH w AS (SELECT ip, timezone('UTC', t) AS t, min(domain) AS domain FROM ({_TIMED}) WHERE t IS NOT NULL GROUP BY ALL),
a AS (SELECT row_number() OVER () AS n, * FROM ad_requests),
v AS (SELECT a.n, max(w.t) AS visited_at, arg_max(w.domain, w.t) AS domain
      FROM a JOIN w ON a.ip = w.ip AND w.t <= a.log_time::TIMESTAMP AND w.t >= a.log_time::TIMESTAMP - INTERVAL 30 MINUTE GROUP BY a.n)
SELECT sessionid, log_time, ip, appname, requestmode, iswin, visited_at, domain FROM a LEFT JOIN v USING (n)"""

WEB_VISITS_SQL = f"""WITH w AS (SELECT ip, timezone('UTC', t) AS t, lower(domain) AS domain,
    CASE WHEN regexp_full_match(flow, '[0-9]+') THEN coalesce(TRY_CAST(flow AS BIGINT), 0) ELSE 0 END AS traffic
  FROM ({_TIMED}) WHERE t IS NOT NULL),
g AS (SELECT *, CASE WHEN t - lag(t) OVER (PARTITION BY ip ORDER BY t) > INTERVAL 30 MINUTE THEN 1 ELSE 0 END AS fresh FROM w),
v AS (SELECT *, sum(fresh) OVER (PARTITION BY ip ORDER BY t) AS visit FROM g)
SELECT ip, min(t) AS visit_start, max(t) AS visit_end, count(*) AS requests, count(DISTINCT domain) AS domains,
  CAST(sum(traffic) AS BIGINT) AS traffic FROM v GROUP BY ip, visit"""

APP_DOMAIN_AUDIENCE_SQL = f"""WITH a AS (SELECT DISTINCT ip, appname FROM ad_requests WHERE {SQL_IP_NUMBER.format(ip="ip")} IS NOT NULL),
d AS (SELECT DISTINCT ip, lower(domain) AS domain FROM access_log WHERE {SQL_IP_NUMBER.format(ip="ip")} IS NOT NULL),
s AS (SELECT appname, domain, count(*) AS shared FROM a JOIN d USING (ip) GROUP BY ALL)
SELECT appname, domain, shared, app_addresses, domain_addresses, shared / (app_addresses + domain_addresses - shared) AS overlap
FROM s JOIN (SELECT appname, count(*) AS app_addresses FROM a GROUP BY ALL) USING (appname)
JOIN (SELECT domain, count(*) AS domain_addresses FROM d GROUP BY ALL) USING (domain)"""
