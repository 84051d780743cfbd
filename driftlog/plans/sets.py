"""IP set operations across the ad log and the web access log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from driftlog.operators import setops
from driftlog.plans.common import access_log, ad_requests


def _ad_ips(spark, folder):
    return ad_requests(spark, folder).select("ip")


def _web_ips(spark, folder):
    return access_log(spark, folder).select("ip")


def ip_union_all(spark: SparkSession, folder: str) -> DataFrame:
    """Every IP text of both logs, duplicates kept."""
    return setops.union_all(_ad_ips(spark, folder), _web_ips(spark, folder))


def ip_union_distinct(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct IP texts of either log."""
    return setops.union_distinct(_ad_ips(spark, folder), _web_ips(spark, folder))


def ip_intersect(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct IP texts present in both logs (NULL matches NULL)."""
    return setops.intersect(_ad_ips(spark, folder), _web_ips(spark, folder))


def ip_subtract_keep_dups(spark: SparkSession, folder: str) -> DataFrame:
    """Ad log IP texts absent from the web log, duplicates kept (NULL matches NULL)."""
    return setops.subtract_keep_duplicates(_ad_ips(spark, folder), _web_ips(spark, folder))


def ip_intersect_all(spark: SparkSession, folder: str) -> DataFrame:
    """IP texts common to both logs, each at its lower multiplicity."""
    return setops.intersect_all(_ad_ips(spark, folder), _web_ips(spark, folder))


def ip_cogroup(spark: SparkSession, folder: str) -> DataFrame:
    """Per IP, the sorted distinct ad apps and web domains seen from it."""
    return setops.cogroup_sets(ad_requests(spark, folder), access_log(spark, folder),
                               "ip", "appname", "domain", "apps", "domains")


def ad_ips_seen_on_web(spark: SparkSession, folder: str) -> DataFrame:
    """Ad records whose exact IP text also occurs (non-NULL) in the web access log."""
    ads = ad_requests(spark, folder).select("sessionid", "log_time", "ip", "appname")
    web = access_log(spark, folder).where(F.col("ip").isNotNull())
    return setops.semi_join(ads, web, ["ip"])


IP_UNION_ALL_SQL = "SELECT ip FROM ad_requests UNION ALL SELECT ip FROM access_log"
IP_UNION_DISTINCT_SQL = "SELECT ip FROM ad_requests UNION SELECT ip FROM access_log"
IP_INTERSECT_SQL = "SELECT ip FROM ad_requests INTERSECT SELECT ip FROM access_log"
IP_SUBTRACT_KEEP_DUPS_SQL = """SELECT a.ip FROM ad_requests a
WHERE NOT EXISTS (SELECT 1 FROM access_log w WHERE w.ip IS NOT DISTINCT FROM a.ip)"""
IP_INTERSECT_ALL_SQL = "SELECT ip FROM ad_requests INTERSECT ALL SELECT ip FROM access_log"
IP_COGROUP_SQL = """WITH a AS (SELECT ip, list_sort(list(DISTINCT appname)) AS apps FROM ad_requests
                  WHERE ip IS NOT NULL GROUP BY ip),
w AS (SELECT ip, list_sort(list(DISTINCT domain)) AS domains FROM access_log WHERE ip IS NOT NULL GROUP BY ip)
SELECT coalesce(a.ip, w.ip) AS ip, coalesce(a.apps, []::VARCHAR[]) AS apps,
       coalesce(w.domains, []::VARCHAR[]) AS domains FROM a FULL OUTER JOIN w ON a.ip = w.ip"""
AD_IPS_SEEN_ON_WEB_SQL = """SELECT sessionid, log_time, ip, appname FROM ad_requests a
WHERE a.ip IN (SELECT ip FROM access_log WHERE ip IS NOT NULL)"""
