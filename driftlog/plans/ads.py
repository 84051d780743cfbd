"""Ad-serving log jobs: geo enrichment and the two funnel reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from driftlog.functions.rates import cents_total, count_when, money_cents, percent_half_up, ratio
from driftlog.plans.common import SQL_IP_NUMBER, ad_requests, ip_ranges, with_geo
from driftlog.session import result_path
from driftlog.sources.sinks import write_snapshot

AD_FIELDS = ["adorderid", "adplatformproviderid", "ip", "requestmode", "processnode",
             "iseffective", "isbilling", "isbid", "iswin"]

PAID_PROVIDER_FROM = 100000


def enrich_ad_log(log: DataFrame, ranges: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """The nine ad fields of each record plus the province and city of its IP range."""
    cols = AD_FIELDS + [c for c in (extra or []) if c not in AD_FIELDS]
    return with_geo(log.select(*cols), ranges, "ip", ("province", "city"))


def _billed():
    return (F.col("iseffective") == 1) & (F.col("isbilling") == 1)


def _paid():
    return _billed() & (F.col("adplatformproviderid") >= PAID_PROVIDER_FROM)


def _request_counters():
    rm, pn = F.col("requestmode"), F.col("processnode")
    return [
        count_when((rm == 1) & (pn >= 1)).alias("raw_requests"),
        count_when((rm == 1) & (pn >= 2)).alias("valid_requests"),
        count_when((rm == 1) & (pn == 3)).alias("ad_requests"),
        count_when(_paid() & (F.col("isbid") == 1) & (F.col("adorderid") != 0)).alias("bids"),
        count_when(_paid() & (F.col("iswin") == 1)).alias("wins"),
        count_when((rm == 2) & (F.col("iseffective") == 1)).alias("displays"),
    ]


def ad_funnel(enriched: DataFrame) -> DataFrame:
    """Eleven funnel counters and win/click percentages per (province, city).

    Clicks need ``iseffective = 1``; consumption and cost both count the wins
    of orders above 200000; rates are percentages rounded half up to 2 places.
    """
    rm = F.col("requestmode")
    big_win = _paid() & (F.col("iswin") == 1) & (F.col("adorderid") > 200000)
    agg = enriched.groupBy("province", "city").agg(
        *_request_counters(),
        count_when((rm == 3) & (F.col("iseffective") == 1)).alias("clicks"),
        count_when(_billed() & (rm == 2)).alias("media_displays"),
        count_when(_billed() & (rm == 3)).alias("media_clicks"),
        count_when(big_win).alias("consumption"),
        count_when(big_win).alias("cost"),
    )
    return agg.withColumns({
        "win_rate": percent_half_up("wins", "bids"),
        "click_rate": percent_half_up("clicks", "displays"),
    })


def ad_spend(enriched: DataFrame) -> DataFrame:
    """Funnel with money totals and plain ratios, for groups with bids and displays.

    Clicks need ``processnode = 1``; consumption and cost sum winprice/1000 and
    adpayment/1000 over wins of orders above 20000 (summed as exact cents).
    """
    rm = F.col("requestmode")
    spend_win = _paid() & (F.col("iswin") == 1) & (F.col("adorderid") > 20000)
    agg = enriched.groupBy("province", "city").agg(
        *_request_counters(),
        count_when((rm == 3) & (F.col("processnode") == 1)).alias("clicks"),
        F.sum(F.when(spend_win, money_cents("winprice"))).alias("_win_cents"),
        F.sum(F.when(spend_win, money_cents("adpayment"))).alias("_pay_cents"),
    )
    return (agg.where((F.col("bids") > 0) & (F.col("displays") > 0))
               .select("province", "city", "raw_requests", "valid_requests", "ad_requests",
                       "bids", "wins", "displays", "clicks",
                       cents_total(F.coalesce("_win_cents", F.lit(0)), 100000.0).alias("consumption"),
                       cents_total(F.coalesce("_pay_cents", F.lit(0)), 100000.0).alias("cost"),
                       ratio("wins", "bids").alias("win_ratio"),
                       ratio("clicks", "displays").alias("click_ratio")))


# Jobs --------------------------------------------------------------------

def ad_log_enrich(spark: SparkSession, folder: str) -> DataFrame:
    """Enrich the ad log (read with its explicit schema) and replace the Snappy Parquet snapshot."""
    out = enrich_ad_log(ad_requests(spark, folder), ip_ranges(spark, folder))
    path = write_snapshot(out, result_path(spark, folder, "ad_log_enriched"), "parquet", "snappy")
    return spark.read.parquet(path)


def ad_funnel_report(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the funnel report and overwrite the report table with it."""
    enriched = enrich_ad_log(ad_requests(spark, folder), ip_ranges(spark, folder))
    path = write_snapshot(ad_funnel(enriched), result_path(spark, folder, "reports", "ad_funnel"))
    return spark.read.parquet(path)


def ad_spend_report(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the spend report and write the report table."""
    enriched = enrich_ad_log(ad_requests(spark, folder).select(*AD_FIELDS, "winprice", "adpayment"),
                             ip_ranges(spark, folder), extra=["winprice", "adpayment"])
    path = write_snapshot(ad_spend(enriched), result_path(spark, folder, "reports", "ad_spend"))
    return spark.read.parquet(path)


# DuckDB statements stating what the jobs return, over views named after the tables.
_SQL_GEO_ADS = f"""WITH n AS (SELECT *, {SQL_IP_NUMBER.format(ip='ip')} AS num FROM ad_requests),
g AS (SELECT n.*, r.province, r.city, r.isp FROM n LEFT JOIN ip_ranges r
      ON n.num >= r.ip_start AND n.num < r.ip_end)"""

AD_LOG_ENRICH_SQL = _SQL_GEO_ADS + """
SELECT adorderid, adplatformproviderid, ip, requestmode, processnode, iseffective, isbilling,
       isbid, iswin, province, city FROM g"""

AD_FUNNEL_REPORT_SQL = _SQL_GEO_ADS + """,
m AS (SELECT province, city,
  count(*) FILTER (WHERE requestmode = 1 AND processnode >= 1) AS raw_requests,
  count(*) FILTER (WHERE requestmode = 1 AND processnode >= 2) AS valid_requests,
  count(*) FILTER (WHERE requestmode = 1 AND processnode = 3) AS ad_requests,
  count(*) FILTER (WHERE iseffective = 1 AND isbilling = 1 AND adplatformproviderid >= 100000
                   AND isbid = 1 AND adorderid <> 0) AS bids,
  count(*) FILTER (WHERE iseffective = 1 AND isbilling = 1 AND adplatformproviderid >= 100000
                   AND iswin = 1) AS wins,
  count(*) FILTER (WHERE requestmode = 2 AND iseffective = 1) AS displays,
  count(*) FILTER (WHERE requestmode = 3 AND iseffective = 1) AS clicks,
  count(*) FILTER (WHERE iseffective = 1 AND isbilling = 1 AND requestmode = 2) AS media_displays,
  count(*) FILTER (WHERE iseffective = 1 AND isbilling = 1 AND requestmode = 3) AS media_clicks,
  count(*) FILTER (WHERE iseffective = 1 AND isbilling = 1 AND adplatformproviderid >= 100000
                   AND iswin = 1 AND adorderid > 200000) AS consumption
  FROM g GROUP BY province, city)
SELECT province, city, raw_requests, valid_requests, ad_requests, bids, wins, displays, clicks,
  media_displays, media_clicks, consumption, consumption AS cost,
  CASE WHEN bids = 0 THEN NULL ELSE floor((wins * 20000 + bids) / (2 * bids)) / 100.0 END AS win_rate,
  CASE WHEN displays = 0 THEN NULL ELSE floor((clicks * 20000 + displays) / (2 * displays)) / 100.0 END AS click_rate
FROM m"""

AD_SPEND_REPORT_SQL = _SQL_GEO_ADS + """,
m AS (SELECT province, city,
  count(*) FILTER (WHERE requestmode = 1 AND processnode >= 1) AS raw_requests,
  count(*) FILTER (WHERE requestmode = 1 AND processnode >= 2) AS valid_requests,
  count(*) FILTER (WHERE requestmode = 1 AND processnode = 3) AS ad_requests,
  count(*) FILTER (WHERE iseffective = 1 AND isbilling = 1 AND adplatformproviderid >= 100000
                   AND isbid = 1 AND adorderid <> 0) AS bids,
  count(*) FILTER (WHERE iseffective = 1 AND isbilling = 1 AND adplatformproviderid >= 100000
                   AND iswin = 1) AS wins,
  count(*) FILTER (WHERE requestmode = 2 AND iseffective = 1) AS displays,
  count(*) FILTER (WHERE requestmode = 3 AND processnode = 1) AS clicks,
  coalesce(sum(CAST(round(winprice * 100) AS BIGINT)) FILTER (WHERE iseffective = 1 AND isbilling = 1
      AND adplatformproviderid >= 100000 AND iswin = 1 AND adorderid > 20000), 0) AS win_cents,
  coalesce(sum(CAST(round(adpayment * 100) AS BIGINT)) FILTER (WHERE iseffective = 1 AND isbilling = 1
      AND adplatformproviderid >= 100000 AND iswin = 1 AND adorderid > 20000), 0) AS pay_cents
  FROM g GROUP BY province, city)
SELECT province, city, raw_requests, valid_requests, ad_requests, bids, wins, displays, clicks,
  CAST(win_cents AS DOUBLE) / 100000.0 AS consumption, CAST(pay_cents AS DOUBLE) / 100000.0 AS cost,
  CAST(wins AS DOUBLE) / bids AS win_ratio, CAST(clicks AS DOUBLE) / displays AS click_ratio
FROM m WHERE bids > 0 AND displays > 0"""
