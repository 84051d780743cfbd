"""Explicit schemas of the raw input tables."""

from __future__ import annotations

from pyspark.sql import types as T

AD_REQUESTS = T.StructType([
    T.StructField("sessionid", T.StringType()),
    T.StructField("log_time", T.TimestampType()),
    T.StructField("ip", T.StringType()),
    T.StructField("appname", T.StringType()),
    T.StructField("adorderid", T.LongType()),
    T.StructField("adplatformproviderid", T.LongType()),
    T.StructField("requestmode", T.IntegerType()),
    T.StructField("processnode", T.IntegerType()),
    T.StructField("iseffective", T.IntegerType()),
    T.StructField("isbilling", T.IntegerType()),
    T.StructField("isbid", T.IntegerType()),
    T.StructField("iswin", T.IntegerType()),
    T.StructField("winprice", T.DoubleType()),
    T.StructField("adpayment", T.DoubleType()),
])

ACCESS_LOG = T.StructType([
    T.StructField("domain", T.StringType()),
    T.StructField("plat", T.StringType()),
    T.StructField("time", T.StringType()),
    T.StructField("flow", T.StringType()),
    T.StructField("ip", T.StringType()),
])

IP_RANGES = T.StructType([
    T.StructField("ip_start", T.LongType()),
    T.StructField("ip_end", T.LongType()),
    T.StructField("province", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("isp", T.StringType()),
])

TOPIC_RECORDS = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("kafka_partition", T.IntegerType()),
    T.StructField("kafka_offset", T.LongType()),
    T.StructField("arrived_at", T.TimestampType()),
    T.StructField("value", T.StringType()),
])
