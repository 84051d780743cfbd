"""A stored search index of the service-log messages, and searches that rank messages by relevance.

The index is a table of tokens and the messages that hold them, partitioned by token hash, so a search reads
the files of its own tokens only.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from driftlog.functions.logs import field_text, json_object
from driftlog.operators.sizing import broadcast_if_small
from driftlog.operators.topn import top_n_per_group
from driftlog.plans.servicelogs import service_logs
from driftlog.session import result_path, table

RECORD = ["topic", "kafka_partition", "kafka_offset"]

# Weights of the BM25 score: how fast repeats of a token saturate, and how much long messages lose.
SATURATION, LENGTH_WEIGHT = 1.2, 0.75

INDEX_ROWS = "topic string, kafka_partition int, kafka_offset long, length int, token string, times long, first boolean, bucket int"


def search_tokens(text: str) -> Column:
    """Runs of ASCII letters, digits and underscores in lower case, and every other non-ASCII character."""
    lowered = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.regexp_extract_all(lowered, F.lit(r"[a-z0-9_]+|[^\x00-\x7F]"), F.lit(0))


def _bucket(token: str, buckets: int) -> Column:
    return F.pmod(F.xxhash64(token), F.lit(buckets)).cast("int")


def count_tokens(messages: DataFrame) -> DataFrame:
    """One row per message and distinct token of its ``tokens``: how often it occurs, and whether it comes first.

    Each message is counted in its own row: equal tokens stand side by side once they are sorted.
    """
    differs = lambda i: (i == 0) | (F.get("ordered", i) != F.get("ordered", i - 1))
    counts = lambda at, k: F.struct(F.get("ordered", at).alias("token"),
                                    (F.coalesce(F.get("starts", k + 1), F.col("length")) - at).cast("long").alias("times"))
    return (messages.select(*RECORD, F.size("tokens").alias("length"), F.get("tokens", F.lit(0)).alias("head"),
                            F.sort_array("tokens").alias("ordered"))
            .withColumn("starts", F.filter(F.sequence(F.lit(0), F.col("length") - 1), differs))
            .select(*RECORD, "length", "head", F.inline(F.transform("starts", counts)))
            .select(*RECORD, "length", "token", "times", (F.col("token") == F.col("head")).alias("first")))


def build_index(records: DataFrame, path: str, buckets: int = 32, files_per_bucket: int = 4) -> None:
    """Index the messages of valid log records under ``path``; redelivered records count once.

    A token's messages are spread over at least ``files_per_bucket`` parts, and over more where these get large, so
    neither a very common token nor a long log makes a task sort much at once.
    """
    messages = (records.select(*RECORD, field_text(json_object("value"), "loginfo").alias("text")).where(F.col("text").isNotNull())
                .dropDuplicates(RECORD).select(*RECORD, search_tokens("text").alias("tokens")).where(F.size("tokens") > 0))
    found = count_tokens(messages).withColumn("bucket", _bucket("token", buckets))
    spread = F.pmod(F.xxhash64(*RECORD), F.lit(files_per_bucket))
    (found.withColumn("spread", spread).hint("rebalance", "bucket", "spread").sortWithinPartitions("bucket", "token").drop("spread")
     .write.mode("overwrite").partitionBy("bucket").parquet(f"{path}/tokens"))
    # Each message has one token that comes first, so counting messages needs no second look at the texts.
    stored = records.sparkSession.read.schema(INDEX_ROWS).parquet(f"{path}/tokens")
    totals = stored.agg(F.count_if("first").alias("messages"), F.sum("times").alias("words"))
    totals.withColumn("buckets", F.lit(buckets)).write.mode("overwrite").parquet(f"{path}/totals")


def search_index(spark: SparkSession, path: str, queries: DataFrame, col: str, best: int) -> DataFrame:
    """The ``best`` most relevant messages for each text of ``queries``, by the BM25 score of its distinct tokens.

    Scores that are equal to 6 places are ordered by topic, partition and offset.
    """
    totals = spark.read.parquet(f"{path}/totals").first()
    wanted = (queries.select(col).distinct().select(col, F.explode(F.array_distinct(search_tokens(col))).alias("token"))
              .withColumn("bucket", _bucket("token", totals.buckets)))
    buckets = [row.bucket for row in wanted.select("bucket").distinct().collect()]  # at most ``totals.buckets``
    tokens = spark.read.schema(INDEX_ROWS).parquet(f"{path}/tokens").where(F.col("bucket").isin(buckets))
    held = tokens.join(broadcast_if_small(wanted.select("token").distinct()), "token", "left_semi")
    number = held.groupBy("token").agg(F.count("*").alias("holders"))
    rarity = F.log(1 + (totals.messages - F.col("holders") + 0.5) / (F.col("holders") + 0.5))
    average = totals.words / totals.messages if totals.messages else 1.0
    weight = F.col("times") + SATURATION * (1 - LENGTH_WEIGHT + LENGTH_WEIGHT * F.col("length") / average)
    rare = broadcast_if_small(wanted.join(number, "token").select(col, "token", rarity.alias("rarity")))
    scored = held.join(rare, "token").groupBy(col, *RECORD).agg(
        F.sum(F.col("rarity") * (SATURATION + 1) * F.col("times") / weight).alias("score"))
    order = [F.round("score", 6).desc(), *[F.col(c) for c in RECORD]]
    return top_n_per_group(scored, [col], order, best, "rank").select(col, "rank", *RECORD, "score")


def keyword_log_hits(spark: SparkSession, folder: str) -> DataFrame:
    """The ten most relevant log messages for every alert keyword, found in an index of the log."""
    path = result_path(spark, folder, "indexes", "service_logs")
    build_index(service_logs(spark, folder), path)
    keywords = table(spark, folder, "alert_keywords").select(F.trim("keyword").alias("keyword"))
    return search_index(spark, path, keywords, "keyword", best=10)


KEYWORD_LOG_HITS_SQL = """WITH r AS (SELECT DISTINCT topic, kafka_partition, kafka_offset, json_extract_string(value, '$.loginfo') AS text
  FROM service_logs WHERE CASE WHEN json_valid(value) THEN json_type(value) = 'OBJECT' ELSE false END),
m AS (SELECT topic, kafka_partition, kafka_offset, regexp_extract_all(lower(text), '[a-z0-9_]+|[^\\x00-\\x7F]') AS t FROM r),
d AS (SELECT *, len(t) AS d FROM m WHERE len(t) > 0),
a AS (SELECT count(*) AS n, avg(d) AS a FROM d),
p AS (SELECT topic, kafka_partition, kafka_offset, d, token, count(*) AS f
  FROM (SELECT topic, kafka_partition, kafka_offset, d, unnest(t) AS token FROM d) GROUP BY ALL),
h AS (SELECT token, count(*) AS h FROM p GROUP BY token),
k AS (SELECT DISTINCT trim(keyword) AS keyword FROM alert_keywords),
q AS (SELECT DISTINCT keyword, unnest(regexp_extract_all(lower(keyword), '[a-z0-9_]+|[^\\x00-\\x7F]')) AS token FROM k),
s AS (SELECT keyword, topic, kafka_partition, kafka_offset,
    sum(ln(1 + (n - h + 0.5) / (h + 0.5)) * 2.2 * f / (f + 1.2 * (0.25 + 0.75 * d / a))) AS score
  FROM q JOIN p USING (token) JOIN h USING (token), a GROUP BY ALL)
SELECT keyword, CAST(row_number() OVER (PARTITION BY keyword ORDER BY round(score, 6) DESC, topic, kafka_partition, kafka_offset) AS INTEGER) AS rank,
  topic, kafka_partition, kafka_offset, score
FROM s QUALIFY rank <= 10"""
