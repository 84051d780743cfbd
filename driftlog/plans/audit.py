"""Audit of received text files: how many lines each one has, and what is wrong with them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from driftlog.functions.text import digits_only, fields
from driftlog.functions.times import parse_time
from driftlog.session import table

# Fields of a line in each feed of the construction sites.
SITE_FEED_FIELDS = {"attendance": 7, "entry": 9, "roster": 22}


def _bad_id(text: Column) -> Column:
    return ~digits_only(text) | text.try_cast("int").isNull()


def count_faults(lines: DataFrame) -> DataFrame:
    """Lines of each (feed, file_name) by fault, given the tests ``wrong_count`` and ``bad`` for each line.

    A line with both faults counts under its field count only.
    """
    bad = ~F.col("wrong_count") & F.col("bad")
    return lines.groupBy("feed", "file_name").agg(
        F.count("*").alias("lines"), F.count_if(~F.col("wrong_count") & ~F.col("bad")).alias("accepted"),
        F.count_if("wrong_count").alias("wrong_field_count"), F.count_if(bad).alias("bad_value"))


def feed_load_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Lines read, accepted and rejected of every employee and construction-site file."""
    f = fields("line", "\t", keep_trailing=True)
    employee = table(spark, folder, "employee_lines").select(
        F.lit("employee").alias("feed"), F.col("hour").alias("file_name"), (F.size(f) < 4).alias("wrong_count"),
        F.coalesce(_bad_id(F.get(f, 0)) | parse_time(F.get(f, 2), "yyyy-MM-dd HH:mm:ss").isNull(), F.lit(True)).alias("bad"))
    wanted = F.create_map(*[F.lit(x) for pair in SITE_FEED_FIELDS.items() for x in pair])
    f = fields("line")
    site = table(spark, folder, "site_lines").where(F.col("feed").isin(*SITE_FEED_FIELDS)).select(
        "feed", "file_name", (F.size(f) != wanted[F.col("feed")]).alias("wrong_count"),
        ((F.col("feed") == "entry") & _bad_id(F.get(f, 0))).alias("bad"))
    return count_faults(employee.unionByName(site))


FEED_LOAD_AUDIT_SQL = """WITH e AS (SELECT hour, string_split(line, chr(9)) AS f FROM employee_lines),
s AS (SELECT feed, file_name, string_split(regexp_replace(line, ',+$', ''), ',') AS f FROM site_lines
  WHERE feed IN ('attendance', 'entry', 'roster')),
l AS (SELECT 'employee' AS feed, hour AS file_name, len(f) < 4 AS wrong,
    NOT regexp_full_match(f[1], '[0-9]+') OR TRY_CAST(f[1] AS INTEGER) IS NULL
    OR try_strptime(f[3], '%Y-%m-%d %H:%M:%S') IS NULL AS bad FROM e
  UNION ALL SELECT feed, file_name, len(f) <> CASE feed WHEN 'attendance' THEN 7 WHEN 'entry' THEN 9 ELSE 22 END,
    feed = 'entry' AND (NOT regexp_full_match(f[1], '[0-9]+') OR TRY_CAST(f[1] AS INTEGER) IS NULL) FROM s)
SELECT feed, file_name, count(*) AS lines, count(*) FILTER (WHERE NOT wrong AND NOT bad) AS accepted,
  count(*) FILTER (WHERE wrong) AS wrong_field_count, count(*) FILTER (WHERE NOT wrong AND bad) AS bad_value
FROM l GROUP BY ALL"""
