"""Construction-site feeds: attendance, site entries and the worker roster, as comma lines."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from driftlog.functions.text import fields, replace_nul
from driftlog.functions.times import date_parts, expand_compact_time, local_date, parse_time
from driftlog.operators.udfs import register_sql_function
from driftlog.plans.common import load_accepted
from driftlog.session import table
from driftlog.sources.readers import query_tables
from driftlog.sources.rejects import with_reject_reason

ATTENDANCE_FIELDS = ["id", "phone", "name", "record_time", "id_card", "direction", "project_code"]
ENTRY_FIELDS = ["id", "worker_name", "type", "worktype_no", "datetime", "is_team_leader",
                "worktype_name", "id_card", "project_code"]
ROSTER_FIELDS = ["id"] + [f"code_{i:02d}" for i in range(1, 19)] + ["address", "name", "id_card"]


def site_lines(spark: SparkSession, folder: str, feed: str) -> DataFrame:
    return table(spark, folder, "site_lines").where(F.col("feed") == feed)


def split_checked(lines: DataFrame, n: int, col: str = "line", sep: str = ",") -> DataFrame:
    """Split each line (trailing separators removed) into ``__f``; reject other field counts."""
    parts = lines.withColumn("__f", fields(col, sep))
    return with_reject_reason(parts, [(F.size("__f") != n, f"expected {n} fields")])


def _field(i: int):
    return F.get(F.col("__f"), i)


def clean_attendance(lines: DataFrame, zone: str = "UTC") -> DataFrame:
    """Attendance lines of 7 fields: compact time expanded, NUL in names replaced (then trimmed)."""
    parts = split_checked(lines, 7)
    cols = {name: _field(i) for i, name in enumerate(ATTENDANCE_FIELDS)}
    cols["name"] = replace_nul(cols["name"], trim_if_changed=True)
    cols["record_time"] = expand_compact_time(cols["record_time"], zone)
    return parts.select(*[c.alias(n) for n, c in cols.items()], "reject_reason", "line")


def clean_site_entries(lines: DataFrame, zone: str = "UTC") -> DataFrame:
    """Entry lines of 9 fields with a numeric id: default codes and flags, expanded time, no NUL."""
    parts = split_checked(lines, 9)
    raw_id = _field(0)
    parts = with_reject_reason(parts, [
        (F.size("__f") != 9, "expected 9 fields"),
        (~raw_id.rlike(r"^[0-9]+\z") | raw_id.try_cast("int").isNull(), "id is not a number"),
    ])
    cols = {name: _field(i) for i, name in enumerate(ENTRY_FIELDS)}
    cols["id"] = cols["id"].try_cast("int")
    cols["worktype_no"] = F.when(cols["worktype_no"] == "", F.lit("1000")).otherwise(cols["worktype_no"])
    leader = cols["is_team_leader"]
    cols["is_team_leader"] = F.when((leader == "") | (leader == "false"), F.lit("0")).otherwise(leader)
    cols["datetime"] = expand_compact_time(cols["datetime"], zone)
    out = {n: (replace_nul(c) if n != "id" else c) for n, c in cols.items()}
    return parts.select(*[c.alias(n) for n, c in out.items()], "reject_reason", "line")


def clean_roster(lines: DataFrame) -> DataFrame:
    parts = split_checked(lines, 22)
    return parts.select(*[_field(i).alias(n) for i, n in enumerate(ROSTER_FIELDS)], "reject_reason", "line")


def recent_months(df: DataFrame, ts: str, id_col: str, months: int, as_of: str,
                  zone: str = "UTC") -> DataFrame:
    """Rows with a non-empty id since the start of the month ``months`` before ``as_of``,
    with year and month added. The bound is a constant, so it can be pushed down."""
    d = date.fromisoformat(as_of)
    y, m = divmod(d.year * 12 + d.month - 1 - months, 12)
    start = f"{y:04d}-{m + 1:02d}-01 00:00:00"
    bound = parse_time(F.lit(start), "yyyy-MM-dd HH:mm:ss", zone)
    kept = df.where(F.col(id_col).isNotNull() & (F.col(id_col) != "") & (F.col(ts) >= bound))
    parts = date_parts(ts, zone)
    return kept.withColumns({"year": parts["year"], "month": parts["month"]})


def headcount(attendance: DataFrame, entries: DataFrame, roster: DataFrame) -> DataFrame:
    """Workers per day, project and work type, and those of them that the roster lacks.

    attendance: time, id_card, project_code; entries: id_card, project_code, time, worktype_no (the
    newest counts; without one the work type is 1000); roster: id_card. Attendance is reduced to one
    row per worker, project and day before the joins.
    """
    present = (attendance.where(F.col("time").isNotNull())
               .select(local_date("time").alias("day"), "project_code", "id_card").distinct())
    newest = (entries.groupBy("id_card", "project_code").agg(F.max(F.struct("time", "worktype_no")).alias("entry"))
              .select("id_card", "project_code", F.nullif("entry.worktype_no", F.lit("")).alias("worktype_no")))
    listed = roster.select("id_card").distinct().withColumn("listed", F.lit(True))
    return (present.join(newest, ["id_card", "project_code"], "left").join(listed, "id_card", "left")
            .groupBy("day", "project_code", F.coalesce("worktype_no", F.lit("1000")).alias("worktype_no"))
            .agg(F.count("*").alias("workers"), F.count_if(F.col("listed").isNull()).alias("unlisted")))


# Jobs --------------------------------------------------------------------

def attendance_clean(spark: SparkSession, folder: str) -> DataFrame:
    """Validate attendance lines, load the accepted rows into their table and keep rejects apart."""
    return load_accepted(spark, folder, clean_attendance(site_lines(spark, folder, "attendance")), "attendance",
                 ATTENDANCE_FIELDS)


def site_entry_clean(spark: SparkSession, folder: str) -> DataFrame:
    """Validate site entry lines, load the accepted rows into their table and keep rejects apart."""
    return load_accepted(spark, folder, clean_site_entries(site_lines(spark, folder, "entry")), "site_entry",
                 ENTRY_FIELDS)


def roster_clean(spark: SparkSession, folder: str) -> DataFrame:
    """Accept roster lines of exactly 22 fields into their table; rejected lines go to the reject table."""
    return load_accepted(spark, folder, clean_roster(site_lines(spark, folder, "roster")), "roster", ROSTER_FIELDS)


def attendance_recent_months(spark: SparkSession, folder: str, as_of: str = "2024-03-20",
                             months: int = 2) -> DataFrame:
    """Attendance records with a card id since the start of the month ``months`` before ``as_of``."""
    parts = split_checked(site_lines(spark, folder, "attendance"), 7)
    rows = (parts.where(F.col("reject_reason").isNull())
                 .select(_field(0).alias("id"), _field(4).alias("id_card"),
                         parse_time(_field(3), "yyyyMMddHHmmss").alias("record_time"))
                 .where(F.col("record_time").isNotNull()))
    return recent_months(rows, "record_time", "id_card", months, as_of)


def site_headcount_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Workers on site per day, project and registered work type, and how many of them the roster lacks."""
    def feed(name, n):
        return split_checked(site_lines(spark, folder, name), n).where(F.col("reject_reason").isNull())
    when = lambda i: parse_time(_field(i), "yyyyMMddHHmmss").alias("time")
    attendance = feed("attendance", 7).select(when(3), _field(4).alias("id_card"), _field(6).alias("project_code"))
    entries = feed("entry", 9).where(_field(0).rlike(r"^[0-9]+\z")).select(
        _field(7).alias("id_card"), _field(8).alias("project_code"), when(4), _field(3).alias("worktype_no"))
    return headcount(attendance, entries, feed("roster", 22).select(_field(21).alias("id_card")))


def site_field_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Lines and files of each feed by the number of items that their lines hold."""
    register_sql_function(spark, "item_count", "line STRING", "INT", """CASE WHEN line = '' THEN 1
        WHEN trim(TRAILING ',' FROM line) = '' THEN 0 ELSE size(split(trim(TRAILING ',' FROM line), ',')) END""")
    counted = query_tables(spark, "SELECT feed, file_name, item_count(line) AS field_count FROM site_feed_lines",
                           {"site_feed_lines": table(spark, folder, "site_lines")})
    return counted.groupBy("feed", "field_count").agg(F.count("*").alias("lines"), F.count_distinct("file_name").alias("files"))


# DuckDB statements -------------------------------------------------------

def _sql_split(feed: str) -> str:
    return f"""SELECT line, string_split(regexp_replace(line, ',+$', ''), ',') AS f
FROM site_lines WHERE feed = '{feed}'"""


_SQL_TS = "strftime(try_strptime({x}, '%Y%m%d%H%M%S'), '%Y-%m-%d %H:%M:%S')"

ATTENDANCE_CLEAN_SQL = f"""WITH s AS ({_sql_split('attendance')})
SELECT f[1] AS id, f[2] AS phone,
  CASE WHEN strpos(f[3], chr(0)) > 0 THEN trim(replace(f[3], chr(0), ' '), ' ') ELSE f[3] END AS name,
  CASE WHEN regexp_full_match(f[4], '[0-9]{{14}}') THEN {_SQL_TS.format(x='f[4]')} END AS record_time,
  f[5] AS id_card, f[6] AS direction, f[7] AS project_code
FROM s WHERE len(f) = 7"""

SITE_ENTRY_CLEAN_SQL = f"""WITH s AS ({_sql_split('entry')})
SELECT CAST(f[1] AS INTEGER) AS id, replace(f[2], chr(0), ' ') AS worker_name, replace(f[3], chr(0), ' ') AS type,
  replace(CASE WHEN f[4] = '' THEN '1000' ELSE f[4] END, chr(0), ' ') AS worktype_no,
  CASE WHEN regexp_full_match(f[5], '[0-9]{{14}}') THEN {_SQL_TS.format(x='f[5]')} END AS datetime,
  replace(CASE WHEN f[6] = '' OR f[6] = 'false' THEN '0' ELSE f[6] END, chr(0), ' ') AS is_team_leader,
  replace(f[7], chr(0), ' ') AS worktype_name, replace(f[8], chr(0), ' ') AS id_card,
  replace(f[9], chr(0), ' ') AS project_code
FROM s WHERE len(f) = 9 AND regexp_full_match(f[1], '[0-9]+') AND TRY_CAST(f[1] AS INTEGER) IS NOT NULL"""

ROSTER_CLEAN_SQL = f"""WITH s AS ({_sql_split('roster')})
SELECT f[1] AS id, {", ".join(f"f[{i + 1}] AS code_{i:02d}" for i in range(1, 19))},
  f[20] AS address, f[21] AS name, f[22] AS id_card
FROM s WHERE len(f) = 22"""

ATTENDANCE_RECENT_MONTHS_SQL = f"""WITH s AS ({_sql_split('attendance')}),
t AS (SELECT f[1] AS id, f[5] AS id_card,
      CASE WHEN regexp_full_match(f[4], '[0-9]{{14}}') THEN try_strptime(f[4], '%Y%m%d%H%M%S') END AS record_time
      FROM s WHERE len(f) = 7)
SELECT id, id_card, record_time, CAST(year(record_time) AS INTEGER) AS year, CAST(month(record_time) AS INTEGER) AS month
FROM t WHERE record_time IS NOT NULL AND id_card IS NOT NULL AND id_card <> ''
  AND record_time >= TIMESTAMP '2024-01-01 00:00:00'"""

SITE_HEADCOUNT_DAILY_SQL = f"""WITH a AS ({_sql_split('attendance')}), e AS ({_sql_split('entry')}), r AS ({_sql_split('roster')}),
present AS (SELECT DISTINCT CAST(try_strptime(f[4], '%Y%m%d%H%M%S') AS DATE) AS day, f[7] AS project_code, f[5] AS id_card
  FROM a WHERE len(f) = 7 AND regexp_full_match(f[4], '[0-9]{{14}}') AND try_strptime(f[4], '%Y%m%d%H%M%S') IS NOT NULL),
entry AS (SELECT f[8] AS id_card, f[9] AS project_code, f[4] AS worktype_no, row_number() OVER (PARTITION BY f[8], f[9] ORDER BY
    CASE WHEN regexp_full_match(f[5], '[0-9]{{14}}') THEN try_strptime(f[5], '%Y%m%d%H%M%S') END DESC NULLS LAST, f[4] DESC) AS k
  FROM e WHERE len(f) = 9 AND regexp_full_match(f[1], '[0-9]+'))
SELECT day, p.project_code, coalesce(nullif(worktype_no, ''), '1000') AS worktype_no, count(*) AS workers,
  count(*) FILTER (p.id_card NOT IN (SELECT f[22] FROM r WHERE len(f) = 22)) AS unlisted
FROM present p LEFT JOIN entry ON entry.id_card = p.id_card AND entry.project_code = p.project_code AND k = 1
GROUP BY 1, 2, 3"""

SITE_FIELD_PROFILE_SQL = """SELECT feed, CAST(CASE WHEN line = '' THEN 1 WHEN rtrim(line, ',') = '' THEN 0
  ELSE len(string_split(rtrim(line, ','), ',')) END AS INTEGER) AS field_count, count(*) AS lines, count(DISTINCT file_name) AS files
FROM site_lines GROUP BY 1, 2"""
