"""Hourly ETL of employee log lines into Parquet partitioned by day and hour."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from driftlog.functions.text import digits_only, plain_number
from driftlog.functions.times import format_time, parse_time
from driftlog.operators.timeline import with_previous
from driftlog.session import result_path, table, table_path
from driftlog.sources.readers import read_delimited
from driftlog.sources.rejects import with_reject_reason
from driftlog.sources.sinks import compaction_files, input_megabytes, write_partitioned

OUTPUT_SCHEMA = T.StructType([
    T.StructField("id", T.IntegerType()), T.StructField("name", T.StringType()),
    T.StructField("salary", T.DoubleType()), T.StructField("time", T.LongType()),
    T.StructField("day", T.StringType()), T.StructField("hour", T.StringType())])


def parse_employee_lines(lines: DataFrame, col: str = "line", zone: str = "UTC",
                         on_bad_salary: str = "zero", keep: list[str] | None = None) -> DataFrame:
    """Typed rows from tab-separated ``id, name, yyyy-MM-dd HH:mm:ss, salary`` lines.

    Fewer than four fields, a non-digit id or an invalid time rejects the line
    (``reject_reason``); extra fields are ignored. A salary that is not a plain
    decimal number becomes 0.0, or rejects with ``on_bad_salary='reject'``.
    """
    f = F.split(F.col(col), "\t", -1)
    raw_id, raw_time, raw_salary = F.get(f, 0), F.get(f, 2), F.get(f, 3)
    ts = parse_time(raw_time, "yyyy-MM-dd HH:mm:ss", zone)
    salary_ok = raw_salary.rlike(r"^-?[0-9]+(\.[0-9]+)?\z")
    rules = [
        (F.size(f) < 4, "fewer than 4 fields"),
        (~raw_id.rlike(r"^[0-9]+\z") | raw_id.try_cast("int").isNull(), "id is not a number"),
        (ts.isNull(), "invalid time"),
    ]
    if on_bad_salary == "reject":
        rules.append((~salary_ok, "invalid salary"))
    parsed = lines.withColumn("__f", f)
    parsed = with_reject_reason(parsed, rules)
    return parsed.select(
        raw_id.try_cast("int").alias("id"), F.get(f, 1).alias("name"),
        F.when(salary_ok, raw_salary.try_cast("double")).otherwise(F.lit(0.0)).alias("salary"),
        F.unix_millis(ts).alias("time"), format_time(ts, "yyyyMMdd", zone).alias("day"),
        format_time(ts, "HH", zone).alias("hour"), F.col(col).alias("line"), "reject_reason", *(keep or []))


def run_hourly_etl(spark: SparkSession, lines: DataFrame, input_path: str, out: str,
                   rejects: str, zone: str = "UTC", target_mb: int = 128) -> dict:
    """Load hourly folders (``hour``, ``line``) and return the line counts.

    Accepted rows are partitioned by day, hour and the folder they came from, so loading a folder
    again replaces its own rows only, also where it holds lines of a neighbouring hour. Rejects
    are kept by folder, with a row that tells how many ``lines`` the folder has, so a corrected folder
    loses its old rejects; both are counted while they are written. Each partition gets at most floor(input MiB / target_mb) + 1 files.
    """
    files = compaction_files(input_megabytes(spark, input_path), target_mb)
    parsed = parse_employee_lines(lines.withColumnRenamed("hour", "folder"), zone=zone, keep=["folder"])
    rejected = F.col("reject_reason").isNotNull()
    write_partitioned(parsed.where(~rejected).select(*OUTPUT_SCHEMA.fieldNames(), "folder"), out, ["day", "hour", "folder"],
                      files_per_partition=files)
    tallies = parsed.groupBy("folder").agg(F.count("*").alias("lines"))
    rejects_and_tallies = (parsed.where(rejected).select("line", "reject_reason", "folder").unionByName(tallies, allowMissingColumns=True)
                           .withColumns({"job": F.lit("hourly_employee_etl"), "rejected_at": F.current_timestamp()}))
    counts = Observation()
    counted = rejects_and_tallies.repartition("folder").observe(
        counts, F.coalesce(F.sum("lines"), F.lit(0)).alias("total"), F.count("reject_reason").alias("rejected"))
    write_partitioned(counted, rejects, ["folder"])
    return {**counts.get, "files": files}


def read_employee_rejects(spark: SparkSession, path: str) -> DataFrame:
    """The rejected lines of all folders as they were last loaded."""
    return spark.read.parquet(path).where("reject_reason is not null").drop("lines")


def hourly_employee_etl(spark: SparkSession, folder: str) -> DataFrame:
    """Run the ETL over every hour folder of the employee lines and return the output table."""
    out = result_path(spark, folder, "tables", "employees")
    run_hourly_etl(spark, table(spark, folder, "employee_lines"), table_path(folder, "employee_lines"),
                   out, result_path(spark, folder, "rejects", "employees"))
    return read_employees(spark, out)


def read_employees(spark: SparkSession, path: str) -> DataFrame:
    """The accepted rows of all folders."""
    return spark.read.schema(T.StructType([*OUTPUT_SCHEMA.fields, T.StructField("folder", T.StringType())])).parquet(path).drop("folder")


LINE_FIELDS = T.StructType([T.StructField(name, T.StringType()) for name in ("id", "name", "time", "salary")])


def pay_changes(spark: SparkSession, path: str) -> DataFrame:
    """Every change of an employee's salary in the tab-separated employee files at ``path``.

    Lines without a numeric id, a valid time or a plain salary don't count; of several salaries at one time
    the highest does.
    """
    fields = read_delimited(spark, path, "\t", LINE_FIELDS, keep_trailing=True)
    paid = fields.select(F.when(digits_only("id"), F.col("id").try_cast("int")).alias("id"),
                         parse_time("time", "yyyy-MM-dd HH:mm:ss").alias("changed_at"), plain_number("salary").alias("new_salary"))
    latest = paid.dropna().groupBy("id", "changed_at").agg(F.max("new_salary").alias("new_salary"))
    return (with_previous(latest, "id", "changed_at", "new_salary", "old_salary").where("old_salary != new_salary")
            .select("id", "changed_at", "old_salary", "new_salary"))


HOURLY_EMPLOYEE_ETL_SQL = """WITH s AS (SELECT string_split(line, chr(9)) AS f FROM employee_lines),
t AS (SELECT f, try_strptime(f[3], '%Y-%m-%d %H:%M:%S') AS ts FROM s
      WHERE len(f) >= 4 AND regexp_full_match(f[1], '[0-9]+') AND TRY_CAST(f[1] AS INTEGER) IS NOT NULL)
SELECT CAST(f[1] AS INTEGER) AS id, f[2] AS name,
  CASE WHEN regexp_full_match(f[4], '-?[0-9]+(\\.[0-9]+)?') THEN CAST(f[4] AS DOUBLE) ELSE 0.0 END AS salary,
  epoch_ms(ts) AS time, strftime(ts, '%Y%m%d') AS day, strftime(ts, '%H') AS hour
FROM t WHERE ts IS NOT NULL"""
