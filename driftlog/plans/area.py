"""Area dimension jobs: latest versions, cell store, search documents, exports and sync."""

from __future__ import annotations

import hashlib
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from driftlog.functions.text import parent_code
from driftlog.functions.times import local_date, parse_time
from driftlog.operators.cells import mutate_cells, scan_cells, to_cells, to_sorted_cells
from driftlog.operators.upsert import upsert
from driftlog.session import fresh_path, table, result_path, work_path
from driftlog.sources.readers import read_csv_export
from driftlog.sources.sinks import JSON_TIMESTAMP_FORMAT, append_orc, write_json, write_snapshot
from driftlog.sources.versioned import VersionedTable

AREA_COLUMNS = ["id", "code", "name", "cid", "pid", "create_time", "create_user",
                "last_modify_time", "last_modify_user", "level", "is_deleted"]
REPLICA_COLUMNS = [*AREA_COLUMNS[:9], "parent_code", "level", "is_deleted"]
AREA_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()), T.StructField("code", T.StringType()),
    T.StructField("name", T.StringType()), T.StructField("cid", T.LongType()),
    T.StructField("pid", T.LongType()), T.StructField("create_time", T.TimestampType()),
    T.StructField("create_user", T.StringType()), T.StructField("last_modify_time", T.TimestampType()),
    T.StructField("last_modify_user", T.StringType()), T.StructField("level", T.IntegerType()),
    T.StructField("is_deleted", T.IntegerType())])


def area_rows(spark: SparkSession, folder: str) -> DataFrame:
    return table(spark, folder, "area_rows", AREA_SCHEMA)


def latest_version(rows: DataFrame, key: str = "id", ts: str = "last_modify_time") -> DataFrame:
    """The newest row per key by ``ts`` (NULL ranks lowest).

    One aggregate with partial aggregation, so a key with many versions is
    reduced inside each task. Rows tied on ``ts`` are settled by their other
    columns, so the choice is repeatable; identical copies collapse.
    """
    others = [c for c in rows.columns if c not in (key, ts)]
    best = F.max(F.struct(F.col(ts).isNotNull().alias("__has"), F.col(ts).alias(ts),
                          *[F.col(c) for c in others])).alias("__r")
    return rows.groupBy(key).agg(best).select(key, *[F.col(f"__r.{c}").alias(c) for c in [ts] + others]) \
               .select(*rows.columns)


def name_paths(spark: SparkSession, areas: DataFrame, sep: str = "/") -> DataFrame:
    """(id, name, depth, root_id, path) of a tree of any depth, given one row (id, pid, name) for each node.

    Each node knows the names up to some ancestor; a round appends what that ancestor knows, so the stretch
    doubles and a tree of depth d takes log2(d) joins. Nodes in a circle, and those below one, never reach a
    root: once a round brings no node to its root, they are what is left, and get NULLs.
    """
    parents = areas.select(F.col("id").alias("pid"), F.lit(True).alias("__found"))
    nodes = areas.join(parents, "pid", "left").select(
        "id", "name", F.when(F.col("__found") & (F.col("pid") != 0), F.col("pid")).alias("next"),
        F.col("id").alias("top"), F.lit(1).alias("depth"), F.col("name").alias("path"))
    waiting = None
    while True:
        nodes = spark.read.parquet(write_snapshot(nodes, fresh_path(spark, "staging", "area_paths")))
        still = nodes.where(F.col("next").isNotNull()).count()
        if still == 0 or still == waiting:
            break
        waiting = still
        above = nodes.select(F.col("id").alias("next"), F.struct("next", "top", "depth", "path").alias("up"))
        nodes = nodes.join(above, "next", "left").select(
            "id", "name", F.col("up.next").alias("next"), F.coalesce("up.top", "top").alias("top"),
            (F.col("depth") + F.coalesce("up.depth", F.lit(0))).alias("depth"), F.concat_ws(sep, "up.path", "path").alias("path"))
    rooted = F.col("next").isNull()
    return nodes.select("id", "name", F.when(rooted, F.col("depth")).alias("depth"), F.when(rooted, F.col("top")).alias("root_id"),
                        F.when(rooted, F.col("path")).alias("path"))


def area_cells(rows: DataFrame, family: str = "info") -> DataFrame:
    return to_cells(latest_version(rows), "id", family)


def index_documents(rows: DataFrame, id_col: str = "id") -> DataFrame:
    """(doc_id, doc): the id as text and a JSON object of the other columns, NULLs omitted,
    timestamps as ISO-8601 UTC text."""
    others = [c for c in rows.columns if c != id_col]
    doc = F.to_json(F.struct(*others), {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
                                        "timeZone": "UTC"})
    return rows.select(F.col(id_col).cast("string").alias("doc_id"), doc.alias("doc"))


def with_parent_code(rows: DataFrame) -> DataFrame:
    return rows.withColumn("parent_code", parent_code("code"))


def day_increment(rows: DataFrame, day: str, ts: str = "last_modify_time", zone: str = "UTC") -> DataFrame:
    """Rows modified on calendar day ``day`` (half-open [day, day+1) on the raw column, so the
    bounds are constants that reach the scan)."""
    start = parse_time(F.lit(day), "yyyy-MM-dd", zone)
    end = parse_time(F.date_format(F.date_add(F.lit(day).cast("date"), 1), "yyyy-MM-dd"), "yyyy-MM-dd", zone)
    return rows.where((F.col(ts) >= start) & (F.col(ts) < end))


def check_error_budget(total: int, rejected: int, max_records: int = 0, max_ratio: float = 0.02) -> None:
    if rejected > max_records or (total and rejected / total > max_ratio):
        raise ValueError(f"{rejected} of {total} rows rejected; budget is {max_records} rows, ratio {max_ratio}")


def sync_rows(replica: DataFrame | None, changed: DataFrame) -> DataFrame:
    """Upsert the latest changed row per id (all columns replaced) into the replica."""
    latest = with_parent_code(latest_version(changed))
    if replica is None:
        return latest
    return upsert(replica, latest, ["id"])


def _audited(rows: DataFrame, max_records: int, max_ratio: float) -> DataFrame:
    """Count total and unusable rows (no id) of a sync input and enforce the error budget."""
    counts = rows.agg(F.count(F.lit(1)).alias("t"), F.count_if(F.col("id").isNull()).alias("r")).first()
    check_error_budget(counts["t"], counts["r"], max_records, max_ratio)
    return rows.where(F.col("id").isNotNull())


def sync_day(spark: SparkSession, rows: DataFrame, replica_root: str, day: str,
             max_records: int = 0, max_ratio: float = 0.02) -> DataFrame:
    """Daily sync: rows modified on ``day`` upserted into the replica. The replica version is
    numbered by the day, so rerunning a day rewrites the same version (idempotent)."""
    store = VersionedTable(spark, replica_root)
    number = int(day.replace("-", ""))
    earlier = store.latest(before=number)
    replica = None if earlier is None else store.read(earlier)
    changed = _audited(day_increment(rows, day), max_records, max_ratio)
    return store.write(sync_rows(replica, changed), number)


# Jobs --------------------------------------------------------------------

def latest_area_version(spark: SparkSession, folder: str) -> DataFrame:
    """The newest version of each area row."""
    return latest_version(area_rows(spark, folder)).select("id", "code", "name", "last_modify_time",
                                                           "is_deleted")


def area_paths(spark: SparkSession, folder: str) -> DataFrame:
    """Every area with the names from its top-level area down to itself."""
    newest = F.max(F.struct("last_modify_time", "pid", "name")).alias("now")
    areas = area_rows(spark, folder).groupBy("id").agg(newest).select("id", "now.pid", "now.name")
    return name_paths(spark, areas)


def area_cells_bulk(spark: SparkSession, folder: str) -> DataFrame:
    """Unpivot the newest area rows into 'info' cells, range-partitioned and sorted by (row_key, family, qualifier) for a bulk load."""
    return to_sorted_cells(latest_version(area_rows(spark, folder)), "id", "info")


def area_cells_scan(spark: SparkSession, folder: str, start: str = "1", stop: str = "3") -> DataFrame:
    """Reassemble the area rows whose row key lies in [start, stop), values joined by '_' in qualifier order."""
    return scan_cells(area_cells(area_rows(spark, folder)), start, stop)


def area_cells_mutate(spark: SparkSession, folder: str, cutoff: str = "2024-03-16") -> DataFrame:
    """Apply cell puts (rows modified from ``cutoff`` on) and whole-row deletes to the cell store built from earlier live rows."""
    rows = area_rows(spark, folder)
    bound = parse_time(F.lit(cutoff), "yyyy-MM-dd")
    base = to_cells(latest_version(rows.where((F.col("is_deleted") == 0)
                                              & (F.col("last_modify_time") < bound))), "id", "info")
    puts = to_cells(latest_version(rows.where(F.col("last_modify_time") >= bound)), "id", "info")
    deleted = (latest_version(rows).where(F.col("is_deleted") == 1)
               .select(F.col("id").cast("string").alias("row_key")))
    return mutate_cells(base, puts, deleted)


def area_index_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the documents of the latest area rows by id into this source's index."""
    docs = index_documents(latest_version(area_rows(spark, folder)))
    source = hashlib.sha1(folder.encode()).hexdigest()[:16]
    index = VersionedTable(spark, work_path(spark, "index", "areas", source))
    current = index.read()
    return index.commit(docs if current is None else upsert(current, docs, ["doc_id"]))


def area_json_export(spark: SparkSession, folder: str) -> DataFrame:
    """Overwrite a JSON-lines copy of the newest area rows and return it as read back."""
    cols = ["id", "code", "name", "level", "is_deleted", "last_modify_time"]
    latest = latest_version(area_rows(spark, folder)).select(*cols)
    path = write_json(latest, result_path(spark, folder, "exports", "area_json"))
    schema = T.StructType([AREA_SCHEMA[c] for c in cols])
    return spark.read.schema(schema).option("timestampFormat", JSON_TIMESTAMP_FORMAT).json(path)


def area_partition_insert(spark: SparkSession, folder: str, levels: tuple[int, ...] = (1, 2, 3)) -> DataFrame:
    """Overwrite one level partition after the other of a managed table, which later runs on the same source keep."""
    db = "driftlog_" + hashlib.sha1(folder.encode()).hexdigest()[:12]
    if not spark.catalog.databaseExists(db):
        spark.sql(f"CREATE DATABASE {db} LOCATION '{fresh_path(spark, 'warehouse')}'")
    tbl = f"{db}.area_by_level"
    spark.sql(f"CREATE TABLE IF NOT EXISTS {tbl} (id BIGINT, code STRING, name STRING, "
              "last_modify_time TIMESTAMP, level INT) USING parquet PARTITIONED BY (level)")
    rows = area_rows(spark, folder).select("id", "code", "name", "last_modify_time", "level")
    view = f"{db}_source"
    rows.createOrReplaceTempView(view)
    for level in levels:
        spark.sql(f"INSERT OVERWRITE TABLE {tbl} PARTITION (level = {int(level)}) "
                  f"SELECT id, code, name, last_modify_time FROM {view} WHERE level = {int(level)}")
    spark.catalog.dropTempView(view)
    return spark.table(tbl)


def table_sync_daily(spark: SparkSession, folder: str, max_records: int = 0,
                     max_ratio: float = 0.02) -> DataFrame:
    """The replica after the daily sync of the last day in the data.

    The days before it are loaded in one pass: each day replaces whole rows, so the newest row per
    id is what their daily syncs would leave.
    """
    rows = area_rows(spark, folder).where(F.col("last_modify_time").isNotNull())
    day = rows.agg(F.max(local_date("last_modify_time"))).first()[0] or date.today()
    root = work_path(spark, "replicas", "area", hashlib.sha1(folder.encode()).hexdigest()[:16])
    earlier = _audited(rows.where(F.col("last_modify_time") < parse_time(F.lit(day.isoformat()), "yyyy-MM-dd")),
                       max_records, max_ratio)
    VersionedTable(spark, root).write(sync_rows(None, earlier), int(f"{day - timedelta(days=1):%Y%m%d}"))
    return sync_day(spark, rows, root, day.isoformat(), max_records, max_ratio).select(*REPLICA_COLUMNS)


def append_previous_day(rows: DataFrame, path: str, as_of: date, max_records: int = 0, max_ratio: float = 0.02) -> None:
    """Append the flagged rows modified on the day before ``as_of`` to the ORC history at ``path``."""
    changed = day_increment(rows.where("is_deleted = 1"), (as_of - timedelta(days=1)).isoformat())
    append_orc(with_parent_code(_audited(changed, max_records, max_ratio)).select(*REPLICA_COLUMNS), path)


def area_daily_append(spark: SparkSession, folder: str) -> DataFrame:
    """The history of flagged area rows after the daily append has run for each day of the data in order."""
    rows = area_rows(spark, folder)
    path = append_orc(with_parent_code(rows.limit(0)).select(*REPLICA_COLUMNS), fresh_path(spark, "history", "area"))
    days = (rows.where("is_deleted = 1 AND last_modify_time IS NOT NULL")
            .select(local_date("last_modify_time").alias("day")).distinct().orderBy("day"))
    for row in days.collect():
        append_previous_day(rows, path, row["day"] + timedelta(days=1))
    return spark.read.orc(path)


def load_area_csv(spark: SparkSession, exported: str, path: str) -> DataFrame:
    """Replace the area table at ``path`` with the comma-separated files in ``exported``, read by their header names."""
    return spark.read.parquet(write_snapshot(read_csv_export(spark, exported, AREA_SCHEMA), path))


# DuckDB statements -------------------------------------------------------

def _sql_latest(name: str = "l", where: str = "TRUE") -> str:
    return f"""{name} AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY
  last_modify_time IS NOT NULL DESC, last_modify_time DESC, code DESC, name DESC, cid DESC, pid DESC,
  create_time DESC, create_user DESC NULLS LAST, last_modify_user DESC NULLS LAST, level DESC, is_deleted DESC) AS k
  FROM area_rows WHERE {where}) WHERE k = 1)"""


def _sql_cells(name: str = "c", source: str = "l") -> str:
    return f"""{name} AS (
  SELECT CAST(id AS VARCHAR) AS row_key, 'info' AS family, q AS qualifier, v AS value FROM {source},
  LATERAL (VALUES ('code', code), ('name', name), ('cid', CAST(cid AS VARCHAR)), ('pid', CAST(pid AS VARCHAR)),
    ('create_time', strftime(timezone('UTC', create_time), '%Y-%m-%d %H:%M:%S.%f')),
    ('create_user', create_user),
    ('last_modify_time', strftime(timezone('UTC', last_modify_time), '%Y-%m-%d %H:%M:%S.%f')),
    ('last_modify_user', last_modify_user), ('level', CAST(level AS VARCHAR)),
    ('is_deleted', CAST(is_deleted AS VARCHAR))) t(q, v) WHERE v IS NOT NULL)"""


_SQL_LATEST = "WITH " + _sql_latest()

LATEST_AREA_VERSION_SQL = _SQL_LATEST + """
SELECT id, code, name, last_modify_time, is_deleted FROM l"""

_SQL_CELLS = ", " + _sql_cells()

AREA_CELLS_BULK_SQL = _SQL_LATEST + _SQL_CELLS + """
SELECT * FROM c ORDER BY row_key, family, qualifier"""

AREA_CELLS_SCAN_SQL = _SQL_LATEST + _SQL_CELLS + """
SELECT row_key, string_agg(value, '_' ORDER BY family, qualifier) AS joined FROM c
WHERE row_key >= '1' AND row_key < '3' GROUP BY row_key"""

AREA_JSON_EXPORT_SQL = _SQL_LATEST + """
SELECT id, code, name, level, is_deleted, last_modify_time FROM l"""

AREA_PARTITION_INSERT_SQL = "SELECT id, code, name, last_modify_time, level FROM area_rows"

TABLE_SYNC_DAILY_SQL = """SELECT id, code, name, cid, pid, create_time, create_user, last_modify_time, last_modify_user,
  substr(code, 1, 4) || '00' AS parent_code, level, is_deleted FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY last_modify_time DESC, code DESC, name DESC, cid DESC,
    pid DESC, create_time DESC, create_user DESC NULLS LAST, last_modify_user DESC NULLS LAST, level DESC,
    is_deleted DESC) AS k
  FROM area_rows WHERE last_modify_time IS NOT NULL) WHERE k = 1"""

AREA_DAILY_APPEND_SQL = """SELECT id, code, name, cid, pid, create_time, create_user, last_modify_time, last_modify_user,
  substr(code, 1, 4) || '00' AS parent_code, level, is_deleted
FROM area_rows WHERE is_deleted = 1 AND last_modify_time IS NOT NULL"""

_CUT = "TIMESTAMPTZ '2024-03-16 00:00:00+00'"
AREA_CELLS_MUTATE_SQL = ("WITH " + _sql_latest("bl", f"is_deleted = 0 AND last_modify_time < {_CUT}") + ", "
                         + _sql_latest("pl", f"last_modify_time >= {_CUT}") + ", " + _sql_latest("al") + ", "
                         + _sql_cells("bc", "bl") + ", " + _sql_cells("pc", "pl") + """
SELECT * FROM (
  SELECT * FROM bc WHERE NOT EXISTS (SELECT 1 FROM pc WHERE pc.row_key = bc.row_key AND pc.family = bc.family
                                     AND pc.qualifier = bc.qualifier)
  UNION ALL SELECT * FROM pc)
WHERE row_key NOT IN (SELECT CAST(id AS VARCHAR) FROM al WHERE is_deleted = 1)""")

AREA_PATHS_SQL = """WITH RECURSIVE a AS (SELECT id, r.pid AS pid, r.name AS name FROM (
    SELECT id, arg_max({'pid': pid, 'name': name}, (coalesce(last_modify_time, TIMESTAMPTZ '0001-01-01'), pid, name)) AS r
    FROM area_rows GROUP BY id)),
t AS (SELECT id, 1 AS depth, id AS root_id, name AS path FROM a WHERE pid = 0 OR pid NOT IN (SELECT id FROM a)
  UNION ALL SELECT a.id, t.depth + 1, t.root_id, t.path || '/' || a.name FROM a JOIN t ON a.pid = t.id AND a.pid <> 0)
SELECT id, name, depth, root_id, path FROM a LEFT JOIN t USING (id)"""
