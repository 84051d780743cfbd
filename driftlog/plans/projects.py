"""Project-registry documents: participants per project, and API envelopes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from driftlog.session import table, result_path
from driftlog.sources.sinks import write_snapshot

PARTY_COLUMNS = ["PRJNAME", "CORPNAME", "CORPCODE", "CORPTYPENUM", "CORPLEADER",
                 "CORPLEADERCARDTYPE", "CORPLEADERCARDNUM", "CORPLEADERPHONE"]

# Role and card type given to a project's owner company.
OWNER_ROLE = "建设单位"
OWNER_CARD_TYPE = "身份证"


def projects(docs: DataFrame, data: str = "data") -> DataFrame:
    """One row per project element of every response (empty or NULL arrays add nothing)."""
    return docs.select(F.inline(F.col(data)))


def flatten_parties(docs: DataFrame) -> DataFrame:
    """Distinct participants per project plus each project's owner company."""
    prj = projects(docs)
    participants = prj.select("PRJNAME", F.inline("SUBSET")).select(*PARTY_COLUMNS)
    owners = prj.select(
        "PRJNAME", F.col("BUILDCORPNAME").alias("CORPNAME"), F.col("BUILDCORPCODE").alias("CORPCODE"),
        F.lit(OWNER_ROLE).alias("CORPTYPENUM"), F.col("BUILDERCORPLEADER").alias("CORPLEADER"),
        F.lit(OWNER_CARD_TYPE).alias("CORPLEADERCARDTYPE"),
        F.col("BUILDERCORPLEADERIDCARD").alias("CORPLEADERCARDNUM"),
        F.col("BUILDERCORPLEADERPHONE").alias("CORPLEADERPHONE"))
    return participants.unionByName(owners).distinct()


def unwrap_payload(envelopes: DataFrame, col: str, field: str, item_schema: T.StructType,
                   keep: list[str] | None = None) -> DataFrame:
    """One row per item of the JSON array held as text in ``field`` of the JSON envelope ``col``.

    Envelope fields named in ``keep`` are carried to every item row; an
    envelope whose payload is not an array of objects yields no rows.
    """
    keep = keep or []
    env_schema = T.StructType([T.StructField(k, T.StringType()) for k in keep] +
                              [T.StructField(field, T.StringType())])
    env = envelopes.select(F.from_json(col, env_schema).alias("__e"))
    items = F.from_json(F.col(f"__e.{field}"), T.ArrayType(item_schema))
    return env.select(*[F.col(f"__e.{k}").alias(k) for k in keep], F.inline(items))


def project_parties(spark: SparkSession, folder: str) -> DataFrame:
    """Flatten the project documents and overwrite the participants table."""
    out = flatten_parties(table(spark, folder, "project_docs"))
    return spark.read.parquet(write_snapshot(out, result_path(spark, folder, "tables", "project_parties")))


PROJECT_PARTIES_SQL = f"""WITH p AS (SELECT unnest(data) AS d FROM project_docs),
s AS (SELECT d.PRJNAME AS PRJNAME, unnest(d.SUBSET) AS c FROM p)
SELECT DISTINCT * FROM (
  SELECT PRJNAME, c.CORPNAME, c.CORPCODE, c.CORPTYPENUM, c.CORPLEADER, c.CORPLEADERCARDTYPE,
         c.CORPLEADERCARDNUM, c.CORPLEADERPHONE FROM s
  UNION ALL
  SELECT d.PRJNAME, d.BUILDCORPNAME, d.BUILDCORPCODE, '{OWNER_ROLE}', d.BUILDERCORPLEADER, '{OWNER_CARD_TYPE}',
         d.BUILDERCORPLEADERIDCARD, d.BUILDERCORPLEADERPHONE FROM p)"""
