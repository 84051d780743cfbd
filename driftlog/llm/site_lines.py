r"""Removal of boilerplate lines that many sites share.

HyperLogLog sketches of the sites that carry each line are built per task and merged; lines whose
estimate comes near the threshold get an exact count, which decides.  A boilerplate line stays in the
document with the smallest id and goes from all others.

Lines are split at ``\n`` and compared without surrounding white space.  Lines shorter than
``short_chars`` also repeat by chance, so they need twice as many sites; blank lines always stay.  A null
source counts as one site of its own; null and empty texts stay as they are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from driftlog.llm.tables import stored
from driftlog.session import table


SPACE = " \t\r\v\f"


def _bare(line) -> Column:
    """A line without the white space around it; in CRLF texts each line ends with a carriage return."""
    return F.trim(line, F.lit(SPACE))


def _key(line: Column) -> Column:
    return F.xxhash64(_bare(line))


def boilerplate_lines(docs: DataFrame, *, min_sites: int = 10, short_chars: int = 15, lg_k: int = 12) -> DataFrame:
    """Hash (``line``) and smallest doc_id (``first_doc``) of each line on at least ``min_sites`` distinct sources."""
    lines = (docs.select("doc_id", F.coalesce("source", F.lit("")).alias("site"), F.explode(F.split("text", "\n")).alias("l"))
             .where(_bare("l") != "")
             .select("doc_id", "site", _key(F.col("l")).alias("line"),
                     F.when(F.length(_bare("l")) < short_chars, 2 * min_sites).otherwise(min_sites).alias("needed")))
    spread = (lines.groupBy("line", "needed")
              .agg(F.hll_sketch_estimate(F.hll_sketch_agg("site", lg_k)).alias("sites"), F.min("doc_id").alias("first_doc")))
    margin = 4 * 1.04 / 2 ** (lg_k / 2)
    spread = stored(spread.where(F.col("sites") >= F.col("needed") * (1 - margin) - 1), "line_spread")
    exact = (lines.join(spread.select("line"), "line", "left_semi").groupBy("line")
             .agg(F.countDistinct("site").alias("exact")))
    return spread.join(exact, "line").where(F.col("exact") >= F.col("needed")).select("line", "first_doc")


def without_boilerplate(docs: DataFrame, **limits) -> DataFrame:
    """``docs`` with cleaned ``text`` and the number of lines taken out of it as ``lines_removed``."""
    found = boilerplate_lines(docs, **limits)
    hits = (docs.select("doc_id", F.explode(F.split("text", "\n")).alias("l")).select("doc_id", _key(F.col("l")).alias("line"))
            .join(found, "line").where(F.col("doc_id") != F.col("first_doc"))
            .groupBy(F.col("doc_id").alias("__doc")).agg(F.collect_set("line").alias("__lines")))
    lines = F.split("text", "\n")
    left = F.filter(lines, lambda line: ~F.array_contains("__lines", _key(line)))
    hit = F.col("__lines").isNotNull()
    return (docs.join(hits, docs["doc_id"].eqNullSafe(hits["__doc"]), "left")
            .withColumn("lines_removed", F.when(hit, F.size(lines) - F.size(left)).otherwise(0))
            .withColumn("text", F.when(hit, F.array_join(left, "\n")).otherwise(F.col("text")))
            .select(*[c for c in docs.columns if c != "lines_removed"], "lines_removed"))


def document_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every row of ``documents`` without cross-site boilerplate."""
    return without_boilerplate(table(spark, folder, "documents")).select("doc_id", "lines_removed", "text")
