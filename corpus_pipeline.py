"""From raw documents to a weighted training corpus, in stages that each write their result.

Every stage takes the documents that the one before kept and returns them with the same columns; the
last adds ``rate``, how often training should see a document.  ``folder`` holds the tables
``documents``, ``benchmark`` and ``labels``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from driftlog.llm.domain_mix import CONTENT_TARGETS, content_labels, mixed_rates
from driftlog.llm.edit_search import find_items
from driftlog.llm.jaccard_join import similar_groups
from driftlog.llm.language_filters import UNDETERMINED, LanguageFilters
from driftlog.llm.site_lines import without_boilerplate
from driftlog.llm.tables import stored
from driftlog.session import table

#: Texts that the filters didn't learn from score 0.63 or more in their language, random letters below 0.03.
LEAST_SCORE = 0.3


def keep_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents without letters and those whose n-grams are mostly foreign to every language in the table."""
    filters = LanguageFilters.fit(docs)
    found = docs.withColumn("__language", filters.column("text"))
    return found.where((F.col("__language.lang") != UNDETERMINED) & (F.col("__language.score") >= LEAST_SCORE)).select(*docs.columns)


def drop_boilerplate(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take lines that many sites share out of all documents but one; documents that this empties go."""
    found = without_boilerplate(docs).where((F.col("lines_removed") == 0) | (F.trim("text", F.lit(" \t\n\v\f\r")) != ""))
    return found.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of each group that shares 80 % of its five-word shingles.

    Of rows that share an id, one stays; rows without an id all stay.
    """
    groups = stored(similar_groups(docs, size=5, percent=80), "near_copies")
    left = docs.join(groups.where("doc_id != component_id").select("doc_id").distinct(), "doc_id", "left_anti").select(*docs.columns)
    again = stored(groups.where("doc_id is not null").groupBy("doc_id").count().where("count > 1").select("doc_id"), "repeated_ids")
    if again.isEmpty():
        return left
    return left.join(again, "doc_id", "left_anti").select(*docs.columns).unionByName(
        left.join(again, "doc_id", "left_semi").dropDuplicates(["doc_id"]).select(*docs.columns))


def drop_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a near copy of a benchmark item."""
    leaks = stored(find_items(docs, table(spark, folder, "benchmark")).select("doc_id").distinct(), "leaks")
    return docs.join(leaks, "doc_id", "left_anti").select(*docs.columns)


def mix_domains(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Add the rate that brings sound, poor and toxic text to their target shares;
    no document goes, but training skips those with rate 0."""
    rates = mixed_rates(docs, content_labels(table(spark, folder, "labels")), CONTENT_TARGETS)
    return docs.join(rates.select("doc_id", "rate").distinct(), "doc_id").select(*docs.columns, "rate")


STAGES = [
    ("language identification", keep_languages),
    ("line de-duplication", drop_boilerplate),
    ("near-copy removal", drop_near_copies),
    ("benchmark decontamination", drop_leaks),
    ("domain mixing", mix_domains),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the table ``documents``."""
    docs = table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "_"))
    return docs
