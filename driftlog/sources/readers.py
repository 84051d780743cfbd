"""Readers for delimited text, JSON lines, CSV and catalog tables."""

from __future__ import annotations

import re
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from driftlog.sources.sinks import CSV_TEXT


def read_delimited(spark: SparkSession, path: str, sep: str, schema: T.StructType,
                   keep_trailing: bool = False) -> DataFrame:
    """Text files (or globs) split on ``sep`` and typed by position.

    Fields convert with ``try_cast``, so a bad value becomes NULL instead of
    failing the job; lines with a different field count get ``reject_reason``.
    """
    lines = spark.read.text(path)
    text = F.col("value") if keep_trailing else F.regexp_replace("value", re.escape(sep) + "+$", "")
    parts = F.split(text, re.escape(sep), -1)
    cols = [F.get(parts, i).try_cast(f.dataType).alias(f.name) for i, f in enumerate(schema.fields)]
    reason = F.when(F.size(parts) != len(schema.fields), F.lit(f"expected {len(schema.fields)} fields"))
    return lines.select(*cols, reason.alias("reject_reason"))


def read_json(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """JSON lines; with no schema it is inferred (one extra pass over the data)."""
    r = spark.read
    return (r.schema(schema) if schema is not None else r).json(path)


def read_csv(spark: SparkSession, path: str, header: bool = True, sep: str = ",",
             schema: T.StructType | None = None, infer: bool = False) -> DataFrame:
    r = spark.read.option("header", header).option("sep", sep)
    if schema is not None:
        r = r.schema(schema)
    elif infer:
        r = r.option("inferSchema", True)
    return r.csv(path)


def read_csv_export(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Files that ``write_csv`` wrote, with the columns of ``schema`` taken by their header names.

    Quoted values may span lines, so a file is read by one task; exports should have many files.
    """
    empty = uuid.uuid4().hex  # stands for "" while NULL is the unquoted empty field
    rows = (spark.read.options(**CSV_TEXT).option("emptyValue", empty)
            .option("multiLine", True).option("enforceSchema", False).csv(path))
    text = {f.name: F.when(F.col(f.name) != empty, F.col(f.name)).when(F.col(f.name) == empty, F.lit("")) for f in schema}
    return rows.select(*[text[f.name].cast(f.dataType).alias(f.name) for f in schema])


def query_tables(spark: SparkSession, sql: str, views: dict[str, DataFrame] | None = None) -> DataFrame:
    """Run SQL over catalog tables plus the given DataFrames as temporary views."""
    for name, df in (views or {}).items():
        df.createOrReplaceTempView(name)
    return spark.sql(sql)


def list_columns(spark: SparkSession, table: str) -> list[tuple[str, str]]:
    """(name, type) of a catalog table's columns."""
    return [(c.name, c.dataType) for c in spark.catalog.listColumns(table)]
