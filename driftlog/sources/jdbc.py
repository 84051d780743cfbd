"""Database tables over JDBC: parallel staging and a single MERGE for upserts.

Rows never pass through the Spark driver: executors write the staging table
in parallel, and one MERGE statement, run in one transaction, moves them into
the target. A failed statement rolls back and raises.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from driftlog.sources.sinks import write_jdbc


def _execute(spark: SparkSession, url: str, statements: list[str], properties: dict | None = None) -> None:
    jvm = spark.sparkContext._jvm
    props = jvm.java.util.Properties()
    for k, v in (properties or {}).items():
        props.setProperty(k, str(v))
    conn = jvm.java.sql.DriverManager.getConnection(url, props)
    try:
        conn.setAutoCommit(False)
        stmt = conn.createStatement()
        try:
            for sql in statements:
                stmt.execute(sql)
            conn.commit()
        except Exception:
            conn.rollback()
            raise
        finally:
            stmt.close()
    finally:
        conn.close()


def merge_statement(target: str, staging: str, keys: list[str], columns: list[str]) -> str:
    """MERGE that inserts new keys and replaces every column of existing keys."""
    on = " AND ".join(f"t.{k} = s.{k}" for k in keys)
    sets = ", ".join(f"{c} = s.{c}" for c in columns if c not in keys)
    cols = ", ".join(columns)
    vals = ", ".join(f"s.{c}" for c in columns)
    update = f" WHEN MATCHED THEN UPDATE SET {sets}" if sets else ""
    return (f"MERGE INTO {target} t USING {staging} s ON {on}{update} "
            f"WHEN NOT MATCHED THEN INSERT ({cols}) VALUES ({vals})")


def jdbc_upsert(spark: SparkSession, df: DataFrame, url: str, target: str, keys: list[str],
                staging: str | None = None, properties: dict | None = None, batchsize: int = 2000) -> None:
    """Upsert ``df`` (unique keys) into an existing database table by one staged MERGE."""
    staging = staging or f"{target}_staging"
    write_jdbc(df, url, staging, "overwrite", batchsize, properties)
    _execute(spark, url, [merge_statement(target, staging, keys, df.columns)], properties)
