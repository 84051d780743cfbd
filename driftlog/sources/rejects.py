"""Rejected-row tables: every rejected input row with the time, the job and a reason."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def with_reject_reason(df: DataFrame, rules: list[tuple]) -> DataFrame:
    """Add ``reject_reason``: the message of the first rule whose condition holds (else NULL)."""
    reason = None
    for cond, message in rules:
        c = F.coalesce(cond, F.lit(False))
        reason = F.when(c, F.lit(message)) if reason is None else reason.when(c, F.lit(message))
    return df.withColumn("reject_reason", reason)


def write_rejects(rejected: DataFrame, path: str, job: str) -> str:
    """Write rejected rows (with their ``reject_reason``) plus the job name and time.

    ``path`` belongs to one input or batch, so running it again replaces its rejects.
    """
    (rejected.withColumn("job", F.lit(job)).withColumn("rejected_at", F.current_timestamp())
     .write.mode("overwrite").parquet(path))
    return path
