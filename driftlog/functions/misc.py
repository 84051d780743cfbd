"""Further column expressions: time shifting and per-element array work."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from driftlog.functions.times import format_time, parse_time


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def shift_time(text, seconds: int, fmt: str = "yyyy-MM-dd HH:mm:ss", zone: str = "UTC") -> Column:
    """Shift a textual time by ``seconds`` and format it back (invalid text gives NULL)."""
    ts = parse_time(text, fmt, zone)
    return format_time(ts + F.make_interval(secs=F.lit(seconds)), fmt, zone)


def map_array(col, fn) -> Column:
    """Transform every element of an array column with a column function."""
    return F.transform(_col(col), fn)
