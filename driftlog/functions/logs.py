"""Cluster service-log records: the level gate, strict JSON objects and their fields."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from driftlog.functions.times import service_time

# Level words a raw log line must contain (case-sensitive, anywhere) to be parsed.
LEVEL_WORDS = ["INFO", "WARN", "ERROR", "DEBUG", "FATAL"]

LOG_FIELDS = ["hostname", "servicename", "time", "logtype", "loginfo"]


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def has_level_word(value) -> Column:
    return _col(value).rlike("|".join(LEVEL_WORDS))


def json_object(value) -> Column:
    """The text parsed as a Variant when it is exactly one JSON object, else NULL.

    The parser accepts trailing text after a complete value, so the text is parsed as the only
    element of an array; it must start with ``{`` and end with ``}`` (outer whitespace allowed).
    """
    v = _col(value)
    shaped = v.rlike(r"^\s*\{") & v.rlike(r"\}\s*\z")
    listed = F.try_parse_json(F.concat(F.lit("["), v, F.lit("]")))
    single = F.try_variant_get(listed, "$[1]", "variant").isNull()
    return F.when(shaped & single, F.try_variant_get(listed, "$[0]", "variant"))


def field_text(variant: Column, name: str) -> Column:
    """A top-level field as text (numbers and nested values as their JSON text); absent or null is NULL."""
    return F.try_variant_get(variant, f"$.{name}", "string")


def log_fields(variant: Column, zone: str = "UTC") -> dict[str, Column]:
    out = {f: field_text(variant, f) for f in LOG_FIELDS}
    out["event_time"] = service_time(out["time"], zone)
    return out


def insert_closing_quote(value) -> Column:
    """Insert one double quote before the last ``}`` of the text (the text unchanged if it has none)."""
    v = _col(value)
    pos = F.length(v) - F.instr(F.reverse(v), "}") + 1
    return F.when(F.instr(v, "}") > 0,
                  F.concat(F.substring(v, F.lit(1), pos - 1), F.lit('"'), F.substring(v, pos, F.length(v))))


def tokens(value, sep: str = " ") -> Column:
    """Tokens of a text split on single separators, empty tokens dropped, case kept."""
    return F.filter(F.split(_col(value), re.escape(sep), -1), lambda t: t != "")
