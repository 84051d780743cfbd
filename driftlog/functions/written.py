"""JSON numbers as they were written: parsers turn 1.50 into 1.5, so numbers pass through them as marked strings."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_STRING = r'"(?:[^"\\]++|\\.)*+"'
_NUMBER = r"(?<![\w.+-])-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?(?![\w.+-])"
# Control characters never stand in valid JSON as they are.
_OPEN, _CLOSE = "\x01", "\x02"


def mark_numbers(text: Column) -> Column:
    """JSON text whose numbers are strings that begin with a mark; strings stay as they are."""
    marked = F.regexp_replace(text, f"({_STRING})|({_NUMBER})", f"$1{_OPEN}$2{_CLOSE}")
    for found, new in ((_OPEN + _CLOSE, ""), (_OPEN, '"\\u0001'), (_CLOSE, '"')):
        marked = F.replace(marked, F.lit(found), F.lit(new))
    return F.when(~F.contains(text, F.lit(_OPEN)) & ~F.contains(text, F.lit(_CLOSE)), marked)


def written_json(json: Column) -> Column:
    """JSON text made from marked values, with the numbers as they were written."""
    return F.regexp_replace(json, r'"\\u0001([^"]*)"', "$1")


def written_text(value: Column) -> Column:
    """A marked Variant as text: a string without quotes, anything else as it was written; null for a JSON null."""
    return written_json(F.ltrim(F.try_variant_get(value, "$", "string"), F.lit(_OPEN)))
