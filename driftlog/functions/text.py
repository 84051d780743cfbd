"""Text cleanup expressions."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

NUL = "\u0000"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_trailing(col, sep: str = ",") -> Column:
    """Remove every trailing separator, so an empty last field does not count as a field."""
    return F.regexp_replace(_col(col), re.escape(sep) + "+$", "")


def fields(col, sep: str = ",", keep_trailing: bool = False) -> Column:
    """Split a delimited line into its fields (all kept, even empty ones in the middle)."""
    c = _col(col) if keep_trailing else strip_trailing(col, sep)
    return F.split(c, re.escape(sep), -1)


def replace_nul(col, trim_if_changed: bool = False) -> Column:
    """Each NUL becomes a space; optionally a value that held a NUL is then trimmed."""
    c = _col(col)
    replaced = F.translate(c, NUL, " ")
    if not trim_if_changed:
        return replaced
    return F.when(F.instr(c, NUL) > 0, F.trim(replaced)).otherwise(c)


# Characters removed before a value is spliced into a statement: CR, LF, tab,
# backspace, form feed, double and single quotes, backslash, square brackets,
# and the two-character sequence pipe-slash.
_SCRUB_PATTERN = r"\|/|[\r\n\t\x08\f\"'\\\[\]]"


def scrub_text(col) -> Column:
    return F.regexp_replace(_col(col), _SCRUB_PATTERN, "")


def digits_only(col) -> Column:
    """True when the text is one or more ASCII digits and nothing else."""
    return _col(col).rlike(r"^[0-9]+\z")


def keep_numeric(col) -> Column:
    """Digit-only text as bigint, else NULL (a sign, point or letter rejects)."""
    c = _col(col)
    return F.when(digits_only(c), c.try_cast("bigint"))


def plain_number(col) -> Column:
    """Digits with an optional decimal part as double, else NULL."""
    c = _col(col)
    return F.when(c.rlike(r"^[0-9]+(\.[0-9]+)?\z"), c.try_cast("double"))


def split_region(col) -> dict[str, Column]:
    """Province, city, ISP from parts 3-5 of a five-part pipe string; otherwise empty."""
    parts = F.split(_col(col), r"\|", -1)
    ok = F.size(parts) == 5
    return {
        name: F.when(ok, F.get(parts, i)).otherwise(F.lit(""))
        for name, i in (("province", 2), ("city", 3), ("isp", 4))
    }


def parent_code(col) -> Column:
    """Parent area code: the first four characters plus ``00``."""
    return F.concat(F.substring(_col(col), 1, 4), F.lit("00"))
