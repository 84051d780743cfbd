"""Time parsing and formatting that does not depend on the session time zone.

Text times are parsed in an explicit zone by appending the zone id to the
text. Instants are rendered in an explicit zone through their wall clock in
that zone, built as a zone-less timestamp from epoch arithmetic, so neither
the session zone nor its daylight-saving gaps change the result.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000
MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_MINUTE = 60_000_000


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _session_zone() -> str:
    return SparkSession.active().conf.get("spark.sql.session.timeZone")


def parse_time(text, fmt: str, zone: str = "UTC") -> Column:
    """Parse ``text`` with the Spark datetime pattern ``fmt`` as a wall clock in ``zone``.

    Invalid text gives NULL. If the pattern carries its own offset (``Z``),
    the offset in the text wins and ``zone`` is not used.
    """
    text = _col(text)
    if "Z" in fmt.replace("'Z'", "") or "X" in fmt or "x" in fmt:
        return F.try_to_timestamp(text, F.lit(fmt))
    return F.try_to_timestamp(F.concat(text, F.lit(" " + zone)), F.lit(fmt + " VV"))


def _wall_micros(ts: Column, zone: str) -> Column:
    """Microseconds of the wall clock of ``ts`` in ``zone``, counted as if it were UTC."""
    shifted = ts if zone == "UTC" else F.from_utc_timestamp(ts, zone)
    return F.unix_micros(shifted)


def _wall_parts(ts: Column, zone: str) -> dict[str, Column]:
    """Year, month, day, hour, minute, second and microsecond of the wall clock of ``ts`` in ``zone``."""
    m = _wall_micros(ts, zone)
    days = F.floor(m / MICROS_PER_DAY)
    d = F.date_from_unix_date(days.cast("int"))
    tod = m - days * MICROS_PER_DAY
    return {
        "yyyy": F.year(d), "MM": F.month(d), "dd": F.dayofmonth(d),
        "HH": F.floor(tod / MICROS_PER_HOUR),
        "mm": F.floor(tod / MICROS_PER_MINUTE) % 60,
        "ss": F.floor(tod / 1_000_000) % 60,
        "micros": tod % 1_000_000,
    }


_TOKENS = re.compile(r"yyyy|MM|dd|HH|mm|ss|SSSSSS|SSS|'[^']*'|.", re.S)


def format_time(ts, fmt: str, zone: str = "UTC") -> Column:
    """Render an instant in ``zone`` with a pattern made of yyyy, MM, dd, HH, mm, ss, SSS,
    SSSSSS, quoted text and literal characters.

    Built from epoch arithmetic, so the session zone (and its daylight-saving
    gaps) never shifts the text.
    """
    parts = _wall_parts(_col(ts), zone)
    pieces = []
    for tok in _TOKENS.findall(fmt):
        if tok in ("yyyy", "MM", "dd", "HH", "mm", "ss"):
            pieces.append(F.lpad(parts[tok].cast("string"), len(tok), "0"))
        elif tok == "SSSSSS":
            pieces.append(F.lpad(parts["micros"].cast("string"), 6, "0"))
        elif tok == "SSS":
            pieces.append(F.lpad(F.floor(parts["micros"] / 1000).cast("string"), 3, "0"))
        elif tok.startswith("'"):
            pieces.append(F.lit(tok[1:-1]))
        else:
            pieces.append(F.lit(tok))
    return F.concat(*pieces)


def local_date(ts, zone: str = "UTC") -> Column:
    """Calendar date of an instant in ``zone``."""
    m = _wall_micros(_col(ts), zone)
    return F.date_from_unix_date(F.floor(m / MICROS_PER_DAY).cast("int"))


def hour_start(ts) -> Column:
    """Start of the UTC hour holding the instant."""
    ts = _col(ts)
    return F.timestamp_micros(F.floor(F.unix_micros(ts) / MICROS_PER_HOUR) * MICROS_PER_HOUR)


def day_start(day, zone: str = "UTC") -> Column:
    """Instant at which a calendar date begins in ``zone``."""
    return parse_time(F.date_format(_col(day), "yyyy-MM-dd"), "yyyy-MM-dd", zone)


def time_keys(text, zone: str = "UTC") -> dict[str, Column]:
    """``yyyy-MM-dd HH:mm:ss`` text to epoch millis, ``yyyyMMdd`` day and ``HH`` hour."""
    ts = parse_time(text, "yyyy-MM-dd HH:mm:ss", zone)
    return {
        "ts": ts,
        "epoch_ms": F.unix_millis(ts),
        "day": format_time(ts, "yyyyMMdd", zone),
        "hour": format_time(ts, "HH", zone),
    }


def expand_compact_time(text, zone: str = "UTC") -> Column:
    """``yyyyMMddHHmmss`` to ``yyyy-MM-dd HH:mm:ss``; empty or impossible gives NULL."""
    ts = parse_time(text, "yyyyMMddHHmmss", zone)
    return format_time(ts, "yyyy-MM-dd HH:mm:ss", zone)


def access_time(text) -> Column:
    """Bracketed access-log time ``[MM/dd/yyyy HH:mm:ss Z]`` to an instant.

    Outer spaces and the enclosing brackets are removed first; any other
    layout gives NULL.
    """
    body = F.trim(F.regexp_replace(F.trim(_col(text)), r"^\[|\]$", ""))
    return F.try_to_timestamp(body, F.lit("MM/dd/yyyy HH:mm:ss Z"))


def date_parts(ts, zone: str = "UTC") -> dict[str, Column]:
    d = local_date(ts, zone)
    return {"year": F.year(d), "month": F.month(d), "day": F.dayofmonth(d)}


def service_time(text, zone: str = "UTC") -> Column:
    """Cluster service-log time ``yyyy-MM-dd HH:mm:ss,SSS``."""
    return parse_time(text, "yyyy-MM-dd HH:mm:ss,SSS", zone)
