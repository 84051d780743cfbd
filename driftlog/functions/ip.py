"""IPv4 text <-> number, as JVM-side column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Four dot-separated runs of ASCII digits and nothing else; \z (not $) so a
# trailing newline does not pass.
DOTTED_QUAD = r"^[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ip_number(ip) -> Column:
    """Dotted IPv4 text to its 32-bit number a*2^24+b*2^16+c*2^8+d.

    NULL unless the text is exactly four decimal parts, each 0-255, with no
    spaces or other characters.
    """
    ip = _col(ip)
    parts = F.split(ip, r"\.", -1)
    octets = [F.get(parts, i).try_cast("bigint") for i in range(4)]
    in_range = octets[0] <= 255
    for o in octets[1:]:
        in_range = in_range & (o <= 255)
    value = octets[0] * 16777216 + octets[1] * 65536 + octets[2] * 256 + octets[3]
    return F.when(ip.rlike(DOTTED_QUAD) & in_range, value).cast("bigint")


def ip_text(number) -> Column:
    """32-bit number back to canonical dotted text (no leading zeros); NULL stays NULL."""
    n = _col(number)
    octets = [F.shiftright(n, s).bitwiseAND(255).cast("string") for s in (24, 16, 8, 0)]
    return F.when(n.isNotNull(), F.concat_ws(".", *octets))
