"""Search keys for worker names: CJK characters replaced by their pinyin initial.

No pinyin dictionary ships with the library: Spark's Chinese collation sorts characters by pinyin,
so the initial of a character follows from its place among the first characters of all initials.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from driftlog.operators.sizing import broadcast_if_small
from driftlog.plans.site import ATTENDANCE_FIELDS, ENTRY_FIELDS, ROSTER_FIELDS, split_checked
from driftlog.session import table

#: The first character of each initial in pinyin order.
FIRST_OF_INITIAL = {
    "A": "吖", "B": "八", "C": "嚓", "D": "咑", "E": "妸", "F": "发", "G": "旮", "H": "铪", "J": "丌", "K": "咔",
    "L": "垃", "M": "妈", "N": "拏", "O": "噢", "P": "妑", "Q": "七", "R": "呥", "S": "仨", "T": "他", "W": "屲",
    "X": "夕", "Y": "丫", "Z": "帀"}


def initials_table(spark: SparkSession) -> DataFrame:
    """(char, initial) for all characters from U+4E00 to U+9FA5, by their place in pinyin order."""
    chars = spark.range(0x4E00, 0x9FA6).select(F.decode(F.unhex(F.hex("id")), "UTF-16BE").alias("char"))
    place = F.collate("char", "zh")
    initial = F.lit("A")
    for letter, first in FIRST_OF_INITIAL.items():
        initial = F.when(place >= F.collate(F.lit(first), "zh"), F.lit(letter)).otherwise(initial)
    return chars.select("char", initial.alias("initial"))


def name_initials(names: DataFrame, col: str, char_map: DataFrame, out: str = "search_key",
                  max_map_rows: int = 100_000) -> DataFrame:
    """Distinct trimmed names with their search key.

    Each CJK character (U+4E00-U+9FA5) found in ``char_map`` becomes its upper-case
    initial; other characters stay. Keys are computed once per distinct name:
    names are split into positioned characters, joined to the (size-checked,
    broadcast) character table, and reassembled in order.
    """
    distinct = names.select(F.trim(F.col(col)).alias("name")).where(F.col("name").isNotNull()).distinct()
    chars = distinct.select("name", F.posexplode(F.split("name", "")).alias("pos", "char"))
    cmap = broadcast_if_small(char_map.select("char", F.upper("initial").alias("initial")), max_map_rows)
    cjk = F.col("char").rlike("^[一-龥]$")
    mapped = (chars.join(cmap, "char", "left")
                   .select("name", "pos", F.when(cjk, F.coalesce("initial", "char")).otherwise(F.col("char"))
                           .alias("c")))
    keys = mapped.groupBy("name").agg(F.array_sort(F.collect_list(F.struct("pos", "c"))).alias("__cs"))
    keyed = keys.select("name", F.array_join(F.transform("__cs", lambda x: x["c"]), "").alias(out))
    return distinct.join(keyed, "name", "left").select(
        "name", F.coalesce(F.col(out), F.lit("")).alias(out))


def worker_names(spark: SparkSession, folder: str) -> DataFrame:
    """Worker names from all three site feeds (accepted lines only)."""
    lines = table(spark, folder, "site_lines")
    picks = []
    for feed, cols, name_col in (("attendance", ATTENDANCE_FIELDS, "name"),
                                 ("entry", ENTRY_FIELDS, "worker_name"),
                                 ("roster", ROSTER_FIELDS, "name")):
        parts = split_checked(lines.where(F.col("feed") == feed), len(cols))
        picks.append(parts.where(F.col("reject_reason").isNull())
                          .select(F.translate(F.get(F.col("__f"), cols.index(name_col)), "\u0000", " ")
                                  .alias("name")))
    out = picks[0]
    for p in picks[1:]:
        out = out.unionByName(p)
    return out


def name_initials_job(spark: SparkSession, folder: str) -> DataFrame:
    """Worker names of the site feeds with their pinyin-initial search keys."""
    return name_initials(worker_names(spark, folder), "name", initials_table(spark))
