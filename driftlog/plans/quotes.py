"""Archived stock quote-feed lines to a typed quote table with five bid and ask levels.

A feed line looks like ``var hq_str_<code>="<name>,<open>,...,<date>,<time>";``.
The quoted body is taken as a whole and split on commas, so a name holding a
space does not shift the fields; lines with too few fields are rejected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from driftlog.functions.text import keep_numeric, plain_number
from driftlog.functions.times import parse_time
from driftlog.plans.common import load_accepted
from driftlog.session import table

PRICE = "decimal(18,3)"

# Fields of the quoted body, in order, with their types.
QUOTE_FIELDS = (
    [("name", "string"), ("open", PRICE), ("prev_close", PRICE), ("price", PRICE), ("high", PRICE),
     ("low", PRICE), ("bid", PRICE), ("ask", PRICE), ("volume", "bigint"), ("amount", PRICE)]
    + [(f"bid{i}_{k}", t) for i in range(1, 6) for k, t in (("volume", "bigint"), ("price", PRICE))]
    + [(f"ask{i}_{k}", t) for i in range(1, 6) for k, t in (("volume", "bigint"), ("price", PRICE))]
    + [("date", "string"), ("time", "string")]
)


def load_quotes(lines: DataFrame, col: str = "value") -> DataFrame:
    """(code, 32 quote fields, reject_reason, line) per line; the code comes from ``hq_str_<code>=``."""
    text = F.col(col)
    code = F.regexp_extract(text, r"hq_str_([A-Za-z0-9]+)=", 1)
    body = F.regexp_extract(text, r'="([^"]*)"', 1)
    parts = F.split(body, ",", -1)
    fields = [F.get(parts, i).try_cast(t).alias(name) for i, (name, t) in enumerate(QUOTE_FIELDS)]
    reason = (F.when(code == "", F.lit("no quote code"))
               .when(F.size(parts) < len(QUOTE_FIELDS), F.lit(f"fewer than {len(QUOTE_FIELDS)} fields")))
    return lines.select(F.when(code != "", code).alias("code"), *fields, reason.alias("reject_reason"),
                        text.alias("line"))


def quote_feed_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load the archived feed lines into the quote table and keep rejected lines apart."""
    return load_accepted(spark, folder, load_quotes(table(spark, folder, "quote_lines"), "line"), "quotes",
                         ["code", *[name for name, _ in QUOTE_FIELDS]])


def daily_bars(lines: DataFrame, col: str = "value") -> DataFrame:
    """Opening, highest, lowest and closing price, volume and price change of each code and day.

    The feed repeats a stock's volume of the day so far, so the greatest one counts. Lines without a valid
    time or a price above 0 don't count. ``change`` compares the close with that of the code's last day with quotes.
    """
    quote = r'^var hq_str_([^"]*)="([^"]*)"'
    parts = F.split(F.regexp_extract(col, quote, 2), ",", -1)
    of = {name: F.get(parts, i) for i, (name, _) in enumerate(QUOTE_FIELDS)}
    day = F.when(of["date"].rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), of["date"])
    quotes = (lines.where(F.col(col).rlike(quote) & (F.size(parts) >= len(QUOTE_FIELDS)))
              .select(F.regexp_extract(col, quote, 1).alias("code"), day.try_cast("date").alias("day"),
                      parse_time(F.concat_ws(" ", day, of["time"]), "yyyy-MM-dd HH:mm:ss").alias("at"), "archived_at",
                      plain_number(of["price"]).alias("price"), keep_numeric(of["volume"]).alias("volume"))
              .where(F.col("at").isNotNull() & (F.col("price") > 0)))
    order = F.struct("at", "archived_at", "price")
    bars = quotes.groupBy("code", "day").agg(
        F.min_by("price", order).alias("open"), F.max("price").alias("high"), F.min("price").alias("low"),
        F.max_by("price", order).alias("close"), F.max("volume").alias("volume"))
    before = F.lag("close").over(Window.partitionBy("code").orderBy("day"))
    return bars.withColumn("change", F.col("close") / before - 1)


def quote_daily_bars(spark: SparkSession, folder: str) -> DataFrame:
    """Daily price bars of every stock in the archived feed."""
    return daily_bars(table(spark, folder, "quote_lines"), "line")


QUOTE_DAILY_BARS_SQL = """WITH m AS (SELECT archived_at, regexp_extract(line, '^var hq_str_([^"]*)="([^"]*)"', 1) AS code,
    string_split(regexp_extract(line, '^var hq_str_([^"]*)="([^"]*)"', 2), ',') AS f
  FROM quote_lines WHERE regexp_matches(line, '^var hq_str_([^"]*)="([^"]*)"')),
q AS (SELECT code, archived_at, try_strptime(f[31] || ' ' || f[32], '%Y-%m-%d %H:%M:%S') AS t,
    CASE WHEN regexp_full_match(f[4], '[0-9]+(\\.[0-9]+)?') THEN CAST(f[4] AS DOUBLE) END AS price,
    CASE WHEN regexp_full_match(f[9], '[0-9]+') THEN TRY_CAST(f[9] AS BIGINT) END AS volume
  FROM m WHERE len(f) >= 32),
b AS (SELECT code, CAST(t AS DATE) AS day, arg_min(price, (t, archived_at, price)) AS open, max(price) AS high,
    min(price) AS low, arg_max(price, (t, archived_at, price)) AS close, max(volume) AS volume
  FROM q WHERE t IS NOT NULL AND price > 0 GROUP BY ALL)
SELECT *, close / lag(close) OVER (PARTITION BY code ORDER BY day) - 1 AS change FROM b"""
