"""Document rates that bring the expected tokens of each domain to target weights.

A word classifier learned from a labelled table gives every document a probability for each domain.
Nonnegative rates (how often training should see a document) then solve a least-squares problem:
the expected tokens of each domain, summed over all documents, should equal the domain's target share of
all tokens.  Projected gradient steps find them: all rates start at 1, each step moves every document's rate
against the gradient, and rates below 0 become 0.  The gradient of a document's rate is its probabilities times one
number per domain, so a step needs only the domains' totals from the whole table, and the driver never holds
anything by document.

A text counts as having or lacking each telling word, so a null or empty text is one that lacks them all.  A
document without words has rate 1.  Domains without labelled rows can't be told apart and are left out, and the others'
targets scaled up; if no row is labelled, all rates are 1.
"""

from __future__ import annotations

import functools
import math
import operator

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from driftlog.llm.tables import stored
from driftlog.session import table


def _words(text: str) -> Column:
    return F.split(F.translate(text, "\t\n\x0b\x0c\r", "     "), " ")


def learn_words(docs: DataFrame, labelled: DataFrame, domains: list[str], *, features: int,
                sample: int) -> tuple[DataFrame, dict[str, float]]:
    """The words that tell domains apart best, with what each adds to a domain's log odds, and the log odds of a text
    that has none of them, for every domain with labelled rows.

    At most ``sample`` labelled rows (with the smallest hash of their id) are used.
    """
    rows = labelled.where(F.col("domain").isin(domains)).orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample)
    rows = stored(docs.select("doc_id", "text").join(rows, "doc_id"), "labelled_texts")
    sizes = {r["domain"]: r["count"] for r in rows.groupBy("domain").count().collect()}
    total = sum(sizes.values())
    counted = rows.select("domain", F.explode(F.array_distinct(_words("text"))).alias("word")).where("word != ''")
    seen = [F.count(F.when(F.col("domain") == d, 1)).alias(f"n{k}") for k, d in enumerate(domains)]
    rate = lambda k: (F.col(f"n{k}") + 0.5) / (sizes.get(domains[k], 0) + 1.0)
    overall = (functools.reduce(operator.add, [F.col(f"n{k}") for k in range(len(domains))]) + 0.5) / (total + 1.0)
    odds = [F.log(rate(k) / overall) for k in range(len(domains))]
    told = functools.reduce(operator.add, [rate(k) * sizes.get(d, 0) / max(total, 1) * odds[k] for k, d in enumerate(domains)])
    lacks = [F.log((1 - rate(k)) / (1 - overall)) for k in range(len(domains))]
    top = F.greatest(*[F.abs(F.col(f"o{k}")) for k in range(len(domains))], F.lit(0.0))
    words = (counted.groupBy("word").agg(*seen)
             .select("word", told.alias("told"), *[o.alias(f"o{k}") for k, o in enumerate(odds)],
                     *[x.alias(f"a{k}") for k, x in enumerate(lacks)])
             # Weak signs of common words, and chance signs of rare ones, would add up in long texts.
             .where((top >= 1) & (2 * total * F.col("told") >= 20))
             .orderBy(F.desc("told"), "word").limit(features).drop("told"))
    words = stored(words, "domain_words")
    none = words.agg(*[F.coalesce(F.sum(f"a{k}"), F.lit(0.0)) for k in range(len(domains))]).first()
    known = {d: math.log(sizes[d] / total) + none[k] for k, d in enumerate(domains) if sizes.get(d)}
    return words.select("word", *[(F.col(f"o{k}") - F.col(f"a{k}")).alias(f"o{k}") for k in range(len(domains))]), known


def domain_shares(docs: DataFrame, words: DataFrame, odds: dict[str, float]) -> DataFrame:
    """doc_id, n_words and the probability of each domain (p0, p1, ...) for every document."""
    domains = range(len(odds))
    tokens = docs.select("doc_id", F.explode_outer(_words("text")).alias("word"))
    found = (tokens.join(F.broadcast(words), "word", "left").groupBy("doc_id")
             .agg(F.count(F.when(F.col("word") != "", 1)).alias("n_words"),
                  *[F.coalesce(F.sum(f"o{k}"), F.lit(0.0)).alias(f"s{k}") for k in domains]))
    score = [F.col(f"s{k}") + base for k, base in enumerate(odds.values())]
    top = F.greatest(*score) if len(score) > 1 else score[0]
    scored = found.select("doc_id", "n_words", *[F.exp(x - top).alias(f"e{k}") for k, x in enumerate(score)])
    total = functools.reduce(operator.add, [F.col(f"e{k}") for k in domains])
    return scored.select("doc_id", "n_words", *[(F.col(f"e{k}") / total).alias(f"p{k}") for k in domains])


def fitted_rates(shares: DataFrame, targets: list[float], *, tolerance: float = 0.002, most_steps: int = 100) -> DataFrame:
    """``shares`` with the ``rate`` of each document, for target shares of all words by domain.

    Each step tries the plain gradient and some lengths of the gradient scaled by the products of the domains'
    probabilities over documents with a rate above 0, which reaches far where domains overlap, too. The one that brings
    the shares closest is taken. Steps end when each share is met to ``tolerance``, or, where no rates meet the
    targets, when the squared distance falls by less than a thousandth.
    """
    domains, goal, n, rate = range(len(targets)), np.array(targets), F.col("n_words"), F.col("rate")
    words = shares.agg(F.sum(n)).first()[0] or 1

    def moved(step):
        return F.greatest(rate - functools.reduce(operator.add, [F.col(f"p{k}") * float(x) for k, x in enumerate(step)]), F.lit(0.0))

    def sums(rated, values):
        """The totals of ``values`` for each word of the table."""
        return np.array([x or 0.0 for x in rated.agg(*[F.sum(n * v) for v in values]).first()]) / words

    rated, plain = shares.withColumn("rate", F.lit(1.0)), None
    for count in range(1, most_steps + 1):
        now = sums(rated, [F.col(f"p{k}") * rate for k in domains]
                   + [F.when(rate > 0, F.col(f"p{j}") * F.col(f"p{k}")).otherwise(0.0) for j in domains for k in domains])
        miss, products = now[:len(goal)] - goal, now[len(goal):].reshape(len(goal), -1)
        if (np.abs(miss) <= tolerance * np.maximum(goal, 0.001)).all() or not products.any():
            break
        plain = plain or 1 / np.linalg.eigvalsh(products)[-1]  # over all documents: the longest step that can't overshoot
        steps = [np.linalg.solve(products + least * np.eye(len(goal)), miss) / part for least in (1e-6, 1e-3) for part in (1, 4, 16, 64)]
        steps += [plain * miss, 8 * plain * miss]
        tried = sums(rated, [F.col(f"p{k}") * moved(step) for step in steps for k in domains]).reshape(len(steps), -1) - goal
        best = int(np.argmin((tried**2).sum(axis=1)))
        if (tried[best]**2).sum() > 0.999 * (miss**2).sum():
            break
        rated = rated.withColumn("rate", moved(steps[best]))
        if count % 8 == 0:
            rated = stored(rated, "document_rates")  # keeps the expression of a rate short
    return rated.withColumn("rate", F.when(n > 0, rate).otherwise(1.0))


def reached_shares(rates: DataFrame) -> DataFrame:
    """The share of all words that each ``domain`` has under the rates that ``mixed_rates`` returns."""
    total = rates.agg(F.sum("n_words").alias("total"))
    return (rates.select("n_words", "rate", F.explode("domains").alias("domain", "p")).groupBy("domain")
            .agg(F.sum(F.col("n_words") * F.col("rate") * F.col("p")).alias("words")).crossJoin(F.broadcast(total))
            .select("domain", (F.col("words") / F.col("total")).alias("share")))


def mixed_rates(docs: DataFrame, labelled: DataFrame, targets: dict[str, float], *, features: int = 2000,
                sample: int = 20_000) -> DataFrame:
    """doc_id, n_words, domains (map of probabilities) and rate of every document.

    ``docs`` has doc_id and text, ``labelled`` doc_id and domain, ``targets`` the wanted share of all words by domain.
    """
    names = sorted(targets)
    words, known = learn_words(docs, labelled, names, features=features, sample=sample)
    if not known:
        return docs.select("doc_id", F.size(F.filter(_words("text"), lambda w: w != "")).cast("long").alias("n_words"),
                           F.lit(None).cast("map<string,double>").alias("domains"), F.lit(1.0).alias("rate"))
    kept = words.select("word", *[F.col(f"o{names.index(d)}").alias(f"o{k}") for k, d in enumerate(known)])
    scale = sum(targets[d] for d in known)
    found = stored(domain_shares(docs, kept, known), "domain_shares")
    rates = fitted_rates(found, [targets[d] / scale for d in known])
    domains = F.create_map(*[x for k, d in enumerate(known) for x in (F.lit(d), F.col(f"p{k}"))])
    return rates.select("doc_id", "n_words", domains.alias("domains"), "rate")


#: Wanted shares of all words: mostly sound text, a little of what is poor or hostile.
CONTENT_TARGETS = {"sound": 0.93, "poor": 0.05, "toxic": 0.02}


def content_labels(labels: DataFrame) -> DataFrame:
    """The domain of each labelled document."""
    return labels.select("doc_id", F.when(F.col("toxic") == 1, "toxic").when(F.col("quality") == 0, "poor")
                         .when(F.col("quality") == 1, "sound").alias("domain"))


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Rates of every row of ``documents`` for ``CONTENT_TARGETS``."""
    return mixed_rates(table(spark, folder, "documents"), content_labels(table(spark, folder, "labels")), CONTENT_TARGETS)
