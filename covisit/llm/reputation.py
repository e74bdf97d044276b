"""Url filtering by rules, then by the reputation of hosts.

Labelled pages give each host a number of good and bad outcomes.  Most hosts
have few, so their rates are shrunk: the posterior of the suffix is the prior
of the registered domain, whose posterior is the prior of the host.  How
strongly each level shrinks is estimated from the spread of the rates between
the members of one parent (beta-binomial, method of moments).  A url is
blocked when the lower bound of its host's bad rate exceeds a limit.

Anyone can register a name under a public suffix such as ``com`` or ``co.uk``,
so names under one suffix share no more than its prior.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from covisit.llm.common import saved, table

#: Action, host and path prefix of each rule.
RULES = (("allow", "com", "/"), ("block", "example.com", "/en/"), ("allow", "www.example.com", "/en/"),
         ("block", "net", "/es/"), ("block", "net", "/fr/"))
#: Bad rate above which a host is blocked, and how many standard deviations below its mean the bound lies.
MAX_BAD, DEVIATIONS = 0.5, 1.64
#: Labels that form a public suffix together with a country's two letters, as in ``co.uk``.
SECOND_LEVEL = ("ac", "co", "com", "edu", "go", "gob", "gov", "mil", "ne", "net", "nom", "or", "org")


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (lower-cased A-Z) and path of a url; both empty when it is null or has no ``://``."""
    rest = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://(.*)$", 1)
    host = F.translate(F.regexp_extract(rest, r"(?s)^([^/?#]*)", 1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return host, F.regexp_extract(rest, r"(?s)^[^/?#]*([^?#]*)", 1)


def matching_rule(host: Column, path: Column, rules: Sequence[tuple[str, str, str]]) -> tuple[Column, Column]:
    """The longest rule that fits host (or a parent of it) and path, and its action; null without one."""
    fits = [(action, name + start, ((host == name) | host.endswith(f".{name}")) & path.startswith(start))
            for action, name, start in sorted(rules, key=lambda r: -len(r[1] + r[2]))]
    if not fits:
        return F.lit(None).cast("string"), F.lit(None).cast("string")
    return (F.coalesce(*[F.when(fit, F.lit(rule)) for _, rule, fit in fits]),
            F.coalesce(*[F.when(fit, F.lit(action)) for action, _, fit in fits]))


def _shrunk(level: DataFrame, parents: DataFrame, parent: str) -> DataFrame:
    """``level`` with its posterior ``rate`` and ``weight``, given the posterior rates of ``parents``."""
    spread = level.where("n > 0").groupBy(parent).agg(
        (F.sum("bad") / F.sum("n")).alias("p"), F.sum("n").alias("total"), F.sum(F.col("n") * F.col("n")).alias("squares"),
        F.count("*").alias("members"), F.sum(F.col("bad") * F.col("bad") / F.col("n")).alias("weighted"))
    p, free = F.col("p"), F.col("members") - 1
    excess = F.sum(F.col("weighted") - F.col("total") * p * p - free * p * (1 - p))
    scale = F.sum((F.col("total") - F.col("squares") / F.col("total") - free) * p * (1 - p))
    # correlation of outcomes within one member: 0 when all members share a rate; at most 0.5, so a parent weighs as much as a label
    found = spread.agg(F.least(F.lit(0.5), F.greatest(F.lit(0.01), F.coalesce(F.try_divide(excess, scale), F.lit(0.5)))).alias("rho"))
    strength = 1 / F.lit(found.first().rho) - 1
    return level.join(parents.select(parent, F.col("rate").alias("prior")), parent).withColumn(
        "rate", (F.col("bad") + strength * F.col("prior")) / (F.col("n") + strength)).withColumn("weight", F.col("n") + strength).drop("prior")


def registered_domains(hosts: DataFrame, suffixes: DataFrame | None = None) -> DataFrame:
    """``hosts`` (distinct ``host``) with the public ``suffix`` of each and its registered ``domain``, one label longer.

    ``suffixes`` is a table of public suffixes (``suffix``, such as ``co.uk``);
    the longest that fits a host counts, and its last label if none does.
    Without a table, a country's two letters with a label of ``SECOND_LEVEL``
    before them are a suffix, and the last label otherwise.  A host that is
    itself a suffix is its own domain.
    """
    if suffixes is None:
        second = F.substring_index(F.substring_index("host", ".", -2), ".", 1)
        both = F.col("host").rlike(r"\.[a-z]{2}$") & second.isin(*SECOND_LEVEL)
        hosts = hosts.withColumn("labels", F.when(both, 2).otherwise(1))
    else:
        tails = hosts.select("host", F.explode(F.sequence(F.lit(1), F.size(F.split("host", r"\.")))).alias("labels"))
        fitting = tails.withColumn("suffix", F.expr("substring_index(host, '.', -labels)")).join(suffixes.select("suffix"), "suffix", "left_semi")
        longest = fitting.groupBy("host").agg(F.max("labels").alias("labels"))
        hosts = hosts.join(longest, "host", "left").fillna(1, "labels")
    return (hosts.withColumn("suffix", F.expr("substring_index(host, '.', -labels)"))
            .withColumn("domain", F.expr("substring_index(host, '.', -labels - 1)")).drop("labels"))


def host_reputation(outcomes: DataFrame, deviations: float = DEVIATIONS, suffixes: DataFrame | None = None) -> DataFrame:
    """Posterior bad rate of every host: ``host``, ``n``, ``bad``, ``rate`` and its ``lower_bound``.

    ``outcomes`` holds ``host`` and ``bad`` (true, false, or null for a page
    without a label, which still gives its host a row); repeated rows count each
    time.  ``suffixes`` is a table of public suffixes, see
    ``registered_domains``.  Null hosts count as the empty host.  Without any
    label every rate is one half, and without outcomes there are no rows.
    """
    hosts = outcomes.select(F.coalesce("host", F.lit("")).alias("host"), "bad").groupBy("host").agg(
        F.count("bad").alias("n"), F.coalesce(F.sum(F.col("bad").cast("long")), F.lit(0)).alias("bad"))
    hosts = saved(registered_domains(hosts, suffixes), "host-outcomes")  # every level reads it
    sums = F.sum("n").alias("n"), F.sum("bad").alias("bad")
    domains = hosts.groupBy("domain", "suffix").agg(*sums)
    suffixes = domains.groupBy("suffix").agg(*sums).withColumn("all", F.lit(1))
    world = suffixes.groupBy("all").agg(*sums).withColumn("rate", (F.col("bad") + 1) / (F.col("n") + 2))
    suffixes = _shrunk(suffixes, world, "all")
    domains = _shrunk(domains, suffixes, "suffix")
    hosts = _shrunk(hosts, domains, "domain")
    rate = F.col("rate")
    return hosts.select("host", "n", "bad", "rate", F.greatest(
        F.lit(0.0), rate - deviations * F.sqrt(rate * (1 - rate) / (F.col("weight") + 1))).alias("lower_bound"))


def judge_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page's url with its host, path, matching rule and verdict.

    A page's label counts as a bad outcome when it is toxic or of low quality.
    Hosts without a rule for the url are blocked when their bad rate is
    credibly above one half.
    """
    host, path = url_parts(F.col("url"))
    pages = table(spark, data_dir, "pages").select("page_id", host.alias("host"), path.alias("path"))
    labels = table(spark, data_dir, "labels").groupBy(F.col("doc_id").alias("page_id")).agg(
        F.max((F.coalesce("toxic", F.lit(0)) == 1) | (F.coalesce("quality", F.lit(1)) == 0)).alias("bad"))
    known = host_reputation(pages.join(labels, "page_id", "left").select("host", "bad"))
    rule, action = matching_rule(F.col("host"), F.col("path"), RULES)
    return pages.join(known, "host", "left").select(
        "page_id", "host", "path", rule.alias("rule"),
        F.coalesce(action, F.when(F.col("lower_bound") > MAX_BAD, "block").otherwise("allow")).alias("verdict"),
        F.round("rate", 6).alias("bad_rate"))
