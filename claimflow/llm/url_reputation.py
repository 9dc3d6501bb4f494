"""URL filtering by rules and by the reputation of hosts, with DataFrame
functions only.

A page is allowed or blocked by the longest rule that fits it. All others are
judged by their host: labelled outcomes of its pages (good or bad) update a beta
prior. The prior of a host comes from its registered domain, that of a domain
from its suffix, and that of a suffix from all pages. How strongly a level
pulls towards the one above is estimated from how much its groups differ
(empirical Bayes). A host is blocked if even the lower bound of its bad share
passes the limit, so a few bad pages do not condemn a little-known host.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimflow.session import work_dir

#: Suffixes of two labels under which names are registered; others have one.
TWO_PART_SUFFIXES = ("co.uk", "org.uk", "com.au", "co.jp", "com.br", "co.in", "co.za", "com.mx")

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (ASCII letters in lower case) and path of a URL; both empty if it is
    null or has no ``://``."""
    rest = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    path = F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1)
    return F.coalesce(F.translate(rest, _UPPER, _LOWER), F.lit("")), F.coalesce(path, F.lit(""))


def matching_rule(host: Column, path: Column, rules: dict[str, str]) -> tuple[Column, Column]:
    """The longest fitting rule and its verdict, null if none fits. A rule such
    as ``example.com/en/`` fits the host, its subdomains and paths below."""

    def fits(rule: str) -> Column:
        name, slash, start = rule.partition("/")
        return ((host == name) | host.endswith("." + name)) & path.startswith(slash + start)

    ordered = sorted(rules, key=lambda r: (-len(r), r))
    none = F.lit(None).cast("string")
    return (F.coalesce(*(F.when(fits(r), r) for r in ordered), none),
            F.coalesce(*(F.when(fits(r), rules[r]) for r in ordered), none))


def _domain(host: Column, two_part_suffixes: tuple[str, ...]) -> Column:
    labels = F.when(reduce(lambda a, b: a | b, (host.endswith("." + s) for s in two_part_suffixes), F.lit(False)), 3)
    return F.call_function("substring_index", host, F.lit("."), -labels.otherwise(2))


def _shrunk(level: DataFrame) -> DataFrame:
    """From rows with n, bad and the ``prior`` mean of the level above: add
    ``strength`` (the prior's weight in pages) and the posterior ``mean``."""
    p = F.least(F.greatest(F.col("prior"), F.lit(1e-6)), F.lit(1 - 1e-6))
    used = level.where("n > 0")
    spread = used.agg(
        F.sum((F.col("bad") - F.col("n") * p) ** 2 / (F.col("n") * p * (1 - p))).alias("spread"),
        F.count(F.lit(1)).alias("groups"), F.sum("n").alias("n"), F.sum(F.col("n") ** 2).alias("squares")).first()
    # Groups alike in all but chance give spread = groups; what lies above it
    # tells the correlation of outcomes within a group.
    room = (spread.n or 0) - (spread.squares or 0) / (spread.n or 1) - (spread.groups - 1)
    alike = ((spread.spread or 0) - (spread.groups - 1)) / room if room > 0 else 0.0
    alike = min(max(alike, 1e-3), 0.999)
    strength = (1 - alike) / alike
    return level.withColumn("strength", F.lit(strength)).withColumn(
        "mean", (F.col("bad") + strength * p) / (F.col("n") + strength))


def host_reputation(visits: DataFrame, two_part_suffixes: tuple[str, ...] = TWO_PART_SUFFIXES,
                    deviations: float = 1.645) -> DataFrame:
    """Per host of ``visits`` (host, bad: true, false or null if unlabelled): n
    labelled pages, bad ones, the posterior ``mean`` of its bad share and the
    lower ``bound`` (mean less a number of standard deviations)."""
    spark = visits.sparkSession
    domain = _domain(F.col("host"), two_part_suffixes)
    counted = visits.groupBy("host").agg(F.count("bad").alias("n"), F.sum(F.when(F.col("bad"), 1).otherwise(0)).alias("bad"))
    folder = f"{work_dir(spark, 'hosts')}/hosts"
    counted.withColumn("domain", domain).withColumn(
        "suffix", F.expr("substring(domain, instr(domain, '.') + 1)")).write.parquet(folder)
    hosts = spark.read.schema("host string, n long, bad long, domain string, suffix string").parquet(folder)

    total = hosts.agg(F.sum("bad"), F.sum("n")).first()
    overall = (total[0] or 0) / total[1] if total[1] else 0.0
    level, above = None, None
    for name, parent in (("suffix", None), ("domain", "suffix"), ("host", "domain")):
        keys = [name] + ([parent] if parent else [])
        level = hosts if name == "host" else hosts.groupBy(*keys).agg(F.sum("n").alias("n"), F.sum("bad").alias("bad"))
        level = level.join(above, parent) if parent else level.withColumn("prior", F.lit(overall))
        level = _shrunk(level)
        above = level.select(name, F.col("mean").alias("prior"))
    deviation = F.sqrt(F.col("mean") * (1 - F.col("mean")) / (F.col("n") + F.col("strength") + 1))
    return level.select("host", "n", "bad", "mean", (F.col("mean") - deviations * deviation).alias("bound"))


def judge_urls(pages: DataFrame, outcomes: DataFrame, rules: dict[str, str], limit: float = 0.5) -> DataFrame:
    """Judge every page (``page_id``, ``url``) by ``rules`` (text to allow or
    block) and by labelled ``outcomes`` (``page_id``, boolean ``bad``).

    Returns page_id, host, path, rule, verdict, bad_share and bound. Without any
    outcome all hosts are allowed.
    """
    host, path = host_and_path(F.col("url"))
    split = pages.select("page_id", host.alias("host"), path.alias("path"))
    labelled = outcomes.where("page_id IS NOT NULL AND bad IS NOT NULL").groupBy("page_id").agg(F.max("bad").alias("bad"))
    reputation = host_reputation(split.join(labelled, "page_id", "left").select("host", "bad"))
    rule, verdict = matching_rule(F.col("host"), F.col("path"), rules)
    return split.join(reputation, "host", "left").select(
        "page_id", "host", "path", rule.alias("rule"),
        F.coalesce(verdict, F.when(F.col("bound") > limit, "block").otherwise("allow")).alias("verdict"),
        F.col("mean").alias("bad_share"), "bound")
