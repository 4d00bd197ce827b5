"""Allow and block rules for URLs, by host suffix and path prefix.

A URL is expanded into every host suffix with every path prefix that a rule could name.
Expressions meet the rules in an equi-join on a short prefix of their hash, and full
digests confirm each hit. All of it runs as Spark SQL functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HASH_PREFIX = 8  # hexadecimal digits
DEFAULT_VERDICT = "allow"


def lower_ascii(text: Column) -> Column:
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_host(url: Column | str) -> Column:
    """Between the first ``://`` and the next ``/``, ``?`` or ``#``, A-Z lower-cased; empty
    for NULL and for text without ``://``."""
    return F.coalesce(lower_ascii(F.regexp_extract(url, r"://([^/?#]*)", 1)), F.lit(""))


def url_path(url: Column | str) -> Column:
    """From the end of the host to the first ``?`` or ``#``; empty where the host is."""
    return F.coalesce(F.regexp_extract(url, r"://[^/?#]*([^?#]*)", 1), F.lit(""))


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = DEFAULT_VERDICT) -> DataFrame:
    """``page_id, host, path, rule, verdict`` for every page.

    ``rules``: ``host, path, verdict`` (``allow`` or ``block``). A rule fits its host and all
    subdomains, for paths that start with its own. Of several that fit the longest wins (host
    and path together), then the one with the longer host, then ``block``. ``rule`` is the
    winner's host and path; without one it is NULL and the verdict is ``default``. NULL and
    malformed URLs have an empty host and path and fit no rule. Repeated pages and rules
    change nothing; rules with a NULL are ignored.
    """
    rules = (rules.select(lower_ascii(F.col("host")).alias("host"), "path", "verdict").dropna().distinct())
    # Which expansions a rule can match at all: two short lists of numbers, bounded by the
    # longest rule, not by the number of rules.
    depth = rules.agg(F.max(F.size(F.split("host", r"\.")))).first()[0] or 0
    lengths = [r[0] for r in rules.select(F.length("path")).distinct().collect()]
    named = F.concat("host", "path")
    digest = F.sha2(named, 256)
    known = rules.select(F.substring(digest, 1, HASH_PREFIX).alias("short"), digest.alias("digest"),
                         F.struct(F.length(named).alias("length"), F.length("host").alias("host_length"),
                                  F.col("verdict"), named.alias("rule")).alias("fit"))

    urls = pages.select("url").where("url is not null").distinct()
    labels = F.split(url_host("url"), r"\.")
    suffixes = F.transform(F.sequence(F.lit(1), F.least(F.size(labels), F.lit(max(depth, 1)))),
                           lambda n: F.array_join(F.slice(labels, -n, n), "."))
    prefixes = F.transform(F.filter(F.array(*map(F.lit, lengths or [0])), lambda n: n <= F.length(url_path("url"))),
                           lambda n: F.substr(url_path("url"), F.lit(1), n))
    expressions = F.flatten(F.transform(suffixes, lambda s: F.transform(prefixes, lambda p: F.concat(s, p))))
    expanded = (urls.where(url_host("url") != "").select("url", F.explode(expressions).alias("expression"))
                .select("url", F.sha2("expression", 256).alias("own"))
                .withColumn("short", F.substring("own", 1, HASH_PREFIX)))
    best = (expanded.join(known, "short").where("own = digest").groupBy("url").agg(F.max("fit").alias("fit"))
            .withColumnRenamed("url", "_url"))
    return (pages.select("page_id", "url").join(best, F.col("url") == F.col("_url"), "left")
            .select("page_id", url_host("url").alias("host"), url_path("url").alias("path"), "fit.rule",
                    F.coalesce("fit.verdict", F.lit(default)).alias("verdict")))
