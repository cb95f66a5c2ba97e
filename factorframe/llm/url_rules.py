"""Judging URLs by rules for hosts and path prefixes.

A rule names a host and the start of a path; it fits the host and all its
subdomains.  Hosts are written with their labels reversed, so that a rule's key
is a prefix of the keys it fits: the rule covers an interval of the key order,
and the intervals of two rules are nested or apart.  A sweep over the sorted
keys of rules and URLs therefore keeps a stack of open rules: a rule's start
pushes it, its end pops it, and a URL is judged by the top.

Equal URLs are judged once.  A rule with a path covers one interval in each
subdomain, not one over all of them, so a URL takes part under its host and under
every parent domain that has rules.  Domains with very many URLs are swept in
several parts, each with the domain's rules.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

URLS_PER_PART = 20_000
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
AFTER_ALL = "\U0010FFFF"  # sorts behind every continuation of a key


def url_host(url: Column) -> Column:
    """Host after the first ``://``, A-Z in lower case; empty without one."""
    return F.coalesce(F.translate(F.regexp_extract(_after_scheme(url), r"\A[^/?#]*", 0),
                                  UPPER, LOWER), F.lit(""))


def url_path(url: Column) -> Column:
    """Path between the host and any ``?`` or ``#``; empty without ``://``."""
    return F.coalesce(F.regexp_extract(_after_scheme(url), r"\A[^/?#]*([^?#]*)", 1), F.lit(""))


def _after_scheme(url: Column) -> Column:
    at = F.instr(url, "://")
    return F.when(at > 0, F.substring(url, at + 3, F.length(url)))


def _parents(host: Column) -> Column:
    """The host itself and every parent domain, labels reversed."""
    labels = F.reverse(F.split(host, r"\."))
    return F.transform(F.sequence(F.lit(1), F.size(labels)),
                       lambda n: F.array_join(F.slice(labels, 1, n), "."))


def rule_table(spark: SparkSession, rules: Iterable[tuple[str, str, str]]) -> DataFrame:
    """Rules given as (verdict, host, path) as a table of those columns."""
    listed = F.array(*[F.struct(*map(F.lit, rule)) for rule in rules])
    return spark.range(1).select(F.inline(listed.cast(
        "array<struct<verdict:string,host:string,path:string>>")))


def _rule_events(rules: DataFrame) -> DataFrame:
    """Start and end of every rule's interval, with the rule that is innermost
    from there on: the top of a stack that starts push to and ends pop from.

    The running sum of pushes and pops is the stack's height.  What lies on top at
    some height is the last rule that was pushed to it."""
    rules = (rules.where("verdict is not null and host is not null and path is not null")
             .groupBy(_parents(F.col("host"))[F.size(F.split("host", r"\.")) - 1].alias("domain"),
                      "path")
             .agg(F.max("verdict").alias("verdict"), F.first("host").alias("host")))
    own = F.struct((F.length("host") + F.length("path")).alias("length"),
                   F.length("host").alias("host_length"),
                   F.concat("host", "path").alias("rule"), "verdict")
    # At one key, inner rules end before outer ones and all starts come before URLs.
    events = rules.withColumn("own", own).select("domain", F.explode(F.array(
        F.struct(F.col("path").alias("key"), F.lit(0).alias("turn"), F.lit(1).alias("step"),
                 F.col("own").alias("pushed")),
        F.struct(F.concat("path", F.lit(AFTER_ALL)).alias("key"),
                 (-F.length("path") - 1).alias("turn"), F.lit(-1).alias("step"),
                 F.lit(None).alias("pushed")))).alias("event")).select("domain", "event.*")
    so_far = Window.orderBy("key", "turn").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    height = F.sum("step").over(so_far.partitionBy("domain"))
    top = F.last("pushed", ignorenulls=True).over(so_far.partitionBy("domain", "height"))
    return (events.withColumn("height", height)
            .select("domain", "key", "turn", F.when(F.col("height") > 0, top).alias("open")))


def judge_urls(urls: DataFrame, rules: DataFrame, *, default: str = "allow") -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to rows with ``url``.

    Of the rules that fit, the one with the longest host and path together wins,
    then the one with the longer host; two verdicts for the same host and path
    resolve to ``block``.  Where none fits, as for a null or malformed URL,
    ``rule`` is null and ``verdict`` is ``default``.  Columns of ``urls`` with one
    of the four names are replaced, others and repeated rows are kept.
    """
    events = _rule_events(rules)
    distinct = urls.select("url").where("url is not null").distinct()
    probes = (distinct.select("url", url_path(F.col("url")).alias("key"),
                              F.explode(_parents(url_host(F.col("url")))).alias("domain")))
    # Counted before the join, a hot domain is one row for each task that read it.
    parts = (probes.groupBy("domain").agg(F.ceil(F.count(F.lit(1)) / URLS_PER_PART).cast("int")
                                          .alias("parts"))
             .join(events.select("domain").distinct(), "domain", "left_semi"))
    dealt = probes.join(parts, "domain").select(
        "domain", F.pmod(F.xxhash64("url"), F.col("parts")).cast("int").alias("part"), "key",
        F.lit(1).alias("turn"), F.lit(None).cast(events.schema["open"].dataType).alias("open"), "url")
    swept = (events.join(parts, "domain")
             .select("domain", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"),
                     "key", "turn", "open", F.lit(None).cast("string").alias("url"))
             .unionByName(dealt)
             # Rows that the joins left sorted by domain would otherwise stay together.
             .repartition("domain", "part"))
    # An end that returns to no rule must still override what was open before it.
    along = Window.partitionBy("domain", "part").orderBy("key", "turn").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    state = F.when(F.col("url").isNull(), F.struct(F.col("open").alias("top")))
    innermost = F.last(state, ignorenulls=True).over(along)["top"]
    found = (swept.select("url", innermost.alias("top")).where("url is not null and top is not null")
             .groupBy("url").agg(F.max("top").alias("top"))
             .select(F.col("url").alias("of_url"), "top"))
    kept = urls.drop("host", "path", "rule", "verdict")
    return (kept.join(found, kept["url"] == found["of_url"], "left")
            .select(*[kept[name] for name in kept.columns],
                    url_host(kept["url"]).alias("host"), url_path(kept["url"]).alias("path"),
                    found["top"]["rule"].alias("rule"),
                    F.coalesce(found["top"]["verdict"], F.lit(default)).alias("verdict")))
