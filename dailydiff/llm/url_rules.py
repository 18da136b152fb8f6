"""Block and allow urls by host and path rules, as a sort-merge range join.

A host is written backwards (``www.example.net`` becomes ``net.example.www.``), so the
hosts below a rule's host form one interval of the sorted hosts.  A sweep over the sorted
union of rules and hosts keeps a stack of the rules whose interval is open.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dailydiff.llm.common import stored
from dailydiff.session import load_table

#: Host, path prefix, verdict.
RULES = [
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
]

_PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"
_OPEN = "array<struct<size:int,path:string,rule:string,verdict:string>>"


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased; else empty."""
    host = F.translate(F.regexp_extract(url, _PARTS, 1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.coalesce(host, F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; else empty."""
    return F.coalesce(F.regexp_extract(url, _PARTS, 2), F.lit(""))


def _backwards(host: Column) -> Column:
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), "."), F.lit("."))


def _sweep(rows: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Give each host the rules open at its place.  Rows come sorted by (part, key, kind)."""
    part, stack = None, []
    for frame in rows:
        out = []
        for at, key, host, rule in zip(frame["part"], frame["key"], frame["host"], frame["rule"]):
            if at != part:
                part, stack = at, []
            while stack and not key.startswith(stack[-1][0]):
                stack.pop()
            if rule is not None:
                stack.append((key, rule))
            elif stack:
                out.append((host, [r for _, r in stack]))
        yield pd.DataFrame(out, columns=["host", "open"])


def rules_by_host(hosts: DataFrame, rules: DataFrame) -> DataFrame:
    """``host`` and ``open``: the rules on the host itself or a domain above it.  Hosts without any are left out.

    Hosts and rules are dealt out by key range.  A rule opened in an earlier range still
    holds at the start of a later one only if its key is a prefix of that range's first
    key, so each range looks up the few prefixes of its first key.
    """
    ruled = rules.select(
        _backwards(F.col("host")).alias("key"), F.lit(0).alias("kind"), F.lit(None).cast("string").alias("host"),
        F.struct((F.length("host") + F.length("path")).alias("size"), "path",
                 F.concat("host", "path").alias("rule"), "verdict").alias("rule"))
    asked = hosts.select(_backwards(F.col("host")).alias("key"), F.lit(1).alias("kind"), "host",
                         F.lit(None).cast(ruled.schema["rule"].dataType).alias("rule"))
    dealt = stored(ruled.unionByName(asked).repartitionByRange("key", "kind").withColumn("part", F.spark_partition_id()),
                   "url-ranges")
    labels = F.split("first", r"\.")
    carried = (
        dealt.groupBy("part").agg(F.min("key").alias("first"))
        .select("part", "first", F.explode(F.sequence(F.lit(1), F.size(labels) - 1)).alias("n"))
        .select("part", F.concat(F.array_join(F.slice(F.split("first", r"\."), 1, F.col("n")), "."), F.lit(".")).alias("key"))
        .join(dealt.where("kind = 0").select("key", "kind", "host", "rule", F.col("part").alias("opened")), "key")
        .where("opened < part").drop("opened"))
    return (dealt.unionByName(carried).repartition("part").sortWithinPartitions("part", "key", "kind")
            .select("part", "key", "host", "rule").mapInPandas(_sweep, f"host string, open {_OPEN}"))


def judge_urls(pages: DataFrame, rules: DataFrame, otherwise: str = "allow") -> DataFrame:
    """``page_id, host, path, rule, verdict`` of every page.

    ``rules`` has ``host``, ``path`` and ``verdict``.  A rule fits its host and all
    subdomains if the url's path starts with the rule's.  The longest rule (host and path)
    decides, ties by its text; pages that no rule fits get ``otherwise``.  A null url, or one
    without ``://``, has an empty host and path and fits no rule; repeated pages are each
    judged; rules with a null are ignored.  Each distinct host is swept once, so a host with
    many pages costs no more than another.
    """
    urls = pages.select("page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    usable = rules.select("host", "path", "verdict").dropna().distinct()
    open_rules = rules_by_host(urls.select("host").where("host != ''").distinct(), usable)
    fitting = F.filter("open", lambda r: F.startswith(F.col("path"), r["path"]))
    best = F.array_max(fitting)
    return urls.join(open_rules, "host", "left").select(
        "page_id", "host", "path", best["rule"].alias("rule"), F.coalesce(best["verdict"], F.lit(otherwise)).alias("verdict"))


def judge_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Judge every url of ``pages`` by :data:`RULES`."""
    rules = spark.createDataFrame(RULES, "host string, path string, verdict string")
    return judge_urls(load_table(spark, folder, "pages"), rules)
