"""Allow and block lists for URLs, matched by one sorted sweep.

A host turns into a key of its reversed labels (``www.example.com`` becomes
``com.example.www.``), so that a rule's host and all its subdomains are one
interval of keys.  Such intervals are nested or apart.  Rules and the distinct
hosts are sorted together; at each rule the sweep holds the stack of rules it
lies in, and a host takes the stack of the last rule before it, from which
rules that ended on the way are popped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm.tables import save

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"


def url_host(url: Column) -> Column:
    """What stands between ``://`` and the path, A-Z in lower case; empty without ``://``."""
    return F.translate(F.regexp_extract(F.coalesce(url, F.lit("")), PARTS, 1), UPPER, LOWER)


def url_path(url: Column) -> Column:
    """What follows the host up to a ``?`` or ``#``."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), PARTS, 2)


def host_key(host: Column) -> Column:
    """Labels from the last to the first, each ended by a dot."""
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), "."), F.lit("."))


def _rule_stacks(rules: DataFrame) -> DataFrame:
    """Per rule host: its key and the rules on it and on the hosts around it, innermost first."""
    rule = F.struct(F.length("key").alias("depth"), F.length("path").alias("path_length"), "key", "host", "path", "verdict")
    keyed = rules.select("host", "path", "verdict").dropna().distinct().withColumn("key", host_key(F.col("host")))
    own = keyed.groupBy("key").agg(F.collect_set(rule).alias("rules"))
    labels = F.split("key", r"\.")
    around = own.select("key", F.explode(F.sequence(F.lit(1), F.size(labels) - 1)).alias("n")).select(
        F.col("key").alias("inner"), F.concat(F.array_join(F.slice(F.split("key", r"\."), F.lit(1), F.col("n")), "."), F.lit(".")).alias("key"))
    return (around.join(own, "key").groupBy(F.col("inner").alias("key"))
            .agg(F.reverse(F.array_sort(F.flatten(F.collect_list("rules")))).alias("stack")))


def _swept(hosts: DataFrame, stacks: DataFrame) -> DataFrame:
    """Per distinct host: the stack of the last rule at or before its key."""
    events = stacks.select("key", F.lit(0).alias("kind"), F.lit(None).cast("string").alias("host"), "stack").unionByName(
        hosts.select("key", F.lit(1).alias("kind"), "host", F.lit(None).cast(stacks.schema["stack"].dataType).alias("stack")))
    ranges = save(events.repartitionByRange("key").withColumn("range", F.spark_partition_id()), "url-sweep")
    # What is open where a range begins: the last rule of the ranges before it (one row per range).
    before = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    opened = ranges.groupBy("range").agg(F.max_by("stack", F.when(F.col("kind") == 0, F.col("key"))).alias("last"))
    opened = opened.select("range", F.last("last", ignorenulls=True).over(before).alias("carried"))
    so_far = Window.partitionBy("range").orderBy("key", "kind").rowsBetween(Window.unboundedPreceding, 0)
    return (ranges.withColumn("open", F.last("stack", ignorenulls=True).over(so_far)).filter("kind = 1")
            .join(opened, "range").select("host", "key", F.coalesce("open", "carried").alias("stack")))


def judge_urls(pages: DataFrame, rules: DataFrame, url: str = "url", default: str = "allow") -> DataFrame:
    """``pages`` with ``host, path, rule, verdict`` for each row's URL.

    ``rules`` has ``host, path, verdict``.  A rule fits its host and all
    subdomains when the URL's path starts with the rule's path; the longest
    host wins, then the longest path, then the greater verdict.  Without a
    fitting rule ``rule`` is null and ``verdict`` is ``default``.  Columns of
    ``pages`` with those names are replaced.  Null URLs and ones without
    ``://`` have an empty host and path.  Rules with nulls fit nothing.
    """
    made = {"host", "path", "rule", "verdict", "stack"}
    rest = [c for c in pages.columns if c.lower() not in made]
    parts = pages.select(*(F.col(f"`{c}`") for c in rest), url_host(F.col(url)).alias("host"), url_path(F.col(url)).alias("path"))
    hosts = parts.select("host").distinct().withColumn("key", host_key(F.col("host")))
    stacks = _swept(hosts, _rule_stacks(rules))
    popped = stacks.select("host", F.filter("stack", lambda r: F.startswith(F.col("key"), r["key"])).alias("stack")).filter(F.size("stack") > 0)
    fits = F.filter("stack", lambda r: F.startswith(F.col("path"), r["path"]))
    return (parts.join(popped, "host", "left").withColumn("stack", F.get(fits, F.lit(0)))
            .select(*(F.col(f"`{c}`") for c in rest), "host", "path",
                    F.concat("stack.host", "stack.path").alias("rule"),
                    F.coalesce("stack.verdict", F.lit(default)).alias("verdict")))
