"""Judging URLs by host and path rules with a sorted sweep.

Writing a host backwards (``org.example/`` + path) turns "this host below this
path" into an interval of sorted keys.  Rules of one host are nested or apart,
never crossing, so in key order they open and close like brackets: a running
sum gives the depth at each point, and the rule in force is the one opened last
at that depth.  URLs take part in the same sort, once for their host and once
for each parent domain.  Everything here is Spark expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ALLOW, BLOCK = "allow", "block"
SALTS = 32

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_of(url: Column) -> Column:
    """Lower-cased (A-Z) host: what follows the first ``://`` up to ``/``, ``?``, ``#`` or the end."""
    rest = F.substring_index(F.substring_index(F.substring_index(_after_scheme(url), "/", 1), "?", 1), "#", 1)
    return F.translate(rest, _UPPER, _LOWER)


def path_of(url: Column) -> Column:
    """What follows the host, up to ``?``, ``#`` or the end."""
    rest = F.substring_index(F.substring_index(_after_scheme(url), "?", 1), "#", 1)
    at = F.instr(rest, "/")
    return F.when(at > 0, F.substring(rest, at, F.length(rest))).otherwise("")


def _after_scheme(url: Column) -> Column:
    at = F.coalesce(F.instr(url, "://"), F.lit(0))
    return F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")


def reversed_host(host: Column) -> Column:
    return F.array_join(F.reverse(F.split(host, r"\.")), ".")


def rule_brackets(rules: DataFrame) -> DataFrame:
    """Where each rule's interval opens (+1) and closes (-1), one row each."""
    host = F.translate(F.coalesce("host", F.lit("")), _UPPER, _LOWER)
    keyed = (
        rules.select(reversed_host(host).alias("domain"), F.coalesce("path", F.lit("")).alias("under"), host.alias("h"), "verdict")
        .groupBy("domain", "under")
        .agg(F.min("h").alias("h"), F.max("verdict").alias("verdict"))
        .withColumn("rule", F.struct((F.length("h") + F.length("under")).alias("size"), F.concat("h", "under").alias("name"), "verdict"))
    )
    opens = keyed.select("domain", F.col("under").cast("binary").alias("at"), F.lit(1).alias("step"), "rule")
    # 0xFF is in no UTF-8 text, so this sorts behind every path that starts with the rule's.
    closes = keyed.select("domain", F.concat(F.col("under").cast("binary"), F.lit(b"\xff")).alias("at"), F.lit(-1), F.lit(None))
    return opens.union(closes)


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = ALLOW, salts: int = SALTS) -> DataFrame:
    """Host, path, deciding rule and verdict of each page (page_id, url).

    ``rules`` has host, path and verdict (``allow`` or ``block``).  A rule fits
    its host and all subdomains when the URL's path starts with the rule's; the
    longest rule (host and path together) wins.  Without one, ``rule`` is null
    and the verdict is ``default``.  Of rules that repeat a host and path,
    ``block`` wins.

    A URL that is null or has no ``://`` has an empty host and path and fits no
    rule.  Repeated rows give a row each.  Other columns are not read.  The URLs
    of a host are dealt over ``salts`` sweeps, each with the host's rules, so a
    busy host does not end in one task.
    """
    urls = (
        pages.groupBy("page_id", "url")
        .agg(F.count(F.lit(1)).alias("copies"))
        .select("page_id", "url", "copies", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    )
    labels = F.split("host", r"\.")
    domains = F.transform(
        F.sequence(F.lit(1), F.size(labels)),
        lambda n: F.array_join(F.slice(F.reverse(labels), 1, n), "."),
    )
    salt = F.pmod(F.xxhash64("page_id", "url"), F.lit(salts)).cast("int")
    points = urls.select(
        F.explode(domains).alias("domain"),
        F.col("path").cast("binary").alias("at"),
        F.lit(0).alias("step"),
        F.lit(None).alias("rule"),
        salt.alias("salt"),
        F.struct("page_id", "url", "copies", "host", "path").alias("page"),
    )
    brackets = rule_brackets(rules).withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(salts - 1))))
    # At equal keys a rule opens before the URLs it fits; wider rules open first.
    sweep = Window.partitionBy("domain", "salt").orderBy("at", F.desc("step")).rowsBetween(Window.unboundedPreceding, 0)
    level = (
        Window.partitionBy("domain", "salt", "depth").orderBy("at", F.desc("step")).rowsBetween(Window.unboundedPreceding, 0)
    )
    fitted = (
        points.unionByName(brackets, allowMissingColumns=True)
        .withColumn("depth", F.sum("step").over(sweep))
        .withColumn("rule", F.when(F.col("depth") > 0, F.last(F.when(F.col("step") == 1, F.col("rule")), True).over(level)))
        .filter("page IS NOT NULL")
    )
    best = fitted.groupBy("page").agg(F.max("rule").alias("rule"))
    return best.select(
        "page.page_id",
        "page.host",
        "page.path",
        F.col("rule.name").alias("rule"),
        F.coalesce("rule.verdict", F.lit(default)).alias("verdict"),
        F.explode(F.sequence(F.lit(1), "page.copies")).alias("copy"),
    ).drop("copy")
