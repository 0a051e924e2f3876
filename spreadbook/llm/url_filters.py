"""Allow and block verdicts for urls, by rules and by trust that spreads over links between hosts."""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spreadbook.llm.storage import stored

LINKED_HOSTS = r"""(?i)href\s*=\s*["']?[a-z][a-z0-9+.-]*://([^/?#"'\s>]+)"""


@dataclass(frozen=True)
class Rule:
    """A host with all its subdomains, and the start of a path there."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        return ((host == self.host) | host.endswith("." + self.host)) & path.startswith(self.path)


def lower_ascii(text: Column) -> Column:
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host and path: the text after the first ``://`` up to ``/``, ``?``, ``#`` or the end, then up to ``?``, ``#`` or the end."""
    rest = F.when(F.instr(url, "://") > 0, F.regexp_extract(url, r"(?s)^.*?://(.*)$", 1)).otherwise("")
    rest = F.coalesce(rest, F.lit(""))
    return (lower_ascii(F.regexp_extract(rest, r"(?s)^([^/?#]*)", 1)),
            F.regexp_extract(rest, r"(?s)^[^/?#]*([^?#]*)", 1))


def fitting_rule(host: Column, path: Column, rules: list[Rule]) -> Column:
    """The longest rule that fits, as a struct of ``rule`` and ``verdict``, or null."""
    choice = F.lit(None).cast("struct<rule:string,verdict:string>")
    for rule in sorted(rules, key=lambda r: len(r.name)):
        named = F.struct(F.lit(rule.name).alias("rule"), F.lit(rule.verdict).alias("verdict"))
        choice = F.when(rule.fits(host, path), named).otherwise(choice)
    return choice


def host_links(pages: DataFrame) -> DataFrame:
    """How often pages of one host link to another: ``src``, ``dst``, ``n``, and ``written``, the links found in pages.

    A page's absolute links count once each. A host also counts as linked with the
    domain above it, in both directions, if both have pages.
    """
    links = pages.select(F.col("host").alias("src"), F.explode(
        F.array_distinct(F.regexp_extract_all("html", F.lit(LINKED_HOSTS), 1))).alias("dst"))
    hosts = pages.select("host").distinct()
    above = (hosts.select("host", F.regexp_extract("host", r"^[^.]+\.(.+)$", 1).alias("parent"))
             .join(hosts.select(F.col("host").alias("parent")), "parent"))
    pairs = (links.select("src", lower_ascii(F.col("dst")).alias("dst"), F.lit(1).alias("written"))
             .unionByName(above.select(F.col("host").alias("src"), F.col("parent").alias("dst"), F.lit(0).alias("written")))
             .unionByName(above.select(F.col("parent").alias("src"), F.col("host").alias("dst"), F.lit(0).alias("written"))))
    return (pairs.where("src <> dst and src <> '' and dst <> ''").groupBy("src", "dst")
            .agg(F.count("*").alias("n"), F.sum("written").alias("written")))


def weighted(links: DataFrame, hosts: DataFrame) -> DataFrame:
    """``links`` with a ``weight`` that sums to 1 for each ``src``; a host without any links to itself."""
    own = hosts.join(links.select(F.col("src").alias("host")).distinct(), "host", "left_anti")
    links = links.select("src", "dst", "n").unionByName(own.select(F.col("host").alias("src"), F.col("host").alias("dst"), F.lit(1).alias("n")))
    total = links.groupBy("src").agg(F.sum("n").alias("total"))
    return links.join(total, "src").select("src", "dst", (F.col("n") / F.col("total")).alias("weight"))


def spread(edges: DataFrame, seeds: DataFrame, damping: float, tolerance: float) -> DataFrame:
    """Personalised PageRank of ``seeds`` (``host``, ``seed``) over ``edges``: ``host``, ``mass``.

    The share ``damping`` of what a host holds travels on in each step, so after a
    number of steps that the damping alone sets, less than ``tolerance`` of the
    seeds is still travelling.
    """
    moving = seeds.where("seed > 0").select("host", (F.col("seed") * (1 - damping)).alias("mass"))
    parts = [moving]
    for _ in range(math.ceil(math.log(tolerance) / math.log(damping))):
        moving = stored(moving.join(edges, moving["host"] == edges["src"]).groupBy(F.col("dst").alias("host"))
                        .agg((damping * F.sum(F.col("mass") * F.col("weight"))).alias("mass")), "travelling-mass")
        parts.append(moving)
    return reduce(DataFrame.unionByName, parts).groupBy("host").agg(F.sum("mass").alias("mass"))


def distrust_by_links(links: DataFrame, blocked: DataFrame, damping: float, tolerance: float) -> DataFrame:
    """``host`` and ``distrust``: its ``blocked`` share, and for the rest the share of its links that lead to blocked hosts.

    Links to hosts that are not blocked count by the distrust that those get from their own
    links, times ``damping``. A host whose pages link to no other host goes by the domain
    above it and those below. How many others link to a blocked host makes no difference.
    """
    total = links.groupBy("src").agg(F.sum("n").alias("all_n"), F.sum("written").alias("all_written"))
    share = F.when(F.col("all_written") > 0, F.col("written") / F.col("all_written")).otherwise(F.col("n") / F.col("all_n"))
    open_share = 1 - F.coalesce(F.col("blocked"), F.lit(0.0))
    back = stored(links.join(total, "src").join(blocked.withColumnRenamed("host", "src"), "src", "left")
                  .select(F.col("dst").alias("src"), F.col("src").alias("dst"), (share * open_share).alias("weight"))
                  .where("weight > 0"), "links-against")
    reached = spread(back, blocked.withColumnRenamed("blocked", "seed"), damping, tolerance)
    own = F.coalesce(F.col("blocked"), F.lit(0.0))
    return (reached.join(blocked, "host", "left")
            .select("host", (own + (F.col("mass") / (1 - damping) - own) / damping).alias("distrust")))


def judge_urls(pages: DataFrame, rules: list[Rule], damping: float = 0.5, threshold: float = 0.5,
               tolerance: float = 0.01) -> DataFrame:
    """``pages`` without ``html``, plus ``host``, ``path``, ``rule``, ``verdict``, ``trust`` and ``distrust``.

    A fitting rule decides, the longest one first. Other urls go by their host.
    The share of a host's pages that rules allow seeds trust, which spreads along
    links. The share blocked by rules for whole hosts is distrust, and so is the share of
    a host's links that lead to such hosts, with or without pages here. A host is blocked
    if its distrust exceeds its trust by more than ``threshold``.

    A null url, or one without ``://``, has an empty host and path, fits no rule and
    is allowed; null ``html`` has no links. Pages come back row by row, repeated
    ones too. Input columns named like a new one are replaced.
    """
    added = ("host", "path", "rule", "verdict", "trust", "distrust")
    others = [c for c in pages.columns if c not in (*added, "html")]
    host, path = url_parts(F.col("url"))
    split = pages.select(*others, "html", host.alias("host"), path.alias("path"))
    split = split.withColumn("_ruled", fitting_rule(F.col("host"), F.col("path"), rules))
    whole = [rule.name for rule in rules if rule.path == "/"]
    allowed = F.col("_ruled.verdict") == "allow"
    blocked = (F.col("_ruled.verdict") == "block") & F.col("_ruled.rule").isin(whole)
    share = lambda case: F.avg(F.when(case, 1.0).otherwise(0.0))
    seeds = stored(split.where("host <> ''").groupBy("host")
                   .agg(share(allowed).alias("trusted"), share(blocked).alias("blocked")), "host-seeds")
    links = stored(host_links(split), "host-links")
    hosts = seeds.select("host")
    along = stored(weighted(links, hosts), "links-along")
    ruled = fitting_rule(F.col("host"), F.lit("/"), rules)
    unseen = (links.select(F.col("dst").alias("host")).distinct().join(hosts, "host", "left_anti")
              .withColumn("_ruled", ruled).where(blocked).select("host", F.lit(1.0).alias("blocked")))
    known = stored(seeds.select("host", "blocked").unionByName(unseen).where("blocked > 0"), "blocked-hosts")
    trust = spread(along, seeds.select("host", F.col("trusted").alias("seed")), damping, tolerance)
    distrust = distrust_by_links(links, known, damping, tolerance)
    scores = (seeds.select("host").join(trust.withColumnRenamed("mass", "trust"), "host", "left")
              .join(distrust, "host", "left").fillna(0.0))
    judged = split.drop("html").join(scores, "host", "left").fillna(0.0, ["trust", "distrust"])
    by_host = F.when(F.col("distrust") - F.col("trust") > threshold, "block").otherwise("allow")
    return judged.select(*others, "host", "path", F.col("_ruled.rule").alias("rule"),
                         F.coalesce("_ruled.verdict", by_host).alias("verdict"), "trust", "distrust")
