"""URL filter: longest matching rule first, link-graph reputation for the rest.

Rules name a host with all its subdomains and the start of a path.  Where no
rule fits, the host's reputation decides.  It comes from personalised PageRank
over links between hosts: trust flows from hosts whose pages rules allow along
the links, distrust flows from hosts whose pages rules block against them.
Either is divided by what the host would get if every host were a seed, which
gives a share from 0 to 1.

Everything runs as DataFrame expressions inside the JVM.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from temporal_marts.llm.common import checkpointed


@dataclass(frozen=True)
class Rule:
    host: str
    path: str
    verdict: str

    @property
    def name(self) -> str:
        return f"{self.host}{self.path}"


RULES = (
    Rule("net", "/", "block"),
    Rule("example.net", "/en/", "allow"),
    Rule("example.com", "/de/", "block"),
    Rule("org", "/fr/", "allow"),
)


def _lower(column: Column) -> Column:
    return F.translate(column, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def host_of(url: Column) -> Column:
    """From the first ``://`` up to the path, query, fragment or end; empty without one."""
    return _lower(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")))


def path_of(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def fitting_rule(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """The longest rule that fits as a struct of ``rule`` and ``verdict``, else NULL."""
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for rule in sorted(rules, key=lambda r: len(r.name)):
        fits = ((host == rule.host) | F.endswith(host, F.lit(f".{rule.host}"))) & F.startswith(path, F.lit(rule.path))
        found = F.when(fits, F.struct(F.lit(rule.name).alias("rule"), F.lit(rule.verdict).alias("verdict"))).otherwise(found)
    return found


def host_links(pages: DataFrame, host: str, html: str) -> DataFrame:
    """Links between different hosts: ``source``, ``target``, ``weight``.

    A page's links to other hosts count once per page.  A subdomain also links
    to the host right above it, which vouches for it.
    """
    link = r"""(?i)\bhref\s*=\s*["']?\s*(?:https?:)?//([^/?#"'\s>]+)"""
    named = F.array_distinct(F.transform(F.regexp_extract_all(html, F.lit(link), F.lit(1)), _lower))
    above = F.regexp_extract(host, r"^[^.]+\.([^.]+\..*)$", 1)
    targets = F.array_compact(F.array_append(F.coalesce(named, F.array()), above))
    return (
        pages.select(F.col(host).alias("source"), F.explode(targets).alias("target"))
        .filter((F.col("target") != "") & (F.col("source") != "") & (F.col("source") != F.col("target")))
        .groupBy("source", "target")
        .agg(F.count("*").alias("weight"))
    )


def propagate(hosts: DataFrame, links: DataFrame, seeds: Sequence[str], rounds: int, damping: float) -> DataFrame:
    """Personalised PageRank of several seed columns at once, ``rounds`` steps along ``links``.

    ``hosts`` has a row per ``host`` with its seed columns; the result has the
    same columns with the ranks in them.
    """
    out = links.groupBy("source").agg(F.sum("weight").alias("total"))
    shares = checkpointed(links.join(out, "source").select("source", "target", (F.col("weight") / F.col("total")).alias("share")))
    ranks = hosts
    for step in range(1, rounds + 1):
        flows = (
            shares.join(ranks.withColumnRenamed("host", "source"), "source")
            .groupBy(F.col("target").alias("host"))
            .agg(*(F.sum(F.col("share") * F.col(s)).alias(f"{s}_in") for s in seeds))
        )
        ranks = hosts.join(flows, "host", "left").select(
            "host",
            *(((1 - damping) * F.col(s) + damping * F.coalesce(f"{s}_in", F.lit(0.0))).alias(s) for s in seeds),
        )
        if step % 5 == 0:
            ranks = checkpointed(ranks)
    return ranks


def filter_urls(
    pages: DataFrame,
    rules: Sequence[Rule] = RULES,
    id_column: str = "page_id",
    url: str = "url",
    html: str = "html",
    max_distrust: float = 0.5,
    rounds: int = 10,
    damping: float = 0.85,
) -> DataFrame:
    """One row per page: ``host``, ``path``, ``rule``, ``verdict`` and the host's ``trust`` and ``distrust``.

    Where no rule fits, a page is blocked if its host's distrust exceeds both
    ``max_distrust`` and its trust.  A NULL url, or one without ``://``, has an
    empty host and path, no reputation, and is allowed.  A NULL page has no
    links.  Repeated rows are judged alike.
    """
    judged = pages.select(
        F.col(id_column).alias("page"), host_of(F.col(url)).alias("host"), path_of(F.col(url)).alias("path"), F.col(html).alias("html")
    ).withColumn("found", fitting_rule(F.col("host"), F.col("path"), rules))
    share = lambda verdict: F.avg(F.coalesce(F.col("found.verdict") == verdict, F.lit(False)).cast("double"))
    links = checkpointed(host_links(judged, "host", "html"))
    seen = judged.filter("host != ''").groupBy("host").agg(share("allow").alias("good"), share("block").alias("bad"))
    linked = links.select(F.col("target").alias("host")).distinct()
    hosts = checkpointed(
        seen.join(linked, "host", "full").select(
            "host", *(F.coalesce(c, F.lit(0.0)).alias(c) for c in ("good", "bad")), F.lit(1.0).alias("all")
        )
    )
    trust = propagate(hosts.drop("bad"), links, ["good", "all"], rounds, damping)
    against = links.select(F.col("target").alias("source"), F.col("source").alias("target"), "weight")
    distrust = propagate(hosts.drop("good"), against, ["bad", "all"], rounds, damping)
    reputation = trust.select("host", (F.col("good") / F.col("all")).alias("trust")).join(
        distrust.select("host", (F.col("bad") / F.col("all")).alias("distrust")), "host"
    )
    blocked = (F.col("distrust") > max_distrust) & (F.col("distrust") > F.col("trust"))
    return judged.join(reputation, "host", "left").select(
        F.col("page").alias(id_column),
        "host",
        "path",
        F.col("found.rule").alias("rule"),
        F.coalesce("found.verdict", F.when(blocked, "block").otherwise("allow")).alias("verdict"),
        "trust",
        "distrust",
    )
