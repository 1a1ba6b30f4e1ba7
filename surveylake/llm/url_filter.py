"""Judging URLs by rules and, where no rule speaks, by the company their host keeps.

Hosts form a graph: a page's host links to the hosts its HTML refers to, and a
host and its parent domain link to each other. Trust starts at hosts with
allowed pages and follows the links; distrust starts at hosts with blocked pages
and runs against them, so that a host pays for linking to blocked ones. Trust is
personalised PageRank. Distrust is the average over the hosts that a host links
to, so it doesn't matter how many others link there too. A host is blocked once
its distrust exceeds its trust by ``MARGIN``.

Everything is a DataFrame operation. Pages are reduced to counts per host, and
links to one row per pair of hosts, before anything is joined.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from surveylake.llm.lineage import cut

ALLOW, BLOCK = "allow", "block"
#: Part of a host's standing that it passes on: up to four links away from blocked hosts, theirs can block.
DAMPING = 0.85
#: Passes over the links; longer ways add less than 0.04.
ROUNDS = 20
#: Passes between two checkpoints, which keep the plan short.
ROUNDS_AT_ONCE = 5
#: Distrust above trust that blocks a host; 1 is a host with blocked pages only.
MARGIN = 0.5
#: Weight of the link between a host and its parent domain in that average; links in pages have 1.
DOMAIN_WEIGHT = 0.1

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: A link's target host, with or without a scheme.
_LINK = r"""(?i)(?:href|src)\s*=\s*["']?(?:[a-z][a-z0-9+.-]*:)?//([^/?#"'\s<>]+)"""


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path; both empty for null or without ``://``."""
    pattern = r"://([^/?#]*)([^?#]*)"
    known = F.coalesce(url, F.lit(""))
    return F.translate(F.regexp_extract(known, pattern, 1), _UPPER, _LOWER), F.regexp_extract(known, pattern, 2)


def longest_rule(host: Column, path: Column, rules: Mapping[str, str]) -> Column:
    """The longest rule that fits, or null.

    A rule is a domain and the start of a path, as in ``example.org/docs/``. It
    fits the domain, its subdomains, and paths that start like its own.
    """
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: (len(r), r)):
        domain, slash, rest = rule.partition("/")
        fits = ((host == domain) | host.endswith("." + domain)) & path.startswith(slash + rest)
        found = F.when(fits, F.lit(rule)).otherwise(found)
    return found


def host_links(pages: DataFrame) -> DataFrame:
    """One row for each pair of hosts with a link: ``source``, ``target``, ``weight``."""
    named = pages.select("host", F.explode(F.array_distinct(F.regexp_extract_all("html", F.lit(_LINK), F.lit(1)))).alias("to"))
    linked = named.select(F.col("host").alias("source"), F.translate("to", _UPPER, _LOWER).alias("target"))
    hosts = pages.select("host").distinct()
    parent = F.regexp_extract("host", r"^[^.]+\.(.+\..+)$", 1)
    up = hosts.select(F.col("host").alias("source"), parent.alias("target")).where("target != ''")
    down = up.select(F.col("target").alias("source"), F.col("source").alias("target"))
    weighted = linked.withColumn("weight", F.lit(1.0)).union(up.union(down).withColumn("weight", F.lit(DOMAIN_WEIGHT)))
    return weighted.where("source != '' and source != target").groupBy("source", "target").agg(F.max("weight").alias("weight"))


def host_standing(seeds: DataFrame, links: DataFrame) -> DataFrame:
    """Trust and distrust of every host that has seeds or is reached from them.

    ``seeds`` has ``host``, ``trust`` and ``distrust``, each from 0 to 1. A host
    without links keeps its seeds. Distrust stays from 0 to 1 and is never less
    than the host's own.
    """
    links = cut(links)
    # Trust flows along a link, shared among the source's links; distrust flows
    # back, as the source's average over its links.
    out_links = links.groupBy("source").agg(F.count(F.lit(1)).alias("n"), F.sum("weight").alias("total"))
    along = links.join(out_links, "source").select(
        F.col("source").alias("giver"), F.col("target").alias("taker"), (1 / F.col("n")).alias("t"), F.lit(0.0).alias("d")
    )
    back = links.join(out_links, "source").select(
        F.col("target").alias("giver"), F.col("source").alias("taker"), F.lit(0.0).alias("t"), (F.col("weight") / F.col("total")).alias("d")
    )
    flows = cut(along.union(back).groupBy("giver", "taker").agg(F.sum("t").alias("t"), F.sum("d").alias("d")))
    standing = seeds
    own = seeds.select("host", "trust", F.lit(0.0).alias("distrust"), F.col("distrust").alias("least"))
    for turn in range(1, ROUNDS + 1):
        received = flows.join(standing, flows["giver"] == standing["host"]).select(
            F.col("taker").alias("host"),
            (DAMPING * F.col("t") * F.col("trust")).alias("trust"),
            (DAMPING * F.col("d") * F.col("distrust")).alias("distrust"),
            F.lit(0.0).alias("least"),
        )
        distrust = F.greatest(F.sum("distrust"), F.max("least")).alias("distrust")
        standing = received.union(own).groupBy("host").agg(F.sum("trust").alias("trust"), distrust)
        if turn % ROUNDS_AT_ONCE == 0:
            standing = cut(standing)
    return standing


def judge_urls(pages: DataFrame, rules: Mapping[str, str]) -> DataFrame:
    """Adds ``host``, ``path``, ``rule`` and ``verdict`` to pages with ``url`` and ``html``.

    ``rules`` maps rules (see ``longest_rule``) to ``allow`` or ``block``. The
    longest fitting rule decides; elsewhere the host's standing does. Pages
    without a host are allowed unless a rule says otherwise. Null HTML has no
    links. All rows stay, repeated ones too; other columns are dropped except
    ``page_id``.
    """
    host, path = url_parts(F.col("url"))
    parts = pages.select("page_id", host.alias("host"), path.alias("path"), "html")
    ruled = parts.drop("html").withColumn("rule", longest_rule(F.col("host"), F.col("path"), rules))
    by_rule = F.lit(None).cast("string")
    for rule, verdict in rules.items():
        by_rule = F.when(F.col("rule") == rule, F.lit(verdict)).otherwise(by_rule)
    ruled = ruled.withColumn("_verdict", by_rule)

    def share(verdict: str) -> Column:
        return F.avg(F.when(F.col("_verdict") == verdict, 1.0).otherwise(0.0))

    seeds = cut(
        ruled.where("host != ''").groupBy("host").agg(share(ALLOW).alias("trust"), share(BLOCK).alias("distrust"))
    )
    bad = host_standing(seeds, host_links(parts)).where(F.col("distrust") > F.col("trust") + MARGIN)
    verdict = F.coalesce("_verdict", F.when(F.col("_bad"), F.lit(BLOCK)).otherwise(F.lit(ALLOW)))
    return (
        ruled.join(bad.select("host", F.lit(True).alias("_bad")), "host", "left")
        .select("page_id", "host", "path", "rule", verdict.alias("verdict"))
    )
