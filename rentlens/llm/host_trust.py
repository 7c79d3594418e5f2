"""Judge urls by host and path rules, and by link-graph trust where no rule fits.

Personalised PageRank spreads trust from hosts with allowed pages along the links
of their pages, and distrust from hosts with blocked pages against them, to the
hosts that link there.  A host is blocked when distrust is more than ``threshold``
of both.  Hosts that neither reaches are allowed.  Everything is a DataFrame
expression; all pages of a host act as one node, however many they are.

A url that is null or has no ``://`` has an empty host and path, fits no rule and
is allowed.  Repeated rows are judged each, and count as so many links.
"""

from __future__ import annotations

import string
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rentlens.session import new_work_dir
from rentlens.sources.tables import materialize

LINKED_HOST = r"""(?i)\bhref\s*=\s*["']?(?:[a-z][a-z0-9+.-]*:)?//([^/?#"'\s>]+)"""


class Rule(NamedTuple):
    """``site`` is a host, with all its subdomains, and the start of a path: ``example.org/en/``."""

    verdict: str
    site: str


def lower_ascii(column: Column) -> Column:
    return F.translate(column, string.ascii_uppercase, string.ascii_lowercase)


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host in lower case and path of a url; both empty where it has no ``://``."""
    rest = F.when(F.instr(url, "://") > 0, F.substr(url, F.instr(url, "://") + 3))
    host = lower_ascii(F.regexp_extract(rest, r"^[^/?#]*", 0))
    return F.coalesce(host, F.lit("")), F.coalesce(F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1), F.lit(""))


def longest_rule(host: Column, path: Column, rules: list[Rule]) -> Column:
    """The longest rule that fits, as a struct of site and verdict; null if none does."""
    fitting = F.lit(None).cast("struct<site:string,verdict:string>")
    for rule in sorted(rules, key=lambda r: (len(r.site), r)):  # the last that fits wins
        name, _, rest = rule.site.partition("/")
        fits = ((host == name) | host.endswith(f".{name}")) & path.startswith(f"/{rest}")
        fitting = F.when(fits, F.struct(F.lit(rule.site).alias("site"), F.lit(rule.verdict).alias("verdict"))).otherwise(
            fitting)
    return fitting


def host_links(pages: DataFrame) -> DataFrame:
    """(source, target, n): pages of one host that link to another, or belong to the host itself."""
    host, _ = host_and_path(F.col("url"))
    linked = F.transform(F.regexp_extract_all("html", F.lit(LINKED_HOST), 1), lower_ascii)
    targets = F.array_distinct(F.concat(F.array("source"), F.coalesce(linked, F.array().cast("array<string>"))))
    return (pages.select(host.alias("source"), "html").where("source != ''")
            .select("source", F.explode(targets).alias("target"))
            .groupBy("source", "target").agg(F.count("*").alias("n")))


def propagate(links: DataFrame, seeds: DataFrame, damping: float = 0.85, tolerance: float = 0.01) -> DataFrame:
    """(host, trust, distrust) spread from ``seeds`` of the same columns.

    Scores only grow.  Steps go on until none grows by more than ``tolerance`` of itself
    in four of them, so every host that a seed leads to has a score, however far away.
    Every fourth step is written to the session's shared folder.
    """
    folder = new_work_dir(links.sparkSession, "host-trust")
    links = materialize(links, f"{folder}/links")
    out = links.groupBy("source").agg(F.sum("n").alias("n_out"))
    into = links.groupBy("target").agg(F.sum("n").alias("n_in"))
    none = F.lit(0.0)
    flows = links.join(out, "source").select(
        F.col("source").alias("host"), F.col("target").alias("to"), (F.col("n") / F.col("n_out")).alias("t"),
        none.alias("d")).union(links.join(into, "target").select(
            "target", "source", none, F.col("n") / F.col("n_in")))
    flows = materialize(flows.groupBy("host", "to").agg(F.sum("t").alias("t"), F.sum("d").alias("d")), f"{folder}/flows")
    start = materialize(seeds.select("host", *((F.col(c) * (1 - damping)).alias(c) for c in ("trust", "distrust"))),
                        f"{folder}/start")
    state, step, growing = start, 0, True
    while growing:
        before = state.select("host", F.col("trust").alias("old_trust"), F.col("distrust").alias("old_distrust"))
        for _ in range(4):
            moved = flows.join(state, "host").select(
                F.col("to").alias("host"), (F.col("trust") * F.col("t") * damping).alias("trust"),
                (F.col("distrust") * F.col("d") * damping).alias("distrust"))
            state = moved.union(start).groupBy("host").agg(F.sum("trust").alias("trust"), F.sum("distrust").alias("distrust"))
        step += 4
        state = materialize(state, f"{folder}/{step}")
        grows = [F.col(c) - F.coalesce(f"old_{c}", none) > tolerance * F.col(c) for c in ("trust", "distrust")]
        growing = not state.join(before, "host", "left").where(grows[0] | grows[1]).isEmpty()
    return state


def judge_pages(pages: DataFrame, rules: list[Rule], threshold: float = 0.5) -> DataFrame:
    """(page_id, host, path, rule, verdict, trust, distrust) of every page (page_id, url, html)."""
    host, path = host_and_path(F.col("url"))
    judged = pages.select("page_id", host.alias("host"), path.alias("path")).withColumn(
        "fit", longest_rule(F.col("host"), F.col("path"), rules))
    counts = judged.where("fit IS NOT NULL").groupBy("host").agg(
        *(F.count_if(F.col("fit.verdict") == v).alias(v) for v in ("allow", "block")))
    total = counts.agg(F.sum("allow").alias("all_allow"), F.sum("block").alias("all_block"))  # one row
    seeds = counts.join(F.broadcast(total)).select(
        "host", F.coalesce(F.try_divide("allow", "all_allow"), F.lit(0.0)).alias("trust"),
        F.coalesce(F.try_divide("block", "all_block"), F.lit(0.0)).alias("distrust"))
    hosts = propagate(host_links(pages), seeds)
    share = F.coalesce(F.try_divide("distrust", F.col("trust") + F.col("distrust")), F.lit(0.0))
    by_graph = F.when(F.round(share, 9) > threshold, "block").otherwise("allow")
    return judged.join(hosts, "host", "left").select(
        "page_id", "host", "path", F.col("fit.site").alias("rule"),
        F.coalesce("fit.verdict", by_graph).alias("verdict"), "trust", "distrust")
