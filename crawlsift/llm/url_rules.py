"""Verdicts on page addresses: rules first, then how near a host is to trusted and blocked pages.

Trust spreads along links: what trusted pages link to is worth trusting (personalised
PageRank from the pages that rules allow). Distrust spreads against them: who links to
blocked pages is suspect. A host also counts as linked with its parent domain, both ways, so
that the hosts of one owner share their reputation; a suffix under which anyone can register
a domain, such as ``com`` or ``co.uk``, has none. Only the table of linked hosts is
iterated over; pages are read once for their links.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crawlsift.session import stored

_LINK = r"(?i)\bhref\s*=\s*[\"']?\s*((?:[a-z][a-z0-9+.-]*:)?//[^\"'\s>]+)"

#: Second-level labels under which two-letter country domains register names, as in ``co.uk``.
_SHARED = ["ac", "co", "com", "edu", "gob", "gov", "go", "gouv", "ltd", "mil", "ne", "net", "nom", "or", "org", "plc", "sch"]


@dataclass(frozen=True)
class Rule:
    """Pages of ``host`` and its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str

    def fits(self, host: Column, path: Column) -> Column:
        return ((host == self.host) | host.endswith(f".{self.host}")) & path.startswith(self.path)


RULES = (
    Rule("allow", "org", "/"),
    Rule("block", "example.org", "/es/"),
    Rule("block", "example.org", "/en/1"),
    Rule("allow", "com", "/fr/"),
    Rule("block", "com", "/de/"),
)


def url_host(url: Column) -> Column:
    """What follows ``://`` up to a slash, question mark or hash, in lower case; empty if there is none."""
    host = F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit(""))
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_path(url: Column) -> Column:
    """What follows the host up to a question mark or hash."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _first_fitting(rules: tuple[Rule, ...], value, host: Column, path: Column) -> Column:
    """``value`` of the longest rule that fits, else null."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: len(r.host + r.path)):
        found = F.when(rule.fits(host, path), value(rule)).otherwise(found)
    return found


def _host_links(pages: DataFrame) -> DataFrame:
    """(source, target), each pair of different hosts once; parent domains included."""
    linked = pages.select(F.col("host").alias("source"), F.explode(F.regexp_extract_all("html", F.lit(_LINK), F.lit(1))).alias("link"))
    # A link may leave out the scheme and begin with the two slashes.
    whole = F.regexp_replace("link", "^//", "http://")
    links = linked.select("source", url_host(whole).alias("target")).distinct()
    hosts = stored(links.union(pages.select("host", "host").distinct()))
    named = hosts.select("source").union(hosts.select("target")).distinct().toDF("host")
    labels = F.split("host", r"\.")
    last, second = F.element_at(labels, -1), F.get(labels, F.size(labels) - 2)
    # Labels of the registered domain; a numeric address belongs to nobody's domain.
    own = F.when((F.length(last) == 2) & second.isin(_SHARED), 3).when(last.rlike("^[0-9]+(:|$)|]"), F.size(labels)).otherwise(2)
    up = F.transform(
        F.sequence(F.lit(1), F.greatest(F.lit(1), F.size(labels) - own)),
        lambda k: F.struct(
            F.array_join(F.slice(labels, k, F.size(labels)), ".").alias("source"),
            F.array_join(F.slice(labels, k + 1, F.size(labels)), ".").alias("target"),
        ),
    )
    parents = named.where(F.size(labels) > own).select(F.inline(up))
    both = hosts.union(parents).union(parents.select("target", "source"))
    return both.where("source <> target and source <> '' and target <> ''").distinct()


def host_reputation(pages: DataFrame, damping: float = 0.7, settled: float = 0.01) -> DataFrame:
    """(host, trust, distrust) of every host that trust or distrust reaches, however far away.

    ``pages`` has ``host``, ``html`` and ``verdict`` (by rule; null where none fits). Ranks spread
    until no host is new and none changes by more than a share of ``settled`` in three steps.
    """
    links = _host_links(pages)
    kinds = links.select(F.lit("allow").alias("kind"), "source", "target").union(
        links.select(F.lit("block"), F.col("target"), F.col("source"))
    )
    degree = kinds.groupBy("kind", "source").agg(F.count("*").alias("degree"))
    edges = stored(kinds.join(degree, ["kind", "source"]).withColumn("share", damping / F.col("degree")))
    counts = pages.where("verdict is not null and host <> ''").groupBy(F.col("verdict").alias("kind"), "host").count()
    totals = counts.groupBy("kind").agg(F.sum("count").alias("total"))
    seeds = stored(counts.join(totals, "kind").select("kind", "host", ((1 - damping) * F.col("count") / F.col("total")).alias("rank")))
    ranks, moving = seeds, True
    while moving:
        before = ranks.withColumnRenamed("rank", "before")
        for _ in range(3):
            spread = ranks.withColumnRenamed("host", "source").join(edges, ["kind", "source"])
            spread = spread.select("kind", F.col("target").alias("host"), (F.col("rank") * F.col("share")).alias("rank"))
            ranks = spread.union(seeds).groupBy("kind", "host").agg(F.sum("rank").alias("rank"))
        ranks = stored(ranks)
        change = F.abs(F.col("rank") - F.coalesce("before", F.lit(0.0)))
        moving = not ranks.join(before, ["kind", "host"], "left").where(change > settled * F.col("rank")).isEmpty()
    return ranks.groupBy("host").agg(
        *[F.sum(F.when(F.col("kind") == k, F.col("rank")).otherwise(0.0)).alias(n) for k, n in (("allow", "trust"), ("block", "distrust"))]
    )


def judge_pages(pages: DataFrame, rules: tuple[Rule, ...] = RULES, threshold: float = 0.5) -> DataFrame:
    """Allow or block every page of ``pages`` (page_id, url, html).

    Returns one row per row of ``pages``: ``page_id``, ``host``, ``path``, ``rule`` (the longest that
    fits, or null), ``verdict`` (the rule's, else the host's: block where distrust is more than
    ``threshold`` of trust and distrust together), ``trust`` and ``distrust`` of the host.

    A null address and one without ``://`` have an empty host and path; hosts that neither
    trust nor distrust reaches are allowed. Null HTML has no links.
    """
    host, path = F.col("host"), F.col("path")
    placed = pages.select("page_id", "html", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    ruled = placed.withColumn("verdict", _first_fitting(rules, lambda r: r.verdict, host, path))
    known = stored(host_reputation(ruled)).withColumnRenamed("host", "known")
    suspect = F.col("distrust") > threshold * (F.col("trust") + F.col("distrust"))
    return ruled.join(known, host == F.col("known"), "left").select(
        "page_id",
        "host",
        "path",
        _first_fitting(rules, lambda r: r.host + r.path, host, path).alias("rule"),
        F.coalesce("verdict", F.when(suspect, "block").otherwise("allow")).alias("verdict"),
        F.coalesce("trust", F.lit(0.0)).alias("trust"),
        F.coalesce("distrust", F.lit(0.0)).alias("distrust"),
    )


def judged_pages(spark, folder: str) -> DataFrame:
    """Verdicts on all ``pages``."""
    return judge_pages(spark.read.parquet(f"{folder}/pages.parquet"))
