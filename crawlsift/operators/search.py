"""Keyword search operators: matching lines, hits per file, bonus, links and ranking.

A line matches when it contains the keyword as a literal, case-sensitive
substring (never a regex or SQL pattern). A null keyword matches nothing and an
empty keyword matches every line. A file's score is its number of matching
lines, plus 5 when the keyword contains the file's path. When several matching
files share a link, the one with the greatest path (byte order) gives the score.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crawlsift.functions import text as tx
from crawlsift.operators.ranking import with_position


def filter_contains(lines: DataFrame, keyword: str | None, column: str = "line") -> DataFrame:
    """Rows whose ``column`` contains the keyword (literal, case-sensitive)."""
    return lines.where(tx.contains_keyword(column, keyword))


def with_hits_and_link(files: DataFrame, keyword: str | None) -> DataFrame:
    """Add ``hits`` (matching lines) and ``link`` (first line) to each file row.

    Files that do not contain the keyword anywhere are never split into lines.
    """
    text = F.col("text")
    hits = F.when(tx.contains_keyword(text, keyword), tx.matching_count(tx.split_lines(text), keyword)).otherwise(
        F.lit(0).cast("bigint")
    )
    return files.withColumn("hits", hits).withColumn("link", tx.first_line(text))


def keyword_hits(files: DataFrame, keyword: str | None) -> DataFrame:
    """``(path, hits)`` for every file with at least one matching line."""
    return with_hits_and_link(files, keyword).where(F.col("hits") > 0).select("path", "hits")


def add_path_bonus(hits: DataFrame, keyword: str | None) -> DataFrame:
    """``score``: hits plus 5 when the keyword contains the path."""
    return hits.withColumn("score", (F.col("hits") + tx.path_bonus(keyword, "path")).cast("bigint"))


def resolve_links(scored: DataFrame, links: DataFrame) -> DataFrame:
    """Attach each scored path's link (an equi-join on path; unknown paths drop out)."""
    return scored.join(links.select("path", "link"), "path", "inner")


def mark_shared_links(files: DataFrame) -> DataFrame:
    """Add ``shared``: whether several rows of ``files`` have the link. Only their scores need ``collapse_links``."""
    links = files.groupBy("link").agg(F.count("*").alias("n")).where("n > 1").select("link", F.lit(True).alias("shared"))
    return files.join(links, "link", "left").select(*files.columns, F.coalesce("shared", F.lit(False)).alias("shared"))


def collapse_links(scored: DataFrame, group: list[str] | None = None) -> DataFrame:
    """One row per link (and group): the score of its greatest path.

    Partial aggregation runs before the shuffle, so a link shared by many files
    is reduced on each map task first.
    """
    group = group or []
    # Greatest path wins; the score breaks a tie between equal paths (a run can
    # store one path twice with different counts).
    winner = F.struct(F.col("path"), F.col("score"))
    return scored.groupBy(*group, "link").agg(F.max_by("score", winner).alias("score"))


def rank_results(results: DataFrame, group: list[str] | None = None) -> DataFrame:
    """Add ``position``: score descending, then link ascending (byte order)."""
    return with_position(results, [F.col("score").desc(), F.col("link").asc()], group=group)


def match_count(results: DataFrame) -> DataFrame:
    """Number of distinct links in a collapsed result (0 when empty)."""
    return results.agg(F.count(F.lit(1)).alias("match_count"))


def format_report(ranked: DataFrame) -> DataFrame:
    """``link / score`` report lines, with their positions."""
    return ranked.select("position", F.concat_ws(" / ", "link", F.col("score").cast("string")).alias("line"))
