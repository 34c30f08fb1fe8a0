"""Keyword search over the crawl table, end to end, as one lazy plan.

Per delivered row (no shuffle): decode, count matching lines, take the link.
Then three shuffles of small rows only: one per path (keep the latest delivery),
one per link (keep the greatest path's score), one range sort for the positions.
File bodies are never shuffled.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crawlsift.functions import text as tx
from crawlsift.operators import search as so
from crawlsift.sources.crawl import FETCH_ORDER, decode_rows, latest_per_path

RowFilter = Callable[[DataFrame], DataFrame]


def file_hits(
    crawl: DataFrame,
    keyword: str | None,
    *,
    unique_paths: bool = False,
    rows_filter: RowFilter | None = None,
    keep: list[str] | None = None,
    count_lines: Callable[[Column], Column] | None = None,
    keep_bytes: bool = False,
) -> DataFrame:
    """``(path, *keep, hits, link)`` for each file with at least one matching line.

    ``rows_filter`` narrows the crawl rows first (a time window, say) and
    ``count_lines`` replaces the matching-line count for a file's text.
    ``unique_paths`` skips the per-path step for input already free of copies.
    ``keep_bytes`` keeps the decoded bytes as ``raw`` for ``count_lines``.
    """
    keep = keep or []
    rows = crawl if rows_filter is None else rows_filter(crawl)
    decoded = decode_rows(rows, keep=keep, keep_bytes=keep_bytes)
    if count_lines is None:
        scored = so.with_hits_and_link(decoded, keyword)
    else:
        scored = decoded.withColumn("hits", count_lines(F.col("text"))).withColumn("link", tx.first_line("text"))
    scored = scored.select("path", *FETCH_ORDER, *keep, "hits", F.when(F.col("hits") > 0, F.col("link")).alias("link"))
    if unique_paths:
        files = scored.where(F.col("hits") > 0)
    else:
        files = latest_per_path(scored, [*keep, "hits", "link"]).where(F.col("hits") > 0)
    return files.select("path", *keep, "hits", "link")


def search_results(crawl: DataFrame, keyword: str | None, **kwargs) -> DataFrame:
    """``(link, score)``: one row per link of a matching file, not yet ranked."""
    if keyword is None:
        return crawl.sparkSession.createDataFrame([], "link string, score bigint")
    hits = file_hits(crawl, keyword, **kwargs)
    return so.collapse_links(so.add_path_bonus(hits, keyword))


def keyword_search(crawl: DataFrame, keyword: str | None, **kwargs) -> DataFrame:
    """``(position, link, score)``: ranked links of files matching ``keyword``."""
    ranked = so.rank_results(search_results(crawl, keyword, **kwargs))
    return ranked.select("position", "link", "score")


def search_texts(files: DataFrame, keyword: str | None) -> DataFrame:
    """Ranked ``(position, link, score)`` over a table of ``(path, text)`` files.

    For any table with a text column and a unique, non-null path per row: the
    hits and the link come from the same row, so there is no per-path step and
    no join; the text is used as it is (no decoding).
    """
    if keyword is None:
        return files.sparkSession.createDataFrame([], "position int, link string, score bigint")
    hits = so.with_hits_and_link(files.select("path", "text"), keyword).where(F.col("hits") > 0)
    ranked = so.rank_results(so.collapse_links(so.add_path_bonus(hits, keyword)))
    return ranked.select("position", "link", "score")


def search_report(crawl: DataFrame, keyword: str | None, **kwargs) -> DataFrame:
    """``(position, line)`` with ``link / score`` lines in rank order."""
    return so.format_report(keyword_search(crawl, keyword, **kwargs))


def _utc_micros(value) -> int:
    """Microseconds since the epoch; a naive time or string is taken as UTC."""
    ts = value if isinstance(value, dt.datetime) else dt.datetime.fromisoformat(str(value))
    if ts.tzinfo is None:
        ts = ts.replace(tzinfo=dt.timezone.utc)
    delta = ts - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
    return (delta.days * 86_400 + delta.seconds) * 1_000_000 + delta.microseconds


def fetched_between(start, end) -> RowFilter:
    """Keep rows fetched in ``[start, end)``, UTC whatever the session time zone.

    The bounds are literals, so the filter reaches the Parquet scan.
    """
    lo = F.timestamp_micros(F.lit(_utc_micros(start)))
    hi = F.timestamp_micros(F.lit(_utc_micros(end)))

    def keep(df: DataFrame) -> DataFrame:
        ts = F.col("fetched_at")
        return df.where((ts >= lo) & (ts < hi))

    return keep
