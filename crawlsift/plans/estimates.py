"""Fast estimates for very large crawls.

Distinct counts use HyperLogLog++ (``approx_count_distinct``): each task keeps a
fixed-size sketch, so only sketches cross the shuffle and the file bodies are
never moved. Copies of a file add no new distinct values, so these estimates
skip the per-path de-duplication that exact counts need.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crawlsift.functions import text as tx
from crawlsift.operators import search as so
from crawlsift.operators import words as wo
from crawlsift.plans import words as wp
from crawlsift.sources.crawl import crawl_files, decode_rows

# Relative standard deviation of the sketches: 1%, well inside a 5% bound.
SKETCH_RSD = 0.01


def approx_distinct_words(crawl: DataFrame) -> DataFrame:
    """``(n_words)``: estimated number of distinct tokens."""
    toks = wo.tokenize(decode_rows(crawl))
    return toks.agg(F.approx_count_distinct("word", SKETCH_RSD).cast("double").alias("n_words"))


def approx_match_count(crawl: DataFrame, keyword: str | None) -> DataFrame:
    """``(est_links)``: estimated number of distinct links of matching files."""
    if keyword is None:
        return crawl.sparkSession.createDataFrame([(0.0,)], "est_links double")
    rows = so.with_hits_and_link(decode_rows(crawl), keyword).where(F.col("hits") > 0)
    est = rows.agg(F.approx_count_distinct("link", SKETCH_RSD).cast("double").alias("est_links"))
    return est.select(F.coalesce("est_links", F.lit(0.0)).alias("est_links"))


def approx_top_words(crawl: DataFrame, k: int = 100) -> DataFrame:
    """``(word, est_count)``: the ``k`` most frequent tokens with their counts.

    Counts come from the map-side-combined word count and the top ``k`` from a
    per-partition top-k merge, so the figures carry no sampling error.
    """
    top = wo.top_words(wp.word_count(crawl), k)
    return top.select("word", F.col("count").cast("double").alias("est_count"))


def frequent_words(crawl: DataFrame, support: float = 0.001, error: float = 0.0001, **kwargs) -> DataFrame:
    """``(word, est_count)``: the tokens that make up at least ``support`` of all tokens.

    Tasks keep a frequent-items sketch of fixed size instead of a count per
    distinct word, and page bodies are read once. With N tokens in all, every token
    that occurs ``support * N`` times is returned and none that occurs less than
    ``(support - error) * N`` times. ``est_count`` is at least the exact count
    and at most ``error * N`` above it.
    """
    if not 0 < error < support:
        raise ValueError("the error must be positive and below the support")
    most = math.ceil(1 / (support - error))  # so many tokens at most can be that frequent
    # A sketch of n items errs by at most 3.5 / n of all tokens, and only names those that occur more than twice that.
    tracked = max(most, math.ceil(3.5 / min(error, support / 2)))
    words = wo.tokenize(crawl_files(crawl, **kwargs))
    sketch = words.agg(F.expr(f"approx_top_k(word, {most}, {tracked})").alias("top"), F.count("*").alias("n"))
    found = sketch.select("n", F.inline("top")).where(F.col("count") >= support * F.col("n"))
    return found.select(F.col("item").alias("word"), F.col("count").alias("est_count"))
