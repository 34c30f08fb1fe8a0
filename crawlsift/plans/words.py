"""Word-count plans over the crawl table.

Counting needs all of a file's text, so surplus deliveries are left out at the
scan (see ``sources.crawl``). Tokenizing and the map-side partial count run in the
same stage, and only partial counts per token cross a shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crawlsift.functions import text as tx
from crawlsift.operators import words as wo
from crawlsift.session import stored
from crawlsift.sources.crawl import crawl_files
from crawlsift.sources.lines import kept_lines_array


def word_count(crawl: DataFrame, **kwargs) -> DataFrame:
    """``(word, count)`` over every file of the crawl."""
    return wo.word_count(crawl_files(crawl, **kwargs))


def word_count_by_host(crawl: DataFrame, **kwargs) -> DataFrame:
    """``(host, word, count)``: a host's files' token counts.

    The shuffle key is (host, word), so a host holding a large share of the
    crawl is still spread over many tasks.
    """
    return wo.word_count(crawl_files(crawl, keep=["host"], **kwargs), by=["host"])


def telling_words_by_host(crawl: DataFrame, least: float = 10.83, **kwargs) -> DataFrame:
    """``(host, word, count, score)``: words that are commoner on a host than elsewhere, most telling first.

    The score is the log-likelihood ratio of the word's share on the host and on all other
    pages; 10.83 is reached by chance once in a thousand. Words are counted once, by host and word,
    so a large host is spread over many tasks; all else is worked out from the counts. Pages
    without a host count as others.
    """
    counts = stored(word_count_by_host(crawl, **kwargs))
    words = counts.groupBy("word").agg(F.sum("count").alias("in_all"))
    hosts = stored(counts.groupBy("host").agg(F.sum("count").alias("c")))
    total = hosts.agg(F.sum("c")).first()[0] or 0
    a, b, c, d = F.col("count"), F.col("in_all") - F.col("count"), F.col("c"), total - F.col("c")
    expected = F.col("in_all") / F.lit(float(total))
    elsewhere = F.when(b > 0, b * F.log(b / (d * expected))).otherwise(0.0)
    scored = counts.join(words, "word").join(hosts.where((d > 0) & F.col("host").isNotNull()), "host")
    scored = scored.where(a / c > b / d).withColumn("score", 2 * (a * F.log(a / (c * expected)) + elsewhere))
    return scored.where(F.col("score") >= least).select("host", "word", "count", "score").orderBy("host", F.desc("score"), "word")


def daily_word_count(crawl: DataFrame, **kwargs) -> DataFrame:
    """``(fetch_day, word, count)`` with the UTC day of each file's fetch."""
    files = crawl_files(crawl, **kwargs).withColumn("fetch_day", tx.utc_date("fetched_at"))
    return wo.word_count(files, by=["fetch_day"])


def page_word_counts(crawl: DataFrame, **kwargs) -> DataFrame:
    """``(path, word, count)``: term counts per file."""
    return wo.word_count(crawl_files(crawl, **kwargs), by=["path"])


def top_words(crawl: DataFrame, k: int = 100, **kwargs) -> DataFrame:
    """``(position, word, count)`` for the ``k`` most frequent tokens."""
    return wo.top_words(word_count(crawl, **kwargs), k)


def word_count_max_length(crawl: DataFrame, limit: int, *, unique_paths: bool = False) -> DataFrame:
    """``(word, count)`` over the lines kept under the reader's size limit."""
    files = crawl_files(crawl, unique_paths=unique_paths, keep_bytes=True)
    lines = files.select(F.explode(kept_lines_array(limit)).alias("line"))
    return wo.word_count(lines, column="line")
