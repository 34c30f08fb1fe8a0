"""The two batch jobs over a folder tree of crawled files, end to end.

``keyword_search_job``: scan every file's lines, count matching lines per file,
store ``path:::///hits`` lines (path byte order), read every stored part file
back, add the path bonus, resolve each path's link, collapse by link and rank.

``word_count_job``: scan every line, count tokens, store ``word<TAB>count`` lines
in word byte order.

Both replace the output folder and refuse one that overlaps the input.
"""

from __future__ import annotations

import sys
from typing import TextIO

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crawlsift.functions import text as tx
from crawlsift.operators import search as so
from crawlsift.operators import words as wo
from crawlsift.sinks import text as sink
from crawlsift.sources import lines as ln
from crawlsift.sources import stored as st
from crawlsift.session import ensure_checkpoint_dir
from crawlsift.sources import textfiles as tf


def keyword_hits_files(spark: SparkSession, input_dir: str, keyword: str | None, **scan) -> DataFrame:
    """``(path, hits)``: matching lines per file of the tree."""
    matched = so.filter_contains(tf.scan_lines(spark, input_dir, **scan), keyword)
    return matched.groupBy("path").agg(F.count(F.lit(1)).alias("hits"))


def keyword_search_job(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    keyword: str | None,
    *,
    report: TextIO | None = None,
    **scan,
) -> DataFrame:
    """Run the search job; returns ``(position, link, score)``.

    With plain line reading, one scan gives each file's hits and first line
    together (partial aggregates per task, then one shuffle by path); that
    per-file table is checkpointed so the scan runs once. The matching files'
    hits are stored, read back from every part file, given the path bonus and
    joined to their links. With a record delimiter the link still comes from the
    file's first physical line, read by its own scan. With ``max_line_bytes`` files
    are read whole, as a record's size includes its own terminator: only records
    smaller than that can match.
    With ``report`` the ``link / score`` lines and the match count are printed
    to it.
    """
    sink.check_no_overlap(spark, output_dir, [input_dir])
    recursive = scan.get("recursive", True)
    plain = scan.get("delimiter") is None and scan.get("max_line_bytes") is None
    if plain:
        ensure_checkpoint_dir(spark)
        rows = tf.raw_lines(spark, input_dir, recursive=recursive)
        line = tx.utf8_text(F.col("line").cast("binary"))
        per_file = rows.groupBy("path").agg(
            F.count_if(tx.contains_keyword(line, keyword)).cast("bigint").alias("hits"),
            tf.first_line_of(rows).alias("link"),
        )
        link = tx.utf8_text(F.col("link").cast("binary")).alias("link")
        per_file = per_file.select("path", "hits", link).checkpoint(eager=True)
        hits = per_file.where(F.col("hits") > 0).select("path", "hits")
        links = per_file.select("path", "link")
    elif scan.get("max_line_bytes") is not None:
        ensure_checkpoint_dir(spark)
        files = tf.whole_files(spark, input_dir, recursive=recursive)
        limit, delimiter = scan["max_line_bytes"], scan.get("delimiter")
        kept = ln.kept_lines_array(limit) if delimiter is None else ln.kept_records_array(delimiter, limit)
        per_file = files.select("path", tx.matching_count(kept, keyword).alias("hits"), tx.first_line("text").alias("link"))
        per_file = per_file.where(F.col("hits") > 0).checkpoint(eager=True)
        hits, links = per_file.select("path", "hits"), per_file.select("path", "link")
    else:
        hits = keyword_hits_files(spark, input_dir, keyword, **scan)
        links = tf.scan_links(spark, input_dir, recursive=recursive)
    sink.write_hits(hits, output_dir)
    stored = st.read_stored_hits(spark, output_dir)
    resolved = so.resolve_links(so.add_path_bonus(stored, keyword), links)
    ranked = so.rank_results(so.collapse_links(resolved)).select("position", "link", "score")
    if report is not None:
        print_report(ranked, report)
    return ranked


def print_report(ranked: DataFrame, out: TextIO = sys.stdout) -> int:
    """Print ``link / score`` lines in rank order and the match count.

    Rows stream to the client one partition at a time.
    """
    n = 0
    for row in so.format_report(ranked).orderBy("position").toLocalIterator():
        out.write(row["line"] + "\n")
        n += 1
    out.write(f"Match link count: {n}\n")
    return n


def word_count_job(spark: SparkSession, input_dir: str, output_dir: str, *, single_file: bool = False, **scan) -> DataFrame:
    """Run the word-count job; returns the counts it stored, ``(word, count)``."""
    sink.check_no_overlap(spark, output_dir, [input_dir])
    lines = tf.scan_lines(spark, input_dir, **scan)
    ensure_checkpoint_dir(spark)
    # Computed once, for the stored lines and for the caller.
    counts = wo.word_count(lines, column="line").checkpoint()
    sink.write_word_counts(counts, output_dir, single_file=single_file)
    return counts.select("word", "count")
