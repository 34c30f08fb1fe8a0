"""Folder trees of text files as path-keyed lines.

Spark's line reader already does what a crawl job's reader needs: it reads
plain and compressed files together (codec by extension: gzip, bzip2, deflate,
...), splits LF, CR and CRLF line ends, drops a byte-order mark at the start of
a file, and skips names starting with '_' or '.'. This module adds the file's
path (decoded from the URI Spark reports), the exact hidden-name rule, UTF-8
repair and the optional record delimiter and line-size limit.

A crawl has one small file for each page, and Spark's reader keeps an entry for
every file in the driver. So small files of mounted folders are found and read by
the tasks (``sources.trees``), in the same way; the reader gets the other files.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crawlsift.functions import text as tx
from crawlsift.sources import trees
from crawlsift.sources.crawl import decoded_files, readable_rows


def decoded_path(file: str = "file") -> Column:
    """A file's path as the file system names it, from the URI-encoded one that Spark reports."""
    return F.url_decode(F.replace(F.col(file), F.lit("+"), F.lit("%2B"))).alias("path")


def _reader(spark: SparkSession, recursive: bool, delimiter: str | None):
    r = spark.read.format("text")
    if recursive:
        r = r.option("recursiveFileLookup", "true")
    if delimiter is not None:
        if delimiter == "":
            raise ValueError("the record delimiter must be a non-empty string")
        r = r.option("lineSep", delimiter)
    return r


def raw_lines(spark: SparkSession, paths: str | list[str], *, recursive: bool = True, delimiter: str | None = None) -> DataFrame:
    """``(path, line, start, rid)`` with the line's undecoded bytes as a string.

    ``start`` is the byte offset of the split the line was read from and ``rid``
    grows with the read order inside a task, so ``(start, rid)`` orders a file's
    lines.
    """
    reader = _reader(spark, recursive, delimiter)
    small, others = trees.small_files(spark, paths, recursive=recursive)
    parts = []
    if small is not None:
        lines = trees.read_lines(small, delimiter).select("path", F.explode("lines").alias("line"))
        parts.append(lines.select("path", F.col("line").cast("string").alias("line"), F.lit(0).cast("bigint").alias("start")))
    if others:
        raw = reader.load(others).select(
            F.col("_metadata.file_path").alias("file"),
            F.col("value").alias("line"),
            F.col("_metadata.file_block_start").alias("start"),
        )
        parts.append(raw.where(~tx.is_hidden("file")).select(decoded_path(), "line", "start"))
    return reduce(DataFrame.union, parts).withColumn("rid", F.monotonically_increasing_id())


def scan_lines(
    spark: SparkSession,
    paths: str | list[str],
    *,
    recursive: bool = True,
    delimiter: str | None = None,
    max_line_bytes: int | None = None,
) -> DataFrame:
    """``(path, line)``: one row per line (or delimited record) of every file.

    ``max_line_bytes`` drops records whose size plus a one-byte terminator (or
    the delimiter's size) is at or above the limit.
    """
    rows = raw_lines(spark, paths, recursive=recursive, delimiter=delimiter)
    if max_line_bytes is not None:
        end = 1 if delimiter is None else len(delimiter.encode("utf-8"))
        rows = rows.where(F.octet_length("line") + F.lit(end) < F.lit(max_line_bytes))
    return rows.select("path", tx.utf8_text(F.col("line").cast("binary")).alias("line"))


def whole_files(spark: SparkSession, paths: str | list[str], *, recursive: bool = True) -> DataFrame:
    """``(path, text, raw)``: every file as one row, gunzipped and without a byte-order mark.

    For work that needs the bytes as they are, such as a record's own line end. A file must fit
    in 2 GB, the most that Spark holds in one value.
    """
    small, others = trees.small_files(spark, paths, recursive=recursive)
    parts = [] if small is None else [trees.read_bytes(small)]
    if others:
        reader = spark.read.format("binaryFile").option("recursiveFileLookup", str(recursive).lower())
        files = reader.load(others).select(F.col("_metadata.file_path").alias("file"), "content")
        parts.append(files.select(decoded_path(), "content"))
    return decoded_files(readable_rows(reduce(DataFrame.union, parts)), ["path"], keep_bytes=True)


def first_line_of(lines: DataFrame) -> F.Column:
    """Aggregate: the first line of a file from ``raw_lines`` rows (undecoded)."""
    return F.min_by("line", F.struct("start", "rid"))


def scan_links(spark: SparkSession, paths: str | list[str], *, recursive: bool = True) -> DataFrame:
    """``(path, link)``: each file's first line.

    A split is read in order by one task, so within the split that starts a file
    (block start 0) the first row has the smallest row id; ``min_by`` keeps it.
    Partial aggregation leaves one row per file per task before the shuffle.
    """
    rows = raw_lines(spark, paths, recursive=recursive).where(F.col("start") == 0)
    links = rows.groupBy("path").agg(F.min_by("line", "rid").alias("link"))
    return links.select("path", tx.utf8_text(F.col("link").cast("binary")).alias("link"))
