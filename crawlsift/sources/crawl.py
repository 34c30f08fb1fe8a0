"""The crawl table as a set of files: decode, then keep one copy per path.

A crawl row is one delivered file. Rows can arrive more than once (identical
copies) and a path can in principle be fetched more than once; the file at a path
is then its latest fetch (greatest ``fetched_at``, then greatest ``fetch_id``).

Decoding a row: drop hidden names and null content, gunzip ``.gz`` paths, drop a
leading UTF-8 byte-order mark and replace invalid UTF-8 with U+FFFD. An
unreadable gzip stream leaves the file without text, so it is skipped (the
file audit lists it).

Two ways to remove copies, chosen by what the caller does next:

- ``latest_per_path`` on a per-file result that is small (hits, a link): the
  expensive per-file work runs once per row with no shuffle, and only the small
  result is shuffled by path.
- ``file_rows`` for work that needs all of a file's text (token counts). Surplus
  deliveries are found from the narrow columns, and the scan of the bodies
  leaves them out, so file bodies never cross a shuffle while the list of
  surplus rows is small enough to broadcast. A table landed by
  ``ingest_crawl_pages`` is already free of copies; pass ``unique_paths=True``
  to skip the search for them.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crawlsift.functions import codecs
from crawlsift.functions import text as tx
from crawlsift.session import stored

# Order that decides which delivery of a path is the file: the latest fetch.
FETCH_ORDER = ["fetched_at", "fetch_id"]


def readable_rows(crawl: DataFrame) -> DataFrame:
    """Rows that stand for a readable file: a visible name and non-null content."""
    return crawl.where(F.col("content").isNotNull() & ~tx.is_hidden("path"))


def unzipped_bytes(path: Column, content: Column) -> Column:
    """Content bytes, gunzipped for ``.gz`` paths (null when the gzip is unreadable)."""
    is_gz = tx.is_gzip_path(path)
    return F.when(is_gz, codecs.gunzip(F.when(is_gz, content))).otherwise(content)


def with_decoded_bytes(rows: DataFrame, cols: list[str], name: str = "raw") -> DataFrame:
    """``cols`` plus ``name``: the content gunzipped and without a byte-order mark.

    The gunzip call gets a projection of its own, so each row is decompressed
    exactly once however often the BOM check reads the result.
    """
    unzipped = rows.select(*cols, unzipped_bytes(F.col("path"), F.col("content")).alias("_unz"))
    return unzipped.select(*cols, tx.strip_bom("_unz").alias(name))


def decode_rows(crawl: DataFrame, *, keep: list[str] | None = None, keep_bytes: bool = False) -> DataFrame:
    """One row per readable delivery, with its decoded ``text``.

    ``keep`` lists crawl columns to carry along (path, fetched_at and fetch_id
    always are). With ``keep_bytes`` the decoded bytes before UTF-8 repair are
    kept as ``raw`` (needed for exact byte sizes of lines).
    """
    cols = ["path", *FETCH_ORDER]
    for c in keep or []:
        if c not in cols:
            cols.append(c)
    rows = with_decoded_bytes(readable_rows(crawl), cols).where(F.col("raw").isNotNull())
    return rows.select(*cols, tx.utf8_text("raw").alias("text"), *(["raw"] if keep_bytes else []))


def latest_per_path(rows: DataFrame, value_cols: list[str]) -> DataFrame:
    """Keep, per path, the values of its latest delivery.

    ``rows`` must carry ``path``, ``fetched_at`` and ``fetch_id``. Copies of one
    delivery are identical, so any of them gives the same values. Map-side
    partial aggregation drops copies before the shuffle.
    """
    order = F.struct(*[F.col(c) for c in FETCH_ORDER])
    picked = F.max_by(F.struct(*[F.col(c) for c in value_cols]), order).alias("_v")
    return rows.groupBy("path").agg(picked).select("path", *[F.col("_v")[c].alias(c) for c in value_cols])


def located(crawl: DataFrame) -> DataFrame:
    """``crawl`` with ``_file`` and ``_row``: where in its Parquet files each row is.

    Rows that come from elsewhere are stored as Parquet first.
    """
    place = [F.col("_metadata.file_path").alias("_file"), F.col("_metadata.row_index").alias("_row")]
    try:
        return crawl.select("*", *place)
    except AnalysisException:
        return stored(crawl).select("*", *place)


def _surplus_deliveries(placed: DataFrame) -> DataFrame:
    """``(_file, _row)`` of every delivery with content that isn't the file at its path.

    Deliveries of one fetch are copies, so any of them will do, and narrow columns tell the
    others. ``content`` is only looked at for nulls, and only if a path has several fetches.
    """
    place = ["_file", "_row"]
    delivery = F.struct(*FETCH_ORDER, *place)
    found = placed.where(~tx.is_hidden("path")).select("path", *FETCH_ORDER, *place)
    latest = found.groupBy("path").agg(
        F.max(delivery).alias("latest"),
        F.count("*").alias("n"),
        (F.min("fetch_id") != F.max("fetch_id")).alias("refetched"),
    )
    # Stored without encodings, so that Spark sees from the files' size what a broadcast would take.
    plain = {"compression": "none", "parquet.enable.dictionary": "false"}
    several = stored(found.join(latest.where("n > 1"), "path"), **plain)
    copies = several.where(~F.col("refetched") & (delivery != F.col("latest"))).select(*place)
    again = several.where("refetched").drop("latest", "n", "refetched")
    if again.isEmpty():
        return copies
    filled = again.join(placed.where(F.col("content").isNull()).select(*place), place, "left_anti")
    newest = filled.groupBy("path").agg(F.max(delivery).alias("latest"))
    older = filled.join(newest, "path").where(delivery != F.col("latest")).select(*place)
    return stored(copies.unionByName(older), **plain)


def file_rows(crawl: DataFrame, cols: list[str], *, unique_paths: bool = False) -> DataFrame:
    """``cols`` and ``content`` of one row per readable path: its latest delivery.

    ``unique_paths`` says that the caller knows of no path with several deliveries.
    """
    if unique_paths:
        return readable_rows(crawl).select(*cols, "content")
    placed = located(crawl)
    rows = readable_rows(placed).select(*cols, "content", "_file", "_row")
    return rows.join(_surplus_deliveries(placed), ["_file", "_row"], "left_anti").select(*cols, "content")


def crawl_files(
    crawl: DataFrame, *, keep: list[str] | None = None, unique_paths: bool = False, keep_bytes: bool = False
) -> DataFrame:
    """The crawl as files: one row per readable path with its decoded ``text``.

    Copies are removed on the raw rows, so the decoder runs once per file. With
    ``keep_bytes`` the decoded bytes before UTF-8 repair are kept as ``raw``.
    """
    cols = ["path", *FETCH_ORDER]
    for c in keep or []:
        if c not in cols:
            cols.append(c)
    return decoded_files(file_rows(crawl, cols, unique_paths=unique_paths), cols, keep_bytes=keep_bytes)


def decoded_files(rows: DataFrame, cols: list[str], *, keep_bytes: bool = False) -> DataFrame:
    """``cols`` and decoded ``text`` of the rows whose ``content`` is readable, with ``raw`` if ``keep_bytes``."""
    rows = with_decoded_bytes(rows, cols)
    extra = ["raw"] if keep_bytes else []
    return rows.where(F.col("raw").isNotNull()).select(*cols, tx.utf8_text("raw").alias("text"), *extra)
