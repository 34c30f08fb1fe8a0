"""Line and record readers over decoded files (``path``, ``text`` rows).

These re-aim the path-keyed line reader at a table: the same records, one row
each, with no shuffle. ``lines_under_limit`` applies the reader's maximum line
length: a line is kept when its byte size plus its line end (2 for CRLF, 1 for LF
or CR, 0 for an unterminated last line) is below the limit. Sizes are counted in
the decoded bytes before invalid UTF-8 is replaced, so they are the file's own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crawlsift.functions import codecs
from crawlsift.functions import text as tx


def path_keyed_lines(files: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """``(path, *keep, line)``: one row per line occurrence, line ends removed."""
    keep = keep or []
    return files.select("path", *keep, F.explode(tx.split_lines("text")).alias("line"))


def delimited_records(files: DataFrame, delimiter: str, keep: list[str] | None = None) -> DataFrame:
    """``(path, *keep, record)``: the text cut at each literal ``delimiter``."""
    keep = keep or []
    return files.select("path", *keep, F.explode(tx.split_records("text", delimiter)).alias("record"))


def kept_lines_array(limit: int):
    """Column: the lines of ``text`` whose size with line end is below ``limit``.

    Needs ``text`` and ``raw`` (decoded bytes before UTF-8 repair). For valid
    UTF-8 the decoded line has the raw size; only files with invalid bytes are
    measured on their raw bytes by a vectorized helper.
    """
    if limit is None or limit <= 0:
        raise ValueError("the line size limit must be a positive number of bytes")
    with_ends = tx.lines_with_ends("text")
    valid = tx.is_valid_utf8_bytes("raw")
    sizes = F.when(valid, F.transform(with_ends, lambda x: F.octet_length(x).cast("bigint"))).otherwise(
        codecs.raw_line_sizes(F.when(~valid, F.col("raw")))
    )
    pairs = F.arrays_zip(with_ends.alias("l"), sizes.alias("n"))
    kept = F.filter(pairs, lambda p: p["n"] < F.lit(limit))
    return F.transform(kept, lambda p: F.regexp_replace(p["l"], tx.TAIL, ""))


def kept_records_array(delimiter: str, limit: int):
    """Column: the records of ``text`` whose size with the delimiter that ends them, if any, is below ``limit``.

    Needs ``text`` and ``raw``, like ``kept_lines_array``.
    """
    if limit is None or limit <= 0:
        raise ValueError("the record size limit must be a positive number of bytes")
    records = tx.split_records("text", delimiter)
    end = len(delimiter.encode("utf-8"))
    # Every record but the text's last part was ended by a delimiter.
    ended = F.size(F.split("text", tx.java_quote(delimiter))) - 1
    sized = F.transform(records, lambda x, i: F.octet_length(x) + F.when(i < ended, end).otherwise(0))
    valid = tx.is_valid_utf8_bytes("raw")
    sizes = F.when(valid, sized.cast("array<bigint>")).otherwise(
        codecs.raw_record_sizes(F.when(~valid, F.col("raw")), F.lit(delimiter.encode("utf-8")))
    )
    kept = F.filter(F.arrays_zip(records.alias("l"), sizes.alias("n")), lambda p: p["n"] < F.lit(limit))
    return F.transform(kept, lambda p: p["l"])


def lines_under_limit(files: DataFrame, limit: int, keep: list[str] | None = None) -> DataFrame:
    """``(path, *keep, line)`` for each line kept under the size limit."""
    keep = keep or []
    return files.select("path", *keep, F.explode(kept_lines_array(limit)).alias("line"))
