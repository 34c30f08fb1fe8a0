"""Vectorized helpers for the few steps Spark has no built-in function for.

Spark's file reader decompresses ``.gz`` files by extension, but a ``.gz`` file
held as a binary column has no built-in decoder. These Arrow-batched pandas UDFs
fill that gap; callers pass them null for every row that does not need them, so
the Python side only sees the rows it must work on.
"""

from __future__ import annotations

import gzip
import sys
import zlib

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Ship these functions' code with each task, so Python workers do not need this
# package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_GZIP_ERRORS = (OSError, EOFError, zlib.error)


def _gunzip_one(data):
    if data is None:
        return None
    try:
        return gzip.decompress(bytes(data))
    except _GZIP_ERRORS:
        return None


def _gunzip(content: pd.Series) -> pd.Series:
    """Decompress gzip bytes (all members); null for null or unreadable input."""
    return content.map(_gunzip_one)


# Marked non-deterministic so the optimizer never copies the call into a pushed
# filter: each row is decompressed once.
gunzip = F.pandas_udf(_gunzip, T.BinaryType()).asNondeterministic()


def _raw_line_sizes(data):
    """Byte size of each line of raw (undecoded) text, line end included."""
    if data is None:
        return None
    raw = bytes(data)
    sizes = []
    start = 0
    n = len(raw)
    i = 0
    while i < n:
        b = raw[i]
        if b == 0x0A:
            sizes.append(i + 1 - start)
            i += 1
            start = i
        elif b == 0x0D:
            end = i + 2 if i + 1 < n and raw[i + 1] == 0x0A else i + 1
            sizes.append(end - start)
            i = end
            start = i
        else:
            i += 1
    if start < n:
        sizes.append(n - start)
    return sizes


@F.pandas_udf(T.ArrayType(T.LongType()))
def raw_line_sizes(content: pd.Series) -> pd.Series:
    """Per line, its size in the raw bytes plus its line end (0, 1 or 2 bytes).

    Used only for text holding invalid UTF-8, where the decoded line (with
    U+FFFD replacements) no longer has the raw byte length.
    """
    return content.map(_raw_line_sizes)


def _raw_record_sizes(data, delimiter):
    """Byte size of each record of raw text, the delimiter that ends it included."""
    if data is None:
        return None
    *ended, last = bytes(data).split(bytes(delimiter))
    return [len(x) + len(delimiter) for x in ended] + ([len(last)] if last else [])


@F.pandas_udf(T.ArrayType(T.LongType()))
def raw_record_sizes(content: pd.Series, delimiter: pd.Series) -> pd.Series:
    """Per record, its size in the raw bytes plus its delimiter; for text holding invalid UTF-8."""
    return pd.Series([_raw_record_sizes(c, d) for c, d in zip(content, delimiter)], dtype=object)
