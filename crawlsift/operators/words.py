"""Word counting: whitespace tokens and their frequencies.

Tokens are maximal runs of characters other than space, tab, LF, CR and form
feed; case and punctuation are kept and tokens compare byte for byte. Counting
is a plain ``groupBy().count()``: Spark's partial aggregation sums each token on
the map side before the shuffle, as a combiner would.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crawlsift.functions import text as tx


def tokenize(df: DataFrame, column: str = "text", keep: list[str] | None = None) -> DataFrame:
    """One row per token occurrence of ``column``, with the ``keep`` columns."""
    keep = keep or []
    return df.select(*keep, F.explode(tx.tokens(column)).alias("word"))


def word_count(df: DataFrame, column: str = "text", by: list[str] | None = None) -> DataFrame:
    """``(*by, word, count)``: occurrences of each token, optionally per group."""
    by = by or []
    return tokenize(df, column, keep=by).groupBy(*by, "word").agg(F.count(F.lit(1)).alias("count"))


def top_words(counts: DataFrame, k: int) -> DataFrame:
    """The ``k`` most frequent tokens: count descending, then word ascending.

    Planned as a per-partition top-k followed by one small merge, so no task sees
    more than ``k`` rows per partition.
    """
    if k <= 0:
        raise ValueError("k must be a positive integer")
    top = counts.orderBy(F.col("count").desc(), F.col("word").asc()).limit(k)
    # At most k rows here, so one task for the numbering is bounded.
    w = Window.orderBy(F.col("count").desc(), F.col("word").asc())
    return top.select(F.row_number().over(w).cast("int").alias("position"), "word", "count")


def merge_counts(*parts: DataFrame) -> DataFrame:
    """Sum ``(word, count)`` tables into running totals per word."""
    union = parts[0].select("word", F.col("count").cast("bigint").alias("count"))
    for p in parts[1:]:
        union = union.unionByName(p.select("word", F.col("count").cast("bigint").alias("count")))
    return union.groupBy("word").agg(F.sum("count").cast("bigint").alias("count"))
